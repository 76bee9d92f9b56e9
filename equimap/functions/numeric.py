"""Numeric expressions that keep missing values missing.

The survey files mark missing values with null, NaN or text tokens. These
expressions map all of them to SQL null, so that averages, minimums and
comparisons skip them instead of propagating NaN.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import utrim

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Text that spreadsheet and statistics tools write for a missing value.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number after trimming, else null.

    Stricter than a cast: '45%', '0,45', '1d', 'NaN' and 'inf' are null.
    """
    t = utrim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_present_text(c: Column | str) -> Column:
    """True when a value is not null, not blank and not a missing-value token."""
    t = utrim(_col(c).cast("string"))
    return F.coalesce(t.isNotNull() & (t != "") & ~t.isin(*NULL_TOKENS), F.lit(False))


def clip01(c: Column | str) -> Column:
    """Clip to 0..1 keeping null (least/greatest would turn null into a bound)."""
    c = _col(c)
    return F.when(c.isNull(), None).when(c < 0, 0.0).when(c > 1, 1.0).otherwise(c.cast("double"))


def safe_ratio(num: Column | str, den: Column | str, empty: float | None = 0.0) -> Column:
    """num / den, with ``empty`` when the denominator is 0 or null."""
    num, den = _col(num), _col(den)
    res = F.try_divide(num.cast("double"), den.cast("double"))
    if empty is None:
        return res
    return F.when((den.isNull()) | (den == 0), F.lit(empty)).otherwise(res)


def present_count(cols: Sequence[Column | str]) -> Column:
    """How many of the columns are non-null, as an int."""
    total = F.lit(0)
    for c in cols:
        total = total + _col(c).isNotNull().cast("int")
    return total


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean of the non-null values across columns; null when all are null."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return F.try_divide(total, F.when(present_count(cols) > 0, present_count(cols).cast("double")))


def weighted_blend(weights: Mapping[str, float]) -> Column:
    """Weighted mean across columns, rescaled to the weights of those present."""
    num = F.lit(0.0)
    den = F.lit(0.0)
    for name, w in weights.items():
        c = F.col(name)
        num = num + F.when(c.isNotNull(), c * F.lit(w)).otherwise(0.0)
        den = den + F.when(c.isNotNull(), F.lit(w)).otherwise(0.0)
    return F.when(den > 0, num / den)


def coerce_numeric(df, columns):
    """Cast the listed columns that exist to double; bad text and NaN become null."""
    from pyspark.sql import types as T

    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = {}
    for c in columns:
        if c not in types:
            continue
        if isinstance(types[c], T.StringType):
            cols[c] = to_number(c)
        else:
            cols[c] = nan_to_null(F.col(c).cast("double"))
    return df.withColumns(cols) if cols else df


def drop_missing(df, columns, how: str = "any"):
    """Drop rows in which any (or all) of the listed columns are null or NaN."""
    return df.dropna(how=how, subset=list(columns))
