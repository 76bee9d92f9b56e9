"""The women cohort: which raw gender labels count as women."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.text import utrim

DEFAULT_WOMEN_VALUES = ("f", "female", "woman", "women")


def parse_women_values(values: str | Iterable[str] | None = None) -> tuple[str, ...]:
    """Normalise a list or comma-separated string of labels; it may not be empty."""
    if values is None:
        return DEFAULT_WOMEN_VALUES
    items = values.split(",") if isinstance(values, str) else list(values)
    parsed = tuple(dict.fromkeys(str(v).strip().lower() for v in items if str(v).strip()))
    if not parsed:
        raise ValueError("women_values must name at least one label")
    return parsed


def women_flag(gender: Column | str, women_values: str | Iterable[str] | None = None) -> Column:
    """True when the trimmed, lower-cased label is a women label.

    A null label reads as 'unknown'. Only white space and case are folded;
    full-width letters are left as they are.
    """
    g = F.col(gender) if isinstance(gender, str) else gender
    label = F.coalesce(F.lower(utrim(g)), F.lit("unknown"))
    return label.isin(*parse_women_values(women_values))
