"""Min-max scaling of columns over a whole table.

All bounds come from one aggregate; the one-row result is broadcast back,
so scaling costs one extra pass and no shuffle of the table itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minmax_scale(df: DataFrame, specs: Mapping[str, tuple[str, bool]], *,
                 constant_fills_nulls: bool = True) -> DataFrame:
    """Add scaled columns: ``specs`` maps output -> (input column, invert).

    The scaled value is (x - min) / (max - min), clipped to 0..1, and
    1 minus that when inverted. When a column's values are all equal, or
    all null, every row gets 0.5, null rows included; set
    ``constant_fills_nulls=False`` to keep null rows null in that case too.
    Otherwise null stays null.
    """
    inputs = sorted({src for src, _ in specs.values()})
    bounds = df.agg(*[
        agg(F.col(c).cast("double")).alias(f"_{name}_{i}")
        for i, c in enumerate(inputs) for name, agg in (("min", F.min), ("max", F.max))
    ])
    out = df.crossJoin(F.broadcast(bounds))
    new_cols = {}
    for name, (src, invert) in specs.items():
        i = inputs.index(src)
        x = F.col(src).cast("double")
        lo, hi = F.col(f"_min_{i}"), F.col(f"_max_{i}")
        degenerate = lo.isNull() | hi.isNull() | (hi <= lo)
        scaled = (x - lo) / (hi - lo)
        scaled = F.when(scaled < 0, 0.0).when(scaled > 1, 1.0).otherwise(scaled)
        if invert:
            scaled = 1.0 - scaled
        if constant_fills_nulls:
            value = F.when(degenerate, F.lit(0.5)).otherwise(scaled)
        else:
            value = F.when(x.isNull(), F.lit(None).cast("double")).when(degenerate, F.lit(0.5)).otherwise(scaled)
        new_cols[name] = value
    dropped = [f"_{n}_{i}" for i in range(len(inputs)) for n in ("min", "max")]
    return out.withColumns(new_cols).drop(*dropped)
