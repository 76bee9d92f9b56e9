"""Medians per group: exact (interpolated) and approximate.

The exact median never gathers a group's values in one place. A quantile
sketch per group brackets the median in a narrow value range; rows below
the range are only counted, and the distinct values inside it are ranked.
The work per group is bounded by the sketch's accuracy, not the group size,
so one district holding a third of all rows is no hotter than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import materialize


MOST_SENT_GROUPS = 50_000


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` with nulls matching nulls; the right side's key copies are dropped."""
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right.withColumnsRenamed({k: f"_rk_{i}" for i, k in enumerate(keys)})
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_rk_{i}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{i}" for i in range(len(keys))])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, *,
                 out_col: str = "median", count_col: str | None = None,
                 accuracy: int = 10000) -> DataFrame:
    """Interpolated median of ``value`` per group of ``keys`` (no keys: one row).

    With an even count it is the mean of the two middle values. Null and NaN
    are skipped; a group with no value is absent from the result, so join it
    back to the groups it should describe. ``count_col`` adds the number of
    values.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    base = df.select(*keys, F.when(~F.isnan(v), v).alias("_v")).where(F.col("_v").isNotNull())

    margin = 3.0 / accuracy
    bounds = base.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
    ).select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))

    # One row per group: where these are few, the values stay where they are instead of moving by group.
    bounds = materialize(bounds)
    if keys and bounds.count() <= MOST_SENT_GROUPS:
        bounds = F.broadcast(bounds)
    joined = _join_on_keys(base, bounds, keys, "inner")

    # One pass classifies every value: below the bracket (counted), inside
    # it (counted per distinct value) or above it (counted, never needed).
    v = F.col("_v")
    side = F.when(v < F.col("_lo"), 0).when(v <= F.col("_hi"), 1).otherwise(2)
    cells = joined.groupBy(*keys, side.alias("_side"), F.when(side == 1, v).alias("_x")).agg(
        F.count("*").alias("_m"), F.first("_n").alias("_n"))
    order = Window.partitionBy(*keys).orderBy("_side", "_x").rowsBetween(Window.unboundedPreceding, 0) \
        if keys else Window.orderBy("_side", "_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = cells.withColumn("_cum", F.sum("_m").over(order)).where(F.col("_side") == 1) \
        .withColumnRenamed("_x", "_v")
    k1 = F.floor((F.col("_n") - 1) / 2) + 1
    k2 = F.floor(F.col("_n") / 2) + 1
    result = ranked.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        F.min(F.when(F.col("_cum") >= k1, F.col("_v"))).alias("_v1"),
        F.min(F.when(F.col("_cum") >= k2, F.col("_v"))).alias("_v2"),
    )
    cols = [*keys, ((F.col("_v1") + F.col("_v2")) / 2.0).alias(out_col)]
    if count_col:
        cols.append(F.col("_n").alias(count_col))
    return result.select(*cols)


def approx_median(value: str, accuracy: int = 10000):
    """Aggregate expression: a value whose rank is within n / accuracy of the middle.

    Memory per group is bounded by the accuracy, whatever the group's size.
    """
    v = F.col(value).cast("double")
    return F.percentile_approx(F.when(~F.isnan(v), v), 0.5, accuracy)
