"""Ordinal ranks over a whole table, tiers, and the best row per key.

A window ordered over a whole table runs in a single task. ``rank_rows``
instead sorts the table over many partitions and adds to each row's place in
its partition the row count of the partitions before it. The sorted table is
checkpointed, so the counts and the places are taken from the same rows even
if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back (cuts lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def rank_rows(df: DataFrame, score: str, *, tiebreak: Sequence[str] = (),
              descending: bool = True, rank_col: str = "rank",
              rank_nulls: bool = True, ranges: int | None = None) -> DataFrame:
    """Add a 1..n rank by ``score`` (descending by default), ties by ``tiebreak``.

    Ties never share a rank. Null scores come last; with ``rank_nulls=False``
    they get a null rank. ``ranges`` sets the number of sorted partitions.
    """
    first = F.desc_nulls_last(score) if descending else F.asc_nulls_last(score)
    order = [first, *[F.asc_nulls_last(c) for c in tiebreak]]
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    # The id numbers the rows of each sorted partition, with the partition's number in its upper bits.
    placed = materialize(dealt.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(before, F.lit(0)).alias("_before"))  # one row per partition
    rank = (F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).cast("int")
    if not rank_nulls:
        rank = F.when(F.col(score).isNotNull(), rank)
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(rank_col, rank).select(
        *[c for c in df.columns if c != rank_col], rank_col)


def tier_from_rank(rank: Column | str, ranked_total: Column | str) -> Column:
    """'Very High' up to max(1, ceil(0.2 n)), 'High' to ceil(0.4 n), 'Moderate' to
    ceil(0.7 n), then 'Lower'; an unranked row is 'Insufficient data'."""
    r, n = _col(rank), _col(ranked_total)
    very_high = F.greatest(F.lit(1), F.ceil(n * 0.2))
    return (
        F.when(r.isNull(), "Insufficient data")
        .when(r <= very_high, "Very High")
        .when(r <= F.ceil(n * 0.4), "High")
        .when(r <= F.ceil(n * 0.7), "Moderate")
        .otherwise("Lower")
    )


def best_row_per_key(df: DataFrame, keys: Sequence[str], preference: Sequence[Column]) -> DataFrame:
    """One row per key: the smallest by ``preference``, then by the whole row.

    Runs as a hash aggregate with map-side partial results, so a hot key is
    reduced in every task before the shuffle. Express "largest first" by
    negating, and push nulls last with ``coalesce``.
    """
    cols = df.columns
    best = F.min(F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)],
                          F.struct(*cols).alias("_row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best._row.*")
