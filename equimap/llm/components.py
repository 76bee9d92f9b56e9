"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, shuffled


def connect(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Alternates two steps that keep the components as they are: each node
    hands its larger neighbours to its smallest one, then its smaller ones.
    Links never multiply, chains halve, and in the end every node points to
    its root. Minima are aggregated before the shuffle, so a node with very
    many links is not gathered in one task.
    """
    def mark(step: DataFrame) -> tuple:
        return tuple(step.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())

    downward = scratch.land(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    before, step = mark(downward), 0
    while before[0]:
        both = downward.union(downward.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = both.where("b > a").join(shuffled(lowest), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(shuffled(lowest), "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("link")).select("link.*").where("a <> b").distinct()
        step += 1
        downward = scratch.land(inward, f"links-{step}")
        scratch.drop(f"links-{step - 1}")
        after = mark(downward)
        if after == before:
            break
        before = after
    return downward.select(F.col("a").alias("node"), F.col("b").alias("root"))
