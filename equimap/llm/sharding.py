"""Shards that are balanced in bytes, tokens and rows at once.

Documents with equal texts form a group, and a group goes to one shard where
possible. Placing is vector bin packing: items are taken from the largest to
the smallest, and each goes to the shard whose residual capacity has the
largest dot product with the item's bytes, tokens and rows.

The placing itself sees a bounded list, whatever the size of the corpus: only
groups that are a noticeable part of a shard are items of their own, and the
rest are hashed into a fixed number of bundles. Only a group larger than a
whole shard is split, into as few parts as shards can take.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD, Scratch, documents, text_or_empty

WEIGHTS = ["size", "tokens", "rows"]
BUNDLES = 4096
OWN_SHARE = 1 / 256  # of a shard, from which a group is an item of its own
SLOT_ROWS = 20_000


def place_in_shards(weights: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``weights`` (bytes, tokens, rows)."""
    share = weights / np.maximum(weights.sum(axis=0), 1)
    room = np.full((shards, weights.shape[1]), 1 / shards)
    placed = np.empty(len(share), np.int32)
    for item in np.argsort(-share.max(axis=1), kind="stable"):
        placed[item] = int(np.argmax(room @ share[item]))
        room[placed[item]] -= share[item]
    return placed


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; a null text has none. ``slot``
    numbers the rows of a shard without gaps. Rows of equal text, null and
    empty ones among them, share a shard unless they exceed one in bytes,
    tokens or rows; repeated rows and null ids are rows like any others.
    """
    spark, text = docs.sparkSession, text_or_empty()
    scratch = Scratch(spark, "shards")
    rows = scratch.land(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"), F.xxhash64(text).alias("group")), "rows")

    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    groups = rows.groupBy("group").agg(*sums)
    share = F.greatest(*[F.col(w) * shards / max(total[w] or 0, 1) for w in WEIGHTS])
    # At most 3 * shards / OWN_SHARE groups can reach this share of a shard in one of the three weights.
    large = groups.where(share >= OWN_SHARE).select("group", F.ceil(share).alias("parts"))
    keyed = rows.join(F.broadcast(large), "group", "left").withColumn(
        "part", F.when(F.col("parts").isNull(), F.pmod("group", F.lit(BUNDLES)))
        .otherwise(F.pmod(F.xxhash64("doc_id", "text_crc32"), F.col("parts")))).withColumn(
        "own_group", F.when(F.col("parts").isNotNull(), F.col("group")))

    items = keyed.groupBy("own_group", "part").agg(*sums).orderBy("own_group", "part").collect()
    placed = place_in_shards(np.array([[i[w] for w in WEIGHTS] for i in items], float).reshape(-1, 3), shards)
    table = spark.createDataFrame(
        [(i["own_group"], i["part"], int(s)) for i, s in zip(items, placed)], "own_group long, part long, shard int")
    on = keyed["own_group"].eqNullSafe(table["own_group"]) & (keyed["part"] == table["part"])
    return number_slots(keyed.join(F.broadcast(table), on).select("doc_id", "size", "text_crc32", "shard"),
                        1 + (total["rows"] or 0) // (shards * SLOT_ROWS))


def number_slots(placed: DataFrame, blocks: int) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard, counted in ``blocks`` per shard."""
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(before, F.lit(0)).alias("first_slot"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return (dealt.withColumn("within", within).join(starts, ["shard", "block"])
            .withColumn("slot", F.col("first_slot") + F.col("within") - 1)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near equal size over all documents."""
    return assign_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
