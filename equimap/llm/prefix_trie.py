"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Each distinct sequence of first turns is a node. A conversation that is the
smallest member of a node is so for every longer prefix of its own, so each
conversation owns the lower end of its path through the trie.

Totals over subtrees are rolled up by bands of depths. Within a band of fixed
height, a node is handed only to its ancestors in that band. The totals of
whole bands then belong to their top nodes, which form a trie of their own
that is many times flatter, and go through the same steps. What the top nodes
hold in the end is handed to the band above. So a node is never copied to
more than a band's ancestors, and the rounds grow with the logarithm of the
longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import Scratch, text_or_empty

BAND = 16
BUSY_SHARE = 1 / 1000  # of all nodes, from which a node's children are too many for one task
NODE = ["a", "b"]      # two 64-bit hashes of the turns that lead to a node


def number_turns(turns: DataFrame, ties: Sequence[str], scratch: Scratch) -> DataFrame:
    """Add ``position``, from 1 in each conversation by ``turn`` (null first), then by ``ties``.

    The rows are sorted over many partitions and numbered as they pass. A
    conversation that runs on into later partitions continues its count
    there, so even one that holds most rows is never gathered in one task.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1])
            at = np.arange(1, len(ids) + 1) - np.repeat(starts, np.diff([*starts, len(ids)]))
            if ids[0] == current:
                at[:starts[1] if len(starts) > 1 else None] += seen
            current, seen = ids[-1], at[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int64())], [*names, "position"])

    known = turns.where("conv_id IS NOT NULL")
    known = known.select(F.col("conv_id").cast("long"), *[c for c in turns.columns if c not in ("conv_id", "position")])
    names, order = known.columns, ["conv_id", "turn", *ties]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in known.schema)
    dealt = known.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
    numbered = scratch.land(dealt.mapInArrow(number, f"{schema}, position long").withColumn(
        "range", F.spark_partition_id()), "numbered")

    ends = numbered.groupBy("range").agg(
        F.min("conv_id").alias("conv_id"), F.max(F.struct("conv_id", "position")).alias("last"))  # one row per partition
    later, earlier = ends.select("range", "conv_id"), ends.select(F.col("range").alias("before"), "last")
    carried = later.join(earlier, (F.col("before") < F.col("range")) & (F.col("last.conv_id") == F.col("conv_id"))).groupBy(
        "range", "conv_id").agg(F.sum("last.position").alias("carried"))
    return numbered.join(F.broadcast(carried), ["range", "conv_id"], "left").select(
        *names, (F.col("position") + F.coalesce("carried", F.lit(0))).alias("position"))


def band_of(depth: Column | str = "depth") -> Column:
    return F.floor(F.col(depth) / BAND if isinstance(depth, str) else depth / BAND)


def prefix_hashes(steps: DataFrame, deepest: int) -> DataFrame:
    """Replace the hashes ``a`` and ``b`` of each step by those of all steps up to it, band by band."""
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth")
    banded = steps.withColumn("band", band_of())
    inside = banded.withColumns({k: F.bit_xor(k).over(so_far) for k in NODE})
    if deepest < BAND:
        return inside.drop("band")
    bands = banded.groupBy("conv_id", "band").agg(*[F.bit_xor(k).alias(k) for k in NODE]).withColumnRenamed("band", "depth")
    before = prefix_hashes(bands, deepest // BAND).select(
        "conv_id", (F.col("depth") + 1).alias("band"), F.col("a").alias("a0"), F.col("b").alias("b0"))
    return inside.join(before, ["conv_id", "band"], "left").withColumns(
        {k: F.col(k).bitwiseXOR(F.coalesce(f"{k}0", F.lit(0))) for k in NODE}).drop("band", "a0", "b0")


def subtree_totals(path: DataFrame, own: DataFrame, deepest: int, names: Sequence[str]) -> DataFrame:
    """Sums of ``names`` over each node's subtree, its top included.

    ``path`` has the nodes (``a``, ``b``) of each ``conv_id`` by ``depth``;
    ``own`` has the values of the nodes that a conversation owns.
    """
    banded = path.join(own, ["conv_id", "depth"], "left").withColumn("band", band_of())
    if deepest >= BAND:
        tops = banded.groupBy("conv_id", "band").agg(
            F.min(F.struct("depth", *NODE)).alias("top"), *[F.sum(n).alias(n) for n in names]).select(
            "conv_id", F.col("band").alias("depth"), "top.a", "top.b", *names)
        whole = tops.groupBy(*NODE, "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(n).alias(n) for n in names])
        below = subtree_totals(tops.drop(*names), whole.drop(*NODE), deepest // BAND, names)
        handed = below.join(whole.select("conv_id", "depth", *NODE), NODE).where("depth > 0").select(
            "conv_id", (F.col("depth") * BAND).alias("depth"), (F.col("depth") - 1).alias("band"), *names)
        banded = banded.unionByName(handed, allowMissingColumns=True)
    upward = Window.partitionBy("conv_id", "band").orderBy(F.desc("depth"))
    return (banded.withColumns({n: F.sum(n).over(upward) for n in names})
            .where(F.col("a").isNotNull() & F.coalesce(*names).isNotNull())
            .groupBy(*NODE).agg(*[F.sum(n).alias(n) for n in names]))


def name_parents(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Add ``parent_conv_id``. The few nodes with very many children are sent to these, not the reverse."""
    named = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                         F.col("conv_id").alias("parent_conv_id"), "n_children")
    many, on = F.col("n_children") > max(1000, n_nodes * BUSY_SHARE), ["parent_a", "parent_b"]
    busy = F.broadcast(named.where(many).drop("n_children"))  # at most 1 / BUSY_SHARE rows
    rest = nodes.join(busy.drop("parent_conv_id"), on, "left_anti").join(
        named.where(~many).drop("n_children"), on, "left")
    return nodes.join(busy, on).unionByName(rest)


def member_digests(ended: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    Ids are first joined to long texts over many partitions; a node's texts
    then stream through its digest in order, so no list of ids is held.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, group in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0, 1)):
                ids = [row[2] for row in group]
                rows.append((*node, ids[0], ",".join(map(str, ids))))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["a", "b", "first_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["a", "b", "ends_sha256"])

        node, state, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
                if (a, b) == node:
                    state.update(f",{ids}".encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield batch_of(done)
                done = []
        if node:
            yield batch_of([(*node, state.hexdigest())])

    ordered = ended.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    texts = ordered.mapInArrow(join_ids, "a long, b long, first_id long, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "first_id").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by ``conv_id``, its smallest member, and ``depth``, its
    number of turns; the root has depth 0 and no parent. ``n_convs`` counts
    its members, ``n_children`` the nodes one turn longer, ``n_leaves`` the
    childless nodes of its subtree. ``saved_tokens`` is the code points that
    its subtree stores once instead of once per member. ``ends_sha256`` is
    the digest of the conversations that end there.

    ``conversations`` names further ``conv_id``s, which may have no turns.
    Turns are ordered by ``turn``, null first; repeated rows are turns of
    their own, and other rows with one number follow in a repeatable order.
    Null roles and texts count as empty, rows without a ``conv_id`` belong to
    no conversation, and a table without conversations has no nodes.
    """
    scratch, role, text = Scratch(turns.sparkSession, "prefix-trie"), text_or_empty("role"), text_or_empty()
    content = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
                           F.xxhash64(F.lit(2), text, role).alias("b"), F.char_length(text).cast("long").alias("chars"))
    numbered = number_turns(content, NODE, scratch).withColumnRenamed("position", "depth")
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = everyone.where("conv_id IS NOT NULL").distinct().select(
        F.col("conv_id").cast("long"), *[F.lit(0).cast("long").alias(c) for c in ("depth", *NODE, "chars")])
    # A hash that depends on the place makes the exclusive or of a conversation's turns depend on their order.
    steps = numbered.select("conv_id", "depth", *[F.xxhash64(k, "depth").alias(k) for k in NODE], "chars").union(roots)
    steps = steps.withColumns({f"own_{k}": F.col(k) for k in NODE})

    deepest = numbered.agg(F.max("depth")).first()[0] or 0
    path = scratch.land(prefix_hashes(steps, deepest).withColumns(
        {f"parent_{k}": F.when(F.col("depth") > 0, F.col(k).bitwiseXOR(F.col(f"own_{k}"))) for k in NODE}).drop("own_a", "own_b"), "path")
    distinct = scratch.land(path.groupBy(*NODE, "depth", "parent_a", "parent_b", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "distinct")
    children = distinct.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = scratch.land(distinct.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    own = nodes.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = subtree_totals(path.select("conv_id", "depth", *NODE), own, deepest, ["n_leaves", "saved_tokens"])
    last = path.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("conv_id", "end.a", "end.b")
    return (name_parents(nodes, nodes.count()).join(totals, NODE).join(member_digests(last), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
