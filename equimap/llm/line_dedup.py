"""Removal of line runs that repeat across a corpus.

The lines of all documents form sequences of line ids. Prefix doubling sorts
their suffixes: ranks of blocks of 1, 2, 4, ... lines come from sorting the
pairs of ranks of their halves. Suffixes that agree in their first m lines
are neighbours in that order, an interval with a longest common prefix of m
or more, and two overlapping blocks name it. Such an interval is a repeated
run of m lines; its first place in the corpus stays and later ones go.

A run counts from ``min_words`` words. Every longer run is a union of the
shortest runs that reach this size from each of its lines, forwards or
backwards, so only these are looked up, and a maximal run is deleted whole.
As a line has at least one word, blocks never need more than ``min_words``
lines, and the number of doublings does not depend on the data. A block that
occurs once cannot be part of a repeated run and is left out of the next
doubling.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WHITE_SPACE, Scratch, documents

MIN_WORDS = 50
NO_ID = -2**63
PLACE = ["doc_id", "text_key"]
LINE = "doc_id long, text_key long, line int, high long, low long, runs array<int>"


def shortest_runs(words: np.ndarray, min_words: int) -> list[list[int]]:
    """Per line, the lengths of runs from it that reach ``min_words`` and would not without an end line."""
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + min_words)            # first end that is far enough
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1  # last start that is far enough
    runs: list[list[int]] = [[] for _ in lines]
    for start, end in {*zip(lines.tolist(), ends.tolist()), *zip(starts.tolist(), (lines + 1).tolist())}:
        if start >= 0 and end <= len(words):
            runs[start].append(end - start)
    return runs


def read_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line that has a word: its number among these, a 128-bit hash, and its shortest runs."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                columns: list[list] = [[] for _ in names]
                for doc_id, key, text in zip(*(c.to_pylist() for c in whole.slice(at, 500).columns)):
                    lines = [x for x in text.encode().split(b"\n") if x.strip()]
                    runs = shortest_runs(np.array([len(x.split()) for x in lines], np.int64), min_words)
                    hashes = np.frombuffer(b"".join(hashlib.md5(x).digest() for x in lines), "<i8").reshape(-1, 2)
                    for column, values in zip(columns, (
                            [doc_id] * len(lines), [key] * len(lines), range(len(lines)),
                            hashes[:, 0].tolist(), hashes[:, 1].tolist(), runs)):
                        column.extend(values)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = [column.split()[0] for column in LINE.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    return docs.where("text IS NOT NULL").select(*row_key(), "text").mapInArrow(split, LINE)


def row_key() -> list[Column]:
    """Two columns that tell documents apart, even where ``doc_id`` is null or repeated."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key")]


def rank_repeated(blocks: DataFrame, key: list[str]) -> DataFrame:
    """Replace ``key`` by ``rank``, its place in sorted order, and leave out keys that occur once."""
    repeated = blocks.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ranks = repeated.repartitionByRange(*key).sortWithinPartitions(*key).withColumn(
        "place", F.monotonically_increasing_id())
    return blocks.join(ranks, key).drop(*key).withColumnRenamed("place", "rank")


def look_ahead(blocks: DataFrame, ranks: DataFrame, distance: Column) -> DataFrame:
    """Add ``next``, the rank of the block that starts ``distance`` lines further on; rows without one go."""
    there = ranks.select(*PLACE, F.col("line").alias("at"), F.col("rank").alias("next"))
    return blocks.withColumn("at", F.col("line") + distance).join(there, [*PLACE, "at"]).drop("at")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of line runs: document (``doc_id``, ``text_key``) and lines ``start`` to before ``end``.

    Lines are counted without those that have no word. Where a run overlaps
    its own first place, only the lines beyond that place are listed.
    """
    scratch = Scratch(docs.sparkSession, "line-runs")
    lines = scratch.land(read_lines(docs, min_words), "lines").dropDuplicates([*PLACE, "line"])
    ranks = scratch.land(rank_repeated(lines, ["high", "low"]), "ranks-1")
    found, size = None, 1
    while True:
        wanted = ranks.withColumn("length", F.explode("runs")).where(f"length >= {size} AND length < {2 * size}")
        runs = look_ahead(wanted, ranks, F.col("length") - size).select(
            *PLACE, F.col("line").alias("start"), "length", F.col("rank").alias("head"), F.col("next").alias("tail"))
        found = runs if found is None else found.union(runs)
        size *= 2
        if size > min_words:
            break
        pairs = look_ahead(ranks, ranks, F.lit(size // 2))
        ranks = scratch.land(rank_repeated(pairs, ["rank", "next"]), f"ranks-{size}")

    found = scratch.land(found, "runs")
    name = ["length", "head", "tail"]
    first = found.groupBy(*name).agg(F.count("*").alias("n"), F.min(F.struct(*PLACE, "start")).alias("first")).where(
        "n > 1").drop("n")
    own = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    end = F.col("start") + F.col("length")
    later = found.join(first, name).select(
        *PLACE, F.when(own, F.greatest("start", F.col("first.start") + F.col("length"))).otherwise(F.col("start"))
        .alias("start"), end.alias("end"))
    return later.where("start < end").distinct()


def without_lines(text: str, spans: list[dict]) -> str:
    """``text`` without the lines of ``spans``; a line without words goes with the line before it."""
    dropped = {line for span in spans for line in range(span["start"], span["end"])}
    kept, number = [], -1
    for line in text.split("\n"):
        number += bool(line.strip(WHITE_SPACE))
        if number not in dropped:
            kept.append(line)
    return "\n".join(kept)


def cut_repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with its new text, and how many lines it lost."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_lines(t, s) if s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())],
                        pa.string())

    spans = repeated_runs(docs, min_words).groupBy(*PLACE).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    lines = F.size(F.array_distinct(F.flatten(F.transform(
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")), lambda s: F.sequence(s["start"], s["end"] - 1)))))
    joined = docs.select(F.struct("*").alias("row"), *row_key()).join(spans, PLACE, "left").withColumn(
        "new_text", cut("row.text", "spans")).withColumn("lines", lines)
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("lines") > 0, F.char_length("new_text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars")))
    return joined.select(row.alias("row"), "lines")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, and ``removed_lines``, how many.

    Of equal runs the first by ``doc_id`` and line stays. Every row stays,
    with an empty text if all its lines were copies. Null texts stay null,
    and rows equal in ``doc_id`` and text are one document with one result.
    ``n_chars``, where present, follows the new text; a column named
    ``removed_lines`` is replaced, all others stay as they are.
    """
    changed = cut_repeated_lines(docs, min_words)
    others = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "removed_lines"]
    return changed.select(*others, F.col("lines").alias("removed_lines"))


def keep_first_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of line runs, in the columns of ``docs``."""
    return cut_repeated_lines(docs, min_words).select("row.*")


def line_dedup_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the line runs that an earlier place already has."""
    return remove_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
