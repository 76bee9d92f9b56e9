"""Near copies by SimHash: fingerprints within a few differing bits belong together.

Close fingerprints are found by multi-index hashing. A fingerprint is cut
into segments, and each segment gets a radius such that two fingerprints
within the distance agree up to the radius in at least one segment. Every
fingerprint looks up all values within that radius (a small Hamming ball) in
the segment's table, and each match is checked over all 64 bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Scratch, documents, join_groups, shuffled
from .components import connect

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MANY_MARKS = 50_000_000  # distinct fingerprints from which two long segments cost less than three short ones
SEED = 42
LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits; each is set where more than half of the shingles' hashes have it set."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shifted = [words[k:] for k in range(min(shingle_words, len(words)))]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*shifted))], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column of a text column, as a signed long; null texts count as empty."""
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or "", shingle_words) for t in texts.to_pylist()], pa.int64())

    return of_texts(text)


def link_fingerprints(marks: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct fingerprints ``mark`` that differ in at most ``max_distance`` bits.

    The radii add up so that a pair beyond all of them differs in more bits
    than allowed. Fewer segments mean more look-ups in much smaller table
    entries; the links are the same.
    """
    table, probes, low = [], [], 0
    for k in range(segments):
        width = (64 - low) // (segments - k)
        radius = (max_distance + 1 + segments - 1 - k) // segments - 1
        value = F.shiftrightunsigned("mark", low).bitwiseAND(F.lit((1 << width) - 1))
        ball = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        if ball:
            table.append(marks.select(F.lit(k).alias("segment"), value.alias("value"), F.col("mark").alias("b")))
            probes.append(marks.select(F.col("mark").alias("a"), value.alias("own"), F.explode(
                F.array(*map(F.lit, ball))).alias("flips")).select(
                F.lit(k).alias("segment"), F.col("own").bitwiseXOR(F.col("flips")).alias("value"), "a"))
        low += width
    near = F.expr(f"a < b AND bit_count(a ^ b) <= {int(max_distance)}")
    return (reduce(DataFrame.union, probes).join(shuffled(reduce(DataFrame.union, table)), ["segment", "value"])
            .where(near).select("a", "b").distinct())


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row, ``doc_id``, its ``mark`` (fingerprint) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of near
    fingerprints reach. Copies share one fingerprint, so only distinct ones
    are compared. Null ids never name a group unless it has no other.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.land(docs.select("doc_id", simhash("text", shingle_words).alias("mark")), "marks")
    marks = scratch.land(marked.groupBy("mark").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")), "distinct")
    links = link_fingerprints(marks.select("mark"), max_distance, 3 if marks.count() < MANY_MARKS else 2)
    roots = connect(links, scratch)
    rooted = marks.join(shuffled(roots), marks["mark"] == roots["node"], "left").select(
        "mark", "first_doc", "n", F.coalesce("root", "mark").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = scratch.land(rooted.join(shuffled(lowest), "root").select("mark", "component_id", "n"), "groups")
    return join_groups(marked, groups, "mark")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document comes first in its group of near copies.

    Rows of one group that share the kept ``doc_id`` are one document and all
    stay. Ids may be null or repeated over different texts, so a row is known
    by its id and fingerprint together.
    """
    groups = group_near_copies(docs)
    rest = groups.where("NOT doc_id <=> component_id").select("doc_id", "mark").distinct()
    rows = docs.select(F.struct("*").alias("row"), simhash("text").alias("mark"))
    is_copy = rows["row.doc_id"].eqNullSafe(rest["doc_id"]) & (rows["mark"] == rest["mark"])
    return rows.join(shuffled(rest), is_copy, "left_anti").select("row.*")


def near_copies_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return group_near_copies(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
