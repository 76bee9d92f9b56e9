"""Packing of token pieces into training sequences as vector bin packing.

A sequence has several limits at once: tokens, segments (pieces it holds)
and loss-bearing tokens. Each open sequence takes, of the pieces that still
fit, the one whose demands have the largest dot product with the room left
in every limit, until none fits. Long documents are first cut into pieces of
a full sequence and a remainder.

Pieces are dealt to groups by a hash, and each group is packed in one task.
The number of groups follows the size of the input, so a group stays small
at any scale, while one that holds thousands of sequences leaves at most a
few of them half full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Scratch, documents, text_or_empty
from .tokens import END_ID, word_ids, word_tokenizer_file

MAX_TOKENS = 4096
MAX_SEGMENTS = 512
GROUP_BYTES = 16 << 20
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def place_in_bins(demand: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Bin number of each row of ``demand``; no bin exceeds any of ``limits``.

    Rows with equal demands are interchangeable, so the choice is made among
    the distinct ones.
    """
    if (demand > limits).any():
        raise ValueError("a piece exceeds the limits of an empty sequence")
    kinds, kind_of, left = np.unique(demand, axis=0, return_inverse=True, return_counts=True)
    waiting = np.argsort(kind_of.ravel(), kind="stable")  # rows by kind; each kind is used from its end
    ends = np.cumsum(left)
    bins, number = np.empty(len(demand), np.int64), 0
    scaled = kinds / limits
    while left.any():
        alive = left > 0
        kinds, scaled, left, ends = kinds[alive], scaled[alive], left[alive], ends[alive]
        room = limits.copy()
        while True:
            fits = (left > 0) & (kinds <= room).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, scaled @ (room / limits), -1.0)))
            left[best] -= 1
            ends[best] -= 1
            bins[waiting[ends[best]]] = number
            room = room - kinds[best]
        number += 1
    return bins


def pack_pieces(pieces: DataFrame, groups: int, *, keys: tuple[str, ...] = ("doc_id", "start", "ids_crc32"),
                loss_tokens: str = "length", max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS,
                max_loss_tokens: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the token position in the sequence, to every piece.

    ``length`` holds a piece's tokens and ``loss_tokens`` names the column of
    those that bear loss, such as the answers of instruction data. ``keys``
    deal the pieces to ``groups``; they hold the content as well as the id, so
    that pieces without an id spread over all groups.
    """
    limits = np.array([max_tokens, max_segments, max_loss_tokens or max_tokens], np.int64)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        demand = np.column_stack([group["length"], np.ones(len(group), np.int64), group[loss_tokens]])
        placed = group.assign(_bin=place_in_bins(demand.astype(np.int64), limits)).sort_values(
            ["_bin", "length"], ascending=[True, False], kind="stable")
        offset = placed.groupby("_bin")["length"].cumsum() - placed["length"]
        return placed.assign(sequence_id=placed["_group"] * 2**32 + placed["_bin"], offset=offset)[added]

    kept = pieces.drop("sequence_id", "offset", "_group", "_bin")
    added = [*kept.columns, "sequence_id", "offset"]
    dealt = kept.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, sequence_id long, offset long"
    return dealt.groupBy("_group").applyInPandas(pack, schema)


def cut_documents(docs: DataFrame, tokenizer_file: str, *, end_id: int = END_ID, max_tokens: int = MAX_TOKENS,
                  with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``max_tokens`` ids that hold every id of every document once.

    ``ids`` are the piece's own; without them only their checksum is kept.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in whole.slice(at, 500).columns)):
                    ids = known.of_text(text) + end
                    for start in range(0, len(ids), 4 * max_tokens):
                        piece = ids[start:start + 4 * max_tokens]
                        rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                     np.frombuffer(piece, "<i4") if with_ids else None))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(c, pa.int64()) for c in columns[:5]],
                     *([pa.array(columns[5], pa.list_(pa.int32()))] if with_ids else [])], names)

    schema = PIECE + (", ids array<int>" if with_ids else "")
    names = [column.split()[0] for column in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, *, with_ids: bool = True) -> DataFrame:
    """Every document's ids as pieces placed in sequences of at most 4096 tokens.

    A null or empty text still has its end id. Rows that repeat a document
    are packed as documents of their own. Places depend on lengths alone, so
    the ids are written once and joined to their places in the end.
    """
    groups = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    pieces = cut_documents(docs, tokenizer_file, with_ids=with_ids)
    if not with_ids:
        return pack_pieces(pieces, groups)
    numbered = Scratch(docs.sparkSession, "packing").land(
        pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    return pack_pieces(numbered.drop("ids"), groups).join(numbered.select("piece", "ids"), "piece").drop("piece")


def packed_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(documents(spark, data_dir), word_tokenizer_file(), with_ids=False)
