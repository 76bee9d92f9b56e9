"""Token ids of a corpus as ORC files that can be read by stripe and by document.

Each row holds a document and its ids. ORC writes integers run-length
encoded, keeps minimum and maximum document ids per file, stripe and group
of rows, and a Bloom filter on them, so a reader that wants few documents
skips most of the data, and separate tasks read separate stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import Scratch, documents, text_or_empty
from .tokens import END_ID, word_ids, word_tokenizer_file

ROWS_AT_ONCE = 500
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` per row, in the order of the rows; ``end_id`` closes each document.

    A null text has the end id alone.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = [known.of_text(text) + end for text in batch.column(1).to_pylist()]
                starts = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(starts), flat)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of every document to ORC files in ascending ``doc_id`` order.

    Texts are put in order first and encoded as they are written. Null ids
    come first; rows of one ``doc_id`` stay in one file, ordered by text.
    """
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    encode_documents(ordered, tokenizer_file, end_id).write.options(**ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document; a filter on ``doc_id`` reaches the files' metadata."""
    return spark.read.schema("doc_id long, ids array<int>").orc(folder)


def token_digests(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Per document of ``files``: its place in the running order of all ids, their number and checksum."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ids, starts = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(starts).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = scratch.land(
        files.select(F.col("_metadata.file_path").alias("file"), "doc_id", "ids").mapInArrow(
            digest, "file string, doc_id long, n_tokens long, ids_crc32 long"), "digests")
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first_doc"))
    before = F.sum("total").over(
        Window.orderBy(F.asc_nulls_first("first_doc"), "file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("file", F.coalesce(before, F.lit(0)).alias("file_start"))
    earlier = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy(F.asc_nulls_first("doc_id"), "ids_crc32", "n_tokens")
        .rowsBetween(Window.unboundedPreceding, -1))
    return rows.join(offsets, "file").select(
        "doc_id", (F.col("file_start") + F.coalesce(earlier, F.lit(0))).alias("start"), "n_tokens", "ids_crc32")


def token_files_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, write the ids as ORC files, and describe them as read back."""
    scratch = Scratch(spark, "token-files")
    folder = f"{scratch.root}/orc"
    write_token_files(documents(spark, data_dir), folder, word_tokenizer_file())
    return token_digests(read_token_files(spark, folder), scratch)
