"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept. Its result is written to
the shared checkpoint folder and read again, so a lost task never repeats an
earlier stage; what a stage read is dropped when its own result is written.
All stages but the last return the columns of ``documents``. An empty table
passes through all of them, and extra columns stay whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equimap.llm.common import Scratch, documents
from equimap.llm.line_dedup import keep_first_runs
from equimap.llm.packing import pack_documents
from equimap.llm.quality_rules import keep_good_documents
from equimap.llm.simhash import keep_one_of_each_group
from equimap.llm.tokens import word_tokenizer_file


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule; a null text counts as empty and goes."""
    return keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the line runs that an earlier one already has; texts may end up empty."""
    return keep_first_runs(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return keep_one_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of at most 4096 tokens."""
    return pack_documents(docs, word_tokenizer_file())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``data_dir``."""
    return run_stages(spark, documents(spark, data_dir), data_dir)


def run_stages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    scratch, before = Scratch(spark, "corpus"), None
    for name, stage in STAGES:
        docs = scratch.land(stage(spark, docs, data_dir), name)
        if before:
            scratch.drop(before)
        before = name
    return docs
