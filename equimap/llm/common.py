"""Shared pieces of the text jobs: reading tables, landing intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by a shuffle whatever size Spark expects of it.

    Written tables of fingerprints or links are small as files and many times
    larger in memory, so Spark would send them through the driver.
    """
    return df.hint("merge")


def join_groups(rows: DataFrame, groups: DataFrame, on: str) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row for each ``on``, and its number of rows in ``n``.

    Groups that hold over a thousandth of all rows are few, and are sent to
    their rows. So the rows of a very large group never meet in one task.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    is_large = F.col("n") > max(1000, total / 1000)
    large = F.broadcast(groups.where(is_large).drop("n"))  # at most 1000 rows
    rest = rows.join(large.select(on), on, "left_anti").join(shuffled(groups.where(~is_large).drop("n")), on)
    return rows.join(large, on).unionByName(rest)


class Scratch:
    """Intermediate tables of one run, written as Parquet to the shared checkpoint folder.

    A written table cuts the lineage: a task that is lost later reads it
    again instead of repeating the steps before it, and every reader sees
    the same rows. ``drop`` removes a table this run no longer needs.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"

    def land(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
