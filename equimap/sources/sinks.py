"""Writers of job outputs: CSV tables with a header, JSON summaries, Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, *, fmt: str = "csv") -> None:
    """Overwrite ``path`` with ``df``: CSV with a header by default, or Parquet.

    Spaces around text are kept. Spark creates missing parent folders. A rerun replaces the previous output.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        (writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.format(fmt).save(path)


def write_json_rows(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as JSON lines, keeping null fields."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def with_preview(summary: DataFrame, table: DataFrame, order: Sequence[Column], top_n: int) -> DataFrame:
    """Add ``top_preview`` to a one-row summary: the first ``top_n`` rows of ``table``, with all columns.

    A shorter table is shown whole; zero or less shows nothing.
    """
    first = table.orderBy(*order).limit(max(0, top_n)).select(F.struct("*").alias("row"), F.row_number().over(
        Window.orderBy(*order)).alias("position"))  # at most top_n rows
    rows = F.sort_array(F.collect_list(F.struct("position", "row")))
    return summary.crossJoin(first.agg(F.transform(rows, lambda r: r["row"]).alias("top_preview")))


def read_json_summary(spark, path: str, schema=None) -> DataFrame:
    """Read a run summary written by ``write_json_rows`` (JSON lines or one JSON document).

    Without a ``schema`` the types are inferred, and a field that is null everywhere reads as text.
    """
    reader = spark.read.option("multiLine", True)
    return (reader.schema(schema) if schema else reader).json(path)
