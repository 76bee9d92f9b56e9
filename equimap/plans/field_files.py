"""What do partner files say per district, whatever their columns are called?

Partners name their columns freely. In each file, one column is found to hold
the district, and every other column with a numeric value is a metric. The
job also tells what it could not use: columns left out, labels that match no
district, and files in which none does.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import to_number
from ..operators.geography import resolve_district
from ..operators.ranking import materialize
from ..sources.free_csv import read_free_csv
from ..sources.sinks import write_table
from .field_data import DISTRICT_NAMES, DISTRICT_PATTERN


class FieldFiles(NamedTuple):
    """District averages of the files, and what was left out of them."""

    averages: DataFrame
    left_out_columns: DataFrame
    unmatched_labels: DataFrame
    unmatched_files: DataFrame


def district_place(names: Column) -> Column:
    """Place, from 0, of the column that holds districts.

    The usual names come first, in their order; then the first name that
    looks like one, then the first column.
    """
    plain = F.transform(names, lambda n: F.lower(F.trim(n)))
    usual = [F.nullif(F.array_position(plain, name), F.lit(0)) for name in DISTRICT_NAMES]
    likely = F.array_position(F.transform(plain, lambda n: F.coalesce(n.rlike(DISTRICT_PATTERN.pattern), F.lit(False))), True)
    return (F.coalesce(*usual, F.nullif(likely, F.lit(0)), F.lit(1)) - 1).cast("int")


def summarise_field_files(headers: DataFrame, rows: DataFrame, gazetteer: DataFrame) -> FieldFiles:
    """Average every metric of every file per strictly matched district.

    ``headers`` and ``rows`` are those of ``read_free_csv``. Cells are counted
    and summed per file, column and district label before any of them meets
    the gazetteer, so a file with very many rows is reduced where it is read.
    A column is left out when no value is numeric, when it has no name, or
    when an earlier column of the file has the same name.
    """
    layout = headers.withColumn("district_at", district_place(F.col("names")))
    cells = rows.join(layout.select("file", "district_at"), "file").select(
        "file", F.get("cells", F.col("district_at")).alias("label"), "district_at", F.posexplode("cells").alias("place", "cell"))
    counted = materialize(cells.where("place <> district_at").groupBy("file", "place", "label").agg(
        F.count("*").alias("rows"), F.count(to_number("cell")).alias("values"), F.sum(to_number("cell")).alias("total")))

    columns = layout.select("file", "names", "district_at", F.get("names", F.col("district_at")).alias("district_column"),
                            F.posexplode("names").alias("place", "metric_name")).where("place <> district_at")
    numeric = counted.groupBy("file", "place").agg(F.sum("values").alias("numeric_values"))
    is_named = F.length(F.trim(F.coalesce("metric_name", F.lit("")))) > 0
    reason = (F.when(~is_named, "no name")
              .when(F.array_position("names", F.col("metric_name")) - 1 < F.col("place"), "repeated name")
              .when(F.coalesce("numeric_values", F.lit(0)) == 0, "no numeric value"))
    judged = columns.join(numeric, ["file", "place"], "left").withColumn("reason", reason)
    metrics = judged.where("reason IS NULL").select("file", "place", "district_column", "metric_name")
    # Places beyond a file's own header have neither a name nor a value.
    left_out = judged.where(F.col("reason").isNotNull() & (is_named | (F.col("numeric_values") > 0)))

    matched = resolve_district(counted, "label", gazetteer, strict_col="district_name")
    averages = matched.where("district_name IS NOT NULL").groupBy("file", "place", "district_name").agg(
        F.sum("rows").alias("local_sample_rows"), F.try_divide(F.sum("total"), F.sum("values")).alias("local_avg"))
    labels = matched.groupBy("file", "label", "district_name").agg(F.max("rows").alias("rows"))
    per_file = headers.select("file").join(labels.groupBy("file").agg(
        F.sum("rows").alias("rows"), F.count("district_name").alias("matched")), "file", "left")
    return FieldFiles(
        averages.join(metrics, ["file", "place"]).select(
            F.col("file").alias("upload_id"), "district_column", "metric_name", "district_name", "local_sample_rows", "local_avg"),
        left_out.select(F.col("file").alias("upload_id"), "metric_name", "reason"),
        labels.where("district_name IS NULL AND label IS NOT NULL").select(F.col("file").alias("upload_id"), "label", "rows"),
        per_file.where("coalesce(matched, 0) = 0").select(
            F.col("file").alias("upload_id"), F.coalesce("rows", F.lit(0)).alias("rows")))


def run_field_files_job(spark: SparkSession, folder: str, gazetteer: DataFrame, out_dir: str) -> FieldFiles:
    """Summarise a drop folder of partner files and write the averages and the three reports."""
    found = summarise_field_files(*read_free_csv(spark, folder), gazetteer)
    for name, table in found._asdict().items():
        write_table(table, f"{out_dir}/field_files_{name}")
    return found
