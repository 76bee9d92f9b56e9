"""Which cells of a partner's upload would be lost, and how could they be mended?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import is_present_text, to_number
from ..functions.sql_text import district_key_sql, number_sql, strict_district_sql
from ..functions.text import district_key
from ..operators.geography import resolve_district
from ..sources.tables import read_table
from .field_data import CURRENT_FIELD_ROWS_SQL, FIELD_METRICS, PRESENT_SQL, field_upload_latest_at

RATES = FIELD_METRICS[1:]
SHEET = ["partner_id", "upload_id", "row_no", "column_name", "fault", "value", "suggestion"]


def suggest_districts(labels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``value`` and ``suggestion``, the one district whose name stands in the label as whole words.

    Each label is cut into its word sequences, no longer than the longest
    district name, and these are looked up; labels that hold no name or
    several are left out.
    """
    names = gazetteer.select("district_name", F.lower("district_name").alias("words")).distinct()
    longest = names.agg(F.max(F.size(F.split("words", " "))).alias("longest"))  # one row
    words = labels.select("value", F.split(district_key(F.col("value")), " ").alias("w")).crossJoin(F.broadcast(longest))
    starts = words.select("value", "w", "longest", F.explode(F.sequence(F.lit(1), F.size("w"))).alias("start"))
    lengths = F.sequence(F.lit(1), F.least("longest", F.size("w") - F.col("start") + 1))
    parts = starts.select("value", F.explode(F.transform(
        lengths, lambda n: F.array_join(F.slice("w", F.col("start"), n), " "))).alias("words"))
    return parts.join(names, "words").groupBy("value").agg(
        F.min("district_name").alias("suggestion"), F.max("district_name").alias("last")).where(
        "suggestion = last").drop("last")


def correction_sheet(current: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per cell of the current field rows that the merge with the baseline would lose.

    A district is ``missing`` or ``unmatched``, a rate ``not numeric``. Blank
    rates and those marked as missing are no fault.
    """
    district = F.when(F.col("district").isNull(), "missing").when(F.col("known").isNull(), "unmatched")
    cells = [F.struct(F.lit("district").alias("column_name"), district.alias("fault"), F.col("district").alias("value"))]
    for rate in RATES:
        bad = is_present_text(rate) & to_number(rate).isNull()
        cells.append(F.struct(F.lit(rate).alias("column_name"), F.when(bad, "not numeric").alias("fault"),
                              F.col(rate).alias("value")))
    faults = resolve_district(current, "district", gazetteer, strict_col="known").select(
        "partner_id", "upload_id", "row_no", F.inline(F.filter(F.array(*cells), lambda c: c["fault"].isNotNull())))
    unmatched = faults.where("fault = 'unmatched'")
    suggested = unmatched.join(suggest_districts(unmatched.select("value").distinct(), gazetteer), "value", "left")
    return suggested.select(*SHEET).unionByName(
        faults.where("fault <> 'unmatched'").withColumn("suggestion", F.lit(None).cast("string")))


def field_correction_sheet_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return correction_sheet(field_upload_latest_at(spark, data_dir), read_table(spark, data_dir, "gazetteer"))


def run_correction_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write one CSV sheet per partner, in the order of its lines, to ``field_corrections/partner_id=..``."""
    order = ["partner_id", "upload_id", "row_no", "column_name"]
    (field_correction_sheet_at(spark, data_dir).repartition("partner_id").sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("partner_id").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{out_dir}/field_corrections"))


# Reference SQL (DuckDB).
CORRECTION_SHEET_SQL = f"""
WITH c AS ({CURRENT_FIELD_ROWS_SQL}),
d AS (SELECT *, {strict_district_sql('district')} AS known, ' ' || {district_key_sql('district')} || ' ' AS words FROM c)
SELECT partner_id, upload_id, row_no, 'district' AS column_name,
       CASE WHEN district IS NULL THEN 'missing' ELSE 'unmatched' END AS fault, district AS value,
       (SELECT CASE WHEN count(DISTINCT g.district_name) = 1 THEN min(g.district_name) END FROM gazetteer g
        WHERE contains(d.words, ' ' || lower(g.district_name) || ' ')) AS suggestion
FROM d WHERE known IS NULL
""" + "".join(f"""UNION ALL
SELECT partner_id, upload_id, row_no, '{rate}', 'not numeric', {rate}, NULL FROM c
WHERE {PRESENT_SQL.replace('{x}', rate)} AND {number_sql(rate)} IS NULL
""" for rate in RATES)
