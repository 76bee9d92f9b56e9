"""Where are mothers and children worst fed? District scores from the survey's own records."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import row_mean
from ..functions.sql_text import lenient_district_sql, trim_sql
from ..functions.text import utrim
from ..operators.geography import resolve_district
from ..operators.ranking import materialize, rank_rows
from ..sources.sinks import write_json_rows, write_table
from ..sources.tables import read_table, table_path

INSECURE = ("moderately food insecure", "severely food insecure")
POOR_DIET = ("poor", "borderline")
Z_SCORES = {"stunting_rate": "height_age_z", "underweight_rate": "weight_age_z", "wasting_rate": "weight_height_z"}
RATES = ["fi_modsev_rate", "poor_borderline_rate", *Z_SCORES]
LOW_SCORE, MEASURABLE = -2, 6  # below the first a child counts as undernourished; beyond the second the measurement failed


def is_one_of(column: str, labels: tuple[str, ...]) -> Column:
    """1 where the trimmed label is one of ``labels`` in any case, 0 where it is another, null where it is blank."""
    label = F.lower(utrim(F.col(column)))
    return F.when(label != "", label.isin(*labels).cast("int"))


def is_low(score: str) -> Column:
    return F.when(F.abs(score) <= MEASURABLE, (F.col(score) < LOW_SCORE).cast("int"))  # NaN is above every number


def nutrition_scores(mothers: DataFrame, children: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per leniently resolved district: sample sizes, five rates, their mean as priority score, and its rank.

    A record sent twice counts once. Children are counted per mother before
    they meet her, so both sides of that join have one row per mother. A
    missing rate is left out of the score.
    """
    rated = mothers.where("S0_D_Dist IS NOT NULL").groupBy("mother_id").agg(
        F.min(F.struct("S0_D_Dist", is_one_of("food_security", INSECURE).alias("insecure"),
                       is_one_of("consumption_group", POOR_DIET).alias("poor_diet"))).alias("m")).select("mother_id", "m.*")
    low = {rate: is_low(score) for rate, score in Z_SCORES.items()}
    once = children.groupBy("child_id").agg(F.min(F.struct("mother_id", *Z_SCORES.values())).alias("c")).select("c.*")
    per_mother = once.groupBy("mother_id").agg(F.count("*").alias("n_children"), *[
        total for rate, flag in low.items() for total in (F.count(flag).alias(f"{rate}_n"), F.sum(flag).alias(f"{rate}_low"))])
    placed = resolve_district(rated.join(per_mother, "mother_id", "left"), "S0_D_Dist", gazetteer,
                              strict_col="_strict", lenient_col="district_name")
    scored = placed.groupBy("district_name").agg(
        F.count("*").alias("n_mothers"), F.coalesce(F.sum("n_children"), F.lit(0)).alias("n_children"),
        F.avg("insecure").alias("fi_modsev_rate"), F.avg("poor_diet").alias("poor_borderline_rate"),
        *[F.try_divide(F.sum(f"{rate}_low"), F.sum(f"{rate}_n")).alias(rate) for rate in Z_SCORES])
    ranked = rank_rows(scored.withColumn("policy_priority_score", row_mean(RATES)), "policy_priority_score",
                       tiebreak=["district_name"], rank_col="priority_rank")
    return ranked.withColumn("priority_rank", F.col("priority_rank").cast("long"))


def nutrition_district_scores_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return nutrition_scores(*[read_table(spark, data_dir, t) for t in ("nutrition_mothers", "nutrition_children", "gazetteer")])


def run_nutrition_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the district table where the nutrition screen and the vulnerability index look for it, and a run summary."""
    scores = materialize(nutrition_district_scores_at(spark, data_dir))
    write_table(scores.withColumnRenamed("district_name", "S0_D_Dist"), table_path(out_dir, "nutrition_districts"), fmt="parquet")
    summary = scores.agg(F.count("*").alias("n_districts"), F.sum("n_mothers").alias("n_mothers"),
                         F.sum("n_children").alias("n_children"), *[F.avg(r).alias(f"mean_{r}") for r in RATES],
                         F.min_by("district_name", "priority_rank").alias("top_district"))
    write_json_rows(summary, f"{out_dir}/nutrition_summary")
    return json.loads(summary.toJSON().first())


def _flag_sql(column: str, labels: tuple[str, ...]) -> str:
    label = f"lower({trim_sql(column)})"
    return f"CASE WHEN {label} <> '' THEN CAST({label} IN {labels} AS INT) END"


NUTRITION_SCORES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM nutrition_mothers WHERE S0_D_Dist IS NOT NULL),
c AS (SELECT DISTINCT * FROM nutrition_children),
a AS (SELECT {lenient_district_sql('S0_D_Dist')} AS district_name, mother_id, {_flag_sql('food_security', INSECURE)} AS fi,
             {_flag_sql('consumption_group', POOR_DIET)} AS pb FROM m),
k AS (SELECT a.district_name, count(*) AS n_children, {", ".join(
    f"avg(CASE WHEN NOT isnan({z}) AND abs({z}) <= 6 THEN CAST({z} < -2 AS INT) END) AS {rate}" for rate, z in Z_SCORES.items())}
      FROM c JOIN a ON c.mother_id = a.mother_id GROUP BY 1),
d AS (SELECT district_name, count(*) AS n_mothers, avg(fi) AS fi_modsev_rate, avg(pb) AS poor_borderline_rate FROM a GROUP BY 1),
s AS (SELECT d.district_name, n_mothers, coalesce(n_children, 0) AS n_children, {", ".join(RATES)},
             list_avg([{", ".join(RATES)}]) AS policy_priority_score
      FROM d LEFT JOIN k ON d.district_name = k.district_name)
SELECT *, row_number() OVER (ORDER BY policy_priority_score DESC NULLS LAST, district_name) AS priority_rank FROM s
"""
