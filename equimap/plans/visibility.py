"""Where are women well represented in the survey, and can that data be trusted?

For every location group the job counts rows and women, measures how
complete the women's records are, and blends these into a trust score and
a visibility score. Everything comes from one conditional aggregate, so the
survey is scanned once and shuffled once, with map-side partial results.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import clip01, coerce_numeric, present_count
from ..functions.sql_text import women_sql
from ..operators.cohort import parse_women_values, women_flag
from ..operators.merge import merge_tables
from ..sources.folder import read_data_folder
from ..sources.sinks import with_preview, write_json_rows, write_table
from ..sources.tables import require_columns
from .survey import SURVEY_MERGE_SQL, kept_survey, survey_at

DISTRICT_FEATURES = ["sector", "age", "event_date", "income", "education_level", "finance_access"]
SECTOR_FEATURES = ["age", "event_date", "income", "education_level", "finance_access"]

VISIBILITY_COLUMNS = [
    "n_total", "women_count", "women_share", "n_women", "avg_available_features",
    "feature_coverage_ratio", "women_target_rate", "sample_trust_score",
    "feature_count_trust_score", "feature_coverage_trust_score", "trust_score", "trusted",
    "visibility_score",
]


def visibility_table(df: DataFrame, *, gender_column: str, locations: Sequence[str],
                     feature_columns: Sequence[str] | None = None, target_column: str | None = None,
                     women_values=None, min_women_count: int = 30, min_feature_count: int = 8,
                     trust_threshold: float = 0.70, validate: bool = True) -> DataFrame:
    """Visibility and trust per location group.

    Rows with a null gender are dropped; null locations form their own
    group. Features default to every column but the gender, the locations
    and the target. trust = 0.45 coverage + 0.25 min(1, features / min
    features) + 0.30 min(1, women / min women); visibility = 0.60 share +
    0.40 trust. With ``validate``, a survey without any women is an error.
    """
    locations = list(locations)
    if not locations:
        raise ValueError("name a location column to group by")
    if min_women_count <= 0 or min_feature_count <= 0:
        raise ValueError("min_women_count and min_feature_count must be positive")
    women_values = parse_women_values(women_values)
    excluded = {gender_column, *locations} | ({target_column} if target_column else set())
    features = list(feature_columns) if feature_columns is not None else [
        c for c in df.columns if c not in excluded]
    if not features:
        raise ValueError("no column is left to serve as a feature")

    rows = df.where(F.col(gender_column).isNotNull()).withColumn(
        "_w", women_flag(gender_column, women_values))
    if validate and rows.where(F.col("_w")).isEmpty():
        raise ValueError(f"No rows matched women_values {list(women_values)}")

    n_features = float(len(features))
    aggs = [
        F.count("*").alias("n_total"),
        F.count_if("_w").alias("women_count"),
        F.avg(F.when(F.col("_w"), present_count(features).cast("double"))).alias("_avg_features"),
    ]
    if target_column:
        aggs.append(F.avg(F.when(F.col("_w"), F.col(target_column).cast("double"))).alias("women_target_rate"))
    grouped = rows.groupBy(*locations).agg(*aggs)

    feature_count_trust = min(1.0, n_features / float(min_feature_count))
    out = grouped.withColumns({
        "women_share": F.when(F.col("n_total") > 0, F.col("women_count") / F.col("n_total")).otherwise(0.0),
        "n_women": F.col("women_count"),
        "avg_available_features": F.coalesce(F.col("_avg_features"), F.lit(0.0)),
    }).withColumns({
        "feature_coverage_ratio": F.col("avg_available_features") / n_features,
        "sample_trust_score": F.least(F.lit(1.0), F.col("n_women") / float(min_women_count)),
        "feature_count_trust_score": F.lit(feature_count_trust),
    }).withColumn("feature_coverage_trust_score", clip01("feature_coverage_ratio")).withColumn(
        "trust_score",
        0.45 * F.col("feature_coverage_trust_score") + 0.25 * F.col("feature_count_trust_score")
        + 0.30 * F.col("sample_trust_score"),
    ).withColumns({
        "trusted": F.col("trust_score") >= trust_threshold,
        "visibility_score": 0.60 * F.col("women_share") + 0.40 * F.col("trust_score"),
    })
    if not target_column:
        out = out.withColumn("women_target_rate", F.lit(None).cast("double"))
    return out.select(*locations, *VISIBILITY_COLUMNS)


def sorted_for_output(table: DataFrame) -> DataFrame:
    """Visibility, trust and women count, all descending."""
    return table.orderBy(F.desc("visibility_score"), F.desc("trust_score"), F.desc("n_women"))


def preview_order(locations: Sequence[str]) -> list[Column]:
    """The order of the output, with ties by place."""
    return [*map(F.desc_nulls_last, ("visibility_score", "trust_score", "n_women")), *map(F.asc_nulls_last, locations)]


def visibility_summary(table: DataFrame, *, n_rows: DataFrame, feature_count: int, level: str,
                       min_women_count: int = 30, min_feature_count: int = 8,
                       trust_threshold: float = 0.70) -> DataFrame:
    """One-row summary of a visibility run, over every group (before any trusted filter)."""
    groups = table.agg(
        F.count("*").alias("n_groups"),
        F.count_if("trusted").alias("n_trusted_groups"),
        F.avg("trust_score").alias("mean_trust_score"),
    )
    return n_rows.crossJoin(groups).select(
        "n_rows", "n_women", "n_groups", "n_trusted_groups",
        F.lit(feature_count).cast("long").alias("feature_count"), "mean_trust_score",
        F.lit(level).alias("level"), F.lit(min_women_count).cast("long").alias("min_women_count"),
        F.lit(min_feature_count).cast("long").alias("min_feature_count"),
        F.lit(float(trust_threshold)).alias("trust_threshold"),
    )


def _cohort_counts(survey: DataFrame) -> DataFrame:
    rows = survey.where(F.col("gender").isNotNull())
    return rows.agg(F.count("*").alias("n_rows"), F.count_if(women_flag("gender")).alias("n_women"))


def district_visibility_at(spark: SparkSession, data_dir: str, survey: DataFrame | None = None) -> DataFrame:
    """Visibility per district of the merged survey, or of ``survey`` where a job has it already."""
    survey = survey or survey_at(spark, data_dir)
    return visibility_table(survey, gender_column="gender", locations=["province", "district"],
                            feature_columns=DISTRICT_FEATURES, target_column="target")


def sector_visibility_at(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = survey_at(spark, data_dir)
    return visibility_table(survey, gender_column="gender", locations=["province", "district", "sector"],
                            feature_columns=SECTOR_FEATURES, target_column="target")


def visibility_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = kept_survey(spark, data_dir)
    table = visibility_table(survey, gender_column="gender", locations=["province", "district"],
                             feature_columns=DISTRICT_FEATURES, target_column="target", validate=False)
    return visibility_summary(table, n_rows=_cohort_counts(survey), feature_count=len(DISTRICT_FEATURES),
                              level="district")


def run_visibility_job(spark: SparkSession, data_dir: str, out_dir: str, *, level: str = "district",
                       trusted_only: bool = False) -> dict:
    """Build the visibility table at district or sector level and write it with its summary.

    The summary counts every group, even when only trusted groups are written.
    """
    return write_visibility(survey_at(spark, data_dir), out_dir, level=level, trusted_only=trusted_only)


def folder_survey(spark: SparkSession, folder: str, *, merge_keys: Sequence[str] = (),
                  base_table: str | None = None) -> DataFrame:
    """One survey table from a folder of data files, merged on ``merge_keys`` where there are several.

    Rows with a null key match nothing. A target that is no number is null.
    """
    tables = read_data_folder(spark, folder)
    if len(tables) > 1 and not merge_keys:
        raise ValueError(f"{folder} holds the tables {sorted(tables)}: name the columns to merge them on")
    survey = merge_tables(tables, merge_keys, base_table=base_table, null_safe=False) if len(tables) > 1 \
        else next(iter(tables.values()))
    require_columns(survey, ["province", "district", "gender", "target", *DISTRICT_FEATURES], folder)
    return coerce_numeric(survey, ["target"])


def folder_visibility(spark: SparkSession, folder: str, *, merge_keys: Sequence[str] = ("resp_id",),
                      base_table: str | None = "respondents", trusted_only: bool = False) -> DataFrame:
    """District visibility of the survey files in a folder."""
    table = visibility_table(folder_survey(spark, folder, merge_keys=merge_keys, base_table=base_table),
                             gender_column="gender", locations=["province", "district"],
                             feature_columns=DISTRICT_FEATURES, target_column="target")
    return table.where("trusted") if trusted_only else table


def run_folder_visibility_job(spark: SparkSession, folder: str, out_dir: str, *, merge_keys: Sequence[str] = ("resp_id",),
                              base_table: str | None = "respondents", level: str = "district",
                              trusted_only: bool = False) -> dict:
    """From a folder of survey files to the written visibility table and its summary."""
    survey = folder_survey(spark, folder, merge_keys=merge_keys, base_table=base_table)
    return write_visibility(survey, out_dir, level=level, trusted_only=trusted_only)


def write_visibility(survey: DataFrame, out_dir: str, *, level: str = "district", trusted_only: bool = False,
                     top_n: int = 20) -> dict:
    """Write the visibility table of a merged survey with its summary, and return the summary.

    The written summary also shows the first ``top_n`` rows of the table.
    """
    locations = ["province", "district"] if level == "district" else ["province", "district", "sector"]
    features = DISTRICT_FEATURES if level == "district" else SECTOR_FEATURES
    table = visibility_table(survey, gender_column="gender", locations=locations,
                             feature_columns=features, target_column="target")
    summary = visibility_summary(table, n_rows=_cohort_counts(survey), feature_count=len(features),
                                 level=level)
    shown = table.where(F.col("trusted")) if trusted_only else table
    write_table(sorted_for_output(shown), f"{out_dir}/{level}_visibility")
    write_json_rows(with_preview(summary, shown, preview_order(locations), top_n), f"{out_dir}/{level}_visibility_summary")
    return json.loads(summary.toJSON().first())


# Reference SQL (DuckDB) of the visibility queries.
def _visibility_sql(keys: list[str], features: list[str]) -> str:
    present = " + ".join(f"CAST({f} IS NOT NULL AS INT)" for f in features)
    nf = float(len(features))
    key_list = ", ".join(keys)
    return f"""
WITH m AS ({SURVEY_MERGE_SQL}),
r AS (SELECT *, {women_sql('gender')} AS w, {present} AS present FROM m WHERE gender IS NOT NULL),
g AS (SELECT {key_list}, count(*) AS n_total, CAST(count_if(w) AS BIGINT) AS women_count,
             coalesce(avg(CASE WHEN w THEN present END), 0.0) AS avg_available_features,
             avg(CASE WHEN w THEN CAST(target AS DOUBLE) END) AS women_target_rate
      FROM r GROUP BY {key_list}),
s AS (SELECT *, women_count / n_total AS women_share, women_count AS n_women,
             avg_available_features / {nf} AS feature_coverage_ratio,
             least(1.0, women_count / 30.0) AS sample_trust_score,
             least(1.0, {nf} / 8.0) AS feature_count_trust_score FROM g),
t AS (SELECT *, CASE WHEN feature_coverage_ratio < 0 THEN 0.0 WHEN feature_coverage_ratio > 1 THEN 1.0
                     ELSE feature_coverage_ratio END AS feature_coverage_trust_score FROM s),
u AS (SELECT *, 0.45 * feature_coverage_trust_score + 0.25 * feature_count_trust_score
                + 0.30 * sample_trust_score AS trust_score FROM t)
SELECT {key_list}, n_total, women_count, women_share, n_women, avg_available_features, feature_coverage_ratio,
       women_target_rate, sample_trust_score, feature_count_trust_score, feature_coverage_trust_score, trust_score,
       trust_score >= 0.70 AS trusted, 0.60 * women_share + 0.40 * trust_score AS visibility_score
FROM u
"""


DISTRICT_VISIBILITY_SQL = _visibility_sql(["province", "district"], DISTRICT_FEATURES)
SECTOR_VISIBILITY_SQL = _visibility_sql(["province", "district", "sector"], SECTOR_FEATURES)
VISIBILITY_SUMMARY_SQL = f"""
WITH v AS ({DISTRICT_VISIBILITY_SQL}),
m AS ({SURVEY_MERGE_SQL}),
c AS (SELECT count(*) AS n_rows, CAST(count_if({women_sql('gender')}) AS BIGINT) AS n_women
      FROM m WHERE gender IS NOT NULL)
SELECT c.n_rows, c.n_women, (SELECT count(*) FROM v) AS n_groups,
       (SELECT CAST(count_if(trusted) AS BIGINT) FROM v) AS n_trusted_groups, CAST(6 AS BIGINT) AS feature_count,
       (SELECT avg(trust_score) FROM v) AS mean_trust_score, 'district' AS level, CAST(30 AS BIGINT) AS min_women_count,
       CAST(8 AS BIGINT) AS min_feature_count, 0.70 AS trust_threshold
FROM c
"""
