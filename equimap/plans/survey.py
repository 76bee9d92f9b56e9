"""The merged respondent survey and the row-level checks made on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null, present_count, row_mean
from ..functions.sql_text import strict_district_sql, trim_sql, women_sql
from ..functions.text import utrim
from ..operators.cohort import women_flag
from ..operators.geography import resolve_district
from ..sources.tables import read_table

SURVEY_COLUMNS = ["resp_id", "province", "district", "sector", "gender", "age", "event_date",
                  "income", "education_level", "finance_access", "target"]

ISO_DATE_TIME = (r"^\d{4}-\d{2}-\d{2}"
                 r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")


def merge_survey(respondents: DataFrame, attributes: DataFrame, *, validate: bool = False) -> DataFrame:
    """Respondents left-joined to their attribute rows on resp_id.

    Repeated rows and repeated ids multiply, as a relational join does;
    attribute ids without a respondent are dropped. A NaN income becomes
    null. With ``validate``, an empty result is an error (this runs a job).
    """
    missing = [c for c in ("resp_id", "gender") if c not in respondents.columns]
    missing += [c for c in ("resp_id", "target") if c not in attributes.columns and c not in missing]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    attrs = attributes.withColumn("income", nan_to_null("income")) if "income" in attributes.columns \
        else attributes
    merged = respondents.join(attrs, "resp_id", "left")
    ordered = [c for c in SURVEY_COLUMNS if c in merged.columns]
    merged = merged.select(*ordered, *[c for c in merged.columns if c not in ordered])
    if validate and merged.isEmpty():
        raise ValueError("The merged survey table is empty")
    return merged


def survey_at(spark: SparkSession, data_dir: str, *, validate: bool = False) -> DataFrame:
    return merge_survey(read_table(spark, data_dir, "respondents"),
                        read_table(spark, data_dir, "respondent_attributes"), validate=validate)


def kept_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged survey, joined and written once per session and input version, for jobs that read it several times."""
    from ..session import scratch_folder
    from .stages import reuse

    def build():
        survey, folder = survey_at(spark, data_dir), scratch_folder(spark, "survey")
        survey.write.parquet(folder)
        return spark.read.schema(survey.schema).parquet(folder)

    return reuse(spark, "merged_survey", data_dir, ["respondents", "respondent_attributes"], build)


def survey_merge_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged survey table (checked to be non-empty)."""
    return survey_at(spark, data_dir, validate=True)


def run_survey_merge_job(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Merge the respondent and attribute files and write the survey table as Parquet."""
    from ..sources.sinks import write_table

    write_table(survey_at(spark, data_dir, validate=True), out_path, fmt="parquet")


CONFLICT_COLUMNS = ["education_level", "finance_access", "income", "target"]


def merge_audit(respondents: DataFrame, attributes: DataFrame) -> DataFrame:
    """What merging the two files does to each ``resp_id`` that does not have exactly one row in both.

    ``merged_rows`` is the number of rows the merge returns for the id.
    ``conflicting_columns`` names the attributes in which its attribute rows
    differ; a null differs from a value and NaN counts as null. Null ids form
    one row, and as they match nothing, their attribute rows are lost. Both
    files are counted in one aggregate, so a much-repeated id is reduced in
    every task before the shuffle.
    """
    sent = attributes.withColumn("income", nan_to_null("income")).select(
        "resp_id", *CONFLICT_COLUMNS, F.lit(1).alias("_attribute"))
    both = respondents.select("resp_id", F.lit(1).alias("_respondent")).unionByName(sent, allowMissingColumns=True)
    conflicts = [F.when((F.min(c) != F.max(c)) | F.count(c).between(1, F.count("_attribute") - 1), F.lit(c))
                 for c in CONFLICT_COLUMNS]
    matches = F.when(F.col("resp_id").isNull(), 0).otherwise(F.col("attribute_rows"))
    return both.groupBy("resp_id").agg(
        F.count("_respondent").alias("respondent_rows"),
        F.count("_attribute").alias("attribute_rows"),
        F.array_compact(F.array(*conflicts)).alias("conflicting_columns"),
    ).where("respondent_rows <> 1 OR attribute_rows <> 1").select(
        "resp_id", "respondent_rows", "attribute_rows",
        (F.col("respondent_rows") * F.greatest(matches, F.lit(1))).alias("merged_rows"), "conflicting_columns")


def survey_merge_audit_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_audit(read_table(spark, data_dir, "respondents"),
                       read_table(spark, data_dir, "respondent_attributes"))


def women_label_audit(respondents: DataFrame, gender: str = "gender") -> DataFrame:
    """One row per raw gender label: whether it counts as women, and its row count."""
    return respondents.groupBy(gender).agg(F.count("*").alias("rows")).select(
        F.col(gender).alias("gender"), women_flag(gender).alias("is_women"), "rows")


def women_cohort_flags_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return women_label_audit(read_table(spark, data_dir, "respondents", ["gender"]))


def district_cohort_share(respondents: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Women's share of rows per strictly resolved district (unresolved: one null group)."""
    resolved = resolve_district(respondents, "district", gazetteer, strict_col="district_name")
    flagged = resolved.select("district_name", women_flag("gender").alias("_w"))
    return flagged.groupBy("district_name").agg(
        F.count("*").alias("n_total"), F.count_if("_w").alias("women_count"),
    ).withColumn("women_share", F.col("women_count") / F.col("n_total"))


def cohort_share_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_cohort_share(read_table(spark, data_dir, "respondents", ["district", "gender"]),
                                 read_table(spark, data_dir, "gazetteer"))


FEATURES_BY_DISTRICT = ["sector", "age", "event_date", "income", "education_level", "finance_access"]


def district_feature_coverage(survey: DataFrame, gazetteer: DataFrame,
                              features: list[str] | None = None) -> DataFrame:
    """Mean number of filled features among women, per strictly resolved district."""
    features = features or FEATURES_BY_DISTRICT
    women = survey.where(women_flag("gender"))
    resolved = resolve_district(women, "district", gazetteer, strict_col="district_name")
    avg_present = F.avg(present_count(features).cast("double"))
    return resolved.groupBy("district_name").agg(
        F.count("*").alias("n_women"), avg_present.alias("avg_available_features"),
    ).withColumn("feature_coverage_ratio", F.col("avg_available_features") / float(len(features)))


def feature_coverage_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_feature_coverage(survey_at(spark, data_dir), read_table(spark, data_dir, "gazetteer"))


def district_outcome_rates(survey: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Actual outcome rate among women with a known target, per resolved district."""
    women = survey.where(women_flag("gender") & F.col("target").isNotNull())
    resolved = resolve_district(women, "district", gazetteer, strict_col="district_name")
    return resolved.groupBy("district_name").agg(
        F.count("*").alias("n_women"),
        F.count_if(F.col("target") == 1).alias("positives"),
        F.avg(F.col("target").cast("double")).alias("women_positive_rate"),
    )


def cohort_outcome_rates_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_outcome_rates(survey_at(spark, data_dir), read_table(spark, data_dir, "gazetteer"))


def outcome_shares(survey: DataFrame, gender: str = "gender", target: str = "target") -> DataFrame:
    """Share of each outcome within each raw gender label (labels not normalised)."""
    counts = survey.where(F.col(gender).isNotNull() & F.col(target).isNotNull()).groupBy(
        gender, target).agg(F.count("*").alias("rows"))
    per_gender = F.sum("rows").over(Window.partitionBy(gender))
    return counts.withColumn("rate", F.col("rows") / per_gender)


def outcome_distribution_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_shares(survey_at(spark, data_dir))


def row_completeness(survey: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per row: how many numeric answers are present, and their mean."""
    columns = columns or ["age", "income", "finance_access", "target"]
    return survey.select(
        "resp_id", present_count(columns).alias("values_present"), row_mean(columns).alias("row_mean"))


def respondent_completeness_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_completeness(survey_at(spark, data_dir))


def iso_day(c: Column | str) -> Column:
    """The date of an ISO date or date-time text; anything else is null."""
    t = utrim(F.col(c) if isinstance(c, str) else c)
    parsed = F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd"))
    return F.when(t.rlike(ISO_DATE_TIME), F.to_date(parsed))


def with_day_numbers(respondents: DataFrame, date_col: str = "event_date") -> DataFrame:
    day = iso_day(date_col)
    return respondents.select(
        "resp_id", F.col(date_col).alias("event_date"), day.alias("event_day"),
        F.unix_date(day).alias("day_number"))


def respondent_day_numbers_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_day_numbers(read_table(spark, data_dir, "respondents", ["resp_id", "event_date"]))


def trend_per_year(target: Column, day: Column) -> tuple[Column, Column]:
    """Aggregates: dated row count, and the yearly least-squares slope of target on day.

    The slope is 0 with fewer than 3 dated rows or fewer than 2 distinct days.
    """
    x = F.unix_date(day).cast("double")
    y = F.when(day.isNotNull(), target.cast("double"))
    dated = F.count(x)
    slope = F.regr_slope(y, x) * 365.0
    usable = (dated >= 3) & (F.min(x) < F.max(x))
    return dated, F.coalesce(F.when(usable, slope), F.lit(0.0))


def segment_yearly_trend(survey: DataFrame, segments: list[str] | None = None,
                         time_col: str = "event_date") -> DataFrame:
    """Yearly trend of women's 0/1 outcome per segment (segments as given, null a value)."""
    segments = segments or ["province", "district"]
    women = survey.where(F.col("gender").isNotNull() & F.col("target").isNotNull() & women_flag("gender"))
    dated, trend = trend_per_year(F.col("target"), iso_day(time_col))
    return women.groupBy(*segments).agg(dated.alias("dated_rows"), trend.alias("women_yearly_trend"))


def yearly_trend_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_yearly_trend(survey_at(spark, data_dir))


# Reference SQL (DuckDB) of the survey queries.
SURVEY_MERGE_SQL = """
SELECT r.resp_id, r.province, r.district, r.sector, r.gender, r.age, r.event_date,
       CASE WHEN isnan(a.income) THEN NULL ELSE a.income END AS income,
       a.education_level, a.finance_access, a.target
FROM respondents r LEFT JOIN respondent_attributes a ON r.resp_id = a.resp_id
"""

MERGE_AUDIT_SQL = f"""
WITH r AS (SELECT resp_id, count(*) AS n FROM respondents GROUP BY resp_id),
a AS (SELECT resp_id, count(*) AS n, list_filter([{', '.join(
    f"CASE WHEN count(DISTINCT {c}) + CAST(count({c}) < count(*) AS INT) > 1 THEN '{c}' END" for c in CONFLICT_COLUMNS)}],
    lambda c: c IS NOT NULL) AS conflicts
      FROM (SELECT * REPLACE (CASE WHEN NOT isnan(income) THEN income END AS income) FROM respondent_attributes)
      GROUP BY resp_id),
m AS (SELECT resp_id, count(*) AS n FROM ({SURVEY_MERGE_SQL}) GROUP BY resp_id),
i AS (SELECT resp_id FROM r UNION SELECT resp_id FROM a)
SELECT i.resp_id, coalesce(r.n, 0) AS respondent_rows, coalesce(a.n, 0) AS attribute_rows,
       coalesce(m.n, 0) AS merged_rows, coalesce(a.conflicts, []) AS conflicting_columns
FROM i LEFT JOIN r ON i.resp_id IS NOT DISTINCT FROM r.resp_id
       LEFT JOIN a ON i.resp_id IS NOT DISTINCT FROM a.resp_id
       LEFT JOIN m ON i.resp_id IS NOT DISTINCT FROM m.resp_id
WHERE coalesce(r.n, 0) <> 1 OR coalesce(a.n, 0) <> 1
"""

WOMEN_LABEL_COUNTS_SQL = f"""
SELECT gender, {women_sql('gender')} AS is_women, count(*) AS rows
FROM respondents GROUP BY gender
"""

DISTRICT_WOMEN_SHARE_SQL = f"""
WITH r AS (SELECT {strict_district_sql('district')} AS district_name, {women_sql('gender')} AS w FROM respondents)
SELECT district_name, count(*) AS n_total, CAST(count_if(w) AS BIGINT) AS women_count,
       count_if(w) / count(*) AS women_share
FROM r GROUP BY district_name
"""

DISTRICT_FEATURE_COVERAGE_SQL = f"""
WITH m AS ({SURVEY_MERGE_SQL}),
w AS (SELECT {strict_district_sql('district')} AS district_name,
             (CAST(sector IS NOT NULL AS INT) + CAST(age IS NOT NULL AS INT) + CAST(event_date IS NOT NULL AS INT)
              + CAST(income IS NOT NULL AS INT) + CAST(education_level IS NOT NULL AS INT)
              + CAST(finance_access IS NOT NULL AS INT)) AS present
      FROM m WHERE {women_sql('gender')})
SELECT district_name, count(*) AS n_women, avg(present) AS avg_available_features,
       avg(present) / 6.0 AS feature_coverage_ratio
FROM w GROUP BY district_name
"""

DISTRICT_OUTCOME_RATES_SQL = f"""
WITH m AS ({SURVEY_MERGE_SQL})
SELECT {strict_district_sql('district')} AS district_name, count(*) AS n_women,
       CAST(count_if(target = 1) AS BIGINT) AS positives, avg(target) AS women_positive_rate
FROM m WHERE {women_sql('gender')} AND target IS NOT NULL
GROUP BY 1
"""

OUTCOME_SHARES_SQL = f"""
WITH m AS ({SURVEY_MERGE_SQL}),
c AS (SELECT gender, target, count(*) AS rows FROM m
      WHERE gender IS NOT NULL AND target IS NOT NULL GROUP BY gender, target)
SELECT gender, target, rows, rows / sum(rows) OVER (PARTITION BY gender) AS rate FROM c
"""

ROW_COMPLETENESS_SQL = f"""
WITH m AS ({SURVEY_MERGE_SQL}),
p AS (SELECT resp_id,
             CAST(age IS NOT NULL AS INT) + CAST(income IS NOT NULL AS INT)
             + CAST(finance_access IS NOT NULL AS INT) + CAST(target IS NOT NULL AS INT) AS values_present,
             coalesce(age, 0) + coalesce(income, 0) + coalesce(finance_access, 0) + coalesce(target, 0) AS total
      FROM m)
SELECT resp_id, CAST(values_present AS INTEGER) AS values_present,
       CASE WHEN values_present > 0 THEN total / values_present END AS row_mean
FROM p
"""

ISO_DAY_SQL = (r"CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}([T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?"
               r"(Z|[+-]\d{{2}}(:?\d{{2}})?)?)?') THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END")

DAY_NUMBERS_SQL = f"""
WITH d AS (SELECT resp_id, event_date, {ISO_DAY_SQL.format(t=trim_sql('event_date'))} AS event_day FROM respondents)
SELECT resp_id, event_date, event_day, CAST(date_diff('day', DATE '1970-01-01', event_day) AS INTEGER) AS day_number
FROM d
"""

SEGMENT_TREND_SQL = f"""
WITH m AS ({SURVEY_MERGE_SQL}),
w AS (SELECT province, district, target,
             CAST(date_diff('day', DATE '1970-01-01', {ISO_DAY_SQL.format(t=trim_sql('event_date'))}) AS DOUBLE) AS x
      FROM m WHERE gender IS NOT NULL AND target IS NOT NULL AND {women_sql('gender')})
SELECT province, district, count(x) AS dated_rows,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) THEN regr_slope(CASE WHEN x IS NOT NULL THEN target END, x) * 365.0
            ELSE 0.0 END AS women_yearly_trend
FROM w GROUP BY province, district
"""
