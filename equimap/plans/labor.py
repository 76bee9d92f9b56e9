"""Where is women's labour-market risk highest?

Women aged 16 and over in the labour-force survey are profiled per province
and district with sampling weights; four scaled risk components are blended
into a score and ranked. The profile is one weighted aggregate (partial
aggregation on every executor); everything after it works on one row per
district.
"""

from __future__ import annotations

from collections.abc import Sequence

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..functions.sql_text import clean_text_sql, lenient_district_sql, province_sql, title_sql, trim_sql
from ..functions.text import clean_text, lower_trim, title_case
from ..operators.geography import resolve_district, resolve_province
from ..operators.quantiles import approx_median, exact_median
from ..operators.ranking import best_row_per_key, rank_rows
from ..operators.scaling import minmax_scale
from ..operators.weighted import positive_weight, weighted_mean, weighted_share
from ..sources.sinks import write_json_rows, write_table
from ..sources.tables import REQUIRED_COLUMNS, read_table, require_columns

PROFILE_COLUMNS = [
    "province_name", "district_name", "lfs_n_women_16_plus", "lfs_weighted_women_16_plus",
    "lfs_n_women_labor_rows", "lfs_women_employment_rate", "lfs_women_unemployment_rate",
    "lfs_women_out_of_labor_force_rate", "lfs_women_labor_force_participation_rate",
    "lfs_women_time_underemployment_rate", "lfs_women_mean_monthly_cash_income",
    "lfs_women_median_monthly_cash_income", "lfs_women_mean_usual_hours",
]
RANKED_COLUMNS = PROFILE_COLUMNS + ["lfs_labor_risk_score", "lfs_labor_risk_rank"]

# Risk components: output column -> (profile column, inverted), with the score weights.
RISK_COMPONENTS = {
    "norm_unemployment": ("lfs_women_unemployment_rate", False),
    "norm_out_of_labor_force": ("lfs_women_out_of_labor_force_rate", False),
    "norm_time_underemployment": ("lfs_women_time_underemployment_rate", False),
    "norm_income_risk": ("lfs_women_mean_monthly_cash_income", True),
}
RISK_WEIGHTS = {
    "norm_unemployment": 0.40,
    "norm_out_of_labor_force": 0.30,
    "norm_time_underemployment": 0.20,
    "norm_income_risk": 0.10,
}


def is_female(sex: str = "A01"):
    return lower_trim(sex) == "female"


def women_16_plus(persons: DataFrame, aliases: DataFrame) -> DataFrame:
    """Women aged 16+, with resolved province, title-cased district and cleaned labels."""
    require_columns(persons, REQUIRED_COLUMNS["labour_persons"], "labour_persons")
    women = persons.where(is_female("A01") & (F.col("A04") >= 16))
    women = resolve_province(women, "province", aliases, "province_name")
    # Title case depends only on the lower-cased label, so rows are grouped by
    # that key and only the grouped keys are title-cased (see district_label).
    return women.select(
        "province_name",
        F.lower(clean_text("code_dis")).alias("_district_key"),
        positive_weight(F.col("weight2")).alias("_weight"),
        lower_trim("status1").alias("_status"),
        lower_trim("TRU").alias("_tru"),
        nan_to_null("cash").alias("cash"),
        nan_to_null("usual_h").alias("usual_h"),
    )


def district_label(df: DataFrame) -> DataFrame:
    """Replace the grouped district key with its title-cased label."""
    return df.withColumn("district_name", title_case(F.col("_district_key"))).drop("_district_key")


def labor_profile(persons: DataFrame, aliases: DataFrame, *, median_income: bool = True) -> DataFrame:
    """Weighted labour profile per (province_name, district_name), both non-null.

    Without ``median_income`` that column is null, which saves its passes over the persons.
    """
    women = women_16_plus(persons, aliases).where(
        F.col("province_name").isNotNull() & F.col("_district_key").isNotNull())
    w = F.col("_weight")
    status, tru = F.col("_status"), F.col("_tru")
    has_status = status.isNotNull()
    employed = weighted_share(status == "employed", w, has_status)
    unemployed = weighted_share(status == "unemployed", w, has_status)
    keys = ["province_name", "_district_key"]
    profile = women.groupBy(*keys).agg(
        F.count("*").alias("lfs_n_women_16_plus"),
        F.coalesce(F.sum(w), F.lit(0.0)).alias("lfs_weighted_women_16_plus"),
        F.count_if(has_status).alias("lfs_n_women_labor_rows"),
        employed.alias("lfs_women_employment_rate"),
        unemployed.alias("lfs_women_unemployment_rate"),
        weighted_share(status == "out of labour force", w, has_status).alias("lfs_women_out_of_labor_force_rate"),
        (employed + unemployed).alias("lfs_women_labor_force_participation_rate"),
        weighted_share(tru == "time related underemployed", w, tru.isNotNull()).alias(
            "lfs_women_time_underemployment_rate"),
        weighted_mean(F.col("cash"), w).alias("lfs_women_mean_monthly_cash_income"),
        weighted_mean(F.col("usual_h"), w).alias("lfs_women_mean_usual_hours"),
    )
    if not median_income:
        return district_label(profile.withColumn(
            "lfs_women_median_monthly_cash_income", F.lit(None).cast("double"))).select(*PROFILE_COLUMNS)
    medians = exact_median(women, keys, "cash", out_col="lfs_women_median_monthly_cash_income")
    return district_label(profile.join(medians, keys, "left")).select(*PROFILE_COLUMNS)


def labor_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor_profile(read_table(spark, data_dir, "labour_persons"),
                         read_table(spark, data_dir, "province_aliases"))


def risk_components(profile: DataFrame) -> DataFrame:
    """The four scaled risk components; constant or all-null columns give 0.5."""
    return minmax_scale(profile, RISK_COMPONENTS)


def labor_risk_components_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_components(labor_profile_at(spark, data_dir)).select(
        "province_name", "district_name", *RISK_COMPONENTS)


def labor_risk_ranking(profile: DataFrame, tiebreak: Sequence[str] = ("province_name", "district_name")) -> DataFrame:
    """Risk score 0.40 U + 0.30 O + 0.20 T + 0.10 C (null if any part is), ranked."""
    scored = risk_components(profile)
    score = None
    for name, weight in RISK_WEIGHTS.items():
        term = F.lit(weight) * F.col(name)
        score = term if score is None else score + term
    scored = scored.withColumn("lfs_labor_risk_score", score).drop(*RISK_COMPONENTS)
    ranked = rank_rows(scored, "lfs_labor_risk_score", tiebreak=tiebreak,
                       rank_col="lfs_labor_risk_rank")
    return ranked.select(*RANKED_COLUMNS)


def resolved_persons(persons: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Persons whose district label matches the gazetteer, with its names of district and province."""
    matched = resolve_district(persons, "code_dis", gazetteer, strict_col="_district", province_col="_province")
    return matched.where("_district IS NOT NULL").withColumns(
        {"code_dis": F.col("_district"), "province": F.col("_province")}).select(*persons.columns)


def resolved_risk_ranking(persons: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The labour risk ranking over gazetteer districts, however their names are spelt in the survey."""
    provinces = gazetteer.select(F.lower("province_name").alias("alias"), "province_name").distinct()
    return labor_risk_ranking(labor_profile(resolved_persons(persons, gazetteer), provinces), ["district_name"])


def labor_district_resolved_ranking_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved_risk_ranking(read_table(spark, data_dir, "labour_persons"), read_table(spark, data_dir, "gazetteer"))


def labor_risk_ranking_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor_risk_ranking(labor_profile_at(spark, data_dir))


def labor_summary(persons: DataFrame, ranked: DataFrame) -> DataFrame:
    """Cohort counts before the geography filter, district means and the top ten."""
    female = is_female("A01")
    counts = persons.agg(
        F.count("*").alias("n_rows"),
        F.count_if(female).alias("n_women"),
        F.count_if(female & (F.col("A04") >= 16)).alias("n_women_16_plus"),
    )
    means = ranked.agg(
        F.count_distinct("district_name").alias("n_districts"),
        F.bround(F.avg("lfs_women_employment_rate"), 4).alias("mean_employment_rate"),
        F.bround(F.avg("lfs_women_unemployment_rate"), 4).alias("mean_unemployment_rate"),
        F.bround(F.avg("lfs_women_labor_force_participation_rate"), 4).alias("mean_participation_rate"),
        F.bround(F.avg("lfs_women_mean_monthly_cash_income"), 2).alias("mean_cash_income"),
        top_names(ranked, "lfs_labor_risk_rank", 10).alias("top_districts"),
    )
    return counts.crossJoin(means)


def top_names(ranked: DataFrame, rank_col: str, k: int, name_col: str = "district_name"):
    """Aggregate: names of ranks 1..k in rank order (only k small structs are kept)."""
    picked = F.collect_list(F.when(F.col(rank_col) <= k, F.struct(F.col(rank_col).alias("r"),
                                                                    F.col(name_col).alias("n"))))
    return F.transform(F.sort_array(picked), lambda s: s["n"])


def labor_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    persons = read_table(spark, data_dir, "labour_persons")
    ranked = labor_risk_ranking(labor_profile(persons, read_table(spark, data_dir, "province_aliases")))
    return labor_summary(persons, ranked)


DEDUPE_METRICS = [
    "lfs_women_employment_rate", "lfs_women_unemployment_rate", "lfs_women_out_of_labor_force_rate",
    "lfs_women_time_underemployment_rate", "lfs_women_mean_monthly_cash_income", "lfs_n_women_16_plus",
]


def dedupe_labor_rows(ranked: DataFrame, gazetteer: DataFrame, *, metrics: Sequence[str] = DEDUPE_METRICS,
                      keep_labels: bool = False) -> DataFrame:
    """One row per resolved district: the most complete in ``metrics``, then largest, then best ranked.

    A district outside the gazetteer has its name tidied, or with
    ``keep_labels`` left as it is.
    """
    resolved = resolve_district(ranked.withColumnRenamed("district_name", "_raw_district"), "_raw_district",
                                gazetteer, strict_col="_strict", lenient_col="district_name")
    if keep_labels:
        resolved = resolved.withColumn("district_name", F.coalesce("_strict", "_raw_district"))
    completeness = F.lit(0)
    for c in metrics:
        completeness = completeness + F.col(c).isNotNull().cast("int")
    preference = [
        -completeness,
        F.coalesce(-F.col("lfs_n_women_16_plus"), F.lit(0)),
        F.coalesce(F.col("lfs_labor_risk_rank"), F.lit(2 ** 31 - 1)),
    ]
    cols = ["district_name", F.col("province_name").alias("province_name_lfs")] + RANKED_COLUMNS[2:]
    best = best_row_per_key(resolved.select(*cols), ["district_name"], preference)
    return best


def labor_row_dedupe_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_labor_rows(labor_risk_ranking_at(spark, data_dir), read_table(spark, data_dir, "gazetteer"))


def province_rates(persons: DataFrame, aliases: DataFrame) -> DataFrame:
    """Weighted employment, cash income and hours of women 16+ per resolved province."""
    women = women_16_plus(persons, aliases).where(F.col("province_name").isNotNull())
    w, status = F.col("_weight"), F.col("_status")
    return women.groupBy("province_name").agg(
        F.count("*").alias("rows"),
        weighted_share(status == "employed", w, status.isNotNull()).alias("weighted_employment_rate"),
        weighted_mean(F.col("cash"), w).alias("weighted_mean_cash"),
        weighted_mean(F.col("usual_h"), w).alias("weighted_mean_hours"),
    )


def province_labor_rates_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_rates(read_table(spark, data_dir, "labour_persons"),
                          read_table(spark, data_dir, "province_aliases"))


def province_median_income(persons: DataFrame, aliases: DataFrame) -> DataFrame:
    """Exact interpolated median cash income of women 16+ per resolved province."""
    women = women_16_plus(persons, aliases).where(F.col("province_name").isNotNull())
    provinces = women.groupBy("province_name").agg(F.count("cash").alias("income_rows"))
    medians = exact_median(women, ["province_name"], "cash", out_col="median_cash")
    return provinces.join(medians, "province_name", "left").select("province_name", "income_rows", "median_cash")


def median_cash_income_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_median_income(read_table(spark, data_dir, "labour_persons"),
                                  read_table(spark, data_dir, "province_aliases"))


def district_approx_median_income(persons: DataFrame, aliases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median cash income per labour district at bounded memory per group."""
    women = women_16_plus(persons, aliases).where(
        F.col("province_name").isNotNull() & F.col("_district_key").isNotNull())
    return district_label(women.groupBy("province_name", "_district_key").agg(
        F.count("cash").alias("income_rows"), approx_median("cash", accuracy).alias("median_cash_approx"))).select(
        "province_name", "district_name", "income_rows", "median_cash_approx")


def approx_median_cash_income_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_approx_median_income(read_table(spark, data_dir, "labour_persons"),
                                         read_table(spark, data_dir, "province_aliases"))


def run_labor_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Profile, score, rank and write the labour districts and the run summary."""
    persons = read_table(spark, data_dir, "labour_persons")
    ranked = labor_risk_ranking(labor_profile(persons, read_table(spark, data_dir, "province_aliases")))
    write_table(ranked.orderBy("lfs_labor_risk_rank"), f"{out_dir}/lfs_district_labor")
    summary = labor_summary(persons, ranked)
    write_json_rows(summary, f"{out_dir}/lfs_district_labor_summary")
    return json.loads(summary.toJSON().first())


# Reference SQL (DuckDB) of the province labour queries.
_WOMEN_16_PLUS_SQL = f"""
SELECT {province_sql('province')} AS province_name,
       CASE WHEN NOT isnan(weight2) AND weight2 > 0 THEN weight2 END AS w,
       nullif(lower(regexp_replace(status1, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), '') AS status,
       CASE WHEN isnan(cash) THEN NULL ELSE cash END AS cash,
       CASE WHEN isnan(usual_h) THEN NULL ELSE usual_h END AS usual_h
FROM labour_persons
WHERE lower(regexp_replace(A01, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) = 'female' AND A04 >= 16
"""

PROVINCE_LABOR_RATES_SQL = f"""
WITH p AS ({_WOMEN_16_PLUS_SQL})
SELECT province_name, count(*) AS rows,
       CASE WHEN sum(CASE WHEN status IS NOT NULL AND w IS NOT NULL THEN w END) > 0 THEN
            sum(CASE WHEN status IS NOT NULL AND w IS NOT NULL THEN CAST(status = 'employed' AS DOUBLE) * w END)
            / sum(CASE WHEN status IS NOT NULL AND w IS NOT NULL THEN w END) END AS weighted_employment_rate,
       CASE WHEN sum(CASE WHEN cash IS NOT NULL AND w IS NOT NULL THEN w END) > 0 THEN
            sum(CASE WHEN cash IS NOT NULL AND w IS NOT NULL THEN cash * w END)
            / sum(CASE WHEN cash IS NOT NULL AND w IS NOT NULL THEN w END) END AS weighted_mean_cash,
       CASE WHEN sum(CASE WHEN usual_h IS NOT NULL AND w IS NOT NULL THEN w END) > 0 THEN
            sum(CASE WHEN usual_h IS NOT NULL AND w IS NOT NULL THEN usual_h * w END)
            / sum(CASE WHEN usual_h IS NOT NULL AND w IS NOT NULL THEN w END) END AS weighted_mean_hours
FROM p WHERE province_name IS NOT NULL GROUP BY province_name
"""

PROVINCE_MEDIAN_INCOME_SQL = f"""
WITH p AS ({_WOMEN_16_PLUS_SQL})
SELECT province_name, count(cash) AS income_rows, median(cash) AS median_cash
FROM p WHERE province_name IS NOT NULL GROUP BY province_name
"""


_LOWER_TRIM = "nullif(lower(" + trim_sql("{x}") + "), '')"


def _wmean_sql(value: str) -> str:
    ok = f"{value} IS NOT NULL AND w IS NOT NULL"
    return (f"CASE WHEN sum(CASE WHEN {ok} THEN w END) > 0 THEN sum(CASE WHEN {ok} THEN CAST({value} AS DOUBLE) * w END)"
            f" / sum(CASE WHEN {ok} THEN w END) END")


LABOR_PROFILE_SQL = f"""
WITH p AS (
  SELECT {province_sql('province')} AS province_name, {clean_text_sql('code_dis')} AS d,
         CASE WHEN NOT isnan(weight2) AND weight2 > 0 THEN weight2 END AS w,
         {_LOWER_TRIM.replace('{x}', 'status1')} AS status, {_LOWER_TRIM.replace('{x}', 'TRU')} AS tru,
         CASE WHEN isnan(cash) THEN NULL ELSE cash END AS cash,
         CASE WHEN isnan(usual_h) THEN NULL ELSE usual_h END AS usual_h
  FROM labour_persons WHERE {_LOWER_TRIM.replace('{x}', 'A01')} = 'female' AND A04 >= 16),
q AS (SELECT *, {title_sql('d')} AS district_name,
             CASE WHEN status IS NOT NULL THEN CAST(status = 'employed' AS DOUBLE) END AS emp,
             CASE WHEN status IS NOT NULL THEN CAST(status = 'unemployed' AS DOUBLE) END AS unemp,
             CASE WHEN status IS NOT NULL THEN CAST(status = 'out of labour force' AS DOUBLE) END AS olf,
             CASE WHEN tru IS NOT NULL THEN CAST(tru = 'time related underemployed' AS DOUBLE) END AS under
      FROM p WHERE province_name IS NOT NULL AND d IS NOT NULL)
SELECT province_name, district_name, count(*) AS lfs_n_women_16_plus,
       coalesce(sum(w), 0.0) AS lfs_weighted_women_16_plus, count(status) AS lfs_n_women_labor_rows,
       {_wmean_sql('emp')} AS lfs_women_employment_rate, {_wmean_sql('unemp')} AS lfs_women_unemployment_rate,
       {_wmean_sql('olf')} AS lfs_women_out_of_labor_force_rate,
       {_wmean_sql('emp')} + {_wmean_sql('unemp')} AS lfs_women_labor_force_participation_rate,
       {_wmean_sql('under')} AS lfs_women_time_underemployment_rate,
       {_wmean_sql('cash')} AS lfs_women_mean_monthly_cash_income,
       median(cash) AS lfs_women_median_monthly_cash_income, {_wmean_sql('usual_h')} AS lfs_women_mean_usual_hours
FROM q GROUP BY province_name, district_name
"""


def minmax_sql(col: str, invert: bool = False) -> str:
    """Min-max scaling over the whole result, 0.5 everywhere when the column is constant or empty."""
    lo, hi = f"min({col}) OVER ()", f"max({col}) OVER ()"
    v = f"CASE WHEN {col} IS NULL THEN NULL ELSE least(1.0, greatest(0.0, ({col} - {lo}) / ({hi} - {lo}))) END"
    if invert:
        v = f"1.0 - {v}"
    return f"CASE WHEN {lo} IS NULL OR {hi} <= {lo} THEN 0.5 ELSE {v} END"


LABOR_RISK_COMPONENTS_SQL = f"""
SELECT province_name, district_name,
       {minmax_sql('lfs_women_unemployment_rate')} AS norm_unemployment,
       {minmax_sql('lfs_women_out_of_labor_force_rate')} AS norm_out_of_labor_force,
       {minmax_sql('lfs_women_time_underemployment_rate')} AS norm_time_underemployment,
       {minmax_sql('lfs_women_mean_monthly_cash_income', True)} AS norm_income_risk
FROM ({LABOR_PROFILE_SQL})
"""

LABOR_RISK_RANKING_SQL = f"""
WITH p AS ({LABOR_PROFILE_SQL}),
c AS (SELECT p.*, 0.40 * {minmax_sql('lfs_women_unemployment_rate')}
                  + 0.30 * {minmax_sql('lfs_women_out_of_labor_force_rate')}
                  + 0.20 * {minmax_sql('lfs_women_time_underemployment_rate')}
                  + 0.10 * {minmax_sql('lfs_women_mean_monthly_cash_income', True)} AS lfs_labor_risk_score FROM p)
SELECT *, CAST(row_number() OVER (ORDER BY lfs_labor_risk_score DESC NULLS LAST, province_name, district_name)
               AS INTEGER) AS lfs_labor_risk_rank
FROM c
"""


LABOR_SUMMARY_SQL = f"""
WITH r AS ({LABOR_RISK_RANKING_SQL}),
c AS (SELECT count(*) AS n_rows,
             CAST(count_if({_LOWER_TRIM.replace('{x}', 'A01')} = 'female') AS BIGINT) AS n_women,
             CAST(count_if({_LOWER_TRIM.replace('{x}', 'A01')} = 'female' AND A04 >= 16) AS BIGINT) AS n_women_16_plus
      FROM labour_persons)
SELECT c.n_rows, c.n_women, c.n_women_16_plus, (SELECT count(DISTINCT district_name) FROM r) AS n_districts,
       (SELECT round(avg(lfs_women_employment_rate), 4) FROM r) AS mean_employment_rate,
       (SELECT round(avg(lfs_women_unemployment_rate), 4) FROM r) AS mean_unemployment_rate,
       (SELECT round(avg(lfs_women_labor_force_participation_rate), 4) FROM r) AS mean_participation_rate,
       (SELECT round(avg(lfs_women_mean_monthly_cash_income), 2) FROM r) AS mean_cash_income,
       (SELECT list(district_name ORDER BY lfs_labor_risk_rank) FROM r WHERE lfs_labor_risk_rank <= 10) AS top_districts
FROM c
"""

LABOR_DEDUPE_SQL = f"""
WITH r0 AS (SELECT *, district_name AS raw_label FROM ({LABOR_RISK_RANKING_SQL})),
r AS (SELECT * EXCLUDE (raw_label) REPLACE ({lenient_district_sql('raw_label')} AS district_name) FROM r0),
s AS (SELECT *, CAST(lfs_women_employment_rate IS NOT NULL AS INT) + CAST(lfs_women_unemployment_rate IS NOT NULL AS INT)
                + CAST(lfs_women_out_of_labor_force_rate IS NOT NULL AS INT)
                + CAST(lfs_women_time_underemployment_rate IS NOT NULL AS INT)
                + CAST(lfs_women_mean_monthly_cash_income IS NOT NULL AS INT)
                + CAST(lfs_n_women_16_plus IS NOT NULL AS INT) AS complete FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY district_name ORDER BY complete DESC,
                                   lfs_n_women_16_plus DESC NULLS LAST, lfs_labor_risk_rank) AS rn FROM s)
SELECT district_name, province_name AS province_name_lfs, lfs_n_women_16_plus, lfs_weighted_women_16_plus,
       lfs_n_women_labor_rows, lfs_women_employment_rate, lfs_women_unemployment_rate,
       lfs_women_out_of_labor_force_rate, lfs_women_labor_force_participation_rate,
       lfs_women_time_underemployment_rate, lfs_women_mean_monthly_cash_income,
       lfs_women_median_monthly_cash_income, lfs_women_mean_usual_hours, lfs_labor_risk_score, lfs_labor_risk_rank
FROM k WHERE rn = 1
"""
