"""Which districts are most vulnerable across the three surveys?

The household opportunity ranking, the nutrition district table and the
deduplicated labour districts are joined on the resolved district name.
Twelve metrics are scaled over the joined rows, averaged per domain and
blended with reweighting over the domains present, then ranked and tiered.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null, present_count, row_mean, weighted_blend
from ..functions.sql_text import lenient_district_sql
from ..operators.geography import gazetteer_province, resolve_district
from ..operators.quantiles import exact_median
from ..operators.ranking import materialize, rank_rows, tier_from_rank
from ..operators.scaling import minmax_scale
from ..sources.sinks import write_json_rows, write_table
from ..sources.tables import REQUIRED_COLUMNS, read_table, require_columns
from .household import DISTRICT_INDICATORS_SQL, WOMEN_15_49_SQL, household_ranked_at, household_segments_at
from .labor import (
    LABOR_DEDUPE_SQL, minmax_sql, dedupe_labor_rows, labor_profile, labor_risk_ranking, top_names,
)

NUTRITION_METRICS = ["n_mothers", "n_children", "fi_modsev_rate", "poor_borderline_rate", "stunting_rate",
                     "underweight_rate", "wasting_rate", "policy_priority_score", "priority_rank"]

# Domain metrics: scaled column -> (source column, inverted).
ECONOMIC = {
    "norm_women_positive_rate": ("women_positive_rate", False),
    "norm_no_edu_rate": ("no_edu_rate", False),
    "norm_rural_share": ("rural_share", False),
}
NUTRITION = {
    "norm_fi_modsev_rate": ("fi_modsev_rate", False),
    "norm_poor_borderline_rate": ("poor_borderline_rate", False),
    "norm_stunting_rate": ("stunting_rate", False),
    "norm_underweight_rate": ("underweight_rate", False),
    "norm_wasting_rate": ("wasting_rate", False),
}
LABOR = {
    "norm_lfs_women_unemployment_rate": ("lfs_women_unemployment_rate", False),
    "norm_lfs_women_out_of_labor_force_rate": ("lfs_women_out_of_labor_force_rate", False),
    "norm_lfs_women_time_underemployment_rate": ("lfs_women_time_underemployment_rate", False),
    "norm_lfs_women_mean_monthly_cash_income_risk": ("lfs_women_mean_monthly_cash_income", True),
}
DOMAIN_WEIGHTS = {"economic_stress_index": 0.40, "nutrition_risk_index": 0.35, "labor_market_risk_index": 0.25}

INDEX_COLUMNS = [
    "district_name", "province_name", "economic_stress_index", "nutrition_risk_index",
    "labor_market_risk_index", "economic_metrics_available", "nutrition_metrics_available",
    "labor_metrics_available", "vulnerability_index", "available_domain_count", "vulnerability_rank",
    "vulnerability_tier",
]
BASELINE_COLUMNS = [
    "province_name", "district_name", "n_women_15_49", "women_positive_rate", "no_edu_rate", "rural_share",
    "opportunity_score", "opportunity_rank", "fi_modsev_rate", "poor_borderline_rate", "stunting_rate",
    "underweight_rate", "wasting_rate", "policy_priority_score", "priority_rank",
]


def clean_nutrition(nutrition: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Known columns, leniently resolved district names and the gazetteer province.

    Repeated districts are kept as they are; NaN becomes null.
    """
    require_columns(nutrition, REQUIRED_COLUMNS["nutrition_districts"], "nutrition_districts")
    kept = [c for c in NUTRITION_METRICS if c in nutrition.columns]
    typed = nutrition.select("S0_D_Dist", *[
        nan_to_null(c).alias(c) if dict(nutrition.dtypes)[c] in ("double", "float") else F.col(c) for c in kept])
    resolved = resolve_district(typed, "S0_D_Dist", gazetteer, strict_col="_strict", lenient_col="district_name")
    with_province = gazetteer_province(resolved, "district_name", gazetteer, "province_name_cfsva")
    return with_province.select("district_name", *kept, "province_name_cfsva")


def nutrition_district_clean_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_nutrition(read_table(spark, data_dir, "nutrition_districts"),
                           read_table(spark, data_dir, "gazetteer"))


def household_districts(household_ranked: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The household ranking with its district name resolved leniently."""
    renamed = household_ranked.withColumnRenamed("district_name", "_raw_district")
    resolved = resolve_district(renamed, "_raw_district", gazetteer, strict_col="_strict",
                                lenient_col="district_name")
    return resolved.drop("_raw_district", "_strict")


def combined_baseline(household: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Household ranking and nutrition table, full outer joined on the resolved district.

    Province: the household's, else the nutrition table's. Sorted by province
    and district, nulls last.
    """
    wanted = ["province_name", "district_name", "n_women_15_49", "women_positive_rate", "no_edu_rate",
              "rural_share", "opportunity_score", "opportunity_rank"]
    hh = household.select(*[c for c in wanted if c in household.columns])
    nu = nutrition.select(F.col("district_name").alias("_nu_district"), *[
        c for c in nutrition.columns if c not in ("district_name",)])
    joined = hh.join(nu, hh["district_name"].eqNullSafe(nu["_nu_district"]), "full")
    out = joined.withColumns({
        "district_name": F.coalesce(F.col("district_name"), F.col("_nu_district")),
        "province_name": F.coalesce(F.col("province_name"), F.col("province_name_cfsva")),
    })
    return out.select(*[c for c in BASELINE_COLUMNS if c in out.columns]).orderBy(
        F.asc_nulls_last("province_name"), F.asc_nulls_last("district_name"))


def _household_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_ranked_at(spark, data_dir)


def combined_baseline_at(spark: SparkSession, data_dir: str) -> DataFrame:
    gazetteer = read_table(spark, data_dir, "gazetteer")
    household = household_districts(_household_ranked(spark, data_dir), gazetteer)
    return combined_baseline(household, nutrition_district_clean_at(spark, data_dir))


def baseline_core_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined baseline without the fitted opportunity columns.

    Screens that use only survey rates, sample sizes and nutrition metrics
    read this table, which needs no model fit.
    """
    from .household import household_segments_at

    gazetteer = read_table(spark, data_dir, "gazetteer")
    household = household_districts(household_segments_at(spark, data_dir), gazetteer)
    return combined_baseline(household, nutrition_district_clean_at(spark, data_dir))


def labor_districts_at(spark: SparkSession, data_dir: str, *, median_income: bool = True) -> DataFrame:
    ranked = labor_risk_ranking(labor_profile(read_table(spark, data_dir, "labour_persons"),
                                              read_table(spark, data_dir, "province_aliases"),
                                              median_income=median_income))
    return dedupe_labor_rows(ranked, read_table(spark, data_dir, "gazetteer"))


LABOR_BASELINE_COLUMNS = ["lfs_n_women_16_plus", "lfs_women_employment_rate", "lfs_women_unemployment_rate",
                          "lfs_women_labor_force_participation_rate", "lfs_women_mean_monthly_cash_income",
                          "lfs_labor_risk_score", "lfs_labor_risk_rank"]


def attach_labor(baseline: DataFrame, labor: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Left join of the deduplicated labour districts (province dropped) on district_name."""
    right = labor.drop("province_name_lfs").withColumnRenamed("district_name", "_lb_district")
    joined = baseline.join(right, baseline["district_name"] == right["_lb_district"], "left").drop("_lb_district")
    if keep is None:
        return joined
    return joined.select(*keep)


def baseline_with_labor_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_labor(
        combined_baseline_at(spark, data_dir), labor_districts_at(spark, data_dir),
        ["province_name", "district_name", "opportunity_score", "policy_priority_score", *LABOR_BASELINE_COLUMNS])


def vulnerability_index(household: DataFrame, nutrition: DataFrame, labor: DataFrame,
                        gazetteer: DataFrame) -> DataFrame:
    """Scaled domain indices, their reweighted blend, rank and tier per joined row."""
    wanted = ["province_name", "district_name", "n_women_15_49", "women_positive_rate", "no_edu_rate",
              "rural_share", "opportunity_score", "opportunity_rank"]
    hh = household.select(*[c for c in wanted if c in household.columns])
    nu = nutrition.withColumnRenamed("district_name", "_nu_district")
    lb = labor.withColumnRenamed("district_name", "_lb_district")
    joined = hh.join(nu, hh["district_name"].eqNullSafe(nu["_nu_district"]), "full").withColumn(
        "district_name", F.coalesce(F.col("district_name"), F.col("_nu_district"))).drop("_nu_district")
    joined = joined.join(lb, joined["district_name"].eqNullSafe(lb["_lb_district"]), "full").withColumn(
        "district_name", F.coalesce(F.col("district_name"), F.col("_lb_district"))).drop("_lb_district")
    joined = gazetteer_province(joined, "district_name", gazetteer, "_gz_province").withColumn(
        "province_name", F.coalesce("province_name", "province_name_cfsva", "province_name_lfs", "_gz_province"))
    scaled = minmax_scale(joined, {**ECONOMIC, **NUTRITION, **LABOR})
    domains = {"economic_stress_index": ECONOMIC, "nutrition_risk_index": NUTRITION,
               "labor_market_risk_index": LABOR}
    counts = {"economic_stress_index": "economic_metrics_available",
              "nutrition_risk_index": "nutrition_metrics_available",
              "labor_market_risk_index": "labor_metrics_available"}
    indexed = scaled.withColumns({name: row_mean(list(cols)) for name, cols in domains.items()}).withColumns(
        {counts[name]: present_count(list(cols)) for name, cols in domains.items()})
    indexed = indexed.withColumns({
        "vulnerability_index": weighted_blend(DOMAIN_WEIGHTS),
        "available_domain_count": present_count(list(DOMAIN_WEIGHTS)),
    })
    ranked = rank_rows(indexed, "vulnerability_index", tiebreak=["district_name"], rank_col="vulnerability_rank",
                       rank_nulls=False)
    tiered = add_tier(ranked, "vulnerability_rank", "vulnerability_tier")
    extra = [c for c in tiered.columns if c not in INDEX_COLUMNS]
    return tiered.select(*INDEX_COLUMNS, *extra)


def add_tier(ranked: DataFrame, rank_col: str, tier_col: str) -> DataFrame:
    """Add the tier of a rank among all ranked rows."""
    n_ranked = ranked.agg(F.count(rank_col).alias("_n_ranked"))
    return ranked.crossJoin(F.broadcast(n_ranked)).withColumn(
        tier_col, tier_from_rank(rank_col, "_n_ranked")).drop("_n_ranked")


def vulnerability_full_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index with every joined input column, for the views.

    The index uses only the model-free household columns (the districts the
    ranking keeps and their rates), so it does not wait for the model fit.
    """
    gazetteer = read_table(spark, data_dir, "gazetteer")
    household = household_districts(household_segments_at(spark, data_dir), gazetteer)
    nutrition = nutrition_district_clean_at(spark, data_dir)
    labor = labor_districts_at(spark, data_dir, median_income=False)
    return vulnerability_index(household, nutrition, labor, gazetteer)


def vulnerability_index_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return vulnerability_full_at(spark, data_dir).select(*INDEX_COLUMNS)


def domain_sensitivity(index: DataFrame) -> DataFrame:
    """Rank and tier of every index row with one domain left out, for each domain in turn.

    The blend is rescaled to the domains that remain; a row without any has
    no rank. Repeated districts stay repeated.
    """
    kept = materialize(index.select("district_name", "province_name", "vulnerability_rank", "vulnerability_tier",
                                    *DOMAIN_WEIGHTS))
    parts = []
    for left_out, column in zip(("economic", "nutrition", "labor"), DOMAIN_WEIGHTS):
        others = {c: w for c, w in DOMAIN_WEIGHTS.items() if c != column}
        ranked = rank_rows(kept.withColumn("index_without", weighted_blend(others)), "index_without",
                           tiebreak=["district_name", "vulnerability_rank"], rank_col="rank_without", rank_nulls=False)
        parts.append(add_tier(ranked, "rank_without", "tier_without").select(
            "district_name", "province_name", F.lit(left_out).alias("left_out_domain"), "vulnerability_rank",
            "vulnerability_tier", "index_without", "rank_without", "tier_without",
            (F.col("rank_without") - F.col("vulnerability_rank")).alias("rank_change")))
    return reduce(DataFrame.unionByName, parts)


def index_domain_sensitivity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_sensitivity(vulnerability_index_at(spark, data_dir))


def vulnerability_summary(index: DataFrame) -> DataFrame:
    """Counts, rounded means and median over ranked rows, tier counts, top ten, weights."""
    ranked = index.where(F.col("vulnerability_rank").isNotNull())
    median = exact_median(ranked, [], "vulnerability_index", out_col="_median")
    overall = index.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("district_name").alias("n_districts"),
        F.count("vulnerability_rank").alias("n_ranked"),
        F.bround(F.avg(F.when(F.col("vulnerability_rank").isNotNull(), F.col("vulnerability_index"))), 4).alias(
            "mean_index"),
        F.bround(F.avg(F.when(F.col("vulnerability_rank").isNotNull(), F.col("economic_stress_index"))), 4).alias(
            "mean_economic"),
        F.bround(F.avg(F.when(F.col("vulnerability_rank").isNotNull(), F.col("nutrition_risk_index"))), 4).alias(
            "mean_nutrition"),
        F.bround(F.avg(F.when(F.col("vulnerability_rank").isNotNull(), F.col("labor_market_risk_index"))), 4).alias(
            "mean_labor"),
        top_names(index, "vulnerability_rank", 10).alias("top_districts"),
    )
    tiers = index.groupBy("vulnerability_tier").agg(F.count("*").alias("n")).agg(
        F.map_from_entries(F.collect_list(F.struct("vulnerability_tier", "n"))).alias("tier_counts"))
    weights = F.create_map(*[x for k, v in [("economic", 0.40), ("nutrition", 0.35), ("labor", 0.25)]
                             for x in (F.lit(k), F.lit(v))])
    return overall.crossJoin(median.select(F.bround("_median", 4).alias("median_index"))).crossJoin(tiers).select(
        "n_rows", "n_districts", "n_ranked", "mean_index", "median_index", "mean_economic", "mean_nutrition",
        "mean_labor", "tier_counts", "top_districts", weights.alias("domain_weights"))


def vulnerability_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return vulnerability_summary(materialize(vulnerability_index_at(spark, data_dir)))


def run_vulnerability_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the ranked vulnerability table and its summary; missing inputs are named."""
    from ..sources.folder import path_exists

    needed = ["households", "codebook", "nutrition_districts", "labour_persons", "province_aliases", "gazetteer"]
    missing = [n for n in needed if not path_exists(spark, f"{data_dir.rstrip('/')}/{n}.parquet")]
    if missing:
        raise FileNotFoundError(f"Missing input tables: {', '.join(missing)}")
    index = materialize(vulnerability_index_at(spark, data_dir))
    write_table(index.orderBy(F.asc_nulls_last("vulnerability_rank"), "district_name"),
                f"{out_dir}/district_vulnerability_index")
    summary = vulnerability_summary(index)
    write_json_rows(summary, f"{out_dir}/district_vulnerability_summary")
    return json.loads(summary.toJSON().first())


# Reference SQL (DuckDB) of the nutrition cleaning.
NUTRITION_CLEAN_SQL = f"""
WITH n AS (SELECT {lenient_district_sql('S0_D_Dist')} AS district_name, n_mothers, n_children,
                  CASE WHEN isnan(fi_modsev_rate) THEN NULL ELSE fi_modsev_rate END AS fi_modsev_rate,
                  CASE WHEN isnan(poor_borderline_rate) THEN NULL ELSE poor_borderline_rate END AS poor_borderline_rate,
                  CASE WHEN isnan(stunting_rate) THEN NULL ELSE stunting_rate END AS stunting_rate,
                  CASE WHEN isnan(underweight_rate) THEN NULL ELSE underweight_rate END AS underweight_rate,
                  CASE WHEN isnan(wasting_rate) THEN NULL ELSE wasting_rate END AS wasting_rate,
                  CASE WHEN isnan(policy_priority_score) THEN NULL ELSE policy_priority_score END
                      AS policy_priority_score,
                  priority_rank
           FROM nutrition_districts)
SELECT n.*, (SELECT min(g.province_name) FROM gazetteer g WHERE lower(g.district_name) = lower(n.district_name))
       AS province_name_cfsva
FROM n
"""


# Reference SQL (DuckDB) of the model-free part of the district tables: the
# household districts kept by the ranking (at least 10 women with known
# geography) with their unweighted rates, and everything built from them.
HOUSEHOLD_DISTRICTS_SQL = f"""
WITH w AS ({WOMEN_15_49_SQL}),
seg AS (SELECT province_name, district_name, avg(is_poor) AS women_positive_rate FROM w
        WHERE province_name IS NOT NULL AND district_name IS NOT NULL
        GROUP BY province_name, district_name HAVING count(*) >= 10),
ind AS ({DISTRICT_INDICATORS_SQL}),
j AS (SELECT seg.province_name, seg.district_name AS raw_label, ind.n_women_15_49, seg.women_positive_rate,
             ind.no_edu_rate, ind.rural_share FROM seg LEFT JOIN ind ON seg.district_name = ind.district_name)
SELECT province_name, {lenient_district_sql('raw_label')} AS district_name, n_women_15_49, women_positive_rate,
       no_edu_rate, rural_share
FROM j
"""

BASELINE_CORE_SQL = f"""
WITH hh AS ({HOUSEHOLD_DISTRICTS_SQL}), nu AS ({NUTRITION_CLEAN_SQL})
SELECT coalesce(hh.province_name, nu.province_name_cfsva) AS province_name,
       coalesce(hh.district_name, nu.district_name) AS district_name, hh.n_women_15_49, hh.women_positive_rate,
       hh.no_edu_rate, hh.rural_share, nu.fi_modsev_rate, nu.poor_borderline_rate, nu.stunting_rate,
       nu.underweight_rate, nu.wasting_rate, nu.policy_priority_score, nu.priority_rank
FROM hh FULL OUTER JOIN nu ON hh.district_name IS NOT DISTINCT FROM nu.district_name
"""


def _mean_present_sql(cols: list[str]) -> tuple[str, str]:
    count = " + ".join(f"CAST({c} IS NOT NULL AS INT)" for c in cols)
    total = " + ".join(f"coalesce({c}, 0.0)" for c in cols)
    return f"CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END", f"CAST(({count}) AS INTEGER)"


def _vulnerability_sql() -> str:
    scaled = {name: minmax_sql(src, inv) for name, (src, inv) in {**ECONOMIC, **NUTRITION, **LABOR}.items()}
    econ, econ_n = _mean_present_sql(list(ECONOMIC))
    nutr, nutr_n = _mean_present_sql(list(NUTRITION))
    labr, labr_n = _mean_present_sql(list(LABOR))
    blend_num = " + ".join(f"coalesce({d} * {w}, 0.0)" for d, w in DOMAIN_WEIGHTS.items())
    blend_den = " + ".join(f"CASE WHEN {d} IS NOT NULL THEN {w} ELSE 0.0 END" for d, w in DOMAIN_WEIGHTS.items())
    domains_n = " + ".join(f"CAST({d} IS NOT NULL AS INT)" for d in DOMAIN_WEIGHTS)
    return f"""
WITH hh AS ({HOUSEHOLD_DISTRICTS_SQL}), nu AS ({NUTRITION_CLEAN_SQL}), lb AS ({LABOR_DEDUPE_SQL}),
j1 AS (SELECT coalesce(hh.district_name, nu.district_name) AS district_name, hh.province_name, hh.n_women_15_49,
              hh.women_positive_rate, hh.no_edu_rate, hh.rural_share, nu.fi_modsev_rate, nu.poor_borderline_rate,
              nu.stunting_rate, nu.underweight_rate, nu.wasting_rate, nu.policy_priority_score, nu.priority_rank,
              nu.province_name_cfsva
       FROM hh FULL OUTER JOIN nu ON hh.district_name IS NOT DISTINCT FROM nu.district_name),
j2 AS (SELECT coalesce(j1.district_name, lb.district_name) AS district_name, j1.* EXCLUDE (district_name),
              lb.province_name_lfs, lb.lfs_women_unemployment_rate, lb.lfs_women_out_of_labor_force_rate,
              lb.lfs_women_time_underemployment_rate, lb.lfs_women_mean_monthly_cash_income
       FROM j1 FULL OUTER JOIN lb ON j1.district_name IS NOT DISTINCT FROM lb.district_name),
j3 AS (SELECT j2.* REPLACE (coalesce(province_name, province_name_cfsva, province_name_lfs,
              (SELECT min(g.province_name) FROM gazetteer g WHERE lower(g.district_name) = lower(j2.district_name)))
              AS province_name) FROM j2),
s AS (SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in scaled.items())} FROM j3),
d AS (SELECT *, {econ} AS economic_stress_index, {nutr} AS nutrition_risk_index, {labr} AS labor_market_risk_index,
             {econ_n} AS economic_metrics_available, {nutr_n} AS nutrition_metrics_available,
             {labr_n} AS labor_metrics_available FROM s),
b AS (SELECT *, CASE WHEN ({blend_den}) > 0 THEN ({blend_num}) / ({blend_den}) END AS vulnerability_index,
             CAST(({domains_n}) AS INTEGER) AS available_domain_count FROM d),
r AS (SELECT *, CASE WHEN vulnerability_index IS NOT NULL THEN CAST(row_number() OVER (
                 ORDER BY vulnerability_index IS NULL, vulnerability_index DESC, district_name) AS INTEGER) END
                 AS vulnerability_rank,
             count(vulnerability_index) OVER () AS n_ranked FROM b)
SELECT *, CASE WHEN vulnerability_rank IS NULL THEN 'Insufficient data'
               WHEN vulnerability_rank <= greatest(1, ceil(n_ranked * 0.2)) THEN 'Very High'
               WHEN vulnerability_rank <= ceil(n_ranked * 0.4) THEN 'High'
               WHEN vulnerability_rank <= ceil(n_ranked * 0.7) THEN 'Moderate'
               ELSE 'Lower' END AS vulnerability_tier
FROM r
"""


VULNERABILITY_FULL_SQL = _vulnerability_sql()
VULNERABILITY_INDEX_SQL = f"SELECT {', '.join(INDEX_COLUMNS)} FROM ({VULNERABILITY_FULL_SQL})"

DOMAIN_SENSITIVITY_SQL = f"""
WITH v AS ({VULNERABILITY_INDEX_SQL}),
d AS (SELECT *, unnest(['economic', 'nutrition', 'labor']) AS left_out_domain FROM v),
p AS (SELECT *, CASE WHEN left_out_domain <> 'economic' THEN economic_stress_index END AS e,
                CASE WHEN left_out_domain <> 'nutrition' THEN nutrition_risk_index END AS n,
                CASE WHEN left_out_domain <> 'labor' THEN labor_market_risk_index END AS l FROM d),
b AS (SELECT *, (coalesce(0.40 * e, 0) + coalesce(0.35 * n, 0) + coalesce(0.25 * l, 0))
                / nullif(CASE WHEN e IS NULL THEN 0 ELSE 0.40 END + CASE WHEN n IS NULL THEN 0 ELSE 0.35 END
                         + CASE WHEN l IS NULL THEN 0 ELSE 0.25 END, 0) AS index_without FROM p),
r AS (SELECT *, CASE WHEN index_without IS NOT NULL THEN CAST(row_number() OVER (
                    PARTITION BY left_out_domain
                    ORDER BY index_without DESC NULLS LAST, district_name, vulnerability_rank) AS INTEGER) END AS rank_without,
                count(index_without) OVER (PARTITION BY left_out_domain) AS ranked FROM b)
SELECT district_name, province_name, left_out_domain, vulnerability_rank, vulnerability_tier, index_without, rank_without,
       CASE WHEN rank_without IS NULL THEN 'Insufficient data'
            WHEN rank_without <= greatest(1, ceil(0.2 * ranked)) THEN 'Very High'
            WHEN rank_without <= ceil(0.4 * ranked) THEN 'High'
            WHEN rank_without <= ceil(0.7 * ranked) THEN 'Moderate' ELSE 'Lower' END AS tier_without,
       rank_without - vulnerability_rank AS rank_change
FROM r
"""

VULNERABILITY_SUMMARY_SQL = f"""
WITH v AS ({VULNERABILITY_INDEX_SQL}), k AS (SELECT * FROM v WHERE vulnerability_rank IS NOT NULL)
SELECT (SELECT count(*) FROM v) AS n_rows, (SELECT count(DISTINCT district_name) FROM v) AS n_districts,
       (SELECT count(*) FROM k) AS n_ranked,
       (SELECT round(avg(vulnerability_index), 4) FROM k) AS mean_index,
       (SELECT round(median(vulnerability_index), 4) FROM k) AS median_index,
       (SELECT round(avg(economic_stress_index), 4) FROM k) AS mean_economic,
       (SELECT round(avg(nutrition_risk_index), 4) FROM k) AS mean_nutrition,
       (SELECT round(avg(labor_market_risk_index), 4) FROM k) AS mean_labor,
       (SELECT map_from_entries(list((vulnerability_tier, n))) FROM
            (SELECT vulnerability_tier, count(*) AS n FROM v GROUP BY vulnerability_tier)) AS tier_counts,
       (SELECT list(district_name ORDER BY vulnerability_rank) FROM k WHERE vulnerability_rank <= 10) AS top_districts,
       MAP {{'economic': CAST(0.40 AS DOUBLE), 'nutrition': CAST(0.35 AS DOUBLE), 'labor': CAST(0.25 AS DOUBLE)}}
           AS domain_weights
"""
