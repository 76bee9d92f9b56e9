"""The queries behind the district screens: filters, top lists, totals and cues.

Each screen filters a district table, totals all filtered rows, and shows
the top rows by a chosen metric. Top lists use ``orderBy().limit()``, which
Spark runs as a per-task top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formatting import format_metric
from ..functions.text import joined_label, slugify
from ..sources.sinks import write_table
from ..sources.tables import read_table
from .household import household_ranked_at
from .labor import (
    LABOR_DEDUPE_SQL, LABOR_RISK_RANKING_SQL, RANKED_COLUMNS, dedupe_labor_rows, labor_risk_ranking_at, top_names,
)
from .vulnerability import (
    BASELINE_CORE_SQL, HOUSEHOLD_DISTRICTS_SQL, INDEX_COLUMNS, LABOR_BASELINE_COLUMNS, NUTRITION_CLEAN_SQL,
    VULNERABILITY_FULL_SQL, VULNERABILITY_INDEX_SQL, attach_labor, baseline_core_at, combined_baseline_at,
    labor_districts_at,
    household_districts, nutrition_district_clean_at, vulnerability_full_at,
)

TOP_N = 15


def _all_selected(values: Sequence[str] | None) -> bool:
    return not values or any(str(v) == "All" for v in values)


def in_list(column: str, values: Sequence[str] | None) -> Column:
    """Membership in a filter list; empty or 'All' means every non-null value."""
    c = F.col(column)
    if _all_selected(values):
        return c.isNotNull()
    return c.isin(*list(values))


def at_least(column: str, minimum: float, *, null_as_zero: bool = False) -> Column:
    """Sample-size filter. A null size fails the screen unless read as 0 or the minimum is 0."""
    c = F.col(column)
    if null_as_zero:
        return F.coalesce(c, F.lit(0)) >= minimum
    if minimum <= 0:
        return F.lit(True)
    return F.when(c.isNull(), F.raise_error(F.lit(f"Null sample size in {column}"))).otherwise(c >= minimum)


def checked_sizes(df: DataFrame, column: str) -> DataFrame:
    """Fail when a sample size used by a screen is null."""
    return df.withColumn(column, F.when(F.col(column).isNull(), F.raise_error(
        F.lit(f"Null sample size in {column}"))).otherwise(F.col(column)))


def top_rows(df: DataFrame, order: Sequence[Column], n: int = TOP_N, columns: Sequence[str] | None = None) -> DataFrame:
    """The first n rows by ``order`` with a 1-based position column."""
    top = df.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    out = top.withColumn("position", pos)
    cols = ["position", *(columns or [c for c in df.columns])]
    return out.select(*cols)


def opportunity_view(ranked: DataFrame, provinces: Sequence[str] | None = None, min_sample: int = 0,
                     n: int = TOP_N) -> DataFrame:
    rows = checked_sizes(ranked, "n_women").where(in_list("province_name", provinces) & (F.col("n_women") >= min_sample))
    return top_rows(rows, [F.desc_nulls_last("opportunity_score"), F.asc_nulls_last("district_name")], n,
                    ["province_name", "district_name", "n_women", "women_positive_rate", "predicted_positive_rate",
                     "opportunity_score", "opportunity_rank"])


def _household_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_ranked_at(spark, data_dir)


def opportunity_view_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return opportunity_view(_household_ranked(spark, data_dir))


def labor_view(labor: DataFrame, provinces: Sequence[str] | None = None, min_sample: int = 0,
               n: int = TOP_N) -> DataFrame:
    rows = checked_sizes(labor, "lfs_n_women_16_plus").where(
        in_list("province_name_lfs", provinces) & (F.col("lfs_n_women_16_plus") >= min_sample))
    return top_rows(rows, [F.desc_nulls_last("lfs_labor_risk_score"), F.asc_nulls_last("district_name")], n,
                    ["province_name_lfs", "district_name", "lfs_n_women_16_plus", "lfs_women_employment_rate",
                     "lfs_women_unemployment_rate", "lfs_women_mean_monthly_cash_income", "lfs_labor_risk_score",
                     "lfs_labor_risk_rank"])


def labor_view_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor_view(labor_districts_at(spark, data_dir))


def vulnerability_filtered(index: DataFrame, provinces: Sequence[str] | None = None,
                           tiers: Sequence[str] | None = None, min_sample: int = 0) -> DataFrame:
    """Rows of the vulnerability screen before its top-n cut."""
    return index.where(
        F.col("vulnerability_index").isNotNull() & in_list("province_name", provinces)
        & in_list("vulnerability_tier", tiers) & at_least("n_women_15_49", min_sample, null_as_zero=True))


def vulnerability_view(index: DataFrame, provinces=None, tiers=None, min_sample: int = 0, n: int = TOP_N) -> DataFrame:
    rows = vulnerability_filtered(index, provinces, tiers, min_sample)
    return top_rows(rows, [F.desc_nulls_last("vulnerability_index"), F.asc_nulls_last("district_name")], n,
                    ["province_name", "district_name", "vulnerability_index", "vulnerability_rank",
                     "vulnerability_tier"])


def vulnerability_view_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return vulnerability_view(vulnerability_full_at(spark, data_dir))


def nutrition_view(nutrition: DataFrame, provinces=None, min_sample: int = 0, n: int = TOP_N) -> DataFrame:
    rows = checked_sizes(nutrition, "n_mothers").where(
        in_list("province_name_cfsva", provinces) & (F.col("n_mothers") >= min_sample))
    order = [F.desc_nulls_last("policy_priority_score"), F.asc_nulls_last("district_name"),
             F.asc_nulls_last("priority_rank")]
    return top_rows(rows, order, n, ["province_name_cfsva", "district_name", "n_mothers", "stunting_rate",
                                     "policy_priority_score", "priority_rank"])


def nutrition_view_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return nutrition_view(nutrition_district_clean_at(spark, data_dir))


def map_extract(index: DataFrame, provinces=None, tiers=None, min_sample: int = 0,
                readable_headers: bool = False) -> DataFrame:
    """The eight-column, map-ready extract of the filtered vulnerability rows."""
    cols = ["province_name", "district_name", "vulnerability_rank", "vulnerability_tier", "vulnerability_index",
            "economic_stress_index", "nutrition_risk_index", "labor_market_risk_index"]
    out = vulnerability_filtered(index, provinces, tiers, min_sample).select(*cols)
    if readable_headers:
        out = out.toDF(*[c.replace("_", " ").title() for c in cols])
    return out


def map_export_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_extract(vulnerability_full_at(spark, data_dir))


def write_map_export(index: DataFrame, path: str, **filters) -> None:
    write_table(map_extract(index, **filters), path)


def view_totals(index: DataFrame, provinces=None, tiers=None, min_sample: int = 0) -> DataFrame:
    """Totals over every filtered row of the vulnerability screen."""
    rows = vulnerability_filtered(index, provinces, tiers, min_sample)
    return rows.agg(
        F.count("*").alias("districts"),
        F.coalesce(F.sum("n_women_15_49"), F.lit(0)).cast("long").alias("total_women"),
        F.avg("vulnerability_index").alias("mean_index"),
        F.count_if(F.col("vulnerability_tier") == "Very High").alias("very_high_count"),
        F.min(F.struct(-F.col("vulnerability_index"), F.col("district_name")))["district_name"].alias("top_district"),
    )


def screen_totals(rows: DataFrame, size_col: str, mean_cols: Sequence[str]) -> DataFrame:
    """Totals of any filtered screen: district count, summed sample sizes, unweighted means."""
    return rows.agg(
        F.count("*").alias("districts"),
        F.coalesce(F.sum(size_col), F.lit(0)).cast("long").alias(f"total_{size_col}"),
        *[F.avg(c).alias(f"mean_{c}") for c in mean_cols],
    )


LABOR_RATES = [
    "lfs_women_employment_rate", "lfs_women_unemployment_rate", "lfs_women_out_of_labor_force_rate",
    "lfs_women_labor_force_participation_rate", "lfs_women_time_underemployment_rate",
]


def headline(screen: str, rows: DataFrame, province: str, sample: str, averaged: Sequence[str], *,
             children: str | None = None, score: str | None = None) -> DataFrame:
    """One row of totals and unweighted means over the rows of a screen that have a province and a sample size."""
    return rows.where(F.col(province).isNotNull() & F.col(sample).isNotNull()).agg(
        F.count("*").alias("districts"),
        F.coalesce(F.sum(sample), F.lit(0)).cast("long").alias("total_sample"),
        (F.coalesce(F.sum(children), F.lit(0)) if children else F.lit(None)).cast("long").alias("total_children"),
        F.create_map(*[x for c in averaged for x in (F.lit(c), F.avg(c))]).alias("means"),
        (F.avg(score) if score else F.lit(None)).cast("double").alias("mean_opportunity_score"),
    ).select(F.lit(screen).alias("screen"), "*")


def screen_totals_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the opportunity, labour and nutrition screens."""
    labor = dedupe_labor_rows(labor_risk_ranking_at(spark, data_dir), read_table(spark, data_dir, "gazetteer"),
                              metrics=RANKED_COLUMNS[2:], keep_labels=True)
    return headline(
        "opportunity", household_ranked_at(spark, data_dir), "province_name", "n_women_15_49",
        ["women_positive_rate", "no_edu_rate", "rural_share"], score="opportunity_score",
    ).unionByName(headline(
        "labour", labor, "province_name_lfs", "lfs_n_women_16_plus",
        [*LABOR_RATES, "lfs_women_mean_monthly_cash_income"],
    )).unionByName(headline(
        "nutrition", nutrition_district_clean_at(spark, data_dir), "province_name_cfsva", "n_mothers",
        ["policy_priority_score", "fi_modsev_rate", "poor_borderline_rate", "stunting_rate", "underweight_rate"],
        children="n_children"))


def view_totals_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_totals(vulnerability_full_at(spark, data_dir))


def district_filter(baseline: DataFrame, provinces=None, districts=None, min_women: int = 0,
                    min_labor: int = 0) -> DataFrame:
    """Rows whose names are in the lists and whose sample sizes reach their minimums."""
    return baseline.where(
        in_list("province_name", provinces) & in_list("district_name", districts)
        & at_least("n_women_15_49", min_women) & at_least("lfs_n_women_16_plus", min_labor))


def district_filter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline = attach_labor(combined_baseline_at(spark, data_dir), labor_districts_at(spark, data_dir))
    return district_filter(baseline).select(
        "province_name", "district_name", "n_women_15_49", "opportunity_score", "policy_priority_score",
        "lfs_n_women_16_plus", "lfs_labor_risk_score")


def district_facets(index: DataFrame, household: DataFrame) -> DataFrame:
    """Per province: its districts, its tiers and the largest household sample."""
    rows = index.where(F.col("province_name").isNotNull())
    facets = rows.groupBy("province_name").agg(
        F.sort_array(F.collect_set("district_name")).alias("districts"),
        F.sort_array(F.collect_set("vulnerability_tier")).alias("tiers"),
    )
    samples = household.where(F.col("province_name").isNotNull()).groupBy("province_name").agg(
        F.max("n_women_15_49").alias("max_sample"))
    return facets.join(samples, "province_name", "left")


def district_facets_at(spark: SparkSession, data_dir: str) -> DataFrame:
    from .household import household_segments_at

    return district_facets(vulnerability_full_at(spark, data_dir), household_segments_at(spark, data_dir))


def top_nutrition_districts(baseline: DataFrame, n: int = TOP_N) -> DataFrame:
    order = [F.desc_nulls_last("policy_priority_score"), F.asc_nulls_last("district_name"),
             F.asc_nulls_last("province_name")]
    return top_rows(baseline, order, n, ["province_name", "district_name", "policy_priority_score",
                                         "priority_rank", "stunting_rate"])


def top_districts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_nutrition_districts(baseline_core_at(spark, data_dir))


def nutrition_top_names(nutrition: DataFrame, k: int = 10) -> Column:
    picked = F.collect_list(F.when(F.col("priority_rank").between(1, k), F.struct(
        F.col("priority_rank").alias("r"), F.col("district_name").alias("n"))))
    return F.transform(F.sort_array(picked), lambda s: s["n"])


def top_district_names(labor_ranked: DataFrame, index: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Ordered names of ranks 1-10 of the labour, vulnerability and nutrition rankings."""
    labor = labor_ranked.agg(top_names(labor_ranked, "lfs_labor_risk_rank", 10).alias("labor_top10"))
    vuln = index.agg(top_names(index, "vulnerability_rank", 10).alias("vulnerability_top10"))
    nutri = nutrition.agg(nutrition_top_names(nutrition).alias("nutrition_top10"))
    return labor.crossJoin(vuln).crossJoin(nutri)


def top_district_names_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_district_names(labor_risk_ranking_at(spark, data_dir), vulnerability_full_at(spark, data_dir),
                              nutrition_district_clean_at(spark, data_dir))


def shared_hotspots(household: DataFrame, nutrition: DataFrame, opportunity_top: int = 5,
                    nutrition_top: int = 10, fallback: int = 3) -> DataFrame:
    """Opportunity leaders also in the nutrition top list; else the opportunity top 3."""
    lists = household.agg(top_names(household, "opportunity_rank", opportunity_top).alias("_opp")).crossJoin(
        nutrition.agg(nutrition_top_names(nutrition, nutrition_top).alias("_nut")))
    shared = F.filter(F.col("_opp"), lambda name: F.array_contains(F.col("_nut"), name))
    chosen = F.when(F.size(shared) > 0, F.struct(shared.alias("names"), F.lit(True).alias("shared"))).otherwise(
        F.struct(F.slice(F.col("_opp"), 1, fallback).alias("names"), F.lit(False).alias("shared")))
    picked = lists.select(chosen.alias("c"))
    return picked.select(F.posexplode("c.names").alias("pos", "district_name"), F.col("c.shared").alias("shared")) \
        .select((F.col("pos") + 1).cast("int").alias("position"), "district_name", "shared")


def shared_hotspots_at(spark: SparkSession, data_dir: str) -> DataFrame:
    household = household_districts(_household_ranked(spark, data_dir), read_table(spark, data_dir, "gazetteer"))
    return shared_hotspots(household, nutrition_district_clean_at(spark, data_dir))


def district_lookup(baseline: DataFrame, district: str) -> DataFrame:
    """The first baseline row of one district: by province, then highest priority score."""
    rows = baseline.where(F.col("district_name") == district)
    return rows.orderBy(F.asc_nulls_last("province_name"), F.desc_nulls_last("policy_priority_score")).limit(1) \
        .select("province_name", "district_name", "n_women_15_49", "women_positive_rate", "no_edu_rate",
                "rural_share", "stunting_rate", "policy_priority_score", "priority_rank")


def district_lookup_at(spark: SparkSession, data_dir: str, district: str = "Kalvora") -> DataFrame:
    return district_lookup(baseline_core_at(spark, data_dir), district)


def component_profile(index: DataFrame) -> DataFrame:
    """One row per district and domain index (null values kept)."""
    ids = ["province_name", "district_name"]
    comps = ["economic_stress_index", "nutrition_risk_index", "labor_market_risk_index"]
    return index.select(*ids, *comps).unpivot(ids, comps, "component", "value")


def component_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return component_profile(vulnerability_full_at(spark, data_dir).select(*INDEX_COLUMNS))


def metric_pairs(baseline: DataFrame, x: str = "stunting_rate", y: str = "women_positive_rate") -> DataFrame:
    """Rows with both metrics, and how many rows lack either."""
    has_both = F.col(x).isNotNull() & F.col(y).isNotNull()
    left_out = baseline.agg(F.count_if(~has_both).alias("left_out"))
    return baseline.where(has_both).select("province_name", "district_name", F.col(x).alias("x"),
                                           F.col(y).alias("y")).crossJoin(F.broadcast(left_out))


def metric_pairs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_pairs(baseline_core_at(spark, data_dir))


CONCERN_METRICS = {
    "policy_priority_score": False,
    "lfs_women_unemployment_rate": False,
    "lfs_women_employment_rate": True,
    "lfs_women_labor_force_participation_rate": True,
    "lfs_women_mean_monthly_cash_income": True,
    "lfs_labor_risk_rank": True,
}


def concern_positions(baseline: DataFrame, metrics: dict[str, bool] | None = None) -> DataFrame:
    """Each district's place in each metric's range, 0 least and 1 most concerning."""
    metrics = metrics or CONCERN_METRICS
    long = baseline.select("district_name", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["district_name"], list(metrics), "metric", "value")
    bounds = long.groupBy("metric").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    flips = F.create_map(*[x for m, flip in metrics.items() for x in (F.lit(m), F.lit(flip))])
    joined = long.join(F.broadcast(bounds), "metric", "left")
    position = place_in_range(F.col("value"), F.col("_lo"), F.col("_hi"), flips[F.col("metric")])
    return joined.select("district_name", "metric", "value", position.alias("position"))


def place_in_range(value: Column, low: Column, high: Column, less_is_worse: Column) -> Column:
    """0 for the least and 1 for the most concerning value; 0.5 where all are equal, null for null."""
    place = F.when(high > low, (value - low) / (high - low)).otherwise(0.5)
    return F.when(value.isNotNull(), F.when(less_is_worse, 1.0 - place).otherwise(place))


def _baseline_with_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_labor(combined_baseline_at(spark, data_dir), labor_districts_at(spark, data_dir))


def concern_positions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return concern_positions(attach_labor(baseline_core_at(spark, data_dir), labor_districts_at(spark, data_dir)))


def hotspot_reason(hotspot_rank: int = 10) -> Column:
    """Which of the two rankings put the district among their first: both, nutrition, opportunity or neither."""
    opp = F.coalesce(F.col("opportunity_rank") <= hotspot_rank, F.lit(False))
    nut = F.coalesce(F.col("priority_rank") <= hotspot_rank, F.lit(False))
    return F.when(opp & nut, "both").when(nut, "nutrition").when(opp, "opportunity").otherwise("neither")


def priority_callouts(baseline: DataFrame, hotspot_rank: int = 10) -> DataFrame:
    """Hotspot reason and severity per district, and the labour flag."""
    reason = hotspot_reason(hotspot_rank)
    severity = F.when(reason == "both", "warning").when(reason == "neither", "success").otherwise("info")
    return baseline.select(
        "district_name", "opportunity_rank", "priority_rank", "lfs_labor_risk_rank", reason.alias("reason"),
        severity.alias("severity"),
        F.coalesce(F.col("lfs_labor_risk_rank") <= hotspot_rank, F.lit(False)).alias("labor_hotspot"))


def priority_callouts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return priority_callouts(_baseline_with_labor(spark, data_dir))


# Action rules in order: (metric, threshold, action code).
ACTION_RULES = [
    ("policy_priority_score", 0.35, "food_security"),
    ("women_positive_rate", 0.35, "livelihoods"),
    ("no_edu_rate", 0.12, "literacy"),
    ("stunting_rate", 0.35, "child_growth"),
    ("poor_borderline_rate", 0.35, "consumption_support"),
    ("rural_share", 0.80, "outreach"),
]


def recommended_actions(df: DataFrame, max_actions: int = 5) -> Column:
    """Action codes of the rules that fire, in rule order, at most five; else monitoring."""
    fired = F.array_compact(F.array(*[
        F.when(F.col(metric) >= threshold, F.lit(code)) for metric, threshold, code in ACTION_RULES]))
    kept = F.slice(fired, 1, max_actions)
    return F.when(F.size(kept) > 0, kept).otherwise(F.array(F.lit("monitoring")))


def recommended_actions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline = baseline_core_at(spark, data_dir)
    return baseline.select("province_name", "district_name",
                           recommended_actions(baseline).alias("actions"))


def formatted_metrics(baseline: DataFrame, skip: Sequence[str] = ("opportunity_score",)) -> DataFrame:
    """Display text of every numeric metric value, one row per district and metric."""
    numeric = [f.name for f in baseline.schema.fields
               if f.dataType.typeName() in ("double", "long", "integer", "float", "short") and f.name not in skip]
    long = baseline.select("district_name", *[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
        ["district_name"], numeric, "metric", "value")
    return long.withColumn("formatted", format_metric(F.col("metric"), F.col("value")))


def metric_formatting_at(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every numeric column of the labour-enriched baseline except opportunity_score,
    # which the formatting leaves out, so the fitted model is not needed here.
    baseline = attach_labor(baseline_core_at(spark, data_dir), labor_districts_at(spark, data_dir)).select(
        "province_name", "district_name", "policy_priority_score", *LABOR_BASELINE_COLUMNS)
    return formatted_metrics(baseline)


def slug_labels(index: DataFrame) -> DataFrame:
    return index.select("province_name", "district_name", slugify("district_name").alias("slug"),
                        joined_label("province_name", "district_name").alias("label"))


def slug_labels_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return slug_labels(vulnerability_full_at(spark, data_dir))


# Reference SQL (DuckDB) of the screens that need no model.
LABOR_VIEW_SQL = f"""
WITH d AS ({LABOR_DEDUPE_SQL})
SELECT CAST(row_number() OVER (ORDER BY lfs_labor_risk_score DESC NULLS LAST, district_name) AS INTEGER) AS position,
       province_name_lfs, district_name, lfs_n_women_16_plus, lfs_women_employment_rate, lfs_women_unemployment_rate,
       lfs_women_mean_monthly_cash_income, lfs_labor_risk_score, lfs_labor_risk_rank
FROM d WHERE province_name_lfs IS NOT NULL
ORDER BY lfs_labor_risk_score DESC NULLS LAST, district_name LIMIT 15
"""

NUTRITION_VIEW_SQL = f"""
WITH n AS ({NUTRITION_CLEAN_SQL})
SELECT CAST(row_number() OVER (ORDER BY policy_priority_score DESC NULLS LAST, district_name, priority_rank)
            AS INTEGER) AS position,
       province_name_cfsva, district_name, n_mothers, stunting_rate, policy_priority_score, priority_rank
FROM n WHERE province_name_cfsva IS NOT NULL AND n_mothers >= 0
ORDER BY policy_priority_score DESC NULLS LAST, district_name, priority_rank LIMIT 15
"""


# Reference SQL (DuckDB) of the screens built on the vulnerability index and on
# the model-free columns of the district baseline.
COMPONENT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT province_name, district_name, '{c}' AS component, {c} AS value FROM ({VULNERABILITY_INDEX_SQL})"
    for c in ("economic_stress_index", "nutrition_risk_index", "labor_market_risk_index"))

SLUG_LABELS_SQL = f"""
SELECT province_name, district_name,
       coalesce(nullif(trim(regexp_replace(lower(regexp_replace(district_name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')),
                                           '[^0-9a-zA-Z]+', '_', 'g'), '_'), ''), 'metric') AS slug,
       province_name || ' | ' || district_name AS label
FROM ({VULNERABILITY_INDEX_SQL})
"""

_SCREEN_ROWS_SQL = f"""
SELECT * FROM ({VULNERABILITY_FULL_SQL})
WHERE vulnerability_index IS NOT NULL AND province_name IS NOT NULL AND coalesce(n_women_15_49, 0) >= 0
"""

MAP_EXPORT_SQL = f"""
SELECT province_name, district_name, vulnerability_rank, vulnerability_tier, vulnerability_index,
       economic_stress_index, nutrition_risk_index, labor_market_risk_index
FROM ({_SCREEN_ROWS_SQL})
"""

VIEW_TOTALS_SQL = f"""
SELECT count(*) AS districts, CAST(coalesce(sum(n_women_15_49), 0) AS BIGINT) AS total_women,
       avg(vulnerability_index) AS mean_index, CAST(count_if(vulnerability_tier = 'Very High') AS BIGINT) AS very_high_count,
       arg_min(district_name, (-vulnerability_index, district_name)) AS top_district
FROM ({_SCREEN_ROWS_SQL})
"""

VULNERABILITY_VIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY vulnerability_index DESC, district_name) AS INTEGER) AS position,
       province_name, district_name, vulnerability_index, vulnerability_rank, vulnerability_tier
FROM ({_SCREEN_ROWS_SQL}) ORDER BY vulnerability_index DESC, district_name LIMIT 15
"""

DISTRICT_FACETS_SQL = f"""
WITH v AS ({VULNERABILITY_INDEX_SQL}),
f AS (SELECT province_name, list_sort(list(DISTINCT district_name) FILTER (WHERE district_name IS NOT NULL)) AS districts,
             list_sort(list(DISTINCT vulnerability_tier)) AS tiers
      FROM v WHERE province_name IS NOT NULL GROUP BY province_name),
h AS (SELECT province_name, max(n_women_15_49) AS max_sample FROM ({HOUSEHOLD_DISTRICTS_SQL})
      WHERE province_name IS NOT NULL GROUP BY province_name)
SELECT f.province_name, f.districts, f.tiers, h.max_sample FROM f LEFT JOIN h ON f.province_name = h.province_name
"""

TOP_DISTRICT_NAMES_SQL = f"""
SELECT (SELECT list(district_name ORDER BY lfs_labor_risk_rank) FROM ({LABOR_RISK_RANKING_SQL})
        WHERE lfs_labor_risk_rank <= 10) AS labor_top10,
       (SELECT list(district_name ORDER BY vulnerability_rank) FROM ({VULNERABILITY_INDEX_SQL})
        WHERE vulnerability_rank <= 10) AS vulnerability_top10,
       (SELECT list(district_name ORDER BY priority_rank, district_name) FROM ({NUTRITION_CLEAN_SQL})
        WHERE priority_rank BETWEEN 1 AND 10) AS nutrition_top10
"""

METRIC_PAIRS_SQL = f"""
WITH b AS ({BASELINE_CORE_SQL})
SELECT province_name, district_name, stunting_rate AS x, women_positive_rate AS y,
       (SELECT count(*) FROM b WHERE stunting_rate IS NULL OR women_positive_rate IS NULL) AS left_out
FROM b WHERE stunting_rate IS NOT NULL AND women_positive_rate IS NOT NULL
"""

_ACTION_PARTS = ", ".join(f"CASE WHEN {m} >= {t} THEN '{code}' END" for m, t, code in ACTION_RULES)
RECOMMENDED_ACTIONS_SQL = f"""
WITH b AS ({BASELINE_CORE_SQL}),
a AS (SELECT province_name, district_name, list_filter([{_ACTION_PARTS}], lambda x: x IS NOT NULL)[1:5] AS fired FROM b)
SELECT province_name, district_name, CASE WHEN len(fired) > 0 THEN fired ELSE ['monitoring'] END AS actions FROM a
"""

DISTRICT_LOOKUP_SQL = f"""
SELECT province_name, district_name, n_women_15_49, women_positive_rate, no_edu_rate, rural_share, stunting_rate,
       policy_priority_score, priority_rank
FROM ({BASELINE_CORE_SQL}) WHERE district_name = 'Kalvora'
ORDER BY province_name NULLS LAST, policy_priority_score DESC NULLS LAST LIMIT 1
"""

TOP_DISTRICTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY policy_priority_score DESC NULLS LAST, district_name, province_name)
            AS INTEGER) AS position, province_name, district_name, policy_priority_score, priority_rank, stunting_rate
FROM ({BASELINE_CORE_SQL})
ORDER BY policy_priority_score DESC NULLS LAST, district_name, province_name LIMIT 15
"""

_FLIPPED = {m for m, flip in CONCERN_METRICS.items() if flip}
CONCERN_POSITIONS_SQL = f"""
WITH b AS (SELECT c.district_name, c.policy_priority_score, l.lfs_women_unemployment_rate, l.lfs_women_employment_rate,
                  l.lfs_women_labor_force_participation_rate, l.lfs_women_mean_monthly_cash_income,
                  l.lfs_labor_risk_rank
           FROM ({BASELINE_CORE_SQL}) c LEFT JOIN ({LABOR_DEDUPE_SQL}) l ON c.district_name = l.district_name),
long AS ({" UNION ALL ".join(f"SELECT district_name, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM b"
                              for m in CONCERN_METRICS)}),
w AS (SELECT *, min(value) OVER (PARTITION BY metric) AS lo, max(value) OVER (PARTITION BY metric) AS hi FROM long),
p AS (SELECT *, CASE WHEN value IS NULL THEN NULL WHEN hi > lo THEN (value - lo) / (hi - lo) ELSE 0.5 END AS pos FROM w)
SELECT district_name, metric, value,
       CASE WHEN metric IN ({", ".join(f"'{m}'" for m in sorted(_FLIPPED))}) THEN 1.0 - pos ELSE pos END AS position
FROM p
"""


def _format_sql(metric: str, value: str) -> str:
    count = (f"{metric} LIKE '%\\_rank' ESCAPE '\\' OR {metric} LIKE 'n\\_%' ESCAPE '\\' OR {metric} LIKE 'lfs\\_n\\_%' ESCAPE '\\'"
             f" OR {metric} IN ('lfs_weighted_women_16_plus', 'local_sample_rows')")
    percent = f"{metric} LIKE '%rate%' OR {metric} LIKE '%share%' OR {metric} LIKE '%percent%'"
    return (f"CASE WHEN {value} IS NULL THEN 'n/a' WHEN {count} THEN format('{{:,}}', CAST(round_even({value}, 0) AS BIGINT)) "
            f"WHEN {percent} THEN printf('%.1f', {value} * 100.0) || '%' ELSE printf('%.3f', {value}) END")


_FORMATTED_METRICS = ["policy_priority_score", "lfs_n_women_16_plus", "lfs_women_employment_rate",
                      "lfs_women_unemployment_rate", "lfs_women_labor_force_participation_rate",
                      "lfs_women_mean_monthly_cash_income", "lfs_labor_risk_score", "lfs_labor_risk_rank"]
METRIC_FORMATTING_SQL = f"""
WITH b AS (SELECT c.district_name, c.policy_priority_score, l.* EXCLUDE (district_name)
           FROM ({BASELINE_CORE_SQL}) c LEFT JOIN ({LABOR_DEDUPE_SQL}) l ON c.district_name = l.district_name),
long AS ({" UNION ALL ".join(f"SELECT district_name, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM b"
                              for m in _FORMATTED_METRICS)})
SELECT district_name, metric, value, {_format_sql('metric', 'value')} AS formatted FROM long
"""
