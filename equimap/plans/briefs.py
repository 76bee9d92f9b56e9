"""What should be done in each district? Briefs and the evidence behind them.

Every district gets a Markdown brief built from its baseline row, labour
indicators, recommended actions and local field data. Briefs are built as
column expressions over the district table, all districts at once, and
written with one folder per district slug.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import format_metric
from ..functions.text import slugify
from ..sources.tables import read_table
from .dashboard import CONCERN_METRICS, hotspot_reason, place_in_range, recommended_actions
from .field_data import field_district_summary, field_upload_latest_at
from .vulnerability import attach_labor, combined_baseline_at, labor_districts_at

# Display names of metrics in briefs and evidence rows.
METRIC_LABELS = {
    "opportunity_rank": "Household opportunity rank",
    "priority_rank": "Nutrition priority rank",
    "n_women_15_49": "Women aged 15-49 in the household sample",
    "women_positive_rate": "Share of women in poorer households",
    "no_edu_rate": "Share of women without schooling",
    "rural_share": "Share of women living in rural areas",
    "opportunity_score": "Household opportunity score",
    "fi_modsev_rate": "Moderate or severe food insecurity",
    "poor_borderline_rate": "Poor or borderline food consumption",
    "stunting_rate": "Child stunting",
    "policy_priority_score": "Nutrition policy priority score",
    "lfs_n_women_16_plus": "Women 16+ in the labour sample",
    "lfs_women_employment_rate": "Women's employment rate",
    "lfs_women_unemployment_rate": "Women's unemployment rate",
    "lfs_women_labor_force_participation_rate": "Women's labour-force participation",
    "lfs_women_time_underemployment_rate": "Women's time-related underemployment",
    "lfs_women_mean_monthly_cash_income": "Women's mean monthly cash income",
    "lfs_labor_risk_score": "Labour-market risk score",
    "lfs_labor_risk_rank": "Labour-market risk rank",
    "local_sample_rows": "Field rows received",
    "local_avg_households_surveyed": "Households surveyed per field row",
    "local_avg_women_service_access_rate": "Women's access to services (field)",
    "local_avg_nutrition_screen_positive_rate": "Positive nutrition screens (field)",
    "local_avg_safe_water_access_rate": "Access to safe water (field)",
}
BASELINE_METRICS = ["n_women_15_49", "women_positive_rate", "no_edu_rate", "rural_share", "opportunity_score",
                    "fi_modsev_rate", "poor_borderline_rate", "stunting_rate", "policy_priority_score"]
LABOR_METRICS = ["lfs_n_women_16_plus", "lfs_women_employment_rate", "lfs_women_unemployment_rate",
                 "lfs_women_labor_force_participation_rate", "lfs_women_time_underemployment_rate",
                 "lfs_women_mean_monthly_cash_income", "lfs_labor_risk_score", "lfs_labor_risk_rank"]
LOCAL_METRICS = ["local_sample_rows", "local_avg_households_surveyed", "local_avg_women_service_access_rate",
                 "local_avg_nutrition_screen_positive_rate", "local_avg_safe_water_access_rate"]
RANKS = ["opportunity_rank", "priority_rank"]
CALLOUT_TEXT = {
    "both": "Among the first districts for both household poverty and nutrition.",
    "nutrition": "Among the first districts for nutrition.",
    "opportunity": "Among the first districts for household poverty.",
    "neither": "Among the first districts of neither ranking.",
}
ACTION_TEXT = {
    "food_security": "Prioritise food-security support for women-led households.",
    "livelihoods": "Expand livelihood and income programmes for women.",
    "literacy": "Offer adult literacy and second-chance schooling for women.",
    "child_growth": "Strengthen child-growth monitoring and feeding counselling.",
    "consumption_support": "Support household food consumption through transfers or vouchers.",
    "outreach": "Plan mobile outreach to reach women in rural areas.",
    "monitoring": "Keep monitoring the district; no threshold is currently exceeded.",
}


def brief_inputs(baseline: DataFrame, labor: DataFrame, local: DataFrame) -> DataFrame:
    """One row per baseline district with labour and local field columns attached."""
    with_labor = attach_labor(baseline, labor)
    right = local.withColumnsRenamed({"district_name": "_f_district", "province_name": "_f_province"})
    cond = with_labor["district_name"].eqNullSafe(right["_f_district"]) & with_labor["province_name"].eqNullSafe(
        right["_f_province"])
    return with_labor.join(right, cond, "left").drop("_f_district", "_f_province")


def _line(metric: str) -> Column:
    return F.concat(F.lit(f"- {METRIC_LABELS[metric]}: "), format_metric(F.lit(metric), F.col(metric)))


def _rank_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))


def brief_markdown(df: DataFrame, generated_at: str) -> Column:
    """The brief of each row as one Markdown text."""
    ranked_total = F.col("_ranked_total")
    actions = recommended_actions(df)
    action_lines = F.array_join(F.transform(actions, lambda a: F.concat(F.lit("- "), F.coalesce(
        F.create_map(*[x for k, v in ACTION_TEXT.items() for x in (F.lit(k), F.lit(v))])[a], a))), "\n")
    has_labor = F.greatest(*[F.col(c).isNotNull() for c in LABOR_METRICS[:5]])
    has_local = F.coalesce(F.col("local_sample_rows"), F.lit(0)) > 0
    sections = [
        F.concat(F.lit("# District brief: "), F.coalesce(F.col("district_name"), F.lit("Unknown"))),
        F.concat(F.lit("Generated: "), F.lit(generated_at)),
        F.concat(F.lit("Province: "), F.coalesce(F.col("province_name"), F.lit("n/a"))),
        F.concat(F.lit("Household opportunity rank: "), _rank_text("opportunity_rank"), F.lit(" of "),
                 ranked_total.cast("string")),
        F.concat(F.lit("Nutrition priority rank: "), _rank_text("priority_rank")),
        F.lit("## Core indicators"),
        F.array_join(F.array(*[_line(m) for m in BASELINE_METRICS if m != "opportunity_score"]), "\n"),
        F.when(has_labor, F.concat(F.lit("## Labour market\n"),
                                    F.array_join(F.array(*[_line(m) for m in LABOR_METRICS[1:7]]), "\n"))),
        F.concat(F.lit("## Recommended actions\n"), action_lines),
        F.when(has_local, F.concat(F.lit("## Local field data\n"),
                                    F.array_join(F.array(*[_line(m) for m in LOCAL_METRICS]), "\n"))),
        F.lit("## Sources\nHousehold survey, nutrition survey, labour-force survey"
              " and partner field uploads, as processed by this library."),
    ]
    return F.concat_ws("\n\n", *sections)


def district_briefs(inputs: DataFrame, generated_at: str) -> DataFrame:
    """district_name, province_name, slug and the Markdown brief, one row per district."""
    total = inputs.agg(F.count("opportunity_rank").alias("_ranked_total"))
    with_total = inputs.crossJoin(F.broadcast(total))
    return with_total.select("district_name", "province_name", slugify("district_name").alias("slug"),
                             brief_markdown(with_total, generated_at).alias("brief"))


def run_time() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def _inputs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    local = field_district_summary(field_upload_latest_at(spark, data_dir), read_table(spark, data_dir, "gazetteer"))
    return brief_inputs(combined_baseline_at(spark, data_dir), labor_districts_at(spark, data_dir), local)


def district_briefs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_briefs(_inputs_at(spark, data_dir), run_time())


def evidence_rows(inputs: DataFrame) -> DataFrame:
    """Per district: section, metric, label, value, display text and concern position of each metric.

    Both ranks, the callout drawn from them and the baseline metrics always;
    labour metrics when the district has labour data; local field metrics
    when field rows matched it. ``position`` says where the value lies
    between the least (0) and the most concerning district (1); it is null
    for metrics that have no better or worse.
    """
    def entry(section: str, item: int, metric: str, label: str, value: Column, text: Column, position: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"), F.lit(metric).alias("metric"),
                        F.lit(label).alias("label"), value.cast("double").alias("value"), text.alias("formatted"),
                        position.cast("double").alias("position"))

    bounds = inputs.agg(*[f(F.col(m).cast("double")).alias(f"_{f.__name__}_{m}") for m in CONCERN_METRICS for f in (F.min, F.max)])
    inputs = inputs.crossJoin(F.broadcast(bounds))  # one row
    texts = F.create_map(*[F.lit(x) for pair in CALLOUT_TEXT.items() for x in pair])
    entries = [entry("priority", k, m, METRIC_LABELS[m], F.col(m), _rank_text(m), F.lit(None)) for k, m in enumerate(RANKS)]
    entries.append(entry("priority", len(RANKS), "callout", "Priority callout", F.lit(None), texts[hotspot_reason()], F.lit(None)))
    for section, metrics in (("baseline", BASELINE_METRICS), ("labour", LABOR_METRICS), ("local", LOCAL_METRICS)):
        for item, m in enumerate(metrics):
            position = place_in_range(F.col(m).cast("double"), F.col(f"_min_{m}"), F.col(f"_max_{m}"),
                                      F.lit(CONCERN_METRICS[m])) if m in CONCERN_METRICS else F.lit(None)
            entries.append(entry(section, item, m, METRIC_LABELS[m], F.col(m), format_metric(F.lit(m), F.col(m)), position))
    has_labor = F.greatest(*[F.col(c).isNotNull() for c in LABOR_METRICS[:5]])
    has_local = F.coalesce(F.col("local_sample_rows"), F.lit(0)) > 0
    long = inputs.select("province_name", "district_name", has_labor.alias("_labor"), has_local.alias("_local"),
                         F.inline(F.array(*entries)))
    kept = long.where(F.col("section").isin("priority", "baseline") | ((F.col("section") == "labour") & F.col("_labor"))
                      | ((F.col("section") == "local") & F.col("_local")))
    return kept.drop("_labor", "_local")


def evidence_table_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence_rows(_inputs_at(spark, data_dir))


def export_briefs(inputs: DataFrame, out_dir: str, generated_at: str) -> DataFrame:
    """Write every brief and baseline row into one folder per district slug."""
    briefs = district_briefs(inputs, generated_at)
    briefs.select("slug", "brief").write.mode("overwrite").partitionBy("slug").text(f"{out_dir}/briefs")
    inputs.withColumn("slug", slugify("district_name")).write.mode("overwrite").partitionBy("slug").option(
        "header", True).csv(f"{out_dir}/baseline_rows")
    return briefs.groupBy("slug").agg(F.count("*").alias("rows"))


def brief_export_at(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..session import scratch_folder

    return export_briefs(_inputs_at(spark, data_dir), scratch_folder(spark, "briefs"), run_time())
