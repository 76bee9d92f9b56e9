import pytest
from pyspark.sql import functions as F

from equimap.plans.dashboard import (
    district_facets, district_filter, in_list, opportunity_view, recommended_actions,
    shared_hotspots, top_rows,
)
from equimap.plans.labor import dedupe_labor_rows
from equimap.plans.vulnerability import attach_labor


def test_shared_hotspots_and_fallback(spark):
    opp = spark.createDataFrame([(n, r) for r, n in enumerate(["Dravuni", "Kesolo", "Tumbara", "Velindo", "Ulbaro"], 1)],
                                "district_name string, opportunity_rank int")
    nut = spark.createDataFrame([(n, r) for r, n in enumerate(["Tumbara", "Dravuni", "Zarema", "Ulbaro"], 1)],
                                "district_name string, priority_rank long")
    got = [(r["position"], r["district_name"], r["shared"]) for r in shared_hotspots(opp, nut).collect()]
    assert got == [(1, "Dravuni", True), (2, "Tumbara", True), (3, "Ulbaro", True)]
    none = spark.createDataFrame([("Other", 1)], "district_name string, priority_rank long")
    got = [(r["district_name"], r["shared"]) for r in shared_hotspots(opp, none).collect()]
    assert got == [("Dravuni", False), ("Kesolo", False), ("Tumbara", False)]


def test_province_filter_all_or_list(spark):
    df = spark.createDataFrame([("East",), ("North",), ("West",), (None,)], "province_name string")
    for values, expected in [(["All"], 3), ([], 3), (["West"], 1)]:
        assert df.where(in_list("province_name", values)).count() == expected


def test_facets_per_province(spark):
    index = spark.createDataFrame([("West", "Tumbara", "High"), ("West", "Dravuni", "Very High"),
                                   ("West", "Dravuni", "Very High"), ("East", "Quenda", "Lower")],
                                  "province_name string, district_name string, vulnerability_tier string")
    household = spark.createDataFrame([("West", 10), ("West", None), ("East", 3)], "province_name string, n_women_15_49 long")
    got = {r["province_name"]: r for r in district_facets(index, household).collect()}
    assert got["West"]["districts"] == ["Dravuni", "Tumbara"] and got["West"]["max_sample"] == 10
    assert "North" not in got


def test_district_filter_sizes(spark):
    base = spark.createDataFrame([("West", "A", 10, 5), ("West", "B", None, 50), ("East", "C", 30, None)],
                                 "province_name string, district_name string, n_women_15_49 long, lfs_n_women_16_plus long")
    assert district_filter(base, provinces=["West", "North"]).count() == 2
    assert [r["district_name"] for r in district_filter(base.where("district_name <> 'B'"), min_women=20).collect()] == ["C"]
    with pytest.raises(Exception):
        district_filter(base, min_women=20).collect()


def test_labour_dedupe_and_attach(spark, gazetteer):
    ranked = spark.createDataFrame([
        ("East", "Dravuni", None, None, None, None, None, None, None, None, None, None, None, None, 1),
        ("West", "Dravuni", 554, 100.0, 500, 0.42, 0.48, 0.1, 0.9, 0.2, 1000.0, 900.0, 40.0, 0.61, 2),
        ("South", "Quenda", 500, 100.0, 500, 0.56, 0.47, 0.1, 0.9, 0.2, 1000.0, 900.0, 40.0, 0.5, 3)],
        "province_name string, district_name string, lfs_n_women_16_plus long, lfs_weighted_women_16_plus double, "
        "lfs_n_women_labor_rows long, lfs_women_employment_rate double, lfs_women_unemployment_rate double, "
        "lfs_women_out_of_labor_force_rate double, lfs_women_labor_force_participation_rate double, "
        "lfs_women_time_underemployment_rate double, lfs_women_mean_monthly_cash_income double, "
        "lfs_women_median_monthly_cash_income double, lfs_women_mean_usual_hours double, lfs_labor_risk_score double, "
        "lfs_labor_risk_rank int")
    deduped = {r["district_name"]: r for r in dedupe_labor_rows(ranked, gazetteer).collect()}
    assert set(deduped) == {"Dravuni", "Quenda"} and deduped["Dravuni"]["province_name_lfs"] == "West"
    base = spark.createDataFrame([("West", "Dravuni", 0.61), ("East", "Quenda", 0.3)],
                                 "province_name string, district_name string, opportunity_score double")
    joined = {r["district_name"]: r for r in attach_labor(base, dedupe_labor_rows(ranked, gazetteer)).collect()}
    assert joined["Dravuni"]["lfs_women_employment_rate"] == 0.42 and joined["Dravuni"]["province_name"] == "West"


def test_actions_keep_first_five(spark):
    row = spark.createDataFrame([(0.5, 0.5, 0.2, 0.5, 0.5, 0.9), (None, 0.1, 0.0, None, 0.0, 0.1)],
                                "policy_priority_score double, women_positive_rate double, no_edu_rate double, "
                                "stunting_rate double, poor_borderline_rate double, rural_share double")
    got = [r[0] for r in row.select(recommended_actions(row)).collect()]
    assert got[0] == ["food_security", "livelihoods", "literacy", "child_growth", "consumption_support"]
    assert got[1] == ["monitoring"]


def test_top_rows_positions(spark):
    df = spark.createDataFrame([(f"d{i}", float(i % 4)) for i in range(40)], "district_name string, s double")
    top = top_rows(df, [F.desc("s"), F.asc("district_name")], 15).collect()
    assert [r["position"] for r in top] == list(range(1, 16)) and top[0]["district_name"] == "d11"


def test_opportunity_view_null_size_is_an_error(spark):
    ranked = spark.createDataFrame([("West", "A", None, 0.1, 0.2, 0.3, 1)],
                                   "province_name string, district_name string, n_women long, women_positive_rate double, "
                                   "predicted_positive_rate double, opportunity_score double, opportunity_rank int")
    with pytest.raises(Exception):
        opportunity_view(ranked).collect()


def test_screen_totals(spark):
    from equimap.plans.dashboard import screen_totals

    rows = spark.createDataFrame([("A", 10, 0.2), ("B", None, 0.4)], "district_name string, n_women long, rate double")
    out = screen_totals(rows, "n_women", ["rate"]).first()
    assert out["districts"] == 2 and out["total_n_women"] == 10 and abs(out["mean_rate"] - 0.3) < 1e-12


def test_brief_sections(spark):
    from equimap.plans.briefs import district_briefs, evidence_rows

    base = {"province_name": "West", "district_name": "Dravuni", "n_women_15_49": 120, "women_positive_rate": 0.4,
            "no_edu_rate": 0.2, "rural_share": 0.85, "opportunity_score": 0.52, "opportunity_rank": 1,
            "fi_modsev_rate": 0.42, "poor_borderline_rate": 0.44, "stunting_rate": 0.62, "policy_priority_score": 0.41,
            "priority_rank": 2, "lfs_n_women_16_plus": 554, "lfs_women_employment_rate": 0.42,
            "lfs_women_unemployment_rate": 0.16, "lfs_women_labor_force_participation_rate": 0.58,
            "lfs_women_time_underemployment_rate": 0.48, "lfs_women_mean_monthly_cash_income": 28925.43,
            "lfs_labor_risk_score": 0.72, "lfs_labor_risk_rank": 3, "local_sample_rows": None,
            "local_avg_households_surveyed": None, "local_avg_women_service_access_rate": None,
            "local_avg_nutrition_screen_positive_rate": None, "local_avg_safe_water_access_rate": None}
    schema = ", ".join(f"{k} {'string' if k.endswith('_name') else 'long' if k.startswith(('n_', 'lfs_n_', 'local_sample')) or k.endswith('_rank') else 'double'}"
                       for k in base)
    with_labour = spark.createDataFrame([tuple(base.values())], schema)
    brief = district_briefs(with_labour, "2025-01-01").first()
    assert brief["slug"] == "dravuni" and "## Labour market" in brief["brief"]
    assert "28925.430" in brief["brief"] and "## Local field data" not in brief["brief"]
    assert "Household opportunity rank: 1 of 1" in brief["brief"]
    labour_cols = [k for k in base if k.startswith("lfs_")]
    without = with_labour.select(*[(F.lit(None).cast("double" if "rate" in c or "income" in c or "score" in c else "long")
                                    .alias(c) if c in labour_cols else F.col(c)) for c in base])
    assert "## Labour market" not in district_briefs(without, "2025-01-01").first()["brief"]
    evidence = {r["metric"]: r for r in evidence_rows(with_labour).collect()}
    assert {r["section"] for r in evidence.values()} == {"priority", "baseline", "labour"}
    assert (evidence["opportunity_rank"]["value"], evidence["priority_rank"]["formatted"]) == (1, "2")
    assert "both" in evidence["callout"]["formatted"] and evidence["stunting_rate"]["position"] is None
    assert evidence["policy_priority_score"]["position"] == 0.5  # the only district
