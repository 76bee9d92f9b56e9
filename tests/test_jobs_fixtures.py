import math

import pytest

from equimap.plans.visibility import visibility_table
from equimap.plans.vulnerability import vulnerability_index


@pytest.fixture(scope="module")
def visibility_rows(spark):
    rows = []
    for i in range(80):
        rows.append(("Capital City", "Halende", ["Nodara", "Kelimo", "Halende", "Tasvi"][i % 4],
                     "male" if i % 3 == 0 else "female", 1000 + 12 * i,
                     "secondary" if i % 2 == 0 else "higher", 0 if i % 4 == 0 else 1))
    return spark.createDataFrame(rows, "province string, district string, sector string, gender string, "
                                       "income long, education_level string, finance_access long")


def test_sector_visibility_values(visibility_rows):
    out = visibility_table(visibility_rows, gender_column="gender", locations=["province", "district", "sector"],
                           min_women_count=10, min_feature_count=3, trust_threshold=0.65)
    got = {r["sector"]: r for r in out.collect()}
    assert got["Kelimo"]["n_total"] == 20 and got["Kelimo"]["n_women"] == 14
    assert math.isclose(got["Kelimo"]["visibility_score"], 0.82)
    for s in ("Tasvi", "Halende", "Nodara"):
        assert got[s]["n_women"] == 13 and math.isclose(got[s]["visibility_score"], 0.79)
    assert all(r["trusted"] and math.isclose(r["trust_score"], 1.0) for r in got.values())


def test_district_visibility_values(visibility_rows):
    out = visibility_table(visibility_rows.drop("sector"), gender_column="gender", locations=["province", "district"],
                           min_women_count=10, min_feature_count=3, trust_threshold=0.65).first()
    assert out["n_total"] == 80 and out["n_women"] == 53
    assert math.isclose(out["women_share"], 0.6625) and math.isclose(out["visibility_score"], 0.7975)


def test_group_without_women(spark):
    rows = [("a", "male", 1, 2, 3, 4, 5, 6, 7, 8)] * 3
    df = spark.createDataFrame(rows, "loc string, gender string, f1 int, f2 int, f3 int, f4 int, f5 int, f6 int, "
                                     "f7 int, f8 int")
    out = visibility_table(df, gender_column="gender", locations=["loc"], validate=False).first()
    assert math.isclose(out["trust_score"], 0.25) and math.isclose(out["visibility_score"], 0.10)


def test_unknown_cohort_label_raises(visibility_rows):
    with pytest.raises(ValueError, match="No rows matched women_values"):
        visibility_table(visibility_rows, gender_column="gender", locations=["district"], women_values=["nobody"])


def test_two_district_vulnerability(spark):
    household = spark.createDataFrame(
        [("West", "Dravuni", 400, 0.70, 0.20, 0.85, 0.52, 1), ("East", "Quenda", 390, 0.30, 0.10, 0.65, 0.31, 20)],
        "province_name string, district_name string, n_women_15_49 long, women_positive_rate double, "
        "no_edu_rate double, rural_share double, opportunity_score double, opportunity_rank int")
    nutrition = spark.createDataFrame(
        [("Dravuni", 220, 137, 0.42, 0.44, 0.62, 0.09, 0.01, 0.41, 2, "West"),
         ("Quenda", 200, 140, 0.20, 0.24, 0.25, 0.05, 0.04, 0.21, 18, "East")],
        "district_name string, n_mothers long, n_children long, fi_modsev_rate double, poor_borderline_rate double, "
        "stunting_rate double, underweight_rate double, wasting_rate double, policy_priority_score double, "
        "priority_rank long, province_name_cfsva string")
    labor = spark.createDataFrame(
        [("Dravuni", "West", 0.16, 0.55, 0.48, 28000.0), ("Quenda", "East", 0.09, 0.45, 0.30, 45000.0)],
        "district_name string, province_name_lfs string, lfs_women_unemployment_rate double, "
        "lfs_women_out_of_labor_force_rate double, lfs_women_time_underemployment_rate double, "
        "lfs_women_mean_monthly_cash_income double")
    gaz = spark.createDataFrame([(31, "Dravuni", 3, "West"), (51, "Quenda", 5, "East")],
                                "district_code int, district_name string, province_code int, province_name string")
    out = {r["district_name"]: r for r in vulnerability_index(household, nutrition, labor, gaz).collect()}
    assert math.isclose(out["Dravuni"]["vulnerability_index"], 0.93)
    assert math.isclose(out["Quenda"]["vulnerability_index"], 0.07, abs_tol=1e-12)
    assert out["Dravuni"]["vulnerability_rank"] == 1 and out["Dravuni"]["vulnerability_tier"] == "Very High"
    assert out["Quenda"]["vulnerability_tier"] == "Moderate"
    assert math.isclose(out["Dravuni"]["nutrition_risk_index"], 0.8)
