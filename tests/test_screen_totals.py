"""Headline figures of the district screens."""

import os

from pyspark.sql import functions as F

from equimap.plans.dashboard import headline, screen_totals_at
from equimap.plans.vulnerability import nutrition_district_clean_at


def test_headline_leaves_out_rows_without_province_or_sample(spark):
    rows = spark.createDataFrame(
        [("East", 10, 1, 0.2), ("West", 30, None, None), (None, 50, 5, 0.9), ("West", None, 7, 0.9)],
        "province string, n long, children long, rate double")
    row = headline("nutrition", rows, "province", "n", ["rate"], children="children").first()
    assert (row["districts"], row["total_sample"], row["total_children"]) == (2, 40, 1)
    assert row["means"] == {"rate": 0.2} and row["mean_opportunity_score"] is None


def test_headline_of_an_empty_screen(spark):
    rows = spark.createDataFrame([], "province string, n long, rate double")
    row = headline("labour", rows, "province", "n", ["rate"], score="rate").first()
    assert row.asDict() == {"screen": "labour", "districts": 0, "total_sample": 0, "total_children": None,
                            "means": {"rate": None}, "mean_opportunity_score": None}


def test_screens_of_the_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = {r["screen"]: r for r in screen_totals_at(spark, folder).collect()}
    assert set(rows) == {"opportunity", "labour", "nutrition"}
    nutrition = nutrition_district_clean_at(spark, folder).where(
        "province_name_cfsva IS NOT NULL AND n_mothers IS NOT NULL").agg(F.sum("n_children"), F.avg("stunting_rate")).first()
    assert rows["nutrition"]["total_children"] == nutrition[0]
    assert abs(rows["nutrition"]["means"]["stunting_rate"] - nutrition[1]) < 1e-9
    assert 0 < rows["opportunity"]["mean_opportunity_score"] < 1
    assert len(rows["labour"]["means"]) == 6
