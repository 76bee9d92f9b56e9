import numpy as np
import pytest

from equimap.plans import field_corrections, microdata
from equimap.plans.small_areas import sector_estimates, true_variance
from equimap.sources.tables import SCHEMAS


def test_variance_between_areas_explains_their_spread():
    rates, errors, sectors = np.array([0.1, 0.5, 0.9]), np.array([0.01, 0.02, 0.005]), np.array([2.0, 1.0, 3.0])
    variance, mean = true_variance(rates, errors, sectors)
    weight = sectors / (variance + errors)
    assert mean == pytest.approx((weight * rates).sum() / weight.sum())
    assert (weight * (rates - mean) ** 2).sum() == pytest.approx(sectors.sum() - 1)
    assert true_variance(rates, errors * 100, sectors)[0] == 0


def test_small_sectors_borrow_from_their_district(spark, gazetteer):
    # Made-up answers: (district, sector, women, of these with the outcome).
    given = [("Dravuni", "a", 40, 36), ("Dravuni", "b", 40, 4), ("Dravuni", "c", 2, 2), ("Quenda", "a", 3, 1),
             ("Obrano", "a", 2, 2), ("Obrano", "b", 1, 1)]
    women = [(district, sector, int(i < hits)) for district, sector, n, hits in given for i in range(n)]
    respondents = [(i, None, d, s, "Female", 30, None) for i, (d, s, _) in enumerate(women)]
    respondents += [respondents[0], (900, None, "Quenda", None, "f", 30, None), (901, None, "Quenda", "a", "male", 30, None)]
    attributes = [(i, None, None, None, t) for i, (_, _, t) in enumerate(women)] + [(900, None, None, None, 1), (901, None, None, None, 1)]
    frames = [spark.createDataFrame(rows, SCHEMAS[t]) for rows, t in (
        (respondents, "respondents"), (attributes, "respondent_attributes"))]
    found = {(r["district_name"], r["sector"]): r for r in sector_estimates(*frames, gazetteer).collect()}
    assert {k: r["n_women"] for k, r in found.items()} == {(d, s): n for d, s, n, _ in given}
    assert found["Quenda", "a"]["estimated_rate"] == pytest.approx(1 / 3)
    assert found["Obrano", "a"]["estimated_rate"] == found["Obrano", "b"]["estimated_rate"] == 1
    large, small = found["Dravuni", "a"], found["Dravuni", "c"]
    assert 0.5 < small["estimated_rate"] < 1
    assert abs(large["estimated_rate"] - large["women_target_rate"]) < 1 - small["estimated_rate"]
    assert sector_estimates(frames[0].limit(0), frames[1], gazetteer).isEmpty()


def test_release_job_hides_everybody_among_others(spark, small_dir, tmp_path):
    report = microdata.run_release_job(spark, small_dir, str(tmp_path))
    written = spark.read.option("header", True).csv(str(tmp_path / "microdata_release"))
    assert "resp_id" not in written.columns and written.count() == report["released"]
    assert report["withheld"] == report["respondents"] - report["released"] >= 0
    assert microdata.exposed(written).isEmpty()


def test_suggestions_need_one_whole_name(spark, gazetteer):
    labels = ["Quenda town", "north of ulbaro", "Amberu or Quenda", "Quendas", "", "  "]
    found = field_corrections.suggest_districts(spark.createDataFrame([(x,) for x in labels], "value string"), gazetteer)
    assert dict(map(tuple, found.collect())) == {"Quenda town": "Quenda", "north of ulbaro": "Ulbaro"}


def test_each_partner_gets_a_sheet(spark, small_dir, tmp_path):
    field_corrections.run_correction_job(spark, small_dir, str(tmp_path))
    sheets = [list(folder.glob("*.csv")) for folder in (tmp_path / "field_corrections").glob("partner_id=*")]
    assert sheets and all(len(files) == 1 for files in sheets)
