"""Population estimates, nutrition scores, files with free columns and the gender audit, on small made-up inputs."""

import numpy as np
import pandas as pd
import pytest

from equimap.operators.design import group_means, unit_sums
from equimap.plans.field_files import run_field_files_job
from equimap.plans.nutrition import nutrition_scores, run_nutrition_job
from equimap.plans.population import run_population_job
from equimap.sources.sinks import read_json_summary, with_preview, write_json_rows
from pyspark.sql import functions as F


def plain_error(rows, group):
    """Linearised standard error of the weighted mean, from the residual sums of every sampling unit."""
    inside = (rows["g"] == group) & rows["y"].notna()
    w, y = rows["weight"][inside], rows["y"][inside]
    z = pd.Series(0.0, rows.index)
    z[inside] = w * (y - (w * y).sum() / w.sum()) / w.sum()
    sums = z.groupby([rows["stratum"], rows["psu_id"]]).sum()
    variance = sum(len(s) * s.var(ddof=1) for _, s in sums.groupby(level=0) if len(s) > 1)
    return (w * y).sum() / w.sum(), np.sqrt(variance)


def test_errors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"g": rng.choice(["a", "b", None], 400), "stratum": rng.integers(0, 6, 400), "weight": rng.uniform(1, 9, 400),
                         "y": np.where(rng.random(400) < 0.1, np.nan, rng.integers(0, 2, 400))})
    rows["psu_id"] = rows["stratum"] * 10 + rng.integers(0, 4, 400) * (rows["stratum"] > 0)  # stratum 0 has one unit
    df = spark.createDataFrame(rows).withColumn("y", F.nanvl("y", F.lit(None)))
    found = group_means(unit_sums(df, ["g"], {"p": F.col("y")}), ["g"], ["p"]).collect()
    assert len(found) == 2
    for r in found:
        assert (r.p, r.p_se) == pytest.approx(plain_error(rows, r.g), rel=1e-9)
    doubled = df.withColumn("weight", F.col("weight") * 2)
    again = group_means(unit_sums(doubled, ["g"], {"p": F.col("y")}), ["g"], ["p"]).collect()
    assert sorted(r.p_se for r in again) == pytest.approx(sorted(r.p_se for r in found))


def test_population_job_reports_missing_weights(spark, small_dir, tmp_path):
    report = run_population_job(spark, small_dir, str(tmp_path))
    people = spark.read.parquet(f"{small_dir}/respondents.parquet").select("resp_id").distinct().count()
    assert report["n_respondents"] == people and report["without_design"] > 0
    assert spark.read.option("header", True).csv(str(tmp_path / "population_estimates")).count() == 30


def test_nutrition_scores_of_odd_records(spark, gazetteer):
    mothers = spark.createDataFrame([
        (1, "OBRANO", " Severely food insecure ", "Acceptable"), (1, "OBRANO", " Severely food insecure ", "Acceptable"),
        (2, "District of Obrano", "Food secure", ""), (3, None, "Food secure", "Poor"), (4, "nowhere", None, None)],
        "mother_id long, S0_D_Dist string, food_security string, consumption_group string")
    children = spark.createDataFrame([
        (1, 1, 9, -2.5, 0.0, 99.99), (1, 1, 9, -2.5, 0.0, 99.99), (2, 2, 9, -2.0, float("nan"), None), (3, 3, 9, -3.0, 0.0, 0.0),
        (4, None, 9, -3.0, 0.0, 0.0)],
        "child_id long, mother_id long, age_months int, height_age_z double, weight_age_z double, weight_height_z double")
    rows = {r.district_name: r for r in nutrition_scores(mothers, children, gazetteer).collect()}
    o, n = rows["Obrano"], rows["Nowhere"]
    assert (o.n_mothers, o.n_children, o.fi_modsev_rate, o.poor_borderline_rate, o.stunting_rate, o.underweight_rate, o.wasting_rate) == (
        2, 2, 0.5, 0.0, 0.5, 0.0, None)
    assert o.policy_priority_score == 0.25 and o.priority_rank == 1
    assert (n.n_mothers, n.n_children, n.policy_priority_score, n.priority_rank) == (1, 0, None, 2)


def test_nutrition_table_feeds_the_other_jobs(spark, small_dir, tmp_path):
    from equimap.plans.vulnerability import clean_nutrition
    from equimap.sources.tables import read_table

    summary = run_nutrition_job(spark, small_dir, str(tmp_path))
    cleaned = clean_nutrition(read_table(spark, str(tmp_path), "nutrition_districts"), read_table(spark, small_dir, "gazetteer"))
    assert cleaned.count() == summary["n_districts"]
    assert cleaned.where("priority_rank = 1").first()["district_name"] == summary["top_district"]


@pytest.fixture
def drop_folder(tmp_path):
    """Partner files made up for the test."""
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "a.csv").write_text('\ufeffrate, District_Name ,note,rate,\n0.5,Obrano,"x, ""y""",9,\n1.5, obrano district,,8,\nbad,Nowhere,z\n', "utf-8")
    (folder / "b.CSV").write_text('area,"Home District, typed",people\nr,AMBERU,10\nr,Quenda,20\nr,Quenda,\n')
    (folder / "c.csv").write_text("x,y\nfar,1\n")
    (folder / "d.csv").write_text("district,v\n")
    return folder


def test_free_columns(spark, drop_folder, gazetteer, tmp_path):
    found = run_field_files_job(spark, str(drop_folder), gazetteer, str(tmp_path / "out"))
    assert {tuple(r) for r in found.averages.collect()} == {
        ("a", " District_Name ", "rate", "Obrano", 2, 1.0), ("b", "Home District, typed", "people", "Amberu", 1, 10.0),
        ("b", "Home District, typed", "people", "Quenda", 2, 20.0)}
    assert {tuple(r) for r in found.left_out_columns.collect()} == {
        ("a", "note", "no numeric value"), ("a", "rate", "repeated name"), ("b", "area", "no numeric value"), ("d", "v", "no numeric value")}
    assert {tuple(r) for r in found.unmatched_labels.collect()} == {("a", "Nowhere", 1), ("c", "far", 1)}
    assert {tuple(r) for r in found.unmatched_files.collect()} == {("c", 1), ("d", 0)}


def test_previews_come_back_as_written(spark, tmp_path):
    table = spark.createDataFrame([(' "É" \t', 2, None), (None, 1, 0.5), ("x", 3, 1.0)], "name string, rank int, score double")
    summary = spark.createDataFrame([(3, None)], "n int, note string")
    for top_n, names in ((2, [None, ' "É" \t']), (9, [None, ' "É" \t', "x"]), (0, []), (-1, [])):
        shown = with_preview(summary, table, [F.col("rank")], top_n)
        write_json_rows(shown, str(tmp_path / "summary"))
        back = read_json_summary(spark, str(tmp_path / "summary"), shown.schema).first()
        assert [r.name for r in back.top_preview] == names and back.note is None
        assert '"note":null' in "".join(p.read_text() for p in (tmp_path / "summary").glob("part-*"))
