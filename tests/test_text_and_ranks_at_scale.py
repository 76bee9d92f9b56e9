"""Text survives writing and reading, ranks hold over many partitions, coefficients sit on their terms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from equimap.operators.model import build_design, fit_logistic
from equimap.operators.quantiles import exact_median
from equimap.operators.ranking import rank_rows
from equimap.sources.sinks import write_table


def test_written_tables_keep_spaces(spark, tmp_path):
    write_table(spark.createDataFrame([(" West ",), ("West",)], "label string"), str(tmp_path / "w"))
    text = spark.read.option("header", True).csv(str(tmp_path / "w"))
    assert {r.label for r in text.collect()} == {" West ", "West"}


@pytest.mark.parametrize("ranges", [None, 2000])
def test_ranks_over_many_partitions(spark, ranges):
    df = spark.range(20_000).select("id", ((F.col("id") * 7919) % 20_011).cast("double").alias("score"))
    rows = rank_rows(df, "score", tiebreak=["id"], ranges=ranges).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 20_001))
    assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))


def test_null_scores_have_no_rank_when_left_out(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0), ("c", 2.0), ("d", 2.0)], "k string, score double")
    ranked = {r.k: r["rank"] for r in rank_rows(df, "score", tiebreak=["k"], rank_nulls=False).collect()}
    assert ranked == {"a": None, "b": 3, "c": 1, "d": 2}


def test_coefficients_of_two_text_features(spark):
    rng = np.random.default_rng(3)
    rows = [(str(rng.choice(["p", "q", "r"])), str(rng.choice(["x", "y", "z"])), float(rng.normal())) for _ in range(300)]
    rows = [(*r, int(rng.random() < 1 / (1 + np.exp(-(r[2] + 2 * (r[0] == "q") - 2 * (r[1] == "z")))))) for r in rows]
    df = spark.createDataFrame(rows, "first string, second string, amount double, target int")
    fitted = fit_logistic(df, "target", ["first", "second", "amount"])
    terms = {r.term: r.coefficient for r in fitted.coefficients(spark).collect()}
    assert len(terms) == 1 + fitted.model.numFeatures == 8
    # The probability that the terms give by hand is the one the model reports.
    plan = fitted.plan
    scored = fitted.score(df).select("first", "second", "amount", "probability").collect()
    for r in scored[:50]:
        z = (terms["intercept"] + terms[f"first={r['first']}"] + terms[f"second={r.second}"]
             + terms["amount"] * (r.amount - plan.means["amount"]) / plan.scales["amount"])
        assert abs(1 / (1 + np.exp(-z)) - r.probability) < 1e-9
    unseen = build_design(spark.createDataFrame([("new", "x", 0.0)], "first string, second string, amount double"), plan)
    assert unseen.first()["features"].toArray()[1:].sum() == 1


def test_median_leaves_the_values_in_place(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("v"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = exact_median(df, ["g"], "v")
        assert "SortMergeJoin" not in result._jdf.queryExecution().executedPlan().toString()
        assert {r.g: r["median"] for r in result.collect()} == {0: 2499.0, 1: 2500.0, 2: 2499.5}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
