import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equimap.operators.model import (
    classification_metrics, fit_feature_plan, fit_logistic, resolve_positive_class, split_quotas, stratified_split,
)


def _newton_logistic(X, y, w, penalty=1.0):
    """Reference solve of sum w*logloss + ||beta||^2 / 2 (intercept unpenalised)."""
    n, d = X.shape
    Xb = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1) / penalty
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) + reg @ beta
        hess = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.fixture(scope="module")
def model_rows(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        age = rng.randint(15, 70) if i % 17 else None
        income = rng.random() * 1000 if i % 13 else None
        region = rng.choice(["north", "south", "east", None])
        y = 1 if (age or 40) / 70 + (income or 500) / 1000 + (0.4 if region == "north" else 0) + rng.random() > 1.6 else 0
        rows.append((i, age, income, region, y))
    return spark.createDataFrame(rows, "id long, age int, income double, region string, target long"), rows


def test_logistic_matches_numpy(spark, model_rows):
    df, rows = model_rows
    fm = fit_logistic(df, "target", ["age", "income", "region"])
    plan = fm.plan
    # Rebuild the design in NumPy from the fitted plan.
    X, y = [], []
    for _, age, income, region, t in rows:
        a = (age if age is not None else plan.fills["age"]) - plan.means["age"]
        b = (income if income is not None else plan.fills["income"]) - plan.means["income"]
        r = region if region is not None else plan.fills["region"]
        X.append([a / plan.scales["age"], b / plan.scales["income"], *[1.0 if r == c else 0.0 for c in plan.categories["region"]]])
        y.append(t)
    X, y = np.array(X), np.array(y, dtype=float)
    counts = {c: (y == c).sum() for c in (0.0, 1.0)}
    w = np.array([len(y) / (2 * counts[v]) for v in y])
    beta = _newton_logistic(X, y, w)
    coefs = {r["term"]: r["coefficient"] for r in fm.coefficients(spark).collect()}
    assert math.isclose(coefs["intercept"], beta[0], abs_tol=1e-4)
    for term, value in zip(plan.terms, beta[1:]):
        assert math.isclose(coefs[term], value, abs_tol=1e-4), term
    # Probabilities match too.
    scored = fm.score(df, 1, probability_col="p").orderBy("id").collect()
    ref = 1 / (1 + np.exp(-(beta[0] + X @ beta[1:])))
    assert max(abs(r["p"] - q) for r, q in zip(scored, ref)) < 1e-4


def test_feature_plan_statistics(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, None), (None, "a")], "x double, t string")
    plan = fit_feature_plan(df, ["x"], ["t"])
    assert plan.fills["x"] == 2.5 and plan.fills["t"] == "a" and plan.categories["t"] == ["a", "b"]
    filled = np.array([1, 2, 3, 4, 2.5])
    assert math.isclose(plan.means["x"], filled.mean()) and math.isclose(plan.scales["x"], filled.std())


def test_positive_class_rules():
    assert resolve_positive_class(["0", "1"]) == "1"
    assert resolve_positive_class(["no", "Yes"]) == "Yes"
    assert resolve_positive_class(["a", "b"]) == "b"
    with pytest.raises(ValueError, match="positive_class must be provided"):
        resolve_positive_class(["low", "medium", "high"])
    with pytest.raises(ValueError):
        resolve_positive_class(["0", "1"], "2")


def test_stratified_split_quotas_and_repeatability(spark):
    rows = [(i, i % 3 == 0 and 1 or 0, "x" if i % 5 else "y") for i in range(1003)]
    rows += rows[:7]  # exact copies
    df = spark.createDataFrame(rows, "id long, target long, g string")
    a = stratified_split(df, "target", seed=42)
    counts = {r["target"]: (r["n"], r["t"]) for r in a.groupBy("target").agg(
        F.count("*").alias("n"), F.count_if("is_test").alias("t")).collect()}
    total = sum(n for n, _ in counts.values())
    assert sum(t for _, t in counts.values()) == math.ceil(0.2 * total)
    for n, t in counts.values():
        assert abs(t - 0.2 * n) <= 1
    b = stratified_split(df, "target", seed=42)
    key = lambda d: sorted((r["id"], r["is_test"]) for r in d.collect())
    assert key(a) == key(b)
    assert key(stratified_split(df, "target", seed=7)) != key(a)
    assert split_quotas({"a": 5, "b": 5}, 0.2) == {"a": 1, "b": 1}


def test_copies_are_split_where_they_lie(spark):
    df = spark.range(0, 9000, 1, 12).selectExpr("CASE WHEN id % 3 = 0 THEN id ELSE -1 END AS id", "id % 3 div 2 AS target")
    marked = stratified_split(df, "target").groupBy("target").agg(F.count("*").alias("n"), F.count_if("is_test").alias("t"))
    assert {tuple(r) for r in marked.collect()} == {(0, 6000, 1200), (1, 3000, 600)}


def test_many_categories_are_joined_not_listed(spark):
    df = spark.range(30_000).selectExpr("concat('day ', id div 2) AS day", "double(id % 7) AS x", "id % 2 AS target")
    model = fit_logistic(df, "target", ["day", "x"], max_iter=3)
    assert model.plan.sizes == {"day": 15_000} and model.model.numFeatures == 15_001
    found = model.coefficients(spark)
    assert found.count() == 15_002 and found.where("term = 'day=day 14999'").count() == 1


def test_support_weighted_metrics(spark):
    rows = [(1, 1, "f"), (1, 0, "f"), (0, 0, "m"), (0, 0, "m"), (0, 1, None), (1, 1, None)]
    df = spark.createDataFrame(rows, "y long, p long, g string")
    overall = classification_metrics(df, "y", "p").first()
    # Brute force: per class precision/recall/F1 weighted by support.
    ys, ps = [r[0] for r in rows], [r[1] for r in rows]

    def prf(c):
        tp = sum(1 for a, b in zip(ys, ps) if a == c and b == c)
        pred = sum(1 for b in ps if b == c)
        sup = sum(1 for a in ys if a == c)
        p = tp / pred if pred else 0.0
        r = tp / sup if sup else 0.0
        return p, r, (2 * p * r / (p + r) if p + r else 0.0), sup

    stats = [prf(c) for c in (0, 1)]
    n = len(rows)
    assert overall["n"] == 6 and math.isclose(overall["accuracy"], 4 / 6)
    assert math.isclose(overall["precision"], sum(s[0] * s[3] for s in stats) / n)
    assert math.isclose(overall["f1"], sum(s[2] * s[3] for s in stats) / n)
    groups = {r["g"]: r for r in classification_metrics(df, "y", "p", group="g").collect()}
    assert set(groups) == {"f", "m", None} and groups["m"]["accuracy"] == 1.0


def test_model_save_and_load(spark, model_rows, tmp_path):
    from equimap.operators.model import FittedModel

    df, _ = model_rows
    fm = fit_logistic(df, "target", ["age", "income", "region"])
    fm.save(str(tmp_path / "m"))
    back = FittedModel.load(spark, str(tmp_path / "m"))
    a = [r["p"] for r in fm.score(df, 1, probability_col="p").orderBy("id").collect()]
    b = [r["p"] for r in back.score(df, 1, probability_col="p").orderBy("id").collect()]
    assert max(abs(x - y) for x, y in zip(a, b)) < 1e-12
