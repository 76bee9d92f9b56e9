import math
import random

import numpy as np
from pyspark.sql import functions as F
from equimap.functions.numeric import clip01, row_mean, to_number, weighted_blend
from equimap.operators.quantiles import exact_median
from equimap.operators.ranking import rank_rows, tier_from_rank
from equimap.operators.scaling import minmax_scale
from equimap.operators.weighted import weighted_mean


def test_to_number(spark):
    values = ["0.45", " 1e-2 ", "45%", "0,45", "bad", "NA", "", None, "-3", ".5", "1.", "1d", "NaN"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_number("v")).collect()]
    assert got == [0.45, 0.01, None, None, None, None, None, None, -3.0, 0.5, 1.0, None, None]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-1.0,), (0.5,), (2.0,), (None,)], "v double")
    assert [r[0] for r in df.select(clip01("v")).collect()] == [0.0, 0.5, 1.0, None]


def _scaled(spark, values, invert=False, fills=True):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    out = minmax_scale(df, {"s": ("v", invert)}, constant_fills_nulls=fills).orderBy("i")
    return [r["s"] for r in out.collect()]


def test_minmax(spark):
    assert _scaled(spark, [100.0, 200.0, 300.0]) == [0.0, 0.5, 1.0]
    assert _scaled(spark, [100.0, 200.0, 300.0], invert=True) == [1.0, 0.5, 0.0]
    assert _scaled(spark, [5.0, 5.0, None]) == [0.5, 0.5, 0.5]
    assert _scaled(spark, [1.0, 3.0, None]) == [0.0, 1.0, None]
    assert _scaled(spark, [None, None]) == [0.5, 0.5]
    assert _scaled(spark, [5.0, 5.0, None], fills=False) == [0.5, 0.5, None]


def test_weighted_blend_reweights(spark):
    df = spark.createDataFrame([(0.8, 0.6, 0.5), (0.4, None, 0.2), (None, None, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(weighted_blend({"a": 0.40, "b": 0.35, "c": 0.25})).collect()]
    assert math.isclose(got[0], 0.655) and math.isclose(got[1], 0.21 / 0.65) and got[2] is None
    means = [r[0] for r in df.select(row_mean(["a", "b", "c"])).collect()]
    assert math.isclose(means[1], 0.3) and means[2] is None


def test_tiers(spark):
    df = spark.createDataFrame([(r,) for r in [1, 6, 7, 12, 13, 21, 22, None]], "r int")
    got = [x[0] for x in df.select(tier_from_rank("r", F.lit(30))).collect()]
    assert got == ["Very High"] * 2 + ["High"] * 2 + ["Moderate"] * 2 + ["Lower", "Insufficient data"]


def test_weighted_mean_and_median(spark):
    df = spark.createDataFrame([(10.0, 1.0), (20.0, 3.0), (None, 5.0), (40.0, None)], "x double, w double")
    assert df.agg(weighted_mean(F.col("x"), F.col("w"))).first()[0] == 17.5
    assert exact_median(df, [], "x").first()["median"] == 20.0
    four = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    assert exact_median(four, [], "x").first()["median"] == 2.5


def test_exact_median_matches_numpy_per_group(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        size = [1, 2, 3, 50, 501, 4000][g]
        for _ in range(size):
            rows.append((g, float(rng.choice([rng.randint(0, 30), rng.random() * 1000]))))
    rows.append((9, None))
    rows.append((9, float("nan")))
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "x", count_col="n", accuracy=100).collect()}
    for g in range(6):
        values = [x for gg, x in rows if gg == g]
        assert got[g] == float(np.median(values))
    assert 9 not in got


def test_rank_rows_is_a_permutation_with_ties(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 0.1, 0.2, 0.3, rng.random()])) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s double")
    ranked = rank_rows(df, "s", tiebreak=["k"], rank_col="r", ranges=7).collect()
    expected = sorted(rows, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    by_key = {r["k"]: r["r"] for r in ranked}
    assert [by_key[k] for k, _ in expected] == list(range(1, 501))
    unranked = rank_rows(df, "s", tiebreak=["k"], rank_col="r", rank_nulls=False).collect()
    assert sorted(r["r"] for r in unranked if r["r"] is not None) == list(range(1, sum(s is not None for _, s in rows) + 1))
