"""Properties that must hold for any input, and the shape of the physical plans."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equimap.operators.ranking import rank_rows
from equimap.operators.scaling import minmax_scale
from equimap.operators.weighted import positive_weight, weighted_mean, weighted_share
from equimap.plans import labor, visibility

values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
weights = st.one_of(st.none(), st.floats(min_value=-5, max_value=1e4, allow_nan=False))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), values, weights), min_size=1, max_size=40),
       st.floats(min_value=0.01, max_value=1000))
def test_weighted_rates_ignore_weight_scale(spark, rows, factor):
    df = spark.createDataFrame(rows, "g int, x double, w double")
    w = positive_weight(F.col("w"))

    def rates(frame):
        out = frame.groupBy("g").agg(weighted_mean(F.col("x"), w).alias("m"),
                                     weighted_share(F.col("x") > 0, w, F.col("x").isNotNull()).alias("s"))
        return {r["g"]: (r["m"], r["s"]) for r in out.collect()}

    base = rates(df)
    scaled = rates(df.withColumn("w", F.col("w") * factor))
    assert base.keys() == scaled.keys()
    for g in base:
        for a, b in zip(base[g], scaled[g]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    for g, (_, share) in base.items():
        assert share is None or 0.0 <= share <= 1.0 + 1e-12


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=1, max_size=60))
def test_scaled_values_in_unit_range_and_ranks_are_a_permutation(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "k int, x double")
    scaled = [r["s"] for r in minmax_scale(df, {"s": ("x", False)}).collect()]
    assert all(s is None or 0.0 <= s <= 1.0 for s in scaled)
    ranks = sorted(r["r"] for r in rank_rows(df, "x", tiebreak=["k"], rank_col="r", ranges=3).collect())
    assert ranks == list(range(1, len(xs) + 1))


def test_repartitioning_changes_nothing(spark, small_dir):
    from equimap.sources.tables import read_table

    persons = read_table(spark, small_dir, "labour_persons")
    aliases = read_table(spark, small_dir, "province_aliases")
    a = sorted(tuple(r) for r in labor.labor_profile(persons, aliases).collect())
    b = sorted(tuple(r) for r in labor.labor_profile(persons.repartition(7, "pid"), aliases).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-12))


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_visibility_plan_is_native_with_one_scan_per_table(spark, small_dir, capsys):
    plan = _plan(visibility.district_visibility_at(spark, small_dir), capsys)
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    import re

    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 2
    assert "PushedFilters: [IsNotNull(gender)]" in plan


def test_labour_plan_pushes_the_age_filter_and_prunes_columns(spark, small_dir, capsys):
    plan = _plan(labor.province_labor_rates_at(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(A04,16)" in plan
    assert "code_dis" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan
