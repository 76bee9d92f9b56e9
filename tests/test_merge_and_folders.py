import os
import tempfile

import pandas as pd
import pytest

from equimap.functions.numeric import coerce_numeric, drop_missing
from equimap.operators.merge import merge_tables
from equimap.sources.sinks import read_json_summary, write_json_rows


def test_merge_modes_and_null_keys(spark):
    a = spark.createDataFrame([(1, "f"), (2, "m"), (None, "f")], "id long, gender string")
    b = spark.createDataFrame([(1, 0, "x"), (3, 1, "y"), (None, 1, "z")], "id long, outcome long, gender string")
    left = merge_tables({"a": a, "b": b}, ["id"]).orderBy("id").collect()
    assert [(r["id"], r["gender"], r["outcome"]) for r in left] == [(None, "f", 1), (1, "f", 0), (2, "m", None)]
    assert merge_tables({"a": a, "b": b}, ["id"], how="inner").count() == 2
    outer = merge_tables({"a": a, "b": b}, ["id"], how="outer")
    assert sorted(r["id"] for r in outer.collect() if r["id"] is not None) == [1, 2, 3]
    right = merge_tables({"a": a, "b": b}, ["id"], how="right")
    assert sorted(r["id"] for r in right.collect() if r["id"] is not None) == [1, 3]
    with pytest.raises(ValueError, match="Base table"):
        merge_tables({"a": a}, ["id"], base_table="zz")
    with pytest.raises(ValueError, match="Missing required columns"):
        merge_tables({"a": a, "b": b.drop("id")}, ["id"])
    with pytest.raises(ValueError, match="empty"):
        merge_tables({"a": a.limit(0), "b": b}, ["id"])


def test_summary_json_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="summary-"), "run")
    df = spark.createDataFrame([(3, None, ["a", "b"])], "n long, rate double, top array<string>")
    write_json_rows(df, path)
    back = read_json_summary(spark, path).first()
    assert back["n"] == 3 and back["rate"] is None and list(back["top"]) == ["a", "b"]
    assert "rate" in read_json_summary(spark, path).columns


def test_coercion_and_missing(spark):
    df = spark.createDataFrame([("0.45", 1.0), ("bad", float("nan")), (None, 2.0)], "a string, b double")
    out = coerce_numeric(df, ["a", "b", "zz"]).collect()
    assert [r["a"] for r in out] == [0.45, None, None] and out[1]["b"] is None
    assert drop_missing(df, ["b"]).count() == 2 and drop_missing(df, ["a", "b"], how="all").count() == 3
