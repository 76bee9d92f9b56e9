import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from equimap.plans.survey import merge_survey
from equimap.sources.stata import ingest_stata
from equimap.sources.tables import SCHEMAS


def test_stata_codes_and_labels(spark):
    folder = tempfile.mkdtemp(prefix="dta-")
    frame = pd.DataFrame({"id": [1, 2], "province": pd.Categorical(["West", "East"]), "target": [0.0, 1.0]})
    frame.to_stata(f"{folder}/wave1.dta", write_index=False)
    pd.DataFrame({"id": [3], "district": ["Quenda"]}).to_stata(f"{folder}/wave2.DTA", write_index=False)
    labelled = sorted(ingest_stata(spark, folder).collect(), key=lambda r: r["id"])
    assert [r["province"] for r in labelled] == ["West", "East", None]
    assert labelled[2]["district"] == "Quenda"
    codes = ingest_stata(spark, f"{folder}/wave1.dta", convert_categoricals=False).orderBy("id").collect()
    assert {r["province"] for r in codes} == {0, 1}
    with pytest.raises(FileNotFoundError):
        ingest_stata(spark, f"{folder}/none.dta")


def test_merge_null_keys_and_duplicates(spark):
    left = spark.createDataFrame([(1, "f", None, None, None, None, None), (1, "f", None, None, None, None, None),
                                  (2, "m", None, None, None, None, None)], SCHEMAS["respondents"].simpleString()
                                 .replace("struct<", "").replace(">", "").replace(":", " "))
    right = spark.createDataFrame([(1, float("nan"), "x", 1, 0), (1, 5.0, "y", 0, 1), (9, 1.0, "z", 0, 0)],
                                  "resp_id long, income double, education_level string, finance_access long, target long")
    merged = merge_survey(left, right, validate=True)
    assert merged.count() == 5
    assert merged.where(F.col("resp_id") == 9).count() == 0
    assert merged.where(F.isnan("income")).count() == 0
    with pytest.raises(ValueError, match="Missing required columns"):
        merge_survey(left.drop("gender"), right.drop("target"))
