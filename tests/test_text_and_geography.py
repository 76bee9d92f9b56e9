from pyspark.sql import functions as F
from equimap.operators.cohort import parse_women_values, women_flag
from equimap.operators.geography import resolve_district, resolve_province


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strict_district_resolution(spark, gazetteer):
    values = ["District of Dravuni", "OBRANO district", "amberu", "unknown place", "_amberu", "quenda  DISTRICT"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    out = resolve_district(df, "raw", gazetteer, strict_col="strict", lenient_col="lenient").orderBy("i").collect()
    assert [r["strict"] for r in out] == ["Dravuni", "Obrano", "Amberu", None, None, "Quenda"]
    assert out[3]["lenient"] == "Unknown Place"
    # The leading '_' becomes a space that is never trimmed again.
    assert out[4]["lenient"] == " Amberu"


def test_province_aliases(spark, aliases):
    values = ["Capital city", "Western Province", "East", "Unknown Region", " capital ", "West  Province", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    out = [r["p"] for r in resolve_province(df, "raw", aliases, "p").orderBy("i").collect()]
    assert out == ["Capital", "West", "East", None, "Capital", None, None]


def test_women_flag(spark):
    values = ["female", " Female ", "F", "woman", "Women", "male", None, "Ｆｅｍａｌｅ"]
    assert _one(spark, women_flag(F.col("v")), values) == [True, True, True, True, True, False, False, False]
    assert parse_women_values(" F, Woman ,") == ("f", "woman")
