"""Laws of label resolution: case and surrounding or repeated spacing never change the result."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equimap.operators.cohort import women_flag
from equimap.operators.geography import resolve_district

NAMES = ["Dravuni", "Obrano", "Amberu", "Quenda", "Ulbaro"]
spaces = st.sampled_from([" ", "  ", "\t", "   ", "　"])


def _vary(draw, text):
    cased = "".join(c.upper() if draw(st.booleans()) else c.lower() for c in text)
    return draw(st.sampled_from(["", " ", "  "])) + cased + draw(st.sampled_from(["", " ", "\t"]))


@st.composite
def district_labels(draw):
    name = draw(st.sampled_from(NAMES))
    form = draw(st.sampled_from(["plain", "prefix", "suffix"]))
    sep = draw(spaces)
    body = {"plain": name, "prefix": f"District{sep}of{sep}{name}", "suffix": f"{name}{sep}DISTRICT"}[form]
    return name, _vary(draw, body)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(district_labels(), min_size=1, max_size=25))
def test_district_forms_resolve_alike(spark, gazetteer, labels):
    df = spark.createDataFrame([(i, raw) for i, (_, raw) in enumerate(labels)], "i int, raw string")
    got = {r["i"]: r["strict"] for r in resolve_district(df, "raw", gazetteer, strict_col="strict").collect()}
    assert [got[i] for i in range(len(labels))] == [name for name, _ in labels]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["f", "female", "woman", "women", "male", "m", "unknown"]),
                          st.data()), min_size=1, max_size=20))
def test_women_flag_ignores_case_and_spacing(spark, items):
    rows = []
    for label, data in items:
        rows.append((label, data.draw(st.sampled_from(["", " ", "\t", " "])) + "".join(
            c.upper() if data.draw(st.booleans()) else c for c in label) + data.draw(st.sampled_from(["", " ", "\n"]))))
    df = spark.createDataFrame(rows, "clean string, raw string")
    for r in df.select(women_flag(F.col("clean")).alias("a"), women_flag(F.col("raw")).alias("b")).collect():
        assert r["a"] == r["b"]
