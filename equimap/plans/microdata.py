"""Which answers can be published without singling anybody out?

Place and age are coarsened step by step until enough people share them.
Whoever still stands out at the coarsest step is withheld.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.sql_text import strict_district_sql, trim_sql, women_sql
from ..functions.text import lower_trim
from ..operators.cohort import women_flag
from ..operators.geography import resolve_district
from ..sources.sinks import write_json_rows, write_table
from ..sources.tables import read_table
from .population import agreed

MIN_PEOPLE = 5
# From fine to coarse: the places that a release shows, and the width of its age bands in years.
LEVELS = [(["province", "district", "sector"], 5), (["province", "district"], 10), (["province"], 10), ([], 20)]
PLACES = LEVELS[0][0]
TRAITS = [*PLACES, "is_woman", "age_from"]
ANSWERS = ["education_level", "finance_access", "target"]


def age_band(age: str, years: int) -> Column:
    return (F.floor(F.col(age) / years) * years).cast("int")


def release_levels(people: DataFrame, min_people: int = MIN_PEOPLE) -> DataFrame:
    """Each finest combination of traits with its ``level``, null where it is withheld.

    Only the counts of combinations are compared, never rows of people, and
    every coarser group is made of whole finer ones.
    """
    found = people.groupBy(*TRAITS).agg(F.count("*").alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level, (places, years) in enumerate(LEVELS, 1):
        alike = Window.partitionBy(*places, "is_woman", age_band("age_from", years))
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(alike)
        found = found.withColumn("left", left).withColumn("level", F.coalesce(
            "level", F.when(F.col("left") >= min_people, F.lit(level)))).drop("left")
    return found.drop("n")


def survey_people(respondents: DataFrame, attributes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per respondent: the traits, and the answers that all of the attribute rows agree on."""
    once = respondents.select("resp_id", F.col("district").alias("label"), "sector", women_flag("gender").alias("is_woman"),
                              age_band("age", LEVELS[0][1]).alias("age_from")).dropDuplicates(["resp_id"])
    level = lower_trim("education_level")
    answers = attributes.withColumn("education_level", F.when(level != "", level)).groupBy("resp_id").agg(
        *[agreed(a).alias(a) for a in ANSWERS])
    return resolve_district(once.join(answers, "resp_id", "left"), "label", gazetteer, strict_col="district",
                            province_col="province").select(*TRAITS, *ANSWERS)


def release(people: DataFrame, min_people: int = MIN_PEOPLE) -> DataFrame:
    """The people who may be shown, each at the finest level that hides them among ``min_people``.

    Nulls count as a value of their own. Traits finer than the level are null.
    """
    levels = release_levels(people, min_people).where("level IS NOT NULL").select(
        "level", *[F.col(t).alias(f"{t}_of_level") for t in TRAITS])
    shown = people.join(levels, [F.col(t).eqNullSafe(F.col(f"{t}_of_level")) for t in TRAITS])
    places = {p: F.when(F.col("level") <= sum(p in used for used, _ in LEVELS), F.col(p)) for p in PLACES}
    band = F.coalesce(*[F.when(F.col("level") == n, age_band("age_from", years)) for n, (_, years) in enumerate(LEVELS, 1)])
    return shown.withColumns({**places, "age_from": band}).select("level", *TRAITS, *ANSWERS)


def exposed(released: DataFrame, min_people: int = MIN_PEOPLE) -> DataFrame:
    """Combinations of a release that fewer than ``min_people`` share; a sound release has none."""
    return released.groupBy("level", *TRAITS).agg(F.count("*").alias("people")).where(F.col("people") < min_people)


def people_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_people(*[read_table(spark, data_dir, t) for t in ("respondents", "respondent_attributes", "gazetteer")])


def microdata_release_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return release(people_at(spark, data_dir))


def run_release_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Check and write the release, and report how many respondents it shows and withholds."""
    people = people_at(spark, data_dir)
    released = release(people)
    if not exposed(released).isEmpty():
        raise ValueError(f"Some people share their traits with fewer than {MIN_PEOPLE - 1} others; nothing was written")
    write_table(released, f"{out_dir}/microdata_release")
    report = people.agg(F.count("*").alias("respondents")).crossJoin(released.agg(F.count("*").alias("released"))).withColumn(
        "withheld", F.col("respondents") - F.col("released"))
    write_json_rows(report, f"{out_dir}/microdata_release_report")
    return json.loads(report.toJSON().first())


# Reference SQL (DuckDB): each step counts the people left over by the steps before it.
_STEPS = {1: "province, district, sector, is_woman, age // 5", 2: "province, district, is_woman, age // 10",
          3: "province, is_woman, age // 10", 4: "is_woman, age // 20"}
MICRODATA_RELEASE_SQL = f"""
WITH a AS (SELECT resp_id, CASE WHEN min(e) = max(e) THEN min(e) END AS education_level,
                  CASE WHEN min(finance_access) = max(finance_access) THEN min(finance_access) END AS finance_access,
                  CASE WHEN min(target) = max(target) THEN min(target) END AS target
           FROM (SELECT *, nullif(lower({trim_sql('education_level')}), '') AS e FROM respondent_attributes) GROUP BY resp_id),
r AS (SELECT DISTINCT resp_id, {strict_district_sql('district')} AS district, sector, {women_sql('gender')} AS is_woman, age FROM respondents),
s0 AS (SELECT r.*, g.province_name AS province, 0 AS level FROM r LEFT JOIN gazetteer g ON g.district_name = r.district)
""" + "".join(f""", s{n} AS (SELECT * REPLACE (CASE WHEN level > 0 THEN level
       WHEN count(*) OVER (PARTITION BY level, {step}) >= 5 THEN {n} ELSE 0 END AS level) FROM s{n - 1})
""" for n, step in _STEPS.items()) + """
SELECT level, CASE WHEN level <= 3 THEN province END AS province, CASE WHEN level <= 2 THEN district END AS district,
       CASE WHEN level = 1 THEN sector END AS sector, is_woman,
       CASE level WHEN 1 THEN age // 5 * 5 WHEN 4 THEN age // 20 * 20 ELSE age // 10 * 10 END AS age_from,
       education_level, finance_access, target
FROM s4 LEFT JOIN a USING (resp_id) WHERE level > 0
"""
