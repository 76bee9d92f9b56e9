"""How many people are women, and how do they fare, in the population rather than in the sample?

Every respondent stands for as many people as the sampling weight says. The
estimates carry standard errors, so that a difference between districts can
be told from chance.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sql_text import strict_district_sql, women_sql
from ..operators.cohort import women_flag
from ..operators.design import group_means, unit_sums
from ..operators.geography import resolve_district
from ..operators.weighted import positive_weight
from ..sources.sinks import write_json_rows, write_table
from ..sources.tables import read_table

PERSON = ["district", "gender"]
DESIGN = ["stratum", "psu_id", "weight"]


def agreed(column: str) -> Column:
    """Aggregate: the one value that all non-null values agree on, else null."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def people(respondents: DataFrame, attributes: DataFrame, design: DataFrame) -> DataFrame:
    """One row per respondent: place, gender, agreed target, and the sampling design with its weight or null.

    The three files are gathered per respondent in one aggregate, in which
    copies of a row count once however often they were sent.
    """
    tagged = (respondents.select("resp_id", F.struct(*PERSON).alias("person"))
              .unionByName(attributes.select("resp_id", "target"), allowMissingColumns=True)
              .unionByName(design.select("resp_id", F.struct(*DESIGN).alias("design")), allowMissingColumns=True))
    return tagged.where("resp_id IS NOT NULL").groupBy("resp_id").agg(
        F.min("person").alias("person"), agreed("target").alias("target"), F.min("design").alias("design")).where(
        "person IS NOT NULL").select("resp_id", "person.*", "target", "design.stratum", "design.psu_id",
                                     positive_weight(F.col("design.weight")).alias("weight"))


def population_estimates(sample: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per strictly resolved district: women's share of the population and women's outcome rate, with errors.

    ``sample`` is that of ``people``; respondents without a weight are left out.
    """
    placed = resolve_district(sample.where("weight IS NOT NULL"), "district", gazetteer, strict_col="district_name")
    woman = women_flag("gender")
    values = {"women_share": F.when(F.col("gender").isNotNull(), woman.cast("int")),
              "women_target_rate": F.when(woman, F.col("target"))}
    means = group_means(unit_sums(placed, ["district_name"], values), ["district_name"], list(values))
    return means.where("women_share_n > 0").select(
        "district_name", F.col("women_share_n").alias("n_respondents"), F.col("women_share_w").alias("population"),
        "women_share", "women_share_se", F.col("women_target_rate_n").alias("n_women_target"), "women_target_rate",
        "women_target_rate_se")


def weight_report(sample: DataFrame) -> DataFrame:
    """One row: respondents, and those left out for want of a design row or of a usable weight."""
    return sample.agg(
        F.count("*").alias("n_respondents"), F.count_if(F.col("stratum").isNull()).alias("without_design"),
        F.count_if(F.col("stratum").isNotNull() & F.col("weight").isNull()).alias("without_usable_weight"))


def people_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return people(*[read_table(spark, data_dir, t) for t in ("respondents", "respondent_attributes", "respondent_design")])


def population_estimates_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_estimates(people_at(spark, data_dir), read_table(spark, data_dir, "gazetteer"))


def run_population_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the estimates and the report of respondents left out; return the report."""
    write_table(population_estimates_at(spark, data_dir), f"{out_dir}/population_estimates")
    report = weight_report(people_at(spark, data_dir))
    write_json_rows(report, f"{out_dir}/population_weight_report")
    return json.loads(report.toJSON().first())


def _mean_sql(name: str, value: str) -> str:
    """Weighted mean and linearised error of ``value``, over the rows of ``s`` where it is not null."""
    return f"""
{name}_p AS (SELECT d, count(*) AS n, sum(w) AS tw, sum(w * {value}) / sum(w) AS p FROM s WHERE {value} IS NOT NULL AND d IS NOT NULL GROUP BY d),
{name}_u AS (SELECT p.d, s.stratum, s.psu_id, sum(CASE WHEN s.d = p.d AND {value} IS NOT NULL THEN w * ({value} - p.p) / p.tw ELSE 0 END) AS z
      FROM s CROSS JOIN {name}_p p GROUP BY ALL),
{name}_e AS (SELECT d, sqrt(sum(v)) AS se FROM (
      SELECT d, stratum, CASE WHEN count(*) > 1 THEN var_samp(z) * count(*) ELSE 0 END AS v FROM {name}_u GROUP BY ALL) GROUP BY d)"""


POPULATION_ESTIMATES_SQL = f"""
WITH t AS (SELECT resp_id, CASE WHEN min(target) = max(target) THEN min(target) END AS target FROM respondent_attributes GROUP BY resp_id),
r AS (SELECT resp_id, min(district) AS district, min(gender) AS gender FROM respondents GROUP BY resp_id),
s AS (SELECT {strict_district_sql('r.district')} AS d, stratum, psu_id, weight AS w,
             CASE WHEN gender IS NOT NULL THEN CAST({women_sql('gender')} AS INT) END AS woman,
             CASE WHEN {women_sql('gender')} THEN target END AS outcome
      FROM r JOIN respondent_design USING (resp_id) LEFT JOIN t USING (resp_id) WHERE weight > 0 AND NOT isnan(weight)),
{_mean_sql('a', 'woman')},
{_mean_sql('b', 'outcome')}
SELECT a_p.d AS district_name, a_p.n AS n_respondents, a_p.tw AS population, a_p.p AS women_share, a_e.se AS women_share_se,
       coalesce(b_p.n, 0) AS n_women_target, b_p.p AS women_target_rate, b_e.se AS women_target_rate_se
FROM a_p JOIN a_e USING (d) LEFT JOIN b_p USING (d) LEFT JOIN b_e USING (d)
"""
