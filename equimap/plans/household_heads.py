"""Are households headed by women poorer, and do they carry more dependents?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.geography import decode_codes
from ..sources.tables import read_table
from .household import ROSTER_MEMBERS_SQL, label_sql, slot_structs

HEAD = 1  # relation code of the head
UNKNOWN_AGE = 98


def households_by_head(households: DataFrame, codebook: DataFrame) -> DataFrame:
    """Per district and sex of the head: households, their share, poverty, rurality, and dependents per adult.

    The members are counted inside each household's own row, so only a few
    numbers per household are shuffled to count every household once.
    Households without a head or a known district are left out, and members
    of unknown age are neither dependents nor adults.
    """
    members = F.filter(F.array(*slot_structs(households.columns)), lambda m: m["sex"].isin(1, 2))
    adult = F.filter("members", lambda m: m["age"].between(15, 64))
    dependent = F.filter("members", lambda m: ~m["age"].between(15, 64) & (m["age"] != UNKNOWN_AGE))
    heads = F.filter("members", lambda m: m["relation_code"] == HEAD)  # in the order of their slots
    counted = households.withColumn("members", members).select(
        "hhid", "shdistrict", "hv270", "hv025", F.get(heads, F.lit(0))["sex"].alias("head"),
        F.size(adult).alias("adults"), F.size(dependent).alias("dependents")).where("head IS NOT NULL")
    named = decode_codes(counted.dropDuplicates(["hhid"]), codebook, {
        "district_name": ("shdistrict", "shdistrict"), "residence": ("hv025", "hv025")})
    groups = named.where("district_name IS NOT NULL").groupBy(
        "district_name", F.when(F.col("head") == 2, "female").otherwise("male").alias("head_sex")).agg(
        F.count("*").alias("households"),
        F.avg(F.coalesce(F.col("hv270") <= 2, F.lit(False)).cast("int")).alias("poverty_rate"),
        F.avg(F.coalesce(F.col("residence") == "rural", F.lit(False)).cast("int")).alias("rural_share"),
        F.try_divide(F.sum("dependents"), F.sum("adults")).alias("dependents_per_adult"))
    in_district = F.sum("households").over(Window.partitionBy("district_name"))  # two rows a district
    return groups.select("district_name", "head_sex", "households",
                         (F.col("households") / in_district).alias("household_share"),
                         "poverty_rate", "rural_share", "dependents_per_adult")


def women_headed_households_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return households_by_head(read_table(spark, data_dir, "households"), read_table(spark, data_dir, "codebook"))


# Reference SQL (DuckDB).
HOUSEHOLDS_BY_HEAD_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM ({ROSTER_MEMBERS_SQL})),
h AS (SELECT hhid, arg_min(sex, slot) AS head FROM m WHERE relation_code = 1 GROUP BY hhid),
f AS (SELECT hhid, shdistrict, hv270, hv025, count_if(age BETWEEN 15 AND 64) AS adults,
             count_if(age < 15 OR age > 64 AND age <> 98) AS dependents FROM m GROUP BY hhid, shdistrict, hv270, hv025),
n AS (SELECT {label_sql('shdistrict', 'shdistrict')} AS district_name, CASE head WHEN 2 THEN 'female' ELSE 'male' END AS head_sex,
             coalesce(hv270 <= 2, false) AS poor, coalesce({label_sql('hv025', 'hv025')} = 'rural', false) AS rural,
             adults, dependents FROM f JOIN h USING (hhid))
SELECT district_name, head_sex, count(*) AS households,
       count(*) / sum(count(*)) OVER (PARTITION BY district_name) AS household_share,
       avg(CAST(poor AS INT)) AS poverty_rate, avg(CAST(rural AS INT)) AS rural_share,
       sum(dependents) / nullif(sum(adults), 0) AS dependents_per_adult
FROM n WHERE district_name IS NOT NULL GROUP BY district_name, head_sex
"""
