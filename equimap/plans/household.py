"""Household roster jobs: members, women 15-49, indicators and modelled poverty.

The roster holds up to 22 members per household as suffixed columns. It is
reshaped in the scan's own stage with ``inline`` over an array of slot
structs, so each household row turns into its members without a shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.geography import decode_codes
from ..operators.ranking import materialize
from ..sources.sinks import write_json_rows, write_table
from ..sources.tables import REQUIRED_COLUMNS, ROSTER_SLOTS, read_table, require_columns
from .labor import top_names
from .opportunity import OPPORTUNITY_COLUMNS, opportunity_map

HOUSEHOLD_CODES = {
    "province_name": ("hv024", "hv024"),
    "district_name": ("shdistrict", "shdistrict"),
    "wealth_label": ("hv270", "hv270"),
    "residence": ("hv025", "hv025"),
}
MEMBER_COLUMNS = ["hhid", "slot", "sex", "age", "education_code", "relation_code"]
WOMEN_COLUMNS = ["hhid", "slot", "sex", "age", "education_code", "relation_code", "province_name",
                 "district_name", "wealth_label", "hv270", "residence", "education_label", "sex_label",
                 "is_poor", "has_no_edu", "is_rural"]


def decode_households(households: DataFrame, codebook: DataFrame) -> DataFrame:
    """Province, district, wealth and residence labels of each household row."""
    require_columns(households, REQUIRED_COLUMNS["households"], "households")
    base = households.select("hhid", *[F.col(c).cast("int").alias(c) for c in ("hv024", "shdistrict", "hv270", "hv025")])
    return decode_codes(base, codebook, HOUSEHOLD_CODES).select(
        "hhid", "hv024", "shdistrict", "hv270", "hv025", *HOUSEHOLD_CODES)


def household_decode_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_households(
        read_table(spark, data_dir, "households", ["hhid", "hv024", "shdistrict", "hv270", "hv025", "hv104_01"]),
        read_table(spark, data_dir, "codebook"))


def slot_structs(columns: list[str]):
    present = set(columns)
    structs = []
    for slot in range(1, ROSTER_SLOTS + 1):
        nn = f"{slot:02d}"
        if f"hv104_{nn}" not in present:
            continue

        def field(prefix, name, nn=nn):
            col = f"{prefix}_{nn}"
            return (F.col(col) if col in present else F.lit(None)).cast("int").alias(name)

        structs.append(F.struct(F.lit(nn).alias("slot"), field("hv104", "sex"), field("hv105", "age"),
                                field("hv106", "education_code"), field("hv101", "relation_code")))
    return structs


def unpivot_roster(households: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per member slot whose sex code is 1 or 2; other columns are null when absent."""
    keep = keep or ["hhid"]
    members = households.select(*keep, F.inline(F.array(*slot_structs(households.columns))))
    return members.where(F.col("sex").isin(1, 2))


def roster_unpivot_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_roster(read_table(spark, data_dir, "households")).select(*MEMBER_COLUMNS)


def member_attributes(households: DataFrame, codebook: DataFrame) -> DataFrame:
    """Members left-joined on hhid to the decoded household rows (copies multiply)."""
    members = unpivot_roster(households).select(*MEMBER_COLUMNS)
    decoded = decode_households(households, codebook).select(
        "hhid", "province_name", "district_name", "wealth_label", "hv270", "residence")
    return members.join(decoded, "hhid", "left")


def household_member_attributes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_attributes(read_table(spark, data_dir, "households"), read_table(spark, data_dir, "codebook"))


def women_15_49(households: DataFrame, codebook: DataFrame) -> DataFrame:
    """One row per woman aged 15 to 49, with household labels and 0/1 indicators.

    Household columns travel with each member through the reshape, so no
    join back to the household table is needed.
    """
    require_columns(households, REQUIRED_COLUMNS["households"], "households")
    carried = ["hhid", *[F.col(c).cast("int").alias(c) for c in ("hv024", "shdistrict", "hv270", "hv025")]]
    members = households.select(*carried, F.inline(F.array(*slot_structs(households.columns))))
    women = members.where((F.col("sex") == 2) & F.col("age").between(15, 49))
    decoded = decode_codes(women, codebook, {
        **HOUSEHOLD_CODES, "education_label": ("education_code", "hv106")})
    return decoded.withColumns({
        "sex_label": F.lit("female"),
        "is_poor": F.coalesce((F.col("hv270") <= 2).cast("int"), F.lit(0)),
        "has_no_edu": F.coalesce((F.col("education_code") == 0).cast("int"), F.lit(0)),
        "is_rural": F.coalesce((F.col("residence") == "rural").cast("int"), F.lit(0)),
    }).select(*WOMEN_COLUMNS)


def women_15_49_table_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return women_15_49(read_table(spark, data_dir, "households"), read_table(spark, data_dir, "codebook"))


def district_indicators(women: DataFrame) -> DataFrame:
    """Per non-null district: no-education rate, rural share and women with a known age."""
    return women.where(F.col("district_name").isNotNull()).groupBy("district_name").agg(
        F.avg("has_no_edu").alias("no_edu_rate"),
        F.avg("is_rural").alias("rural_share"),
        F.count("age").alias("n_women_15_49"),
    )


def household_district_indicators_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_indicators(women_15_49_table_at(spark, data_dir))


HOUSEHOLD_MODEL_FEATURES = ["slot", "sex", "age", "education_code", "relation_code", "province_name",
                            "district_name", "wealth_label", "hv270", "residence", "education_label",
                            "has_no_edu", "is_rural"]


def household_opportunity(women: DataFrame, *, min_group_size: int = 10,
                          features: list[str] | None = None) -> DataFrame:
    """Districts ranked by modelled poverty of women 15-49, with district indicators.

    Every row is a woman, so the women's share is 1 and there is no trend.
    """
    known = women.where(F.col("province_name").isNotNull() & F.col("district_name").isNotNull())
    ranked, _, _ = opportunity_map(
        known, target="is_poor", segments=["province_name", "district_name"], gender=None,
        features=features or HOUSEHOLD_MODEL_FEATURES, time_column=None,
        min_group_size=min_group_size, positive_class=1)
    indicators = district_indicators(women)
    return ranked.join(indicators, "district_name", "left").select(
        "province_name", "district_name", *OPPORTUNITY_COLUMNS, "no_edu_rate", "rural_share", "n_women_15_49")


def household_segments(women: DataFrame, *, min_group_size: int = 10) -> DataFrame:
    """The household districts the ranking keeps, with their model-free columns.

    Per (province_name, district_name) with at least ``min_group_size`` women
    of known geography: n_women and the women's poverty rate, plus the
    district indicators. These are the columns other tables take from the
    household ranking without needing its fitted scores.
    """
    known = women.where(F.col("province_name").isNotNull() & F.col("district_name").isNotNull())
    segments = known.groupBy("province_name", "district_name").agg(
        F.count("*").alias("n_women"), F.avg(F.col("is_poor").cast("double")).alias("women_positive_rate"),
    ).where(F.col("n_women") >= min_group_size)
    return segments.join(district_indicators(women), "district_name", "left").select(
        "province_name", "district_name", "n_women", "women_positive_rate", "no_edu_rate", "rural_share",
        "n_women_15_49")


def household_segments_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_segments(women_15_49_table_at(spark, data_dir))


def household_ranked_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The household ranking, computed once per session and input version."""
    from .stages import reuse

    def build():
        women = materialize(women_15_49_table_at(spark, data_dir))
        return materialize(household_opportunity(women))

    return reuse(spark, "household_opportunity", data_dir, ["households", "codebook"], build)


def household_opportunity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_ranked_at(spark, data_dir)


def household_summary(households: DataFrame, women: DataFrame, ranked: DataFrame) -> DataFrame:
    """Household, person, women and district counts, rates over women, and the top 5."""
    persons = unpivot_roster(households, keep=["hhid"])
    counts = households.agg(F.count("*").alias("n_households")).crossJoin(
        persons.agg(F.count("*").alias("n_persons")))
    known = F.col("province_name").isNotNull() & F.col("district_name").isNotNull()
    rates = women.agg(
        F.count("*").alias("n_women"),
        F.count_distinct("district_name").alias("n_districts"),
        F.bround(F.avg(F.when(known, F.col("is_poor"))), 4).alias("poverty_rate"),
        F.bround(F.avg(F.when(known, F.col("has_no_edu"))), 4).alias("no_edu_rate"),
        F.bround(F.avg("is_rural"), 4).alias("rural_share"),
    )
    top = ranked.agg(top_names(ranked, "opportunity_rank", 5).alias("top_districts"))
    return counts.crossJoin(rates).crossJoin(top).select(
        "n_households", "n_persons", "n_women", "n_districts", "poverty_rate", "no_edu_rate",
        "rural_share", "top_districts")


def household_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    households = read_table(spark, data_dir, "households")
    women = women_15_49(households, read_table(spark, data_dir, "codebook"))
    return household_summary(households, women, household_ranked_at(spark, data_dir))


def run_household_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the women 15-49 table, the ranked district table and the run summary."""
    households = read_table(spark, data_dir, "households")
    women = women_15_49(households, read_table(spark, data_dir, "codebook"))
    write_table(women, f"{out_dir}/women_15_49", fmt="parquet")
    women = spark.read.parquet(f"{out_dir}/women_15_49")
    ranked = household_opportunity(women)
    write_table(ranked.orderBy("opportunity_rank"), f"{out_dir}/women_opportunity_districts")
    summary = household_summary(households, women, ranked)
    write_json_rows(summary, f"{out_dir}/women_opportunity_summary")
    return json.loads(summary.toJSON().first())


# Reference SQL (DuckDB) of the household queries.
def label_sql(code: str, variable: str) -> str:
    return f"(SELECT min(c.label) FROM codebook c WHERE c.variable = '{variable}' AND c.code = CAST({code} AS INT))"


HOUSEHOLD_DECODE_SQL = f"""
SELECT hhid, CAST(hv024 AS INT) AS hv024, CAST(shdistrict AS INT) AS shdistrict, CAST(hv270 AS INT) AS hv270,
       CAST(hv025 AS INT) AS hv025, {label_sql('hv024', 'hv024')} AS province_name,
       {label_sql('shdistrict', 'shdistrict')} AS district_name, {label_sql('hv270', 'hv270')} AS wealth_label,
       {label_sql('hv025', 'hv025')} AS residence
FROM households
"""

ROSTER_MEMBERS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT hhid, CAST(hv024 AS INT) AS hv024, CAST(shdistrict AS INT) AS shdistrict, CAST(hv270 AS INT) AS hv270, "
    f"CAST(hv025 AS INT) AS hv025, '{n:02d}' AS slot, CAST(hv104_{n:02d} AS INT) AS sex, "
    f"CAST(hv105_{n:02d} AS INT) AS age, CAST(hv106_{n:02d} AS INT) AS education_code, "
    f"CAST(hv101_{n:02d} AS INT) AS relation_code FROM households"
    for n in range(1, ROSTER_SLOTS + 1)) + ") WHERE sex IN (1, 2)"

ROSTER_UNPIVOT_SQL = f"SELECT hhid, slot, sex, age, education_code, relation_code FROM ({ROSTER_MEMBERS_SQL})"

MEMBER_ATTRIBUTES_SQL = f"""
SELECT m.hhid, m.slot, m.sex, m.age, m.education_code, m.relation_code, d.province_name, d.district_name,
       d.wealth_label, d.hv270, d.residence
FROM ({ROSTER_UNPIVOT_SQL}) m LEFT JOIN ({HOUSEHOLD_DECODE_SQL}) d ON m.hhid = d.hhid
"""

WOMEN_15_49_SQL = f"""
WITH w AS (SELECT * FROM ({ROSTER_MEMBERS_SQL}) WHERE sex = 2 AND age BETWEEN 15 AND 49)
SELECT hhid, slot, sex, age, education_code, relation_code, {label_sql('hv024', 'hv024')} AS province_name,
       {label_sql('shdistrict', 'shdistrict')} AS district_name, {label_sql('hv270', 'hv270')} AS wealth_label,
       hv270, {label_sql('hv025', 'hv025')} AS residence, {label_sql('education_code', 'hv106')} AS education_label,
       'female' AS sex_label, CAST(coalesce(hv270 <= 2, false) AS INT) AS is_poor,
       CAST(coalesce(education_code = 0, false) AS INT) AS has_no_edu,
       CAST(coalesce({label_sql('hv025', 'hv025')} = 'rural', false) AS INT) AS is_rural
FROM w
"""

DISTRICT_INDICATORS_SQL = f"""
SELECT district_name, avg(has_no_edu) AS no_edu_rate, avg(is_rural) AS rural_share, count(age) AS n_women_15_49
FROM ({WOMEN_15_49_SQL}) WHERE district_name IS NOT NULL GROUP BY district_name
"""
