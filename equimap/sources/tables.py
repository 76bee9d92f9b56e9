"""Declared schemas of the survey inputs, and their readers.

Every job reads its inputs with a declared schema, so that a file whose
types drift fails at the scan instead of producing wrong numbers later.
Readers select only the columns a job needs; Spark prunes the rest at the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROSTER_SLOTS = 22


def _roster_fields() -> list[T.StructField]:
    fields = []
    for slot in range(1, ROSTER_SLOTS + 1):
        nn = f"{slot:02d}"
        for prefix in ("hv101", "hv104", "hv105", "hv106"):
            fields.append(T.StructField(f"{prefix}_{nn}", T.ShortType()))
    return fields


SCHEMAS: dict[str, T.StructType] = {
    "gazetteer": T.StructType([
        T.StructField("district_code", T.IntegerType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("province_code", T.IntegerType()),
        T.StructField("province_name", T.StringType()),
    ]),
    "province_aliases": T.StructType([
        T.StructField("alias", T.StringType()),
        T.StructField("province_name", T.StringType()),
    ]),
    "codebook": T.StructType([
        T.StructField("variable", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]),
    "nutrition_districts": T.StructType([
        T.StructField("S0_D_Dist", T.StringType()),
        T.StructField("n_mothers", T.LongType()),
        T.StructField("n_children", T.LongType()),
        T.StructField("fi_modsev_rate", T.DoubleType()),
        T.StructField("poor_borderline_rate", T.DoubleType()),
        T.StructField("stunting_rate", T.DoubleType()),
        T.StructField("underweight_rate", T.DoubleType()),
        T.StructField("wasting_rate", T.DoubleType()),
        T.StructField("policy_priority_score", T.DoubleType()),
        T.StructField("priority_rank", T.LongType()),
    ]),
    "households": T.StructType([
        T.StructField("hhid", T.StringType()),
        T.StructField("hv001", T.LongType()),
        T.StructField("hv024", T.ShortType()),
        T.StructField("shdistrict", T.ShortType()),
        T.StructField("hv025", T.ShortType()),
        T.StructField("hv270", T.ShortType()),
        *_roster_fields(),
    ]),
    "labour_persons": T.StructType([
        T.StructField("pid", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("code_dis", T.StringType()),
        T.StructField("A01", T.StringType()),
        T.StructField("A04", T.IntegerType()),
        T.StructField("status1", T.StringType()),
        T.StructField("TRU", T.StringType()),
        T.StructField("weight2", T.DoubleType()),
        T.StructField("cash", T.DoubleType()),
        T.StructField("usual_h", T.DoubleType()),
    ]),
    "respondents": T.StructType([
        T.StructField("resp_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("event_date", T.StringType()),
    ]),
    "respondent_attributes": T.StructType([
        T.StructField("resp_id", T.LongType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("education_level", T.StringType()),
        T.StructField("finance_access", T.LongType()),
        T.StructField("target", T.LongType()),
    ]),
    "field_uploads": T.StructType([
        T.StructField("upload_id", T.StringType()),
        T.StructField("partner_id", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("district", T.StringType()),
        T.StructField("households_surveyed", T.LongType()),
        T.StructField("women_service_access_rate", T.StringType()),
        T.StructField("nutrition_screen_positive_rate", T.StringType()),
        T.StructField("safe_water_access_rate", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]),
    "respondent_design": T.StructType([
        T.StructField("resp_id", T.LongType()),
        T.StructField("stratum", T.IntegerType()),
        T.StructField("psu_id", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "nutrition_mothers": T.StructType([
        T.StructField("mother_id", T.LongType()),
        T.StructField("S0_D_Dist", T.StringType()),
        T.StructField("food_security", T.StringType()),
        T.StructField("consumption_group", T.StringType()),
    ]),
    "nutrition_children": T.StructType([
        T.StructField("child_id", T.LongType()),
        T.StructField("mother_id", T.LongType()),
        T.StructField("age_months", T.IntegerType()),
        T.StructField("height_age_z", T.DoubleType()),
        T.StructField("weight_age_z", T.DoubleType()),
        T.StructField("weight_height_z", T.DoubleType()),
    ]),
}

# Columns each job needs from each input; a missing one is reported by name.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "respondents": ["resp_id", "gender"],
    "respondent_attributes": ["resp_id", "target"],
    "labour_persons": ["province", "code_dis", "A01", "A04", "status1", "TRU",
                       "weight2", "cash", "usual_h"],
    "households": ["hhid", "hv024", "shdistrict", "hv025", "hv270", "hv104_01"],
    "nutrition_districts": ["S0_D_Dist"],
    "field_uploads": ["district"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def preview(df: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows of an input as they come, to look at before a run; reads no more than it shows."""
    return df.limit(max(0, rows))


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Iterable[str], table_name: str = "table") -> DataFrame:
    """Fail naming every required column the table lacks; reads no data."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"Missing required columns in {table_name}: {', '.join(missing)}")
    return df
