"""Place-name resolution against the gazetteer, province aliases and codebooks.

Lookup tables are joined, not collected: Spark broadcasts them when their
size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles them
otherwise, so the same code serves 30 districts or millions of small areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import district_key, province_key, title_case


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolve_district(df: DataFrame, label: str, gazetteer: DataFrame, *,
                     strict_col: str = "district_name", lenient_col: str | None = None,
                     province_col: str | None = None) -> DataFrame:
    """Add the gazetteer district of a raw label.

    ``strict_col`` is the gazetteer name whose lower case equals the cleaned
    label, else null. ``lenient_col`` (optional) keeps the cleaned label in
    title case on a miss, and the raw label if nothing is left.
    ``province_col`` (optional) is the gazetteer province of the match.
    """
    lookup = gazetteer.select(
        F.lower(F.col("district_name")).alias("_gz_key"),
        F.col("district_name").alias("_gz_name"),
        F.col("province_name").alias("_gz_province"),
    ).dropDuplicates(["_gz_key"])
    keyed = df.withColumn("_district_key", district_key(F.col(label)))
    out = keyed.join(lookup, keyed["_district_key"] == lookup["_gz_key"], "left")
    cols = {strict_col: F.col("_gz_name")}
    if lenient_col:
        cleaned = F.col("_district_key")
        cols[lenient_col] = F.coalesce(
            F.col("_gz_name"),
            F.when(cleaned != "", title_case(cleaned)),
            F.col(label),
        )
    if province_col:
        cols[province_col] = F.col("_gz_province")
    return out.withColumns(cols).drop("_district_key", "_gz_key", "_gz_name", "_gz_province")


def gazetteer_province(df: DataFrame, district: str, gazetteer: DataFrame, out_col: str) -> DataFrame:
    """Province of a resolved district name, compared case-insensitively; null on a miss."""
    lookup = gazetteer.select(
        F.lower(F.col("district_name")).alias("_gp_key"),
        F.col("province_name").alias("_gp_province"),
    ).dropDuplicates(["_gp_key"])
    keyed = df.withColumn("_gp_probe", F.lower(F.col(district)))
    out = keyed.join(lookup, keyed["_gp_probe"] == lookup["_gp_key"], "left")
    return out.withColumn(out_col, F.col("_gp_province")).drop("_gp_probe", "_gp_key", "_gp_province")


def resolve_province(df: DataFrame, label: str, aliases: DataFrame, out_col: str = "province_name") -> DataFrame:
    """Province of a raw label through the alias table; a miss or blank is null."""
    lookup = aliases.select(
        F.col("alias").alias("_pa_alias"), F.col("province_name").alias("_pa_province")
    ).dropDuplicates(["_pa_alias"])
    keyed = df.withColumn("_pa_key", province_key(F.col(label)))
    out = keyed.join(lookup, keyed["_pa_key"] == lookup["_pa_alias"], "left")
    return out.withColumn(out_col, F.col("_pa_province")).drop("_pa_key", "_pa_alias", "_pa_province")


def decode_codes(df: DataFrame, codebook: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Decode numeric codes to labels.

    ``mapping`` is output column -> (code column, codebook variable). The
    codebook is folded into one row of maps and broadcast; its size is the
    codebook's, which does not grow with the survey. An unknown or null code
    gives null.
    """
    maps = codebook.dropDuplicates(["variable", "code"]).groupBy().agg(*[
        F.map_from_entries(F.collect_list(
            F.when(F.col("variable") == variable, F.struct(F.col("code").cast("int"), F.col("label")))
        )).alias(f"_cb_{out}")
        for out, (_, variable) in mapping.items()
    ])
    out = df.crossJoin(F.broadcast(maps))
    out = out.withColumns({
        name: F.try_element_at(F.col(f"_cb_{name}"), _col(code).cast("int"))
        for name, (code, _) in mapping.items()
    })
    return out.drop(*[f"_cb_{name}" for name in mapping])
