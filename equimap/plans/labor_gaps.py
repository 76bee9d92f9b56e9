"""How far apart are women's and men's work and pay, also at like age and working time?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..functions.sql_text import strict_district_sql, trim_sql
from ..functions.text import lower_trim
from ..operators.geography import resolve_district
from ..operators.weighted import positive_weight
from ..sources.tables import REQUIRED_COLUMNS, read_table, require_columns

SEXES = {"women": "female", "men": "male"}
COMPARED = ["rows", "employment_rate", "participation_rate", "mean_income"]
FULL_TIME_HOURS = 35


def gender_gaps(persons: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per strictly resolved district: both sexes' rates and incomes, and the pay gap before and after adjustment.

    One aggregate reduces the persons to sums per age band and working time;
    the rest works on these few cells. The adjusted gap compares women's pay
    with what men of the same cells earn, over the cells that have both.
    """
    require_columns(persons, REQUIRED_COLUMNS["labour_persons"], "labour_persons")
    sex, status = lower_trim("A01"), lower_trim("status1")
    people = persons.where((F.col("A04") >= 16) & sex.isin(*SEXES.values())).select(
        "code_dis", sex.alias("sex"), F.floor(F.col("A04") / 10).alias("age_band"), status.alias("status"),
        (nan_to_null("usual_h") < FULL_TIME_HOURS).alias("part_time"),
        positive_weight(F.col("weight2")).alias("w"), nan_to_null("cash").alias("cash"))
    placed = resolve_district(people, "code_dis", gazetteer, strict_col="district_name").where("district_name IS NOT NULL")

    sums = []
    for name, label in SEXES.items():
        is_sex = F.col("sex") == label
        for total, among in {"answered": F.col("status").isNotNull(), "employed": F.col("status") == "employed",
                             "active": F.col("status").isin("employed", "unemployed"),
                             "paid": F.col("cash").isNotNull()}.items():
            sums.append(F.sum(F.when(is_sex & among, F.col("w"))).alias(f"{name}_{total}"))
        sums += [F.count_if(is_sex).alias(f"{name}_n"), F.sum(F.when(is_sex, F.col("w") * F.col("cash"))).alias(f"{name}_pay")]
    cells = placed.groupBy("district_name", "age_band", "part_time").agg(*sums)

    def share(part: str, whole: str):
        return F.try_divide(F.coalesce(F.sum(part), F.lit(0.0)), F.sum(whole))

    matched = F.col("part_time").isNotNull() & F.col("women_paid").isNotNull() & F.col("men_paid").isNotNull()
    at_mens_pay = F.col("women_paid") * F.col("men_pay") / F.col("men_paid")
    return cells.groupBy("district_name").agg(
        *[F.sum(f"{s}_n").alias(f"{s}_rows") for s in SEXES],
        *[share(f"{s}_employed", f"{s}_answered").alias(f"{s}_employment_rate") for s in SEXES],
        *[share(f"{s}_active", f"{s}_answered").alias(f"{s}_participation_rate") for s in SEXES],
        *[share(f"{s}_pay", f"{s}_paid").alias(f"{s}_mean_income") for s in SEXES],
        (1 - F.try_divide(F.sum(F.when(matched, F.col("women_pay"))), F.sum(F.when(matched, at_mens_pay)))).alias("adjusted_pay_gap")
    ).select("district_name", *[f"{s}_{c}" for c in COMPARED for s in SEXES],
             (1 - F.try_divide("women_mean_income", "men_mean_income")).alias("pay_gap"), "adjusted_pay_gap")


def labor_gender_gaps_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_gaps(read_table(spark, data_dir, "labour_persons"), read_table(spark, data_dir, "gazetteer"))


def _mean_sql(value: str, sex: str) -> str:
    return f"sum(w * {value}) FILTER (WHERE sex = '{sex}') / sum(w) FILTER (WHERE sex = '{sex}' AND {value} IS NOT NULL)"


# Reference SQL (DuckDB).
GENDER_GAPS_SQL = f"""
WITH p AS (SELECT {strict_district_sql('code_dis')} AS district_name, lower({trim_sql('A01')}) AS sex, A04 // 10 AS band,
                  CASE WHEN weight2 > 0 AND NOT isnan(weight2) THEN weight2 END AS w,
                  CASE WHEN NOT isnan(cash) THEN cash END AS cash, CASE WHEN NOT isnan(usual_h) THEN usual_h END AS h,
                  nullif(lower({trim_sql('status1')}), '') AS status FROM labour_persons WHERE A04 >= 16),
q AS (SELECT *, CAST(status = 'employed' AS INT) AS employed, CAST(status IN ('employed', 'unemployed') AS INT) AS active
      FROM p WHERE sex IN ('female', 'male') AND district_name IS NOT NULL),
c AS (SELECT district_name, sum(w) FILTER (WHERE sex = 'female') AS fw, {_mean_sql('cash', 'female')} AS f, {_mean_sql('cash', 'male')} AS m
      FROM q WHERE w IS NOT NULL AND cash IS NOT NULL AND h IS NOT NULL GROUP BY district_name, band, h < 35),
a AS (SELECT district_name, 1 - sum(fw * f) / nullif(sum(fw * m), 0) AS gap FROM c WHERE f IS NOT NULL AND m IS NOT NULL GROUP BY district_name),
d AS (SELECT district_name, count_if(sex = 'female') AS women_rows, count_if(sex = 'male') AS men_rows,
             {_mean_sql('employed', 'female')} AS women_employment_rate, {_mean_sql('employed', 'male')} AS men_employment_rate,
             {_mean_sql('active', 'female')} AS women_participation_rate, {_mean_sql('active', 'male')} AS men_participation_rate,
             {_mean_sql('cash', 'female')} AS women_mean_income, {_mean_sql('cash', 'male')} AS men_mean_income FROM q GROUP BY district_name)
SELECT d.*, 1 - women_mean_income / nullif(men_mean_income, 0) AS pay_gap, a.gap AS adjusted_pay_gap
FROM d LEFT JOIN a USING (district_name)
"""
