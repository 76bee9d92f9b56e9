"""The approximate median against a brute-force rank check on every group."""

import math
import os

from pyspark.sql import functions as F

from equimap.plans import labor
from equimap.sources.tables import read_table


def test_approx_median_rank_is_within_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    persons = read_table(spark, folder, "labour_persons")
    aliases = read_table(spark, folder, "province_aliases")
    got = {(r["province_name"], r["district_name"]): r for r in
           labor.district_approx_median_income(persons, aliases).collect()}
    women = labor.district_label(labor.women_16_plus(persons, aliases).where(
        F.col("province_name").isNotNull() & F.col("_district_key").isNotNull()))
    values = {}
    for r in women.select("province_name", "district_name", "cash").collect():
        values.setdefault((r["province_name"], r["district_name"]), [])
        if r["cash"] is not None:
            values[(r["province_name"], r["district_name"])].append(r["cash"])
    assert set(got) == set(values)
    for key, xs in values.items():
        row = got[key]
        assert row["income_rows"] == len(xs)
        if not xs:
            assert row["median_cash_approx"] is None
            continue
        xs.sort()
        n = len(xs)
        m = row["median_cash_approx"]
        ranks = [i + 1 for i, x in enumerate(xs) if x == m]
        assert ranks, key
        assert min(abs(rk - n / 2) for rk in ranks) <= max(1, 0.01 * n)
