"""Model-free columns of the model-based rankings against reference SQL.

The fitted scores have no SQL statement, but the kept segments, their counts,
actual rates, shares and trends do; these must match exactly.
"""

import math
import os

import duckdb
import pytest

from equimap.plans.household import household_opportunity_at
from equimap.plans.vulnerability import BASELINE_CORE_SQL, HOUSEHOLD_DISTRICTS_SQL, combined_baseline_at


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for name in os.listdir(small_dir):
        if name.endswith(".parquet"):
            c.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{small_dir}/{name}')")
    return c


def _rows(records, cols):
    out = []
    for r in records:
        out.append(tuple(None if r[c] is None or (isinstance(r[c], float) and math.isnan(r[c]))
                         else round(float(r[c]), 6) if isinstance(r[c], (int, float)) else r[c] for c in cols))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_household_opportunity_model_free_columns(spark, small_dir, con):
    cols = ["province_name", "district_name", "women_positive_rate", "no_edu_rate", "rural_share", "n_women_15_49"]
    got = household_opportunity_at(spark, small_dir).collect()
    want = con.execute(HOUSEHOLD_DISTRICTS_SQL).df().to_dict("records")
    assert _rows(got, cols) == _rows(want, cols)
    assert all(r["women_share"] == 1.0 and r["women_yearly_trend"] == 0.0 for r in got)


def test_combined_baseline_model_free_columns(spark, small_dir, con):
    cols = ["province_name", "district_name", "n_women_15_49", "women_positive_rate", "stunting_rate",
            "policy_priority_score", "priority_rank"]
    got = combined_baseline_at(spark, small_dir).collect()
    want = con.execute(BASELINE_CORE_SQL).df().to_dict("records")
    assert _rows(got, cols) == _rows(want, cols)
