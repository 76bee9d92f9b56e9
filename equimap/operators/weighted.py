"""Weighted survey estimates as aggregate expressions.

Each function returns an aggregate ``Column`` for ``groupBy().agg()``, so a
whole profile is one pass with partial (map-side) aggregation; a district
holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_weight(weight: Column) -> Column:
    """A usable sampling weight: the value when it is a number above 0, else null."""
    return F.when(~F.isnan(weight) & (weight > 0), weight)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Weighted mean over rows where value and weight both exist.

    Null when no row qualifies or the qualifying weights sum to <= 0.
    ``value`` and ``weight`` must already be NaN-free.
    """
    valid = value.isNotNull() & weight.isNotNull()
    num = F.sum(F.when(valid, value.cast("double") * weight))
    den = F.sum(F.when(valid, weight))
    return F.when(den > 0, num / den)


def weighted_share(flag: Column, weight: Column, among: Column) -> Column:
    """Weighted share of rows where ``flag`` holds, among rows where ``among`` holds."""
    return weighted_mean(F.when(among, flag.cast("double")), weight)
