"""Means of a stratified cluster sample with their standard errors.

A sample drawn in clusters varies more than one of single people. The error
of a mean comes from how the sums of its residuals differ between the
sampling units of a stratum. Values are first summed per unit, in one pass
with partial aggregation; all the rest works on these sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_sums(sample: DataFrame, groups: Sequence[str], values: dict[str, Column], *, weight: str = "weight",
              stratum: str = "stratum", unit: str = "psu_id") -> DataFrame:
    """Per group and sampling unit: ``<name>_n``, ``<name>_w`` and ``<name>_y`` of every value.

    These are the count, summed weight and weighted sum over rows whose value
    is not null. Rows outside every group stay, since their units count in
    the variance.
    """
    w = F.col(weight)
    return sample.groupBy(*groups, F.col(stratum).alias("stratum"), F.col(unit).alias("unit")).agg(*[
        total for name, value in values.items() for total in (
            F.count(value).alias(f"{name}_n"), F.coalesce(F.sum(F.when(value.isNotNull(), w)), F.lit(0.0)).alias(f"{name}_w"),
            F.coalesce(F.sum(value.cast("double") * w), F.lit(0.0)).alias(f"{name}_y"))])


def group_means(units: DataFrame, groups: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per group: ``<name>_n``, ``<name>_w``, the weighted mean ``<name>`` and its standard error ``<name>_se``.

    A mean without rows is null, with its error. A stratum with a single unit
    adds nothing to the variance. Rows with a null group are no group.
    """
    per_stratum = units.groupBy("stratum").agg(F.count_distinct("unit").alias("m"))
    known = units.where(F.col(groups[0]).isNotNull())
    totals = known.groupBy(*groups).agg(*[F.sum(f"{n}_{k}").alias(f"_{n}_{k}") for n in names for k in "nwy"])
    means = totals.select(*groups, *[f"_{n}_{k}" for n in names for k in "nw"], *[
        F.when(F.col(f"_{n}_w") > 0, F.col(f"_{n}_y") / F.col(f"_{n}_w")).alias(f"_{n}") for n in names])

    residual = {n: (F.col(f"{n}_y") - F.col(f"_{n}") * F.col(f"{n}_w")) / F.col(f"_{n}_w") for n in names}
    # A unit of the stratum that has no row in the group has a residual of 0.
    spread = known.join(means, list(groups)).groupBy(*groups, "stratum").agg(*[
        total for n, z in residual.items() for total in (F.sum(z).alias(f"{n}_1"), F.sum(z * z).alias(f"{n}_2"))])
    m = F.col("m")
    variance = spread.join(per_stratum, "stratum").groupBy(*groups).agg(*[
        F.sum(F.when(m > 1, m / (m - 1) * F.greatest(F.col(f"{n}_2") - F.col(f"{n}_1") * F.col(f"{n}_1") / m, F.lit(0.0)))
              .otherwise(0.0)).alias(f"{n}_v") for n in names])
    return means.join(variance, list(groups)).select(*groups, *[c for n in names for c in (
        F.col(f"_{n}_n").alias(f"{n}_n"), F.col(f"_{n}_w").alias(f"{n}_w"), F.col(f"_{n}").alias(n),
        F.when(F.col(f"_{n}").isNotNull(), F.sqrt(f"{n}_v")).alias(f"{n}_se"))])
