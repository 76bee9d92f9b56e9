"""How do women fare in sectors with too few answers to stand alone?

A sector's own rate is blended with the rate of its district: the fewer women
answered there, and the less the district's sectors truly differ, the more it
borrows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import women_flag
from ..operators.geography import resolve_district
from ..sources.tables import read_table
from .population import agreed

RATE = ["district_name", "n_women", "n_positive"]


def true_variance(rates: np.ndarray, errors: np.ndarray, sectors: np.ndarray) -> tuple[float, float]:
    """The variance between areas beyond chance, and the areas' mean under it.

    ``errors`` are the sampling variances of ``rates``, all above 0;
    ``sectors`` says how many areas share each pair. The variance makes the
    weighted squares around the mean as large as expected, and is 0 where
    chance alone explains them.
    """
    def spread(variance: float) -> tuple[float, float]:
        weight = sectors / (variance + errors)
        mean = float((weight * rates).sum() / weight.sum())
        return float((weight * (rates - mean) ** 2).sum()), mean

    expected = sectors.sum() - 1
    if spread(0.0)[0] <= expected:
        return 0.0, spread(0.0)[1]
    low, high = 0.0, 1.0  # rates lie in 0..1, so a variance of 1 leaves less than expected
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if spread(middle)[0] > expected else (low, middle)
    return high, spread(high)[1]


def blend_rates(district: pd.DataFrame) -> pd.DataFrame:
    """Estimated rate of each distinct pair of counts of one district."""
    women, positive, sectors = (district[c].to_numpy(float) for c in ("n_women", "n_positive", "sectors"))
    rate, overall = positive / women, (positive * sectors).sum() / (women * sectors).sum()
    errors = overall * (1 - overall) / women
    if not errors.any():
        return district[RATE].assign(estimated_rate=overall)
    variance, mean = true_variance(rate, errors, sectors)
    return district[RATE].assign(estimated_rate=(variance * rate + errors * mean) / (variance + errors))


def sector_estimates(respondents: DataFrame, attributes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per sector of a strictly resolved district: women with a known outcome, their rate, and the blended rate.

    Each respondent counts once, with the outcome that all of her attribute
    rows agree on. Sectors with equal counts get equal estimates, so a
    district is solved from its distinct pairs of counts, however many
    sectors it has.
    """
    outcome = attributes.groupBy("resp_id").agg(agreed("target").alias("target")).where("target IS NOT NULL")
    women = respondents.where(women_flag("gender") & F.col("sector").isNotNull()).select(
        "resp_id", "district", "sector").dropDuplicates(["resp_id"]).join(outcome, "resp_id")
    sectors = resolve_district(women, "district", gazetteer, strict_col="district_name").where(
        "district_name IS NOT NULL").groupBy("district_name", "sector").agg(
        F.count("*").alias("n_women"), F.sum("target").cast("long").alias("n_positive"))
    blended = sectors.groupBy(*RATE).agg(F.count("*").alias("sectors")).groupBy("district_name").applyInPandas(
        blend_rates, "district_name string, n_women long, n_positive long, estimated_rate double")
    return sectors.join(blended, RATE).select(
        "district_name", "sector", "n_women", (F.col("n_positive") / F.col("n_women")).alias("women_target_rate"),
        "estimated_rate")


def sector_estimates_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_estimates(*[read_table(spark, data_dir, t) for t in ("respondents", "respondent_attributes", "gazetteer")])
