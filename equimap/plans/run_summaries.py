"""What did the last runs find? Summaries of the opportunity and visibility runs with their leading rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_folder
from ..sources.sinks import read_json_summary, with_preview, write_json_rows
from .opportunity import opportunity_summary_at, survey_opportunity
from .survey import kept_survey
from .visibility import district_visibility_at, preview_order, visibility_summary_at


def write_run_summaries(spark: SparkSession, data_dir: str, out_dir: str, *, opportunity_rows: int = 10,
                        visibility_rows: int = 20) -> dict[str, DataFrame]:
    """Write one JSON summary per run and return both as read back, by run."""
    ranked, _ = survey_opportunity(spark, data_dir)
    summaries = {
        "opportunity": with_preview(opportunity_summary_at(spark, data_dir), ranked, [F.col("opportunity_rank")], opportunity_rows),
        "visibility": with_preview(visibility_summary_at(spark, data_dir), district_visibility_at(spark, data_dir, kept_survey(spark, data_dir)),
                                   preview_order(["province", "district"]), visibility_rows),
    }
    for run, summary in summaries.items():
        write_json_rows(summary, f"{out_dir}/{run}_summary")
    return {run: read_json_summary(spark, f"{out_dir}/{run}_summary", summary.schema) for run, summary in summaries.items()}


def run_summary_files_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preview rows of both runs, as stored in their summary files."""
    found = write_run_summaries(spark, data_dir, scratch_folder(spark, "run-summaries"))
    previews = [summary.select(F.posexplode("top_preview").alias("place", "row")).select(
        F.lit(run).alias("run"), (F.col("place") + 1).alias("position"), "row.province", "row.district", "row.n_women",
        F.col(f"row.{run}_score").alias("score")) for run, summary in found.items()]
    return previews[0].unionByName(previews[1])
