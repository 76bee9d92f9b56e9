from equimap.plans.labor import run_labor_job
from equimap.plans.visibility import run_visibility_job
from equimap.plans.vulnerability import run_vulnerability_job
from equimap.sources.sinks import read_json_summary


def test_labor_and_visibility_jobs_write_tables_and_summaries(spark, small_dir, tmp_path):
    out = str(tmp_path)
    summary = run_labor_job(spark, small_dir, out)
    assert summary["n_rows"] > 0 and len(summary["top_districts"]) <= 10
    table = spark.read.option("header", True).csv(f"{out}/lfs_district_labor")
    assert "lfs_labor_risk_rank" in table.columns and table.count() > 0
    vis = run_visibility_job(spark, small_dir, out, level="sector", trusted_only=True)
    assert vis["level"] == "sector"
    back = read_json_summary(spark, f"{out}/sector_visibility_summary").first()
    assert back["n_groups"] == vis["n_groups"]
    # A rerun overwrites and gives the same summary.
    assert run_labor_job(spark, small_dir, out) == summary


def test_vulnerability_job_names_missing_inputs(spark, tmp_path):
    import pytest

    with pytest.raises(FileNotFoundError, match="households"):
        run_vulnerability_job(spark, str(tmp_path / "nothing"), str(tmp_path / "out"))
