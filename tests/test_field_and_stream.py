import datetime as dt
import os
import re
import shutil
import tempfile

import pytest
from equimap.sources.tables import SCHEMAS
from equimap.streaming import field_stream


def _ts(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


@pytest.fixture(scope="module")
def uploads(spark):
    # Made-up partner uploads for the test.
    rows = [
        ("u1", "p1", 1, _ts(1), "Dravuni", 10, "0.5", "0.2", "0.1", None),
        ("u1", "p1", 2, _ts(1), "District of Quenda", 12, "45%", "0.4", "bad", None),
        ("u2", "p1", 1, _ts(3), "dravuni  DISTRICT", 20, "0.7", "0.3", "0.2", None),
        ("u2", "p1", 1, _ts(3), "dravuni  DISTRICT", 20, "0.7", "0.3", "0.2", None),  # sent twice
        ("u2", "p1", 2, _ts(6), "zone 9", 5, "NA", "", "0.9", "late row"),  # arrives days later
        ("u2", "p1", 3, _ts(3, 1), "Quenda", None, "0,45", "0.5", "1.5", None),
        ("u2", "p1", 3, _ts(3, 2), "Amberu", 99, "0.1", "0.1", "0.1", None),  # later, differing copy
        ("u3", "p2", 1, _ts(2), "Amberu", 7, "0.25", "0.75", None, None),
        ("u1", "p1", 3, _ts(7), "Quenda", 4, "0.9", "0.9", "0.9", None),  # late row of a superseded upload
    ]
    return spark.createDataFrame(rows, SCHEMAS["field_uploads"])


def test_folders_stay_few_however_many_uploads(spark, gazetteer, tmp_path):
    # Made-up uploads for the test: more partners than there are buckets, two uploads each.
    partners = 3 * field_stream.BUCKETS
    rows = [(f"u{n}-{k}", f"p{n}", 1, _ts(1 + k), "Quenda", n, "0.5", "0.2", "0.1", None)
            for n in range(partners) for k in (0, 1)]
    state = field_stream.FieldStreamState(str(tmp_path / "state"))
    field_stream.process_batch(spark, spark.createDataFrame(rows, SCHEMAS["field_uploads"]), 0, state, gazetteer)
    for table in ("landed", "uploads", "current_rows", "partner_district", "partner_daily"):
        assert len(list((tmp_path / "state" / table).rglob("*.parquet"))) <= field_stream.BUCKETS
    summary = spark.read.parquet(state.summary).collect()
    assert [(r["district_name"], r["local_sample_rows"]) for r in summary] == [("Quenda", partners)]
    arrivals = spark.read.parquet(state.arrivals).collect()
    assert {(r["partner_id"], r["rows_received"], r["uploads"], r["late_rows"]) for r in arrivals} == {
        (f"p{n}", 1, 1, 0) for n in range(partners)} and len(arrivals) == 2 * partners


def test_first_batch_writes_few_files(spark, gazetteer, tmp_path):
    # Made-up uploads for the test: enough partners to fill every bucket.
    rows = [(f"u{n}", f"p{n}", 1, _ts(1), "Quenda", n, "0.5", "0.2", "0.1", None) for n in range(1000)]
    state = field_stream.FieldStreamState(str(tmp_path / "state"))
    field_stream.process_batch(spark, spark.createDataFrame(rows, SCHEMAS["field_uploads"]), 0, state, gazetteer)
    assert len(list((tmp_path / "state").rglob("*.parquet"))) <= 200
    assert spark.read.parquet(state.summary).first()["local_sample_rows"] == 1000


def test_state_with_more_buckets_is_refused(spark, uploads, gazetteer, tmp_path, monkeypatch):
    state = field_stream.FieldStreamState(str(tmp_path / "state"))
    field_stream.process_batch(spark, uploads, 0, state, gazetteer)
    monkeypatch.setattr(field_stream, "BUCKETS", 1)
    with pytest.raises(ValueError, match="start a new state folder"):
        field_stream.process_batch(spark, uploads, 1, state, gazetteer)


def test_summary_keeps_partners_whose_bucket_another_one_touches(spark, gazetteer, tmp_path, monkeypatch):
    monkeypatch.setattr(field_stream, "BUCKETS", 1)
    # Made-up uploads for the test: the second batch replaces p1's upload only.
    batches = [[("u1", "p1", 1, _ts(1), "Quenda", 10, "0.5", "0.2", "0.1", None),
                ("u2", "p2", 1, _ts(1), "Quenda", 20, "0.5", "0.2", "0.1", None)],
               [("u3", "p1", 1, _ts(2), "Amberu", 30, "0.5", "0.2", "0.1", None)]]
    state = field_stream.FieldStreamState(str(tmp_path / "state"))
    for number, rows in enumerate(batches):
        field_stream.process_batch(spark, spark.createDataFrame(rows, SCHEMAS["field_uploads"]), number, state, gazetteer)
    summary = spark.read.parquet(state.summary).collect()
    assert {(r["district_name"], r["local_sample_rows"], r["local_avg_households_surveyed"]) for r in summary} == {
        ("Quenda", 1, 20.0), ("Amberu", 1, 30.0)}


def test_files_of_an_upload_stay_few_and_survive_a_stop(spark, uploads, gazetteer, tmp_path):
    state = field_stream.FieldStreamState(str(tmp_path / "state"))
    rows = uploads.where("partner_id = 'p1'").orderBy("received_at").collect()
    batches = [spark.createDataFrame(rows[at:at + 2], SCHEMAS["field_uploads"]) for at in range(0, len(rows), 2)]
    for number, batch in enumerate(batches):
        field_stream.process_batch(spark, batch, number, state, gazetteer)

    def files():
        return list((tmp_path / "state" / "landed").glob("bucket=*/side=*/*.parquet"))

    def landed(state):
        return {tuple(r) for r in field_stream.read_landed(spark, state).select(*uploads.columns).collect()}

    assert len(files()) == 2  # both uploads of the partner
    whole = landed(state)
    assert whole == {tuple(r) for r in uploads.where("partner_id = 'p1'").collect()}
    # As after a stop while the last batch replaced a side: that side is missing, and the batch comes again.
    newest = field_stream.read_landed(spark, state).where(f"batch_id = {len(batches) - 1}").first()
    shutil.copytree(tmp_path / "state", tmp_path / "stopped", ignore=lambda folder, names: [
        f"side={newest['side']}"] if folder.endswith(f"landed/bucket={newest['bucket']}") else [])
    stopped = field_stream.FieldStreamState(str(tmp_path / "stopped"))
    assert landed(stopped) != whole
    field_stream.process_batch(spark, batches[-1], len(batches) - 1, stopped, gazetteer)
    assert landed(stopped) == whole
