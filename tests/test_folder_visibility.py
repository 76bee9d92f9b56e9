"""From a folder of survey files to the visibility table."""

import pytest

from equimap.plans.visibility import folder_visibility, run_folder_visibility_job

RESPONDENTS = """resp_id,province,district,sector,gender,age,event_date
1, North,A,s,F,30,n/a
2,North,A,s,female,,2020-01-01
3,North,A,s,M,40,2020-01-01
,North,A,s,F,20,2020-01-01
"""
ATTRIBUTES = """resp_id,income,education_level,finance_access,target
1,10.5,primary,1,1
2,NaN,None,0,0
,3,primary,1,1
"""


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "respondents.csv").write_text(RESPONDENTS)
    (tmp_path / "attributes.csv").write_text(ATTRIBUTES)
    (tmp_path / "notes.csv").write_text("note_id,text\n")
    return tmp_path


def test_files_are_merged_and_scored(spark, folder):
    rows = {r["province"]: r for r in folder_visibility(spark, str(folder)).collect()}
    assert set(rows) == {" North", "North"}  # text is kept as written
    assert rows[" North"]["avg_available_features"] == 5  # the event date n/a is no value
    assert (rows["North"]["n_total"], rows["North"]["women_count"]) == (3, 2)
    assert rows["North"]["women_target_rate"] == 0  # a row without an id has no attributes


def test_job_writes_table_and_summary(spark, folder, tmp_path):
    summary = run_folder_visibility_job(spark, str(folder), str(tmp_path / "out"))
    assert (summary["n_rows"], summary["n_women"], summary["n_groups"]) == (4, 3, 2)
    assert (tmp_path / "out" / "district_visibility").is_dir()


def test_unusable_folders_are_refused(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="merge"):
        folder_visibility(spark, str(folder), merge_keys=())
    alone = tmp_path / "alone"
    alone.mkdir()
    (alone / "respondents.csv").write_text(RESPONDENTS)
    with pytest.raises(ValueError, match="target"):
        folder_visibility(spark, str(alone))
    with pytest.raises(FileNotFoundError):
        folder_visibility(spark, str(tmp_path / "none"))
