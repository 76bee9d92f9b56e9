"""Upload tables stored as folders of part files."""

import shutil
from equimap.streaming.field_stream import field_arrivals_daily_at


def test_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/field_uploads.parquet").repartition(4).write.parquet(
        str(tmp_path / "field_uploads.parquet"))
    shutil.copy(f"{small_dir}/gazetteer.parquet", tmp_path)
    parts, whole = field_arrivals_daily_at(spark, str(tmp_path)), field_arrivals_daily_at(spark, small_dir)
    assert whole.count() > 0 and sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))
