"""Keep field summaries current while upload rows arrive as a stream.

Each micro-batch is handled in ``foreachBatch``:

1. Land the batch's rows together with the earlier rows of their buckets
   under ``landed/bucket=../side=..``. A bucket holds a fixed share of the
   partners, so the number of folders is bounded however many partners and
   uploads there are. Each bucket has two sides that are written in turn, so
   however many batches bring its rows, it stays at two folders of few files.
   A stop in the middle of a write leaves the other side whole, and the
   replayed batch completes the rows.
2. For the buckets the batch touches, derive from the landed rows and replace:
   the upload table (one row per upload with its first arrival), the current
   table (each partner's latest upload, the first copy of each line), the
   per-district partial sums and counts, and the rows of each upload per day
   with its late ones (more than 24 hours after the upload's first row).
   Other buckets are not read again.
3. Re-aggregate the partial tables, which hold one row per partner and
   district or per upload and day, into the district summary and the
   daily arrival monitor.

Progress is kept in the stream's checkpoint, so a restart resumes with the
next unprocessed files. The final results equal the batch jobs over the
whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ..operators.geography import gazetteer_province, resolve_district
from ..plans.field_data import FIELD_METRICS, current_field_rows, latest_uploads
from ..functions.numeric import to_number
from ..sources.tables import SCHEMAS, table_path

SUMMARY_COLUMNS = ["district_name", "local_sample_rows", "local_avg_households_surveyed",
                   "local_avg_women_service_access_rate", "local_avg_nutrition_screen_positive_rate",
                   "local_avg_safe_water_access_rate", "province_name"]


# Fixed for the life of a deployment: landed rows are found by it. Every bucket costs a file and a folder in each of
# five tables, more than its rows do while they are few; with fewer buckets, a small batch rewrites more old rows.
BUCKETS = 32
PARTIAL_WRITERS = 8  # tasks that write a partial table


def bucket_of_partner() -> Column:
    return F.pmod(F.xxhash64("partner_id"), F.lit(BUCKETS)).cast("int")


def replace_folders(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace the folders of ``path`` that ``df`` has rows for.

    Each folder gets few files; a very large one is still written by several tasks.
    """
    (df.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def replace_buckets(df: DataFrame, path: str) -> None:
    """Replace the buckets of a partial table, which is small: its time goes into files, so several tasks share them."""
    (df.withColumn("bucket", bucket_of_partner()).repartition(PARTIAL_WRITERS, "bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def partner_district_parts(current: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per partner and district: rows, and sum and count of each coerced metric.

    Rows whose district matches nothing are kept under a null district, so
    every partner with current rows writes at least one row.
    """
    values = current.select("partner_id", "district", *[
        (F.col(m).cast("double") if m == "households_surveyed" else to_number(m)).alias(m) for m in FIELD_METRICS])
    matched = resolve_district(values, "district", gazetteer, strict_col="district_name")
    aggs = [F.count("*").alias("rows")]
    for m in FIELD_METRICS:
        aggs += [F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    return matched.groupBy("partner_id", "district_name").agg(*aggs)


def upload_daily_parts(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per partner, upload and received day: distinct rows and late rows.

    ``uploads`` gives each upload's first arrival time.
    """
    distinct = rows.select("partner_id", "upload_id", "row_no", "received_at").distinct()
    flagged = distinct.join(uploads.select("upload_id", "first_at"), "upload_id").withColumn(
        "_late", F.col("received_at") > F.col("first_at") + F.expr("INTERVAL 24 HOURS"))
    return flagged.groupBy("partner_id", "upload_id", F.to_date(
        F.to_utc_timestamp("received_at", F.current_timezone())).alias("received_day")).agg(
        F.count("*").alias("rows_received"), F.count_if("_late").alias("late_rows"))


def arrivals_from_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("partner_id", "received_day").agg(
        F.sum("rows_received").alias("rows_received"), F.count_distinct("upload_id").alias("uploads"),
        F.sum("late_rows").alias("late_rows"))


def summary_from_parts(parts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    matched = parts.where(F.col("district_name").isNotNull())
    aggs = [F.sum("rows").alias("local_sample_rows")]
    for m in FIELD_METRICS:
        aggs.append(F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(f"local_avg_{m}"))
    summary = matched.groupBy("district_name").agg(*aggs)
    return gazetteer_province(summary, "district_name", gazetteer, "province_name").select(*SUMMARY_COLUMNS)


UPLOADS_SCHEMA = "partner_id string, upload_id string, first_at timestamp, bucket int"
DAILY_SCHEMA = "received_day date, rows_received long, late_rows long, partner_id string, upload_id string"
DISTRICT_PARTS_SCHEMA = ("district_name string, rows long, "
                         + ", ".join(f"sum_{m} double, n_{m} long" for m in FIELD_METRICS) + ", partner_id string")


class FieldStreamState:
    """Folders of one streaming deployment: landed rows, partial tables, outputs."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.landed = f"{self.root}/landed"
        self.current = f"{self.root}/current_rows"
        self.uploads = f"{self.root}/uploads"
        self.district_parts = f"{self.root}/partner_district"
        self.daily_parts = f"{self.root}/partner_daily"
        self.summary = f"{self.root}/district_summary"
        self.arrivals = f"{self.root}/arrivals_daily"


def read_landed(spark: SparkSession, state: FieldStreamState, buckets: Sequence[int] | None = None) -> DataFrame:
    """Both sides of every bucket, or of ``buckets``: rows may occur twice, and one side may lack the newest ones.

    Spark reads only the folders of the wanted buckets. ``bucket`` comes from the folder names alone, so rows
    landed in another layout fail here instead of being passed over.
    """
    schema = StructType([*SCHEMAS["field_uploads"].fields]).add("batch_id", LongType()).add("side", IntegerType())
    return of_buckets(spark.read.schema(schema).option("basePath", state.landed).parquet(state.landed), buckets)


def of_buckets(table: DataFrame, buckets: Sequence[int] | None) -> DataFrame:
    return table if buckets is None else table.where(F.col("bucket").isin(*buckets))


def land_rows(spark: SparkSession, batch: DataFrame, batch_id: int, state: FieldStreamState) -> list[int] | None:
    """Write all rows of the buckets that ``batch`` touches, landed earlier or new, to the side written longer ago.

    Returns these buckets, or None for all that have landed. The first batch
    has nothing to merge with and is written as it comes; rows sent twice are
    merged when their bucket is written again. Spark replaces the folders only
    after the last task has read and written its rows.
    """
    from ..sources.folder import path_exists

    columns = [f.name for f in SCHEMAS["field_uploads"].fields]
    rows, side, buckets = batch.select(*columns), F.lit(0), None
    if path_exists(spark, state.landed):
        buckets = [r[0] for r in batch.select(bucket_of_partner()).distinct().collect()]  # at most BUCKETS numbers
        if not read_landed(spark, state).where(F.col("bucket") >= BUCKETS).isEmpty():
            raise ValueError(f"{state.landed} was written with more than {BUCKETS} buckets: start a new state folder")
        earlier = read_landed(spark, state, buckets)
        newest = earlier.groupBy("bucket").agg(F.max(F.struct("batch_id", "side"))["side"].alias("newest"))
        rows = rows.union(earlier.select(*columns)).distinct().withColumn("bucket", bucket_of_partner()).join(
            F.broadcast(newest), "bucket", "left")  # at most one row per bucket
        side = F.when(F.col("newest") == 0, 1).otherwise(0)
    else:
        rows = rows.withColumn("bucket", bucket_of_partner())
    replace_folders(rows.select(*columns, F.lit(batch_id).cast("long").alias("batch_id"), "bucket", side.alias("side")),
                    state.landed, "bucket", "side")
    return buckets


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: FieldStreamState,
                  gazetteer: DataFrame) -> None:
    """Land one micro-batch and refresh what it touches (idempotent per batch_id)."""
    if batch.isEmpty():
        return
    buckets = land_rows(spark, batch, batch_id, state)
    landed = read_landed(spark, state, buckets)
    replace_buckets(landed.groupBy("partner_id", "upload_id").agg(F.min("received_at").alias("first_at")), state.uploads)
    uploads = of_buckets(spark.read.schema(UPLOADS_SCHEMA).parquet(state.uploads), buckets)

    # Rows of replaced uploads go before any shuffle where Spark finds the list of latest uploads small.
    latest = latest_uploads(uploads.withColumnRenamed("first_at", "received_at"))
    columns = [f.name for f in SCHEMAS["field_uploads"].fields]
    current = current_field_rows(landed.select(*columns).join(latest, ["partner_id", "upload_id"], "left_semi"))
    replace_folders(current.withColumn("bucket", bucket_of_partner()), state.current, "bucket")
    with_bucket = StructType([*SCHEMAS["field_uploads"].fields]).add("bucket", IntegerType())
    current = of_buckets(spark.read.schema(with_bucket).parquet(state.current), buckets)
    replace_buckets(partner_district_parts(current, gazetteer), state.district_parts)
    replace_buckets(upload_daily_parts(landed, uploads), state.daily_parts)

    parts = spark.read.schema(DISTRICT_PARTS_SCHEMA).parquet(state.district_parts)
    summary_from_parts(parts, gazetteer).write.mode("overwrite").parquet(state.summary)
    daily = spark.read.schema(DAILY_SCHEMA).parquet(state.daily_parts)
    arrivals_from_parts(daily).write.mode("overwrite").parquet(state.arrivals)


def run_field_stream(spark: SparkSession, source: str, state_root: str, gazetteer: DataFrame, *,
                     glob: str | None = None, max_files_per_trigger: int | None = None):
    """Process every file available under ``source`` and stop (restartable).

    ``source`` is a folder or a path pattern of Parquet files with field
    upload rows of the declared schema. Returns the state folders.
    """
    state = FieldStreamState(state_root)
    reader = spark.readStream.schema(SCHEMAS["field_uploads"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    gaz = gazetteer.persist()
    query = (stream.writeStream.option("checkpointLocation", state.checkpoint)
             .foreachBatch(lambda df, bid: process_batch(spark, df, bid, state, gaz))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state


def uploads_pattern(data_dir: str) -> str:
    """Matches the upload table alone; a stream takes a path without a pattern for a folder, and this may be a file."""
    return table_path(data_dir, "field_uploads").removesuffix("t") + "[t]"


def field_stream_district_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the field upload table through the job and return the final district summary."""
    from ..session import scratch_folder
    from ..sources.tables import read_table

    state = run_field_stream(spark, uploads_pattern(data_dir), scratch_folder(spark, "field-stream"),
                             read_table(spark, data_dir, "gazetteer"))
    return spark.read.parquet(state.summary)


def field_arrivals_daily_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the field upload table and return the per partner and day arrival monitor."""
    from ..session import scratch_folder
    from ..sources.tables import read_table

    state = run_field_stream(spark, uploads_pattern(data_dir), scratch_folder(spark, "field-arrivals"),
                             read_table(spark, data_dir, "gazetteer"))
    return spark.read.parquet(state.arrivals).select("partner_id", "received_day", "rows_received", "uploads",
                                                     "late_rows")


# Reference SQL (DuckDB): what the streams hold once every row has arrived.
ARRIVALS_DAILY_SQL = """
WITH r AS (SELECT DISTINCT partner_id, upload_id, row_no, received_at FROM field_uploads),
f AS (SELECT upload_id, min(received_at) AS first_at FROM r GROUP BY upload_id)
SELECT r.partner_id, CAST(r.received_at AS DATE) AS received_day, count(*) AS rows_received,
       count(DISTINCT r.upload_id) AS uploads,
       CAST(count_if(r.received_at > f.first_at + INTERVAL 24 HOUR) AS BIGINT) AS late_rows
FROM r JOIN f ON r.upload_id = f.upload_id
GROUP BY r.partner_id, CAST(r.received_at AS DATE)
"""
