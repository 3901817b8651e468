"""Streams over uploads: validating raw CSV lines as they arrive, and
counting workbook uploads per authoring day under a seven-day watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.functions.time import utc_day
from scorelake.operators.scan import running
from scorelake.plans.uploads import landed_records, quarantined_records, validation_counts
from scorelake.sources.tables import UPLOAD_LINES_SCHEMA, WORKBOOK_FILES_SCHEMA, table_path
from scorelake.streaming.common import (
    latest_per_key, read_log, run_to_end, stream_root, stream_table, write_batch,
)

COUNTS_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("lines", T.LongType()),
                              T.StructField("landed", T.LongType()), T.StructField("quarantined", T.LongType()),
                              T.StructField("blank", T.LongType())])


# Upload buckets of the line log: a batch reads back only its buckets.
UPLOAD_BUCKETS = 64
LINES_LOG_SCHEMA = T.StructType(list(UPLOAD_LINES_SCHEMA.fields) + [T.StructField("bucket", T.IntegerType())])


def validate_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Land and quarantine the records of every upload touched by a batch.

    Lines are kept in a per-batch log partitioned by upload bucket; an
    upload's records are re-parsed from all its lines seen so far (only the
    touched buckets are read), so a record split across batches is still
    assembled whole. The latest batch that touched an upload holds its
    current result.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.col("upload_id"), F.lit(UPLOAD_BUCKETS)).cast("int")
    batch.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket") \
        .parquet(f"{root}/lines/batch_id={batch_id}")
    mine = spark.read.schema(LINES_LOG_SCHEMA).parquet(f"{root}/lines/batch_id={batch_id}")
    touched = mine.select("upload_id").distinct()
    buckets = [r["bucket"] for r in mine.select("bucket").distinct().collect()]  # at most UPLOAD_BUCKETS
    lines = (read_log(spark, f"{root}/lines", LINES_LOG_SCHEMA).where(F.col("bucket").isin(*buckets))
             .drop("batch_id", "bucket").join(touched, "upload_id", "left_semi"))
    write_batch(landed_records(lines), f"{root}/landed", batch_id)
    write_batch(quarantined_records(lines), f"{root}/quarantine", batch_id)
    write_batch(validation_counts(lines), f"{root}/counts", batch_id)


def current_records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """All records of ``kind`` (``landed`` or ``quarantine``), each once: those
    that the last batch with lines of their upload wrote."""
    latest = read_log(spark, f"{root}/counts", COUNTS_SCHEMA).groupBy("upload_id").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(f"{root}/{kind}").join(latest, ["upload_id", "batch_id"], "left_semi").drop("batch_id")


def stream_upload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-upload counts of lines, landed, quarantined and blank lines."""
    root = stream_root(spark, "upload_validation", table_path(base_dir, "upload_lines"))
    writer = stream_table(spark, base_dir, "upload_lines").writeStream.foreachBatch(
        lambda df, bid: validate_batch(df, bid, root))
    run_to_end(writer, f"{root}/_checkpoint")
    return latest_per_key(read_log(spark, f"{root}/counts", COUNTS_SCHEMA), ["upload_id"])


STATE_SCHEMA = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("max_modified", T.LongType()),
                             T.StructField("last_arrival", T.LongType())])
DAY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("uploads", T.LongType()),
                           T.StructField("late", T.LongType())])
ARRIVAL_SCHEMA = T.StructType([f for f in WORKBOOK_FILES_SCHEMA.fields if f.name in ("file_id", "modified_at", "uploaded_at")])

_DAY_MICROS = 86_400_000_000


def _late_counts(uploads: DataFrame, watermark_days: int, carried_max: int | None = None) -> DataFrame:
    """Uploads per day, late ones apart; ``carried_max`` is the newest
    modification (microseconds) that arrived before all of them."""
    micros = F.unix_micros("modified_at")
    scanned = running(uploads, [], ["uploaded_at", "file_id"], F.unix_date(F.to_date("uploaded_at")),
                      micros, "_before", how="max", inclusive=False)
    mark = F.greatest(F.col("_before"), F.lit(carried_max).cast("long"))
    late = F.coalesce(micros < mark - F.lit(watermark_days * _DAY_MICROS), F.lit(False))
    return (scanned.withColumn("late", late).groupBy(utc_day("modified_at").alias("day"))
            .agg(F.count_if(~F.col("late")).alias("uploads"), F.count_if(F.col("late")).alias("late")))


def count_batch(batch: DataFrame, batch_id: int, root: str, watermark_days: int) -> None:
    """Add a batch's uploads to the counts per day.

    Normally a batch continues where the last one ended. If it holds uploads from
    before that, they may change which of the later ones are late, so all
    arrivals are counted again and the difference is written."""
    spark = batch.sparkSession
    arrival = F.coalesce(F.unix_micros("uploaded_at"), F.lit(-2**63))
    first, last, newest = batch.agg(F.min(arrival), F.max(arrival), F.max(F.unix_micros("modified_at"))).first()
    if first is None:
        return
    write_batch(batch.select(ARRIVAL_SCHEMA.fieldNames()), f"{root}/arrivals", batch_id)
    state = latest_per_key(read_log(spark, f"{root}/state", STATE_SCHEMA, before=batch_id), ["key"]).first()
    if state is not None and first <= state.last_arrival:
        arrivals = read_log(spark, f"{root}/arrivals", ARRIVAL_SCHEMA, before=batch_id + 1).drop("batch_id")
        counted = read_log(spark, f"{root}/counts", DAY_SCHEMA, before=batch_id).select("day", -F.col("uploads"), -F.col("late"))
        counts = _late_counts(arrivals, watermark_days).union(counted).groupBy("day").agg(F.sum("uploads").alias("uploads"), F.sum("late").alias("late"))
    else:
        counts = _late_counts(batch, watermark_days, state and state.max_modified)
    write_batch(counts, f"{root}/counts", batch_id)
    if state is not None:
        last = max(last, state.last_arrival)
        newest = max((value for value in (newest, state.max_modified) if value is not None), default=None)
    write_batch(spark.createDataFrame([(0, newest, last)], STATE_SCHEMA), f"{root}/state", batch_id)


def windowed_uploads_per_day(spark: SparkSession, base_dir: str, watermark_days: int = 7) -> DataFrame:
    """Workbook uploads per UTC day of authoring, late arrivals counted apart."""
    root = stream_root(spark, f"uploads_per_day_{watermark_days}", table_path(base_dir, "workbook_files"))
    writer = stream_table(spark, base_dir, "workbook_files").writeStream.foreachBatch(
        lambda df, bid: count_batch(df, bid, root, watermark_days))
    run_to_end(writer, f"{root}/_checkpoint")
    return (read_log(spark, f"{root}/counts", DAY_SCHEMA).groupBy("day")
            .agg(F.sum("uploads").cast("bigint").alias("uploads"), F.sum("late").cast("bigint").alias("late")))


WINDOWED_UPLOADS_PER_DAY_SQL = """
WITH o AS (
  SELECT *, max(modified_at) OVER (ORDER BY uploaded_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM workbook_files)
SELECT CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE NOT coalesce(modified_at < m - INTERVAL 7 DAY, false)) AS uploads,
       count(*) FILTER (WHERE coalesce(modified_at < m - INTERVAL 7 DAY, false)) AS late
FROM o GROUP BY 1
"""
