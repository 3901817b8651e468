"""Rounds in which each account delivers its workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.sources.tables import table_path
from scorelake.streaming.common import MAX_FILES, read_log, run_to_end, stream_root, stream_table, write_batch

ROUNDS_SCHEMA = T.StructType([
    T.StructField("uploaded_by", T.StringType()), T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("uploads", T.LongType()), T.StructField("paths", T.LongType()), T.StructField("size_bytes", T.LongType())])


def rounds(files: DataFrame, pause_days: int = 7) -> DataFrame:
    """Session windows over the uploads of each account, streamed or not. Uploads
    without an account are those of one account."""
    # A window ends before its gap is over; an upload exactly ``pause_days`` later still belongs to it.
    window = F.session_window("uploaded_at", f"{pause_days} days 1 microsecond")
    return (files.groupBy(window, "uploaded_by")
            .agg(F.min("uploaded_at").alias("started_at"), F.max("uploaded_at").alias("ended_at"), F.count(F.lit(1)).alias("uploads"),
                 F.size(F.collect_set("path")).cast("bigint").alias("paths"), F.sum("size_bytes").alias("size_bytes"))
            .select(*ROUNDS_SCHEMA.names))


def stream_rounds(spark: SparkSession, base_dir: str, pause_days: int = 7, max_files: int = MAX_FILES) -> DataFrame:
    """Add newly landed uploads to the rounds, and return all rounds.

    The state holds every round, so an upload that arrives late still joins its
    round, or two rounds into one, however the stream is cut into batches. A batch
    that runs again after a stop replaces its own output.
    """
    root = stream_root(spark, f"delivery_rounds_{pause_days}", table_path(base_dir, "workbook_files"))
    writer = (rounds(stream_table(spark, base_dir, "workbook_files", max_files), pause_days).writeStream.outputMode("complete")
              .foreachBatch(lambda df, bid: write_batch(df, f"{root}/rounds", bid)))
    run_to_end(writer, f"{root}/_checkpoint")
    log = read_log(spark, f"{root}/rounds", ROUNDS_SCHEMA)
    return log.join(F.broadcast(log.agg(F.max("batch_id").alias("batch_id"))), "batch_id", "left_semi").select(*ROUNDS_SCHEMA.names)


def delivery_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who delivers workbooks when, and how many at a time?"""
    return stream_rounds(spark, base_dir)


DELIVERY_ROUNDS_SQL = """
WITH o AS (SELECT *, coalesce(uploaded_at > lag(uploaded_at) OVER w + INTERVAL 7 DAY, true) AS first
           FROM workbook_files WINDOW w AS (PARTITION BY uploaded_by ORDER BY uploaded_at, file_id)),
r AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY uploaded_by ORDER BY uploaded_at, file_id) AS round FROM o)
SELECT uploaded_by, min(uploaded_at) AS started_at, max(uploaded_at) AS ended_at, count(*) AS uploads, count(DISTINCT path) AS paths,
       CAST(sum(size_bytes) AS BIGINT) AS size_bytes
FROM r GROUP BY uploaded_by, round
"""
