"""Streaming silver and the jobs built on it: continuous cleaning, a live
regional performance mart, critical-issue alerts and a keyed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.functions.labels import is_bad
from scorelake.operators.clean import drop_unknown, normalize_text
from scorelake.operators.marts import performance
from scorelake.plans.gold import REGION_PERFORMANCE_SQL
from scorelake.plans.silver import read_silver
from scorelake.plans.silver_sql import SILVER_SQL
from scorelake.profile import BRONZE_TEXT_COLUMNS
from scorelake.sources.tables import table_path
from scorelake.streaming.common import (
    latest_per_key, read_log, run_to_end, stream_root, stream_table, write_batch,
)

TEXT = list(BRONZE_TEXT_COLUMNS)
DISTRICT = ["provinsi", "kabupaten_kota"]


def _clean(df: DataFrame) -> DataFrame:
    return drop_unknown(normalize_text(df))


def stream_silver(bronze_stream: DataFrame, silver_path: str, checkpoint: str) -> None:
    """Deduplicate arriving bronze against everything seen (exact state over
    the ten text columns), clean, and append to partitioned silver."""
    distinct = bronze_stream.select(*TEXT).dropDuplicates(TEXT)
    writer = (_clean(distinct).writeStream.format("parquet").outputMode("append")
              .partitionBy("provinsi").option("path", silver_path))
    run_to_end(writer, checkpoint)


def stream_bronze_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean bronze continuously into partitioned silver; returns silver."""
    root = stream_root(spark, "silver", table_path(base_dir, "bronze_rows"))
    stream_silver(stream_table(spark, base_dir, "bronze_rows"), f"{root}/silver", f"{root}/_checkpoint")
    return read_silver(spark, f"{root}/silver")


MART_SCHEMA = T.StructType([
    T.StructField("provinsi", T.StringType()), T.StructField("kabupaten_kota", T.StringType()),
    T.StructField("total_indikator", T.LongType()), T.StructField("indikator_baik", T.LongType()),
    T.StructField("indikator_buruk", T.LongType()), T.StructField("persentase_baik", T.DoubleType()),
])


def stream_performance(bronze_stream: DataFrame, mart_log: str, checkpoint: str) -> None:
    """Keep regional counts in streaming state; each batch publishes only
    the districts whose counts changed."""
    distinct = bronze_stream.select(*TEXT).dropDuplicates(TEXT)
    counts = performance(_clean(distinct), DISTRICT,
                         names=("total_indikator", "indikator_baik", "indikator_buruk", "persentase_baik"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, mart_log, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def stream_region_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional performance mart kept current while bronze batches arrive."""
    root = stream_root(spark, "region_performance", table_path(base_dir, "bronze_rows"))
    stream_performance(stream_table(spark, base_dir, "bronze_rows"), f"{root}/mart", f"{root}/_checkpoint")
    return latest_per_key(read_log(spark, f"{root}/mart", MART_SCHEMA), DISTRICT).select(*MART_SCHEMA.fieldNames())


SEEN_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TEXT]
                           + [T.StructField("first_at", T.TimestampType())])
MOVED_SCHEMA = T.StructType([*SEEN_SCHEMA.fields, T.StructField("known_at", T.TimestampType()), T.StructField("moved", T.BooleanType())])
CHANGE_SCHEMA = T.StructType([T.StructField("provinsi", T.StringType()), T.StructField("kabupaten_kota", T.StringType()),
                              T.StructField("at", T.TimestampType()), T.StructField("n", T.LongType())])
STATE_SCHEMA = T.StructType([T.StructField("provinsi", T.StringType()),
                             T.StructField("kabupaten_kota", T.StringType()),
                             T.StructField("bad_rows", T.LongType())])
ALERT_SCHEMA = T.StructType([T.StructField("provinsi", T.StringType()),
                             T.StructField("kabupaten_kota", T.StringType()),
                             T.StructField("alert_at", T.TimestampType())])


def alert_batch(batch: DataFrame, batch_id: int, root: str, threshold: int) -> None:
    """Process one batch of bronze for threshold alerts.

    Each distinct row counts from its earliest copy, whatever order copies
    arrive in. A batch logs how its rows change the bad rows per district and
    load time: new ones add to their time, and earlier copies of known ones
    move them. A district alerts at the first load time at which its count
    reaches the threshold; an alert is written once, and again only if rows that
    arrive later bring it forward.
    """
    spark = batch.sparkSession
    firsts = batch.groupBy(*TEXT).agg(F.min("loaded_at").alias("first_at"))
    seen = (read_log(spark, f"{root}/seen", SEEN_SCHEMA, before=batch_id)
            .groupBy(*TEXT).agg(F.min("first_at").alias("known_at"), F.lit(1).alias("known")))
    same = [firsts[c].eqNullSafe(seen[c]) for c in TEXT]
    new = (firsts.join(seen, same, "left").where("known is null or first_at < known_at")
           .select(*[firsts[c] for c in TEXT], "first_at", "known_at", F.col("known").isNotNull().alias("moved")))
    # The batch's new rows are written once and read back, so later steps
    # neither recompute the batch nor see its own rows as already seen.
    write_batch(new, f"{root}/seen", batch_id)
    new = spark.read.schema(MOVED_SCHEMA).parquet(f"{root}/seen/batch_id={batch_id}")
    steps = F.array(F.struct(F.col("first_at").alias("at"), F.lit(1).alias("n")),
                    F.struct(F.col("known_at").alias("at"), F.when(F.col("moved"), -1).otherwise(0).alias("n")))
    changes = (_clean(new).where(is_bad()).select(*DISTRICT, F.inline(steps)).where("n <> 0")
               .groupBy(*DISTRICT, "at").agg(F.sum("n").alias("n")))
    write_batch(changes, f"{root}/changes", batch_id)
    log = read_log(spark, f"{root}/changes", CHANGE_SCHEMA, before=batch_id + 1)
    touched = log.where(F.col("batch_id") == batch_id).select(*DISTRICT).distinct()
    per_time = log.join(touched, DISTRICT, "left_semi").groupBy(*DISTRICT, "at").agg(F.sum("n").alias("n"))
    running = Window.partitionBy(*DISTRICT).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.min(F.when(F.col("cum") >= threshold, F.col("at"))).alias("alert_at")
    found = per_time.withColumn("cum", F.sum("n").over(running)).groupBy(*DISTRICT).agg(F.sum("n").alias("bad_rows"), reached)
    known = latest_per_key(read_log(spark, f"{root}/alerts", ALERT_SCHEMA, before=batch_id), DISTRICT)
    alerts = found.where("alert_at is not null").select(*DISTRICT, "alert_at").join(known, [*DISTRICT, "alert_at"], "left_anti")
    write_batch(alerts, f"{root}/alerts", batch_id)
    write_batch(found.select(*DISTRICT, "bad_rows"), f"{root}/state", batch_id)


def stream_alerts(bronze_stream: DataFrame, root: str, threshold: int) -> None:
    writer = bronze_stream.writeStream.foreachBatch(lambda df, bid: alert_batch(df, bid, root, threshold))
    run_to_end(writer, f"{root}/_checkpoint")


def stream_critical_issue_alerts(spark: SparkSession, base_dir: str, threshold: int = 100) -> DataFrame:
    """Districts whose critical-issue count reached the threshold, with when."""
    root = stream_root(spark, f"critical_alerts_{threshold}", table_path(base_dir, "bronze_rows"))
    stream_alerts(stream_table(spark, base_dir, "bronze_rows"), root, threshold)
    alerts = latest_per_key(read_log(spark, f"{root}/alerts", ALERT_SCHEMA), DISTRICT)
    final = latest_per_key(read_log(spark, f"{root}/state", STATE_SCHEMA), DISTRICT)
    return alerts.join(final, DISTRICT).select(*DISTRICT, "alert_at", "bad_rows")


# Each distinct row counts from its earliest copy; a district alerts at the
# first load time at which its count of bad rows reaches 100.
STREAM_CRITICAL_ISSUE_ALERTS_SQL = """WITH d AS (SELECT provinsi, kabupaten_kota, jenis_satuan_pendidikan, npsn, nama_satuan_pendidikan,
                        indikator, kode_indikator, label_capaian, nilai_capaian, perubahan_capaian,
                        min(loaded_at) AS first_at FROM bronze_rows GROUP BY ALL),
    c AS (SELECT coalesce(nullif(lower(trim(provinsi, ' ')), ''), 'tidak diketahui') AS p,
                 coalesce(nullif(lower(trim(kabupaten_kota, ' ')), ''), 'tidak diketahui') AS k,
                 coalesce(nullif(lower(trim(label_capaian, ' ')), ''), 'tidak diketahui') AS l, first_at FROM d),
    b AS (SELECT p, k, first_at, count(*) AS n FROM c WHERE p <> 'tidak diketahui' AND l IN ('kurang', 'rendah')
          GROUP BY ALL),
    r AS (SELECT *, sum(n) OVER (PARTITION BY p, k ORDER BY first_at) AS cum, sum(n) OVER (PARTITION BY p, k) AS total FROM b)
    SELECT p, k, min(first_at) FILTER (WHERE cum >= 100), max(total) FROM r GROUP BY p, k HAVING max(total) >= 100"""

STREAM_BRONZE_TO_SILVER_SQL = SILVER_SQL

STREAM_REGION_PERFORMANCE_SQL = REGION_PERFORMANCE_SQL
