"""Streaming jobs: their final results equal the batch jobs' results, also
when the input arrives in several batches and after a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scorelake.plans import silver
from scorelake.streaming import merge, silver_stream, uploads_stream, workbook_stream
from tests.oracle import assert_same, spark_rows, sql_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_silver_equals_batch(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(silver_stream.stream_bronze_to_silver(spark, base), base, silver.BRONZE_TO_SILVER_SQL)
    # Running again resumes from the checkpoint and adds nothing.
    assert_same(silver_stream.stream_bronze_to_silver(spark, base), base, silver.BRONZE_TO_SILVER_SQL)


def _split_by_day(spark, base, name, column, parts):
    """Write a table as several files (made-up arrival batches for the test)."""
    target = tempfile.mkdtemp(prefix="arrivals-")
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    days = sorted(r[0] for r in df.select(F.to_date(column)).distinct().collect())
    cuts = [days[int(i * len(days) / parts)] for i in range(1, parts)]
    bounds = [None] + cuts + [None]
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.where(F.to_date(column) >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.to_date(column) < bounds[i + 1])
        folder = os.path.join(target, f"part{i}")
        part.coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(target, f"{i:03d}-{name}.parquet"))
    return target


def test_streams_over_several_batches(spark, sf001):
    arrivals = _split_by_day(spark, sf001, "bronze_rows", "loaded_at", 4)
    # File names sort in arrival order; the stream filter matches them all.
    from scorelake.streaming import common
    stream = (spark.readStream.schema(common.SCHEMAS["bronze_rows"]).option("maxFilesPerTrigger", 1)
              .parquet(arrivals))
    out = tempfile.mkdtemp(prefix="stream-out-")
    silver_stream.stream_silver(stream, out + "/silver", out + "/cp")
    got = spark_rows(silver.read_silver(spark, out + "/silver"))
    assert got == sql_rows(sf001, silver.BRONZE_TO_SILVER_SQL)


def test_critical_alerts_match_batch_definition(spark, sf01):
    got = spark_rows(silver_stream.stream_critical_issue_alerts(spark, sf01, threshold=100))
    sql = silver_stream.STREAM_CRITICAL_ISSUE_ALERTS_SQL
    assert got == sql_rows(sf01, sql)


def test_upsert_latest_matches_definition(spark, sf001):
    got = spark_rows(merge.upsert_silver_latest(spark, sf001))
    sql = merge.UPSERT_SILVER_LATEST_SQL
    assert got == sql_rows(sf001, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_windowed_uploads(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(uploads_stream.windowed_uploads_per_day(spark, base), base,
                uploads_stream.WINDOWED_UPLOADS_PER_DAY_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incremental_ingest_equals_current_bronze(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = workbook_stream.incremental_workbook_ingest(spark, base)
    assert_same(got, base, workbook_stream.INCREMENTAL_WORKBOOK_INGEST_SQL)


def test_merge_is_order_free_and_replay_safe(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "bronze_rows.parquet"))
    days = F.dayofyear("loaded_at")
    # Made-up arrival order for the test: the latest days arrive first.
    parts = [rows.where(days % 3 == k) for k in (2, 0, 1)]
    root = tempfile.mkdtemp(prefix="merge-") + "/table"
    for batch_id, part in enumerate(parts):
        merge.merge_batch(part, batch_id, root)
    merge.merge_batch(parts[1], 1, root)
    want = sql_rows(sf001, merge.UPSERT_SILVER_LATEST_SQL)
    assert spark_rows(merge.read_merged(spark, root)) == want


def test_alerts_over_several_batches(spark, sf001):
    arrivals = _split_by_day(spark, sf001, "bronze_rows", "loaded_at", 4)
    from scorelake.streaming import common
    stream = (spark.readStream.schema(common.SCHEMAS["bronze_rows"]).option("maxFilesPerTrigger", 1)
              .parquet(arrivals))
    root = tempfile.mkdtemp(prefix="alerts-")
    silver_stream.stream_alerts(stream, root, threshold=5)
    alerts = common.read_log(spark, f"{root}/alerts", silver_stream.ALERT_SCHEMA).drop("batch_id")
    final = common.latest_per_key(common.read_log(spark, f"{root}/state", silver_stream.STATE_SCHEMA),
                                  ["provinsi", "kabupaten_kota"])
    got = spark_rows(alerts.join(final, ["provinsi", "kabupaten_kota"]))
    want = sql_rows(sf001, silver_stream.STREAM_CRITICAL_ISSUE_ALERTS_SQL.replace(">= 100", ">= 5"))
    assert got == want and len(got) > 0


def test_late_uploads_over_several_batches(spark, odd):
    from scorelake.streaming import common
    arrivals = _split_by_day(spark, odd, "workbook_files", "uploaded_at", 2)
    stream = (spark.readStream.schema(common.SCHEMAS["workbook_files"]).option("maxFilesPerTrigger", 1)
              .parquet(arrivals))
    root = tempfile.mkdtemp(prefix="late-")
    common.run_to_end(stream.writeStream.foreachBatch(
        lambda df, bid: uploads_stream.count_batch(df, bid, root, 7)), root + "/cp")
    got = (common.read_log(spark, root + "/counts", uploads_stream.DAY_SCHEMA).groupBy("day")
           .agg(F.sum("uploads").cast("bigint").alias("uploads"), F.sum("late").cast("bigint").alias("late")))
    assert_same(got, odd, uploads_stream.WINDOWED_UPLOADS_PER_DAY_SQL)


def test_incremental_ingest_over_several_batches(spark, sf001):
    from scorelake.sources.tables import read_workbook_cells
    from scorelake.streaming import common
    arrivals = _split_by_day(spark, sf001, "workbook_files", "uploaded_at", 3)
    stream = (spark.readStream.schema(common.SCHEMAS["workbook_files"]).option("maxFilesPerTrigger", 1)
              .parquet(arrivals))
    root = tempfile.mkdtemp(prefix="ingest-")
    cells = read_workbook_cells(spark, sf001)
    common.run_to_end(stream.writeStream.foreachBatch(
        lambda df, bid: workbook_stream.ingest_batch(df, bid, root, cells)), root + "/cp")
    assert_same(workbook_stream.current_rows(spark, root), sf001, workbook_stream.INCREMENTAL_WORKBOOK_INGEST_SQL)


def test_streams_read_folder_tables_and_files_added_later(spark, odd, tmp_path):
    from scorelake.plans import silver
    from scorelake.streaming import silver_stream
    bronze = spark.read.parquet(f"{odd}/bronze_rows.parquet")
    table = str(tmp_path / "bronze_rows.parquet")
    for part in bronze.randomSplit([0.5, 0.5], seed=1):
        part.repartition(3).write.mode("append").parquet(table)
        got = silver_stream.stream_bronze_to_silver(spark, str(tmp_path))
        assert got.count() == silver.silver_rows(spark, str(tmp_path)).count() > 0


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, sf001):
    from scorelake.streaming import common
    rows = spark.read.parquet(os.path.join(sf001, "bronze_rows.parquet"))
    root = tempfile.mkdtemp(prefix="alerts-")
    # Made-up arrival order for the test: the latest days arrive first.
    for batch_id, k in enumerate((2, 0, 1)):
        silver_stream.alert_batch(rows.where(F.dayofyear("loaded_at") % 3 == k), batch_id, root, 5)
    log = lambda name, schema: common.latest_per_key(common.read_log(spark, f"{root}/{name}", schema), silver_stream.DISTRICT)
    got = spark_rows(log("alerts", silver_stream.ALERT_SCHEMA).join(log("state", silver_stream.STATE_SCHEMA), silver_stream.DISTRICT))
    assert got == sql_rows(sf001, silver_stream.STREAM_CRITICAL_ISSUE_ALERTS_SQL.replace(">= 100", ">= 5")) and got


def test_late_uploads_do_not_depend_on_the_order_of_arrival(spark, sf001):
    from scorelake.streaming import common
    files = spark.read.parquet(os.path.join(sf001, "workbook_files.parquet"))
    root = tempfile.mkdtemp(prefix="late-")
    # Made-up arrival order for the test.
    for batch_id, k in enumerate((2, 0, 1)):
        uploads_stream.count_batch(files.where(F.dayofyear("uploaded_at") % 3 == k), batch_id, root, 7)
    got = (common.read_log(spark, root + "/counts", uploads_stream.DAY_SCHEMA).groupBy("day")
           .agg(F.sum("uploads").cast("bigint").alias("uploads"), F.sum("late").cast("bigint").alias("late")))
    assert_same(got, sf001, uploads_stream.WINDOWED_UPLOADS_PER_DAY_SQL)


def test_ingest_stores_rows_once_with_their_upload(spark, sf001):
    from scorelake.plans.workbooks import isolate_failed_sheets
    from scorelake.sources.tables import read_workbook_cells, read_workbook_files
    root = tempfile.mkdtemp(prefix="ingest-")
    files = read_workbook_files(spark, sf001)
    workbook_stream.ingest_batch(files, 0, root, read_workbook_cells(spark, sf001))
    stored = spark.read.parquet(f"{root}/rows")
    known = {row.file_id: row.path for row in files.collect()}
    uploads = {row.file_id: row.path for row in stored.select("file_id", "path").distinct().collect()}
    assert uploads.items() <= known.items() and len(uploads) > len(set(uploads.values()))
    assert_same(workbook_stream.current_rows(spark, root), sf001, workbook_stream.INCREMENTAL_WORKBOOK_INGEST_SQL)
    assert spark_rows(spark.read.parquet(f"{root}/failed_sheets/batch_id=0")) == spark_rows(isolate_failed_sheets(spark, sf001))
