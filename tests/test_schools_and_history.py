"""Jobs on schools, corrections and history: against SQL or plain Python, and how
their stored tables behave when a job runs again."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from scorelake.functions import clean_key
from scorelake.operators.clean import to_silver
from scorelake.plans import dashboard, history, schools
from scorelake.sources import read_bronze_rows
from scorelake.streaming import delivery_rounds, result_history
from tests.oracle import assert_same, spark_rows


def test_mart_history_matches_sql(spark, sf001):
    assert_same(history.mart_history(spark, sf001), sf001, history.MART_HISTORY_SQL)


def test_a_date_that_runs_again_changes_only_that_date(spark, sf001, tmp_path):
    bronze, path = read_bronze_rows(spark, sf001), f"{tmp_path}/history"
    days = [row[0] for row in bronze.select(F.to_date("loaded_at")).distinct().orderBy(F.to_date("loaded_at")).collect()][3:6]
    before = spark_rows(history.store_snapshots(history.mart_snapshots(bronze, days), path))
    # Made-up correction: no province but one is left.
    changed = bronze.where(clean_key("provinsi") == bronze.select(clean_key("provinsi")).where(clean_key("provinsi") != "tidak diketahui").first()[0])
    after = spark_rows(history.store_snapshots(history.mart_snapshots(changed, days[1:2]), path))
    day = days[1].isoformat()
    others = [[row for row in rows if not str(row[0]).startswith(day)] for rows in (before, after)]
    assert others[0] == others[1] and before != after


def test_a_failing_panel_replaces_none(spark, sf001, tmp_path, monkeypatch):
    silver = to_silver(read_bronze_rows(spark, sf001))
    dashboard.refresh_panels(silver, f"{tmp_path}/first")
    read = lambda: {name: spark_rows(spark.table(f"dashboard_{name}")) for name in dashboard.build_panels(silver)}
    before, build = read(), dashboard.build_panels
    assert len(before) == 6 and all(before.values())
    failing = {"worst_districts": lambda df: df.withColumn("value", F.raise_error(F.lit("made to fail"))),
               # Text in a column of numbers: computed and staged, but the last table can't take it.
               "indicators": lambda df: df.withColumn("value", F.lit("no number"))}
    for name, spoil in failing.items():
        half = silver.where("label_capaian = 'baik'")
        monkeypatch.setattr(dashboard, "build_panels", lambda silver: build(half) | {name: spoil(build(half)[name])})
        with pytest.raises(Exception):
            dashboard.refresh_panels(silver, f"{tmp_path}/{name}")
        monkeypatch.setattr(dashboard, "build_panels", build)
        assert read() == before


def test_rounds_do_not_depend_on_batches(spark, tmp_path):
    # Made-up uploads, written so that early ones arrive last; one comes exactly seven days after another.
    start = dt.datetime(2025, 3, 1)
    times = [0, 7, 14.1, 30, 36, 36.5, 3, 50]
    rows = [(k, f"path{k % 3}", start, start + dt.timedelta(days=t), 10, "x", None if k % 2 else "a") for k, t in enumerate(times)]
    schema = "file_id bigint, path string, modified_at timestamp, uploaded_at timestamp, size_bytes bigint, content_sha1 string, uploaded_by string"
    folder = f"{tmp_path}/workbook_files.parquet"
    for row in rows[:5]:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
    delivery_rounds.stream_rounds(spark, str(tmp_path), max_files=1)
    for row in rows[5:]:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
    found = spark_rows(delivery_rounds.stream_rounds(spark, str(tmp_path), max_files=2))
    assert found == spark_rows(delivery_rounds.rounds(spark.createDataFrame(rows, schema))) and sum(row[3] for row in found) == len(rows)
