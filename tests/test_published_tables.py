"""SQL tables of published results: without a database they are tables of the
session's catalog, whose files every executor can reach."""

import collections

import pytest
from pyspark.sql import functions as F

from scorelake.plans import  dashboard
from scorelake.sinks import writers
from tests.oracle import spark_rows


def published(spark, job, base, tables):
    """What ``job`` returns, and the rows of the tables that it must have replaced."""
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    rows = spark_rows(job(spark, base))
    return rows, {table: spark_rows(spark.table(table)) for table in tables}


def test_dashboard_replaces_one_table_a_panel(spark, sf001):
    names = dashboard.build_panels(spark.read.parquet(f"{sf001}/bronze_rows.parquet"))
    rows, tables = published(spark, dashboard.dashboard_refresh, sf001, [f"dashboard_{name}" for name in names])
    assert len(tables) == 6 and sorted(map(len, tables.values())) == sorted(collections.Counter(row[0] for row in rows).values())


def test_table_replaces_files_of_an_earlier_session(spark):
    writers.write_table(spark.range(3), "left_behind")
    spark.sql("DROP TABLE left_behind")  # the files stay, as when a session without a metastore ends
    writers.write_table(spark.range(5, 7), "left_behind")
    assert spark_rows(spark.table("left_behind")) == [(5,), (6,)]


def test_a_configured_database_gets_the_mart(spark, tmp_path, monkeypatch):
    sent = []
    monkeypatch.setattr(writers, "write_jdbc", lambda df, url, table, properties: sent.append((url, table, properties, df.count())))
    writers.publish(spark.range(3), f"{tmp_path}/mart", "only_in_database", "jdbc:made-up", {"user": "reporter"})
    assert sent == [("jdbc:made-up", "only_in_database", {"user": "reporter"}, 3)]
    assert not spark.catalog.tableExists("only_in_database")


def test_tables_go_back_when_one_cannot_be_switched(spark, monkeypatch):
    writers.replace_tables({"first_of_two": spark.range(3)})
    def refuse(*args, **kwargs):
        raise RuntimeError("made to fail")
    monkeypatch.setattr(type(spark.catalog), "createTable", refuse)
    with pytest.raises(RuntimeError, match="made to fail"):
        writers.replace_tables({"first_of_two": spark.range(5), "second_of_two": spark.range(5).select(F.col("id") + 1)})
    assert spark.table("first_of_two").count() == 3 and not spark.catalog.tableExists("second_of_two")
