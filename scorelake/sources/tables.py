"""Fixed schemas and readers for the scorecard's input tables.

Passing the schema skips inference and keeps every text column text, so the
scan pushes filters and prunes columns from the first stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorelake.profile import BRONZE_TEXT_COLUMNS

_TEXT = [T.StructField(c, T.StringType(), True) for c in BRONZE_TEXT_COLUMNS]

BRONZE_SCHEMA = T.StructType(_TEXT + [T.StructField("loaded_at", T.TimestampType(), True)])

# Silver holds the ten text columns; provinsi is its partition column.
SILVER_SCHEMA = T.StructType(list(_TEXT))

WORKBOOK_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("uploaded_at", T.TimestampType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("content_sha1", T.StringType(), True),
    T.StructField("uploaded_by", T.StringType(), True),
])

WORKBOOK_CELLS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("sheet", T.StringType(), True),
    T.StructField("row_idx", T.IntegerType(), True),
    T.StructField("col_idx", T.IntegerType(), True),
    T.StructField("cell", T.StringType(), True),
])

UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

WORKBOOK_CONTENTS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("uploaded_at", T.TimestampType(), True),
    T.StructField("content", T.BinaryType(), True),
])

SCHEMAS = {
    "bronze_rows": BRONZE_SCHEMA,
    "workbook_files": WORKBOOK_FILES_SCHEMA,
    "workbook_cells": WORKBOOK_CELLS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "workbook_contents": WORKBOOK_CONTENTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_bronze_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bronze_rows")


def read_workbook_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workbook_files")


def read_workbook_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workbook_cells")


def read_upload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_lines")


def read_workbook_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workbook_contents")
