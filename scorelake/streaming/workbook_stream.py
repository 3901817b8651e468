"""Incremental workbook ingest: as uploads land, each path's bronze rows are
replaced by those of its newest upload that reshapes into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.operators import reshape
from scorelake.operators.joins import join_small
from scorelake.profile import BRONZE_TEXT_COLUMNS
from scorelake.plans.workbook_sql import BRONZE_CTE
from scorelake.plans.workbooks import BRONZE_COLUMNS_SQL, CURRENT_HEADERS_CTE
from scorelake.sources.tables import SCHEMAS, read_workbook_cells, table_path
from scorelake.streaming.common import read_log, run_to_end, stream_root, stream_table, write_batch

UPLOAD = ["path", "uploaded_at", "file_id"]
ROWS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BRONZE_TEXT_COLUMNS]
                           + [SCHEMAS["workbook_files"][c] for c in UPLOAD])


def ingest_batch(batch: DataFrame, batch_id: int, root: str, cells: DataFrame) -> None:
    """Reshape the uploads of one batch and store their rows, each with its upload.

    An upload without rows leaves none, so it replaces nothing. Failing sheets are
    logged per upload.
    """
    uploads = batch.select(*UPLOAD)
    batch_cells = reshape.exclude_sheets(join_small(cells, uploads.select("file_id"), "file_id", "left_semi"))
    write_batch(reshape.failed_sheets(batch_cells), f"{root}/failed_sheets", batch_id)
    rows = join_small(reshape.to_bronze(batch_cells, keep=("file_id",)), uploads, "file_id")
    write_batch(rows.select(*BRONZE_TEXT_COLUMNS, *UPLOAD), f"{root}/rows", batch_id)


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each path's rows from the last upload that has any: that of the latest batch,
    within it the last in (uploaded_at, file_id) order."""
    log = read_log(spark, f"{root}/rows", ROWS_SCHEMA)
    latest = log.groupBy("path").agg(F.max(F.struct("batch_id", "uploaded_at", "file_id")).alias("last"))
    latest = latest.select("path", "last.batch_id", "last.file_id")
    return join_small(log, latest, ["path", "batch_id", "file_id"], "left_semi").select(*BRONZE_TEXT_COLUMNS, "path")


def incremental_workbook_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze rows per path from its newest upload, ingested as uploads land."""
    root = stream_root(spark, "workbook_ingest", table_path(base_dir, "workbook_files"))
    cells = read_workbook_cells(spark, base_dir)
    writer = stream_table(spark, base_dir, "workbook_files").writeStream.foreachBatch(
        lambda df, bid: ingest_batch(df, bid, root, cells))
    run_to_end(writer, f"{root}/_checkpoint")
    return current_rows(spark, root)


INCREMENTAL_WORKBOOK_INGEST_SQL = (f"WITH {CURRENT_HEADERS_CTE}, {BRONZE_CTE} "
                                   f"SELECT {BRONZE_COLUMNS_SQL}, l.path FROM bronze JOIN latest l USING (file_id)")
