"""Readers: the scorecard's input tables, delimited files, Parquet and
uploaded workbooks."""

from scorelake.sources.tables import (
    read_table, read_bronze_rows, read_workbook_files, read_workbook_cells,
    read_upload_lines, BRONZE_SCHEMA, WORKBOOK_FILES_SCHEMA,
    WORKBOOK_CELLS_SCHEMA, UPLOAD_LINES_SCHEMA, SILVER_SCHEMA,
)

__all__ = [
    "read_table", "read_bronze_rows", "read_workbook_files",
    "read_workbook_cells", "read_upload_lines", "BRONZE_SCHEMA",
    "WORKBOOK_FILES_SCHEMA", "WORKBOOK_CELLS_SCHEMA", "UPLOAD_LINES_SCHEMA",
    "SILVER_SCHEMA",
]
