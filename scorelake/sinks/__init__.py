"""Writers: CSV, partitioned and plain Parquet, catalog and JDBC tables, and publishing
a mart to both Parquet and SQL."""

from scorelake.sinks.writers import (
    write_csv, write_partitioned, write_parquet, write_table, write_jdbc, publish,
    object_store_conf, CSV_WRITE_OPTIONS, default_jdbc_url,
)

__all__ = [
    "write_csv", "write_partitioned", "write_parquet", "write_table", "write_jdbc", "publish",
    "object_store_conf", "CSV_WRITE_OPTIONS", "default_jdbc_url",
]
