"""Sinks. Every write replaces its target (``mode("overwrite")``), so a rerun
on the same input leaves the same output."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Quote doubling, no trimming, NULL as an unquoted empty field and '' as a
# quoted one, timestamps with microseconds and offset.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

JDBC_URL_CONF = "scorelake.jdbc.url"
# Connection properties that the session may set as ``scorelake.jdbc.<name>``.
JDBC_PROPERTIES = ("user", "password", "driver")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, replacing the previous export."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_partitioned(df: DataFrame, path: str, by: str = "provinsi") -> None:
    """Replace a Parquet table laid out one folder per value of ``by``.

    The rebalance hint lets adaptive execution split a hot value (one
    province holding a large share of rows) over several tasks and files
    instead of sending it to one writer.
    """
    df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` and read it back, so that later steps
    don't compute ``df`` again."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a SQL table over JDBC (overwrite drops and recreates it)."""
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=properties or {})


def _tables_folder(spark: SparkSession) -> str:
    """Where the current database keeps its tables: the warehouse, which driver and executors share."""
    return spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri.rstrip("/")


def write_table(df: DataFrame, table: str) -> None:
    """Replace a table of the session's catalog, with its files in the warehouse.

    The path is given so that files left by a session whose catalog is gone are
    replaced too; without it Spark refuses a folder that isn't empty.
    """
    df.write.mode("overwrite").option("path", f"{_tables_folder(df.sparkSession)}/{table}").saveAsTable(table)


def default_jdbc_url(spark: SparkSession) -> str | None:
    """JDBC target for published marts: ``scorelake.jdbc.url``. Where it isn't set,
    they go to tables of the session's catalog."""
    return spark.conf.get(JDBC_URL_CONF, None) or None


def default_jdbc_properties(spark: SparkSession) -> dict[str, str]:
    """Connection properties of published marts that the session sets."""
    found = {name: spark.conf.get(f"scorelake.jdbc.{name}", None) for name in JDBC_PROPERTIES}
    return {name: value for name, value in found.items() if value}


def publish(df: DataFrame, path: str, table: str | None = None, jdbc_url: str | None = None,
            properties: dict[str, str] | None = None) -> DataFrame:
    """Write a mart to Parquet, then copy the written Parquet to a SQL table.

    The SQL copy reads the Parquet just written rather than recomputing the
    mart, so both targets hold the same rows. Returns the written mart.
    """
    spark = df.sparkSession
    write_parquet(df, path)
    written = spark.read.schema(df.schema).parquet(path)
    if table is not None:
        if url := jdbc_url or default_jdbc_url(spark):
            write_jdbc(written, url, table, default_jdbc_properties(spark) if properties is None else properties)
        else:
            write_table(written, table)
    return written


def _columns(df: DataFrame) -> list[tuple]:
    return [(field.name, field.dataType) for field in df.schema]


def _replace_catalog_tables(frames: dict[str, DataFrame]) -> None:
    """Write every frame to a new folder in the warehouse, then point the tables at
    these folders. If a table can't be switched, those before it go back to their old
    folders. Old folders stay, so that running readers can finish."""
    spark = next(iter(frames.values())).sparkSession
    old, new = {}, {}
    for table, df in frames.items():
        if spark.catalog.tableExists(table):
            if _columns(df) != _columns(spark.table(table)):
                raise ValueError(f"{table} has other columns: {spark.table(table).schema.simpleString()}")
            old[table] = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
        new[table] = f"{_tables_folder(spark)}/{table}_{uuid4().hex}"
        df.write.parquet(new[table])
    switched = []
    try:
        for table, df in frames.items():
            switched.append(table)
            if table in old:
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{new[table]}'")
            else:
                spark.catalog.createTable(table, path=new[table], source="parquet", schema=df.schema)
    except Exception:
        for table in switched:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{old[table]}'" if table in old else f"DROP TABLE IF EXISTS {table}")
        raise


def replace_tables(frames: dict[str, DataFrame], jdbc_url: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Replace the rows of several SQL tables, all or none.

    In a database, each frame goes to a table of its own beside the target,
    ``<table>_next``. Only when all are there, one transaction puts their rows in place
    of the old ones. A target that doesn't exist yet is created empty; its columns stay
    from then on. Without a JDBC URL, tables of the session's catalog are replaced.
    """
    spark = next(iter(frames.values())).sparkSession
    url = jdbc_url or default_jdbc_url(spark)
    if not url:
        return _replace_catalog_tables(frames)
    properties = default_jdbc_properties(spark) if properties is None else properties
    for table, df in frames.items():
        write_jdbc(df, url, f"{table}_next", properties)
    for table, df in frames.items():
        df.limit(0).write.jdbc(url=url, table=table, mode="append", properties=properties)
    options = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        options.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, options)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for table in frames:
            statement.executeUpdate(f"DELETE FROM {table}")
            statement.executeUpdate(f"INSERT INTO {table} SELECT * FROM {table}_next")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def object_store_conf(endpoint: str, access_key: str, secret_key: str,
                      path_style: bool = True) -> dict[str, str]:
    """Session settings that point ``s3a://`` paths at an S3-compatible store.

    Pass the result to ``SparkSession.builder.config(map=...)``; credentials
    come from the caller, never from code.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
