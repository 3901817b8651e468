"""Shared pieces of the streaming jobs.

Sources are file streams over a landing folder (new Parquet files are new
batches). Per-batch outputs are written to ``<root>/batch_id=<n>`` with
overwrite, so replaying a batch after a failure replaces exactly its own
output; readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.sources.tables import SCHEMAS, table_path
from scorelake.workspace import output_path


# Files that one micro-batch reads at most.
MAX_FILES = 100


def _status(spark: SparkSession, source: str):
    """Hadoop's file status of ``source``, None when there is no such path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(path) if fs.exists(path) else None


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int = MAX_FILES) -> DataFrame:
    """Stream table ``name`` of ``base_dir``: all part files of a folder, and
    those that are added to it later, or one single file."""
    source = table_path(base_dir, name)
    status = _status(spark, source)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    if status is not None and status.isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


# Bumped whenever a job's state or output layout changes, so a new layout
# never resumes from an old checkpoint.
STATE_LAYOUT = "7"


def _source_signature(spark: SparkSession, source: str) -> str:
    """A folder is one source however many files it gets; a single file that is
    written anew is another one."""
    status = _status(spark, source)
    if status is None or status.isDirectory():
        return source
    return f"{source}|{status.getLen()}|{status.getModificationTime()}"


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Output and checkpoint folder of a streaming job over one source.

    Keyed by the source and the state layout: a rerun resumes from its
    checkpoint and reads only files added to the folder since, while another
    or a rewritten file never mixes with earlier state.
    """
    digest = hashlib.sha1(_source_signature(spark, source).encode("utf-8")).hexdigest()[:16]
    return output_path(spark, "streams", f"{job}-v{STATE_LAYOUT}", digest)


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the output of one micro-batch (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_log(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All per-batch outputs under ``root`` (optionally only earlier batches),
    with their ``batch_id``; empty when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    try:
        df = spark.read.schema(full).option("basePath", root).parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], full)
        raise
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the values written by the latest batch."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
