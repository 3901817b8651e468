"""Where jobs put their outputs and lineage cuts.

Outputs go under ``scorelake.output.dir`` when the session sets it, else under
the cluster's shared ``spark.checkpoint.dir``. Both must name a folder every
executor can reach (HDFS, an object store); nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "scorelake.output.dir"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs (silver, marts, quarantine, stream state)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if not checkpoint:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder"
        )
    return checkpoint.rstrip("/") + "/scorelake"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the
    configured shared checkpoint folder when it has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        value = sc.getConf().get("spark.checkpoint.dir", None)
        if not value:
            raise RuntimeError("spark.checkpoint.dir is not set")
        sc.setCheckpointDir(value)
