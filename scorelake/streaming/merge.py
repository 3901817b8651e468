"""Keyed merge of bronze batches into silver: each (npsn, kode_indikator)
keeps only its most recently loaded row.

The merge is a "latest row wins" reduction with a total order, so it is
associative and commutative: the result does not depend on how rows are
split into batches or in which order batches arrive. Keys are hashed into
buckets; a batch writes a new version only of the buckets its keys touch
(their previous rows + the batch, reduced per key), and readers take each
bucket's newest complete version. A replayed batch rewrites its own version
from the same inputs, so rerunning a merged batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.operators.clean import drop_unknown, normalize_text
from scorelake.profile import BRONZE_TEXT_COLUMNS
from scorelake.sources.tables import BRONZE_SCHEMA, table_path
from scorelake.streaming.common import run_to_end, stream_root, stream_table

KEY = ["npsn", "kode_indikator"]
# Newest load first, then label, score, change, district and school name;
# the remaining columns only make the order total.
PRIORITY = ["loaded_at", "label_capaian", "nilai_capaian", "perubahan_capaian", "kabupaten_kota",
            "nama_satuan_pendidikan", "provinsi", "jenis_satuan_pendidikan", "indikator"]
COLUMNS = [*BRONZE_TEXT_COLUMNS, "loaded_at"]


def latest_rows(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per key (and per value of ``by``): the greatest under PRIORITY
    (NULLs lowest)."""
    best = df.groupBy(*KEY, *by).agg(F.max(F.struct(*PRIORITY)).alias("_best"))
    return best.select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in PRIORITY]).select(*COLUMNS)


def row_of_each_load(df: DataFrame) -> DataFrame:
    """Per key, the row that counts in each load."""
    return latest_rows(df, ("loaded_at",))


def prepare(bronze: DataFrame) -> DataFrame:
    """Silver cleaning without deduplication; rows need both key columns."""
    cleaned = drop_unknown(normalize_text(bronze.select(*COLUMNS)))
    return cleaned.where(F.col("npsn").isNotNull() & F.col("kode_indikator").isNotNull())


# Key buckets: a batch rewrites only the buckets its keys fall into.
BUCKETS = 64


def bucket_of() -> F.Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("int")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _versions(spark: SparkSession, root: str) -> dict[int, list[int]]:
    """Complete versions (batch ids with a success marker) -> their buckets."""
    jvm, fs, path = _fs(spark, root)
    if not fs.exists(path):
        return {}
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith("v=") or not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found[int(name[2:])] = [int(b.getPath().getName()[len("bucket="):]) for b in fs.listStatus(status.getPath())
                                if b.getPath().getName().startswith("bucket=")]
    return found


def _current_paths(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """For every bucket, the folder of its newest complete version."""
    latest: dict[int, int] = {}
    for version, buckets in sorted(_versions(spark, root).items()):
        if before is not None and version >= before:
            continue
        for b in buckets:
            latest[b] = version
    return {b: f"{root}/v={v}/bucket={b}" for b, v in latest.items()}


def read_merged(spark: SparkSession, root: str, before: int | None = None,
                buckets: list[int] | None = None) -> DataFrame:
    """The merged table: each bucket as of its newest complete version
    (before ``before``), optionally only some buckets."""
    paths = _current_paths(spark, root, before)
    chosen = [p for b, p in sorted(paths.items()) if buckets is None or b in buckets]
    if not chosen:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).parquet(*chosen).select(*COLUMNS)


def merge_batch(batch: DataFrame, batch_id: int, root: str, keep=latest_rows) -> None:
    """Merge one bronze batch as version ``batch_id`` of the buckets it touches.
    ``keep`` reduces rows of a key to those worth keeping."""
    spark = batch.sparkSession
    best = keep(prepare(batch)).withColumn("bucket", bucket_of()).persist()
    try:
        touched = [r["bucket"] for r in best.select("bucket").distinct().collect()]  # at most BUCKETS
        current = read_merged(spark, root, before=batch_id, buckets=touched)
        merged = keep(current.unionByName(best.drop("bucket"))).withColumn("bucket", bucket_of())
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/v={batch_id}")
    finally:
        best.unpersist()


def merged_bronze(spark: SparkSession, base_dir: str, job: str, keep=latest_rows) -> DataFrame:
    """Merge the bronze loads that haven't been merged yet; returns the table."""
    root = stream_root(spark, job, table_path(base_dir, "bronze_rows"))
    writer = stream_table(spark, base_dir, "bronze_rows").writeStream.foreachBatch(
        lambda df, bid: merge_batch(df, bid, f"{root}/table", keep))
    run_to_end(writer, f"{root}/_checkpoint")
    return read_merged(spark, f"{root}/table")


def upsert_silver_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge bronze load batches into silver keyed by school and indicator."""
    return merged_bronze(spark, base_dir, "silver_latest")


# The same merge stated over the whole table: the greatest row per key.
UPSERT_SILVER_LATEST_SQL = """WITH c AS (
      SELECT coalesce(nullif(lower(trim(provinsi, ' ')), ''), 'tidak diketahui') AS provinsi,
             coalesce(nullif(lower(trim(kabupaten_kota, ' ')), ''), 'tidak diketahui') AS kabupaten_kota,
             jenis_satuan_pendidikan, npsn,
             coalesce(nullif(lower(trim(nama_satuan_pendidikan, ' ')), ''), 'tidak diketahui') AS nama_satuan_pendidikan,
             indikator, kode_indikator,
             coalesce(nullif(lower(trim(label_capaian, ' ')), ''), 'tidak diketahui') AS label_capaian,
             nilai_capaian, perubahan_capaian, loaded_at FROM bronze_rows),
    k AS (SELECT * FROM c WHERE provinsi <> 'tidak diketahui' AND npsn IS NOT NULL AND kode_indikator IS NOT NULL)
    SELECT provinsi, kabupaten_kota, jenis_satuan_pendidikan, npsn, nama_satuan_pendidikan, indikator, kode_indikator,
           label_capaian, nilai_capaian, perubahan_capaian, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY npsn, kode_indikator ORDER BY loaded_at DESC NULLS LAST,
          label_capaian DESC NULLS LAST, nilai_capaian DESC NULLS LAST, perubahan_capaian DESC NULLS LAST,
          kabupaten_kota DESC NULLS LAST, nama_satuan_pendidikan DESC NULLS LAST, provinsi DESC NULLS LAST,
          jenis_satuan_pendidikan DESC NULLS LAST, indikator DESC NULLS LAST) AS r FROM k) WHERE r = 1"""
