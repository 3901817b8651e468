"""Bronze to silver jobs: the silver build itself and the views around it
(deduplication, text normalisation, rejected rows, typed scores, quality)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.text import clean_key
from scorelake.operators import clean
from scorelake.operators.expand import expand_counts
from scorelake.plans.silver_sql import SILVER_SQL, TEXT_COLUMNS_SQL, clean_key_sql, number_sql
from scorelake.profile import DEFAULT_PROFILE, Profile
from scorelake.sinks import write_parquet, write_partitioned
from scorelake.sources.files import read_parquet
from scorelake.sources.tables import SILVER_SCHEMA, read_bronze_rows
from scorelake.workspace import output_path

log = logging.getLogger(__name__)


def silver_rows(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Silver as a lazy plan over ``bronze_rows`` (no write)."""
    return clean.to_silver(read_bronze_rows(spark, base_dir), profile)


def build_silver(bronze: DataFrame, silver_path: str, profile: Profile = DEFAULT_PROFILE) -> dict[str, int]:
    """Clean ``bronze`` into silver at ``silver_path``, partitioned by province.

    Stops before writing when the province column is missing. Rows read and
    written are counted during the single write pass with ``observe``.
    """
    clean.require_columns(bronze, [profile.province_column])
    read_obs, write_obs = Observation("bronze_read"), Observation("silver_written")
    observed = bronze.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    silver = clean.to_silver(observed, profile).observe(write_obs, F.count(F.lit(1)).alias("rows"))
    write_partitioned(silver, silver_path, profile.province_column)
    report = {"rows_read": read_obs.get["rows"], "rows_written": write_obs.get["rows"]}
    log.info("silver build: %s", report)
    return report


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read partitioned silver with its fixed schema: provinsi keeps its text
    and an empty silver reads as an empty table."""
    return read_parquet(spark, silver_path, SILVER_SCHEMA, partition_column="provinsi")


def bronze_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean bronze into partitioned silver and return silver as written."""
    path = output_path(spark, "silver", "fact_capaian_provinsi")
    build_silver(read_bronze_rows(spark, base_dir), path)
    return read_silver(spark, path)


BRONZE_TO_SILVER_SQL = SILVER_SQL


def deduplicate_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bronze rows over the ten raw text columns, values unchanged."""
    bronze = read_bronze_rows(spark, base_dir)
    return clean.deduplicate(clean.conform_text_columns(bronze))


DEDUPLICATE_BRONZE_SQL = f"SELECT DISTINCT {TEXT_COLUMNS_SQL} FROM bronze_rows"


def normalize_bronze_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bronze row with its four key columns cleaned; nothing dropped."""
    return clean.normalize_text(read_bronze_rows(spark, base_dir))


NORMALIZE_BRONZE_TEXT_SQL = f"""
SELECT {clean_key_sql('provinsi')} AS provinsi, {clean_key_sql('kabupaten_kota')} AS kabupaten_kota,
       jenis_satuan_pendidikan, npsn,
       {clean_key_sql('nama_satuan_pendidikan')} AS nama_satuan_pendidikan,
       indikator, kode_indikator, {clean_key_sql('label_capaian')} AS label_capaian,
       nilai_capaian, perubahan_capaian, loaded_at
FROM bronze_rows
"""


def rejected_rows(bronze: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Bronze rows silver discards, with the reason: every copy beyond the
    first of an identical row ('duplicate'), and distinct rows without a
    usable province ('unknown_province'). Values stay raw."""
    cols = list(profile.text_columns)
    groups = (clean.conform_text_columns(bronze, profile)
              .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))
    duplicates = (expand_counts(groups.where(F.col("copies") > 1)
                                .withColumn("extra", F.col("copies") - 1), "extra")
                  .select(*cols, F.lit("duplicate").alias("reason")))
    unknown = (groups.where(clean_key(profile.province_column, profile.unknown) == F.lit(profile.unknown))
               .select(*cols, F.lit("unknown_province").alias("reason")))
    return duplicates.unionByName(unknown)


def silver_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """List rejected bronze rows and write them to a quarantine table beside silver."""
    path = output_path(spark, "silver", "rejected_rows")
    rejected = rejected_rows(read_bronze_rows(spark, base_dir))
    write_parquet(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


SILVER_REJECTED_ROWS_SQL = f"""
WITH g AS (SELECT {TEXT_COLUMNS_SQL}, count(*) AS copies FROM bronze_rows GROUP BY ALL)
SELECT {TEXT_COLUMNS_SQL}, 'duplicate' AS reason
FROM g, range(1, copies) AS r(i)
UNION ALL
SELECT {TEXT_COLUMNS_SQL}, 'unknown_province' AS reason
FROM g WHERE {clean_key_sql('provinsi')} = 'tidak diketahui'
"""


def cast_bronze_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver with score and change typed as doubles."""
    return clean.cast_columns(silver_rows(spark, base_dir))


CAST_BRONZE_COLUMNS_SQL = f"""
SELECT provinsi, kabupaten_kota, jenis_satuan_pendidikan, npsn, nama_satuan_pendidikan,
       indikator, kode_indikator, label_capaian,
       {number_sql('nilai_capaian')} AS nilai_capaian,
       {number_sql('perubahan_capaian')} AS perubahan_capaian
FROM ({SILVER_SQL}) AS silver
"""


def quality_report(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Input, duplicate, rejected and kept rows of the silver build, with
    validity (kept / distinct) and error rate (rejected / distinct).

    One shuffle: group the raw rows, then one global aggregate over groups.
    """
    cols = list(profile.text_columns)
    groups = (clean.conform_text_columns(read_bronze_rows(spark, base_dir), profile)
              .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))
    unknown = clean_key(profile.province_column, profile.unknown) == F.lit(profile.unknown)
    totals = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(unknown).alias("rejected_rows"),
    )
    return totals.select(
        "input_rows", "distinct_rows",
        (F.col("input_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "rejected_rows",
        (F.col("distinct_rows") - F.col("rejected_rows")).alias("kept_rows"),
        F.try_divide(F.col("distinct_rows") - F.col("rejected_rows"), F.col("distinct_rows")).alias("validity"),
        F.try_divide(F.col("rejected_rows"), F.col("distinct_rows")).alias("error_rate"),
    )


QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT {TEXT_COLUMNS_SQL}, count(*) AS copies FROM bronze_rows GROUP BY ALL),
t AS (SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS input_rows, count(*) AS distinct_rows,
             count(*) FILTER (WHERE {clean_key_sql('provinsi')} = 'tidak diketahui') AS rejected_rows
      FROM g)
SELECT input_rows, distinct_rows, input_rows - distinct_rows AS duplicate_rows, rejected_rows,
       distinct_rows - rejected_rows AS kept_rows,
       (distinct_rows - rejected_rows) / distinct_rows AS validity,
       rejected_rows / distinct_rows AS error_rate
FROM t
"""
