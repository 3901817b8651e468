"""Dated snapshots of the gold marts, as silver stood at the end of each load day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.labels import is_bad, is_good
from scorelake.functions.time import utc_day
from scorelake.operators import marts
from scorelake.operators.clean import drop_unknown, normalize_text
from scorelake.plans.silver_sql import TEXT_COLUMNS_SQL, clean_key_sql
from scorelake.profile import BRONZE_TEXT_COLUMNS
from scorelake.sources.tables import read_bronze_rows
from scorelake.workspace import output_path

# The columns that tell the rows of each mart apart.
MART_KEYS = {
    "label_distribution": ["provinsi", "jenis_satuan_pendidikan", "label_capaian"],
    "critical_issues": ["provinsi", "kabupaten_kota", "kode_indikator", "indikator"],
    "region_performance": ["provinsi", "kabupaten_kota"],
}
GROUP = ["provinsi", "kabupaten_kota", "jenis_satuan_pendidikan", "label_capaian", "kode_indikator", "indikator"]
COUNTS = ["jumlah_indikator", "jumlah_isu_kritis", "total_indikator", "indikator_baik", "indikator_buruk"]


def first_loads(bronze: DataFrame) -> DataFrame:
    """Silver rows with the UTC day on which each came in. Copies sent again
    later add nothing, so a row counts from its earliest load on."""
    firsts = bronze.groupBy(*BRONZE_TEXT_COLUMNS).agg(F.min("loaded_at").alias("first_at"))
    return drop_unknown(normalize_text(firsts)).withColumn("day", utc_day("first_at")).drop("first_at")


def mart_snapshots(bronze: DataFrame, days: list | None = None) -> DataFrame:
    """The three marts as of the end of each load day, or of the given ``days``.

    Each silver row is counted once, under the day it came in. The totals of a
    group then add up over its days, and hold until the group changes again. The
    driver only knows the list of load days.
    """
    known = [row.day for row in bronze.select(utc_day("loaded_at").alias("day")).distinct().orderBy("day").collect()]  # one value a day
    wanted = F.lit([day for day in known if days is None or day in days] or [None]).cast("array<date>")

    def counted(mart: str) -> Column:
        return F.struct(F.lit(mart).alias("mart"), *[(F.col(c) if c in MART_KEYS[mart] else F.lit(None).cast("string")).alias(c) for c in GROUP])

    good, bad = is_good(), is_bad()
    rows = first_loads(bronze).withColumns({"good": good, "bad": bad}).select(
        "day", "good", "bad", F.explode(F.array_compact(F.array(
            counted("label_distribution"), counted("region_performance"), F.when(bad, counted("critical_issues"))))).alias("row"))
    added = (rows.select("day", "good", "bad", "row.*").groupBy("mart", *GROUP, "day")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if("good").alias("good"), F.count_if("bad").alias("bad")))
    by_day = Window.partitionBy("mart", *GROUP).orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    totals = added.select("mart", *GROUP, "day", F.lead("day").over(by_day).alias("until"),
                          *[F.sum(c).over(upto).alias(c) for c in ("rows", "good", "bad")])
    held = totals.withColumn("snapshot_date", F.explode(F.filter(
        wanted, lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))))

    def of(mart: str, name: str) -> Column:
        return F.when(F.col("mart") == mart, F.col(name))

    values = [of("label_distribution", "rows"), of("critical_issues", "rows"),
              *[of("region_performance", name) for name in ("rows", "good", "bad")]]
    return (held.select("snapshot_date", "mart", *GROUP, *[value.alias(name) for name, value in zip(COUNTS, values)])
            .withColumn("persentase_baik", marts.percentage("indikator_baik", "total_indikator"))
            .select("snapshot_date", "mart", "provinsi", "kabupaten_kota", "jenis_satuan_pendidikan", "label_capaian", "kode_indikator",
                    "indikator", *COUNTS, "persentase_baik"))


def store_snapshots(snapshots: DataFrame, path: str) -> DataFrame:
    """Put snapshots into the table at ``path``, one folder a date. Replaces the
    dates that ``snapshots`` has, and no others. Returns the whole table."""
    (snapshots.hint("rebalance", "snapshot_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))
    return snapshots.sparkSession.read.schema(snapshots.schema).parquet(path).select(snapshots.columns)


def mart_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How did the marts change from load day to load day? Returns the stored
    snapshots of all days on which rows of this bronze were loaded."""
    bronze = read_bronze_rows(spark, base_dir)
    stored = store_snapshots(mart_snapshots(bronze), output_path(spark, "gold", "history"))
    days = bronze.select(utc_day("loaded_at").alias("snapshot_date")).distinct()
    return stored.join(F.broadcast(days), "snapshot_date", "left_semi")


MART_HISTORY_SQL = f"""
WITH firsts AS (SELECT {TEXT_COLUMNS_SQL}, min(loaded_at) AS first_at FROM bronze_rows GROUP BY ALL),
s AS (SELECT {clean_key_sql('provinsi')} AS provinsi, {clean_key_sql('kabupaten_kota')} AS kabupaten_kota, jenis_satuan_pendidikan,
             {clean_key_sql('label_capaian')} AS label_capaian, kode_indikator, indikator, CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS day
      FROM firsts WHERE {clean_key_sql('provinsi')} <> 'tidak diketahui'),
days AS (SELECT DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date FROM bronze_rows)
SELECT snapshot_date, 'label_distribution' AS mart, provinsi, NULL AS kabupaten_kota, jenis_satuan_pendidikan, label_capaian,
       NULL AS kode_indikator, NULL AS indikator, count(*) AS jumlah_indikator, NULL AS jumlah_isu_kritis, NULL AS total_indikator,
       NULL AS indikator_baik, NULL AS indikator_buruk, NULL AS persentase_baik
FROM days JOIN s ON day <= snapshot_date GROUP BY snapshot_date, provinsi, jenis_satuan_pendidikan, label_capaian
UNION ALL
SELECT snapshot_date, 'critical_issues', provinsi, kabupaten_kota, NULL, NULL, kode_indikator, indikator, NULL, count(*), NULL, NULL, NULL, NULL
FROM days JOIN s ON day <= snapshot_date WHERE label_capaian IN ('kurang', 'rendah')
GROUP BY snapshot_date, provinsi, kabupaten_kota, kode_indikator, indikator
UNION ALL
SELECT snapshot_date, 'region_performance', provinsi, kabupaten_kota, NULL, NULL, NULL, NULL, NULL, NULL, count(*),
       count(*) FILTER (WHERE label_capaian = 'baik'), count(*) FILTER (WHERE label_capaian IN ('kurang', 'rendah')),
       (count(*) FILTER (WHERE label_capaian = 'baik')) / count(*) * 100
FROM days JOIN s ON day <= snapshot_date GROUP BY snapshot_date, provinsi, kabupaten_kota
"""
