"""Every result a school ever had per indicator, with the time it held.

The stored table keeps, per school and indicator, the row that counts in each
load. It is merged load by load, in any order; periods follow from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.streaming.merge import KEY, UPSERT_SILVER_LATEST_SQL, merged_bronze, row_of_each_load

RESULT = ["label_capaian", "nilai_capaian", "perubahan_capaian"]


def result_periods(loads: DataFrame) -> DataFrame:
    """Unbroken periods of one result. ``loads`` has one row per key and load; a
    load that repeats the result in force starts no period. A window holds the
    loads of one school and indicator."""
    by_load = Window.partitionBy(*KEY).orderBy("loaded_at")
    result = F.struct(*RESULT)
    starts = loads.withColumn("before", F.lag(result).over(by_load)).where(~F.col("before").eqNullSafe(result))
    return starts.select(*KEY, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_load).alias("valid_to"), *RESULT)


def result_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which result did each school have, and when? Merges new loads first."""
    return result_periods(merged_bronze(spark, base_dir, "result_history", row_of_each_load))


# As the merge of all loads, but with one row per load.
_LOADS = UPSERT_SILVER_LATEST_SQL.replace("PARTITION BY npsn, kode_indikator", "PARTITION BY npsn, kode_indikator, loaded_at")

RESULT_HISTORY_SQL = f"""
WITH loads AS ({_LOADS}),
marked AS (SELECT *, row_number() OVER w = 1 OR lag(label_capaian) OVER w IS DISTINCT FROM label_capaian
                  OR lag(nilai_capaian) OVER w IS DISTINCT FROM nilai_capaian
                  OR lag(perubahan_capaian) OVER w IS DISTINCT FROM perubahan_capaian AS starts
           FROM loads WINDOW w AS (PARTITION BY npsn, kode_indikator ORDER BY loaded_at))
SELECT npsn, kode_indikator, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY npsn, kode_indikator ORDER BY loaded_at) AS valid_to,
       label_capaian, nilai_capaian, perubahan_capaian
FROM marked WHERE starts
"""
