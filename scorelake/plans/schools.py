"""Jobs per school: the register of schools, report cards, and early warnings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.labels import is_bad, is_good
from scorelake.operators.clean import cast_columns, normalize_text
from scorelake.plans.silver_sql import clean_key_sql, number_sql
from scorelake.profile import DEFAULT_PROFILE
from scorelake.sources.tables import read_bronze_rows
from scorelake.streaming.merge import UPSERT_SILVER_LATEST_SQL, latest_rows, prepare

ABOUT = ["provinsi", "kabupaten_kota", "jenis_satuan_pendidikan", "nama_satuan_pendidikan"]


def register(bronze: DataFrame) -> DataFrame:
    """What is known of each school (npsn), each column by itself.

    A column takes its value from the latest load in which it is known: not
    null, empty or the unknown marker; of several values there, the greatest.
    """
    def latest_known(name: str) -> Column:
        known = F.col(name).isNotNull() & ~F.col(name).isin("", DEFAULT_PROFILE.unknown)
        return F.max(F.when(known, F.struct("loaded_at", name)))[name].alias(name)

    cleaned = normalize_text(bronze.where(F.col("npsn").isNotNull()).select("npsn", *ABOUT, "loaded_at"))
    return cleaned.groupBy("npsn").agg(*[latest_known(name) for name in ABOUT], F.max("loaded_at").alias("last_loaded_at"))


def school_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """One master record per school, from everything ever loaded about it."""
    return register(read_bronze_rows(spark, base_dir))


def _latest_sql(name: str) -> str:
    known = f"{name} IS NOT NULL AND {name} NOT IN ('', 'tidak diketahui')"
    return f"max(struct_pack(a := loaded_at, b := {name})) FILTER (WHERE {known}).b AS {name}"


SCHOOL_REGISTER_SQL = f"""
SELECT npsn, {', '.join(map(_latest_sql, ABOUT))}, max(loaded_at) AS last_loaded_at
FROM (SELECT npsn, {clean_key_sql('provinsi')} AS provinsi, {clean_key_sql('kabupaten_kota')} AS kabupaten_kota, jenis_satuan_pendidikan,
             {clean_key_sql('nama_satuan_pendidikan')} AS nama_satuan_pendidikan, loaded_at FROM bronze_rows WHERE npsn IS NOT NULL) AS cleaned
GROUP BY npsn
"""


def report_cards(bronze: DataFrame) -> DataFrame:
    """Each school's latest result for every indicator, beside how many schools
    of its district have one, and how many of those are good.

    A school's list is as long as there are indicators. Districts are counted
    first, so no district's schools gather in one task.
    """
    schools = register(bronze).drop("last_loaded_at")
    results = latest_rows(prepare(bronze)).select("npsn", "kode_indikator", "label_capaian", "nilai_capaian").join(schools, "npsn")
    # An unknown district is one of its own; no known one is empty.
    district = F.coalesce("kabupaten_kota", F.lit("")).alias("district")
    counts = (results.groupBy("provinsi", district, "kode_indikator")
              .agg(F.count(F.lit(1)).alias("sekolah"), F.count_if(is_good()).alias("sekolah_baik")))
    beside = results.withColumn("district", district).join(counts, ["provinsi", "district", "kode_indikator"])
    result = F.struct("kode_indikator", "label_capaian", "nilai_capaian", "sekolah", "sekolah_baik")
    return (beside.groupBy("npsn", *ABOUT)
            .agg(F.count_if(is_good()).alias("indikator_baik"), F.count_if(is_bad()).alias("indikator_buruk"),
                 F.array_sort(F.collect_list(result)).alias("hasil")))


def school_report_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every school's report card, to hand back to the school."""
    return report_cards(read_bronze_rows(spark, base_dir))


SCHOOL_REPORT_CARDS_SQL = f"""
WITH latest AS ({UPSERT_SILVER_LATEST_SQL}), register AS ({SCHOOL_REGISTER_SQL}),
r AS (SELECT s.*, l.kode_indikator, l.label_capaian, l.nilai_capaian,
             count(*) OVER w AS sekolah, count(*) FILTER (WHERE l.label_capaian = 'baik') OVER w AS sekolah_baik
      FROM latest l JOIN register s USING (npsn) WINDOW w AS (PARTITION BY s.provinsi, s.kabupaten_kota, l.kode_indikator))
SELECT npsn, provinsi, kabupaten_kota, jenis_satuan_pendidikan, nama_satuan_pendidikan,
       count(*) FILTER (WHERE label_capaian = 'baik') AS indikator_baik,
       count(*) FILTER (WHERE label_capaian IN ('kurang', 'rendah')) AS indikator_buruk,
       list(row(kode_indikator, label_capaian, nilai_capaian, sekolah, sekolah_baik) ORDER BY kode_indikator) AS hasil
FROM r GROUP BY ALL
"""


# Differences below this are rounding.
CLOSE = 1e-9


def early_warnings(bronze: DataFrame) -> DataFrame:
    """District means of the latest scores per indicator, now and if last year's
    change repeats, beside the national ones. ``warning`` marks districts that are
    at or above the national mean and would fall below it.

    Sums are taken per district first; the nation is the sum of its districts.
    """
    latest = cast_columns(latest_rows(prepare(bronze)).select("npsn", "kode_indikator", "nilai_capaian", "perubahan_capaian"))
    results = latest.where("nilai_capaian is not null and perubahan_capaian is not null").join(register(bronze).select("npsn", "provinsi", "kabupaten_kota"), "npsn")
    districts = (results.groupBy("provinsi", "kabupaten_kota", "kode_indikator")
                 .agg(F.count(F.lit(1)).alias("schools"), F.sum("nilai_capaian").alias("now"), F.sum(F.col("nilai_capaian") + F.col("perubahan_capaian")).alias("then")))
    nation = districts.groupBy("kode_indikator").agg((F.sum("now") / F.sum("schools")).alias("national_score"),
                                                     (F.sum("then") / F.sum("schools")).alias("national_projected"))
    means = districts.join(nation, "kode_indikator").withColumns({"score": F.col("now") / F.col("schools"), "projected_score": F.col("then") / F.col("schools")})
    falls = (F.col("score") > F.col("national_score") - CLOSE) & (F.col("projected_score") <= F.col("national_projected") - CLOSE)
    return means.select("provinsi", "kabupaten_kota", "kode_indikator", "schools", "score", "projected_score", "national_score", "national_projected",
                        falls.alias("warning"))


def early_warning_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which districts would fall below the national level of an indicator?"""
    return early_warnings(read_bronze_rows(spark, base_dir))


EARLY_WARNING_DISTRICTS_SQL = f"""
WITH latest AS ({UPSERT_SILVER_LATEST_SQL}), register AS ({SCHOOL_REGISTER_SQL}),
n AS (SELECT npsn, kode_indikator, {number_sql('nilai_capaian')} AS a, {number_sql('perubahan_capaian')} AS b FROM latest),
r AS (SELECT s.provinsi, s.kabupaten_kota, n.* FROM n JOIN register s USING (npsn) WHERE a IS NOT NULL AND b IS NOT NULL),
k AS (SELECT kode_indikator, avg(a) AS national_score, avg(a + b) AS national_projected FROM r GROUP BY ALL),
d AS (SELECT provinsi, kabupaten_kota, kode_indikator, count(*) AS schools, avg(a) AS score, avg(a + b) AS projected_score FROM r GROUP BY ALL)
SELECT provinsi, kabupaten_kota, kode_indikator, schools, score, projected_score, national_score, national_projected,
       score > national_score - 1e-9 AND projected_score <= national_projected - 1e-9 AS warning
FROM d JOIN k USING (kode_indikator)
"""
