"""Analyses over silver: cross-tabulations, drill-down performance, score
statistics, rankings and inequality measures for the regional dashboards.

Each job builds silver lazily from ``bronze_rows`` and reduces it with
aggregates that combine map-side; windows run only over already aggregated
rows (provinces, districts or indicators), never over raw silver rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.labels import is_bad, is_good
from scorelake.functions.numbers import parse_number
from scorelake.functions.text import strip_unicode
from scorelake.operators import marts
from scorelake.operators.topk import top_k_per_group
from scorelake.plans.silver import silver_rows
from scorelake.plans.silver_sql import SILVER_SQL, number_sql

SILVER_CTE = f"WITH silver AS ({SILVER_SQL})"
SCORED_CTE = (f"WITH silver AS ({SILVER_SQL}), "
              f"scored AS (SELECT *, {number_sql('nilai_capaian')} AS score FROM silver)")


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_rows(spark, base_dir).withColumn("score", parse_number("nilai_capaian"))


def label_crosstab_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts over every subset of province, school type and label.
    ``level`` is the bit mask of dropped dimensions (1, 2, 4)."""
    dims = ["provinsi", "jenis_satuan_pendidikan", "label_capaian"]
    return (silver_rows(spark, base_dir).cube(*dims)
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.grouping("provinsi") + F.grouping("jenis_satuan_pendidikan") * 2
                  + F.grouping("label_capaian") * 4).cast("int").alias("level"))
            .select(*dims, "level", "rows"))


LABEL_CROSSTAB_CUBE_SQL = f"""{SILVER_CTE}
SELECT provinsi, jenis_satuan_pendidikan, label_capaian,
       CAST(grouping(provinsi) + 2 * grouping(jenis_satuan_pendidikan) + 4 * grouping(label_capaian) AS INTEGER) AS level,
       count(*) AS rows
FROM silver GROUP BY CUBE (provinsi, jenis_satuan_pendidikan, label_capaian)
"""


def performance_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional performance at district, province and national level."""
    silver = silver_rows(spark, base_dir)
    agg = (silver.rollup("provinsi", "kabupaten_kota")
           .agg(F.count(F.lit(1)).alias("total"),
                F.count_if(is_good()).alias("baik"),
                F.count_if(is_bad()).alias("buruk"),
                F.grouping("provinsi").alias("_gp"), F.grouping("kabupaten_kota").alias("_gk")))
    level = (F.when(F.col("_gp") == 1, F.lit("national"))
             .when(F.col("_gk") == 1, F.lit("province")).otherwise(F.lit("district")))
    return agg.select(level.alias("level"), "provinsi", "kabupaten_kota", "total", "baik", "buruk",
                      marts.percentage("baik", "total").alias("persentase_baik"))


PERFORMANCE_ROLLUP_SQL = f"""{SILVER_CTE}
SELECT CASE WHEN grouping(provinsi) = 1 THEN 'national'
            WHEN grouping(kabupaten_kota) = 1 THEN 'province' ELSE 'district' END AS level,
       provinsi, kabupaten_kota, count(*) AS total,
       count(*) FILTER (WHERE label_capaian = 'baik') AS baik,
       count(*) FILTER (WHERE label_capaian IN ('kurang', 'rendah')) AS buruk,
       (count(*) FILTER (WHERE label_capaian = 'baik')) / count(*) * 100 AS persentase_baik
FROM silver GROUP BY ROLLUP (provinsi, kabupaten_kota)
"""


def change_direction(text: str = "perubahan_capaian") -> F.Column:
    """'naik', 'turun', 'tetap' from the signed number or the word; else 'unknown'."""
    number = parse_number(text)
    word = F.lower(strip_unicode(F.col(text)))
    return (F.when(number > 0, F.lit("naik")).when(number < 0, F.lit("turun"))
            .when(number == 0, F.lit("tetap"))
            .when(word.isin("naik", "turun", "tetap"), word)
            .otherwise(F.lit("unknown")))


def change_direction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that rose, fell or stayed level, per province and indicator code."""
    return (silver_rows(spark, base_dir).withColumn("direction", change_direction())
            .groupBy("provinsi", "kode_indikator", "direction")
            .agg(F.count(F.lit(1)).alias("rows")))


def _strip_sql(col: str) -> str:
    return (f"regexp_replace({col}, '^[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}"
            f"\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{1c}}-\\x{{1f}}]+|[\\s\\x{{85}}\\x{{a0}}"
            f"\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}"
            f"\\x{{1c}}-\\x{{1f}}]+$', '', 'g')")


CHANGE_DIRECTION_SUMMARY_SQL = f"""{SILVER_CTE},
d AS (SELECT provinsi, kode_indikator, {number_sql('perubahan_capaian')} AS n,
             lower({_strip_sql('perubahan_capaian')}) AS w FROM silver)
SELECT provinsi, kode_indikator,
       CASE WHEN n > 0 THEN 'naik' WHEN n < 0 THEN 'turun' WHEN n = 0 THEN 'tetap'
            WHEN w IN ('naik', 'turun', 'tetap') THEN w ELSE 'unknown' END AS direction,
       count(*) AS rows
FROM d GROUP BY ALL
"""


def score_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, min, max and sample deviation of numeric scores per
    province and indicator code."""
    return (_scored(spark, base_dir).groupBy("provinsi", "kode_indikator")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("score").alias("scored"),
                 F.avg("score").alias("mean"), F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"), F.stddev_samp("score").alias("stddev")))


SCORE_STATISTICS_SQL = f"""{SCORED_CTE}
SELECT provinsi, kode_indikator, count(*) AS rows, count(score) AS scored,
       avg(score) AS mean,
       min(score) AS min_score, max(score) AS max_score, stddev_samp(score) AS stddev
FROM scored GROUP BY ALL
"""


def label_share_by_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each cleaned label within each indicator code, nationwide."""
    counts = (silver_rows(spark, base_dir).groupBy("kode_indikator", "label_capaian")
              .agg(F.count(F.lit(1)).alias("rows")))
    per_code = Window.partitionBy("kode_indikator")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_code))


LABEL_SHARE_BY_INDICATOR_SQL = f"""{SILVER_CTE}
SELECT kode_indikator, label_capaian, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY kode_indikator) AS share
FROM silver GROUP BY kode_indikator, label_capaian
"""


def schools_most_critical(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per province, the k schools with the most critical rows (ties by npsn)."""
    schools = (silver_rows(spark, base_dir).where(F.col("npsn").isNotNull())
               .groupBy("provinsi", "npsn")
               .agg(F.count_if(is_bad()).alias("bad_rows"), F.count(F.lit(1)).alias("total_rows")))
    top = top_k_per_group(schools, ["provinsi"], [F.desc("bad_rows"), F.asc("npsn")], k,
                          bucket_cols=["npsn"])
    return top.select("provinsi", F.col("rank").cast("int").alias("rank"), "npsn", "bad_rows", "total_rows")


SCHOOLS_MOST_CRITICAL_SQL = f"""{SILVER_CTE},
s AS (SELECT provinsi, npsn, count(*) FILTER (WHERE label_capaian IN ('kurang', 'rendah')) AS bad_rows,
             count(*) AS total_rows FROM silver WHERE npsn IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY provinsi ORDER BY bad_rows DESC, npsn) AS INTEGER) AS rank FROM s)
SELECT provinsi, rank, npsn, bad_rows, total_rows FROM r WHERE rank <= 5
"""


def district_school_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, schools, indicators and school types reported per district."""
    return (silver_rows(spark, base_dir).groupBy("provinsi", "kabupaten_kota")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("npsn").alias("schools"),
                 F.countDistinct("kode_indikator").alias("indicators"),
                 F.countDistinct("jenis_satuan_pendidikan").alias("school_types")))


DISTRICT_SCHOOL_COVERAGE_SQL = f"""{SILVER_CTE}
SELECT provinsi, kabupaten_kota, count(*) AS rows, count(DISTINCT npsn) AS schools,
       count(DISTINCT kode_indikator) AS indicators, count(DISTINCT jenis_satuan_pendidikan) AS school_types
FROM silver GROUP BY ALL
"""


def _region_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.region_performance(silver_rows(spark, base_dir))


REGION_CTE = f"""{SILVER_CTE},
region AS (SELECT provinsi, kabupaten_kota, count(*) AS total_indikator,
       count(*) FILTER (WHERE label_capaian = 'baik') AS indikator_baik,
       (count(*) FILTER (WHERE label_capaian = 'baik')) / count(*) * 100 AS persentase_baik
       FROM silver GROUP BY ALL)"""


def percent_good_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Districts per ten-point band of percent good, within each province."""
    band = F.least(F.floor(F.col("persentase_baik") / 10) * 10, F.lit(90)).cast("int")
    return (_region_performance(spark, base_dir).withColumn("band_start", band)
            .groupBy("provinsi", "band_start").agg(F.count(F.lit(1)).alias("districts")))


PERCENT_GOOD_HISTOGRAM_SQL = f"""{REGION_CTE}
SELECT provinsi, CAST(least(floor(persentase_baik / 10) * 10, 90) AS INTEGER) AS band_start,
       count(*) AS districts
FROM region GROUP BY ALL
"""


def label_score_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score range behind each cleaned label per indicator code."""
    return (_scored(spark, base_dir)
            .where(F.col("score").isNotNull() & F.col("kode_indikator").isNotNull())
            .groupBy("kode_indikator", "label_capaian")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"), F.avg("score").alias("mean")))


LABEL_SCORE_RANGES_SQL = f"""{SCORED_CTE}
SELECT kode_indikator, label_capaian, count(*) AS rows, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean
FROM scored WHERE score IS NOT NULL AND kode_indikator IS NOT NULL GROUP BY ALL
"""


def top_regions(perf: DataFrame, k: int = 10) -> DataFrame:
    """The k best and k worst districts by percent good; ties by province,
    then district. Each side is a bounded top-k, never a full sort."""
    def side(name: str, first) -> DataFrame:
        order = [first, F.asc("provinsi"), F.asc("kabupaten_kota")]
        best = perf.orderBy(*order).limit(k)
        return best.select(F.lit(name).alias("side"),
                           F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                           "provinsi", "kabupaten_kota", "persentase_baik", "total_indikator")
    return side("top", F.desc("persentase_baik")).unionByName(side("bottom", F.asc("persentase_baik")))


def top_bottom_regions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten best and ten worst districts by percentage of good labels."""
    return top_regions(_region_performance(spark, base_dir), k)


TOP_BOTTOM_REGIONS_SQL = f"""{REGION_CTE},
t AS (SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY persentase_baik DESC, provinsi, kabupaten_kota) AS INTEGER) AS rank,
             provinsi, kabupaten_kota, persentase_baik, total_indikator FROM region),
b AS (SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY persentase_baik ASC, provinsi, kabupaten_kota) AS INTEGER) AS rank,
             provinsi, kabupaten_kota, persentase_baik, total_indikator FROM region)
SELECT * FROM t WHERE rank <= 10 UNION ALL SELECT * FROM b WHERE rank <= 10
"""


def red_labels(silver: DataFrame) -> DataFrame:
    """Provinces ranked by their share of 'kurang'/'rendah' rows (ties share a rank)."""
    per_province = (silver.groupBy("provinsi")
                    .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(is_bad()).alias("red_rows"))
                    .withColumn("red_share", F.col("red_rows") / F.col("total_rows")))
    # One row per province: the global ranking window sorts only these rows.
    return per_province.withColumn("rank", F.rank().over(Window.orderBy(F.desc("red_share"))).cast("bigint"))


def red_label_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which provinces have the highest share of bad labels?"""
    return red_labels(silver_rows(spark, base_dir))


RED_LABEL_RANKING_SQL = f"""{SILVER_CTE},
p AS (SELECT provinsi, count(*) AS total_rows,
             count(*) FILTER (WHERE label_capaian IN ('kurang', 'rendah')) AS red_rows FROM silver GROUP BY ALL)
SELECT provinsi, total_rows, red_rows, red_rows / total_rows AS red_share,
       CAST(rank() OVER (ORDER BY red_rows / total_rows DESC) AS BIGINT) AS rank
FROM p
"""


def school_type_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, good, bad rows and percent good per province and school type."""
    return marts.performance(silver_rows(spark, base_dir), ["provinsi", "jenis_satuan_pendidikan"])


SCHOOL_TYPE_PERFORMANCE_SQL = f"""{SILVER_CTE}
SELECT provinsi, jenis_satuan_pendidikan, count(*) AS total,
       count(*) FILTER (WHERE label_capaian = 'baik') AS baik,
       count(*) FILTER (WHERE label_capaian IN ('kurang', 'rendah')) AS buruk,
       (count(*) FILTER (WHERE label_capaian = 'baik')) / count(*) * 100 AS persentase_baik
FROM silver GROUP BY ALL
"""


def indicator_shares(silver: DataFrame) -> DataFrame:
    """Rows, bad rows and percent bad per indicator nationwide."""
    counts = (silver.groupBy("kode_indikator", "indikator")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_bad()).alias("buruk")))
    return counts.withColumn("persentase_buruk", marts.percentage("buruk", "rows"))


def indicator_critical_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which indicators most often carry bad labels?"""
    return indicator_shares(silver_rows(spark, base_dir))


INDICATOR_CRITICAL_SHARE_SQL = f"""{SILVER_CTE}
SELECT kode_indikator, indikator, count(*) AS rows,
       count(*) FILTER (WHERE label_capaian IN ('kurang', 'rendah')) AS buruk,
       (count(*) FILTER (WHERE label_capaian IN ('kurang', 'rendah'))) / count(*) * 100 AS persentase_buruk
FROM silver GROUP BY ALL
"""


def province_ranking(silver: DataFrame) -> DataFrame:
    """Provinces ranked by percent good, best first (ties share a rank)."""
    perf = marts.performance(silver, ["provinsi"]).drop("buruk")
    return perf.withColumn("rank", F.rank().over(Window.orderBy(F.desc("persentase_baik"))).cast("bigint"))


def province_performance_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which provinces have the highest percentage of good rows?"""
    return province_ranking(silver_rows(spark, base_dir))


PROVINCE_PERFORMANCE_RANK_SQL = f"""{SILVER_CTE},
p AS (SELECT provinsi, count(*) AS total, count(*) FILTER (WHERE label_capaian = 'baik') AS baik FROM silver GROUP BY ALL)
SELECT provinsi, total, baik, baik / total * 100 AS persentase_baik,
       CAST(rank() OVER (ORDER BY baik / total * 100 DESC) AS BIGINT) AS rank
FROM p
"""


def district_inequality(perf: DataFrame) -> DataFrame:
    """Spread, mean, deviation and coefficient of variation of district
    percentages of good labels, per province."""
    pct = F.col("persentase_baik")
    stats = (perf.groupBy("provinsi")
             .agg(F.count(F.lit(1)).alias("districts"), F.min(pct).alias("min_pct"),
                  F.max(pct).alias("max_pct"), F.avg(pct).alias("mean_pct"),
                  F.stddev_pop(pct).alias("std_pct")))
    return stats.select("provinsi", "districts", "min_pct", "max_pct",
                        (F.col("max_pct") - F.col("min_pct")).alias("spread"), "mean_pct", "std_pct",
                        F.when(F.col("mean_pct") != 0, F.col("std_pct") / F.col("mean_pct")).alias("cv"))


def district_inequality_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unequal are the districts of each province?"""
    return district_inequality(_region_performance(spark, base_dir))


DISTRICT_INEQUALITY_INDEX_SQL = f"""{REGION_CTE}
SELECT provinsi, count(*) AS districts, min(persentase_baik) AS min_pct, max(persentase_baik) AS max_pct,
       max(persentase_baik) - min(persentase_baik) AS spread, avg(persentase_baik) AS mean_pct,
       stddev_pop(persentase_baik) AS std_pct,
       CASE WHEN avg(persentase_baik) <> 0 THEN stddev_pop(persentase_baik) / avg(persentase_baik) END AS cv
FROM region GROUP BY ALL
"""


def inequality_parts(silver: DataFrame) -> DataFrame:
    """Variance of district shares of good rows per indicator code, and the part
    of it that lies between provinces. Each silver row weighs the same.

    Windows run over one row per district and code.
    """
    districts = (silver.groupBy("kode_indikator", "provinsi", "kabupaten_kota")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_good()).alias("good")))
    province, nation = Window.partitionBy("kode_indikator", "provinsi"), Window.partitionBy("kode_indikator")
    shares = districts.withColumns({
        "district_share": F.col("good") / F.col("n"),
        "province_share": F.sum("good").over(province) / F.sum("n").over(province),
        "good_share": F.sum("good").over(nation) / F.sum("n").over(nation)})

    def variance(share: str) -> F.Column:
        apart = F.col(share) - F.col("good_share")
        return F.sum(F.col("n") * apart * apart) / F.sum("n")

    parts = shares.groupBy("kode_indikator").agg(F.sum("n").alias("rows"), F.first("good_share").alias("good_share"),
                                                 variance("district_share").alias("total_variance"), variance("province_share").alias("between"))
    # Rounding must not lift the part above the whole.
    return (parts.withColumn("between_variance", F.least("between", "total_variance")).drop("between")
            .withColumn("between_share", F.when(F.col("total_variance") > 0, F.col("between_variance") / F.col("total_variance"))))


def inequality_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does inequality between districts lie between provinces or inside them?"""
    return inequality_parts(silver_rows(spark, base_dir))


INEQUALITY_DECOMPOSITION_SQL = f"""{SILVER_CTE},
d AS (SELECT kode_indikator, provinsi, kabupaten_kota, count(*) AS n, count(*) FILTER (WHERE label_capaian = 'baik') AS good
      FROM silver GROUP BY ALL),
p AS (SELECT kode_indikator, provinsi, sum(n) AS n, sum(good) / sum(n) AS share FROM d GROUP BY ALL),
k AS (SELECT kode_indikator, sum(n) AS n, sum(good) / sum(n) AS share FROM d GROUP BY ALL),
t AS (SELECT d.kode_indikator, sum(d.n * pow(d.good / d.n - k.share, 2)) / any_value(k.n) AS v
      FROM d JOIN k ON d.kode_indikator IS NOT DISTINCT FROM k.kode_indikator GROUP BY ALL),
b AS (SELECT p.kode_indikator, sum(p.n * pow(p.share - k.share, 2)) / any_value(k.n) AS v
      FROM p JOIN k ON p.kode_indikator IS NOT DISTINCT FROM k.kode_indikator GROUP BY ALL)
SELECT k.kode_indikator, CAST(k.n AS BIGINT) AS rows, k.share AS good_share, t.v AS total_variance, b.v AS between_variance,
       CASE WHEN t.v > 0 THEN b.v / t.v END AS between_share
FROM k JOIN t ON t.kode_indikator IS NOT DISTINCT FROM k.kode_indikator
JOIN b ON b.kode_indikator IS NOT DISTINCT FROM k.kode_indikator
"""


def district_indicator_pct(silver: DataFrame) -> DataFrame:
    """Percent good per (province, district, indicator code), codes non-null."""
    return (silver.where(F.col("kode_indikator").isNotNull())
            .groupBy("provinsi", "kabupaten_kota", "kode_indikator")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_good()).alias("good"))
            .withColumn("pct", F.col("good") / F.col("rows") * 100))


def indicator_gap_within_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best and worst district percent good per province and indicator."""
    pct = district_indicator_pct(silver_rows(spark, base_dir))
    return (pct.groupBy("provinsi", "kode_indikator")
            .agg(F.count(F.lit(1)).alias("districts"), F.max("pct").alias("best_pct"),
                 F.min("pct").alias("worst_pct"),
                 F.min_by("kabupaten_kota", F.struct(-F.col("pct"), F.col("kabupaten_kota"))).alias("best_district"),
                 F.min_by("kabupaten_kota", F.struct(F.col("pct"), F.col("kabupaten_kota"))).alias("worst_district"))
            .select("provinsi", "kode_indikator", "districts", "best_pct", "worst_pct",
                    (F.col("best_pct") - F.col("worst_pct")).alias("gap"), "best_district", "worst_district"))


INDICATOR_GAP_WITHIN_PROVINCE_SQL = f"""{SILVER_CTE},
d AS (SELECT provinsi, kabupaten_kota, kode_indikator,
             (count(*) FILTER (WHERE label_capaian = 'baik')) / count(*) * 100 AS pct
      FROM silver WHERE kode_indikator IS NOT NULL GROUP BY ALL)
SELECT provinsi, kode_indikator, count(*) AS districts, max(pct) AS best_pct, min(pct) AS worst_pct,
       max(pct) - min(pct) AS gap,
       arg_min(kabupaten_kota, (-pct, kabupaten_kota)) AS best_district,
       arg_min(kabupaten_kota, (pct, kabupaten_kota)) AS worst_district
FROM d GROUP BY ALL
"""




def district_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's rows and percent good as silver stood at the end of
    every UTC load day on which the district changed.

    A distinct bronze row enters silver on the day of its earliest copy.
    New rows are counted per (district, day) first, so the running totals
    are a window over a district's load days, not over its rows.
    """
    from scorelake.functions.text import clean_key
    from scorelake.functions.time import utc_day
    from scorelake.profile import BRONZE_TEXT_COLUMNS
    from scorelake.sources.tables import read_bronze_rows

    bronze = read_bronze_rows(spark, base_dir)
    cols = list(BRONZE_TEXT_COLUMNS)
    firsts = bronze.groupBy(*cols).agg(F.min("loaded_at").alias("first_at"))
    rows = (firsts.select(clean_key("provinsi").alias("provinsi"), clean_key("kabupaten_kota").alias("kabupaten_kota"),
                          clean_key("label_capaian").alias("label_capaian"), utc_day("first_at").alias("day"))
            .where(F.col("provinsi") != F.lit("tidak diketahui")))
    daily = (rows.groupBy("provinsi", "kabupaten_kota", "day")
             .agg(F.count(F.lit(1)).alias("new_rows"), F.count_if(is_good()).alias("new_good")))
    upto = Window.partitionBy("provinsi", "kabupaten_kota").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("rows", F.sum("new_rows").over(upto))
            .withColumn("good", F.sum("new_good").over(upto))
            .select("provinsi", "kabupaten_kota", "day", "new_rows", "rows", "good",
                    marts.percentage("good", "rows").alias("persentase_baik")))


DISTRICT_TREND_SQL = """
WITH firsts AS (
  SELECT provinsi, kabupaten_kota, label_capaian, min(loaded_at) AS first_at
  FROM bronze_rows
  GROUP BY provinsi, kabupaten_kota, jenis_satuan_pendidikan, npsn, nama_satuan_pendidikan, indikator,
           kode_indikator, label_capaian, nilai_capaian, perubahan_capaian),
c AS (SELECT coalesce(nullif(lower(trim(provinsi, ' ')), ''), 'tidak diketahui') AS provinsi,
             coalesce(nullif(lower(trim(kabupaten_kota, ' ')), ''), 'tidak diketahui') AS kabupaten_kota,
             coalesce(nullif(lower(trim(label_capaian, ' ')), ''), 'tidak diketahui') AS label_capaian,
             CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS day FROM firsts),
d AS (SELECT provinsi, kabupaten_kota, day, count(*) AS new_rows,
             count(*) FILTER (WHERE label_capaian = 'baik') AS new_good
      FROM c WHERE provinsi <> 'tidak diketahui' GROUP BY ALL),
r AS (SELECT *, sum(new_rows) OVER w AS rows, sum(new_good) OVER w AS good FROM d
      WINDOW w AS (PARTITION BY provinsi, kabupaten_kota ORDER BY day ROWS UNBOUNDED PRECEDING))
SELECT provinsi, kabupaten_kota, day, new_rows, CAST(rows AS BIGINT) AS rows, CAST(good AS BIGINT) AS good,
       good / rows * 100 AS persentase_baik
FROM r
"""


def label_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC load day and indicator code, each cleaned label's share of the
    silver rows first loaded that day, to spot changes in how labels are
    assigned between deliveries.

    A distinct bronze row belongs to the day of its earliest copy; rows are
    counted per (day, code, label) and divided by the (day, code) total with
    a window over those aggregated rows.
    """
    from scorelake.functions.text import clean_key
    from scorelake.functions.time import utc_day
    from scorelake.profile import BRONZE_TEXT_COLUMNS
    from scorelake.sources.tables import read_bronze_rows

    cols = list(BRONZE_TEXT_COLUMNS)
    firsts = read_bronze_rows(spark, base_dir).groupBy(*cols).agg(F.min("loaded_at").alias("first_at"))
    rows = (firsts.where(clean_key("provinsi") != F.lit("tidak diketahui"))
            .select(utc_day("first_at").alias("day"), "kode_indikator",
                    clean_key("label_capaian").alias("label_capaian")))
    counts = rows.groupBy("day", "kode_indikator", "label_capaian").agg(F.count(F.lit(1)).alias("rows"))
    per_code = Window.partitionBy("day", "kode_indikator")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_code))


LABEL_DRIFT_BY_DAY_SQL = """
WITH firsts AS (
  SELECT provinsi, kode_indikator, label_capaian, min(loaded_at) AS first_at
  FROM bronze_rows
  GROUP BY provinsi, kabupaten_kota, jenis_satuan_pendidikan, npsn, nama_satuan_pendidikan, indikator,
           kode_indikator, label_capaian, nilai_capaian, perubahan_capaian),
c AS (SELECT CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS day, kode_indikator,
             coalesce(nullif(lower(trim(label_capaian, ' ')), ''), 'tidak diketahui') AS label_capaian
      FROM firsts WHERE coalesce(nullif(lower(trim(provinsi, ' ')), ''), 'tidak diketahui') <> 'tidak diketahui')
SELECT day, kode_indikator, label_capaian, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY day, kode_indikator) AS share
FROM c GROUP BY day, kode_indikator, label_capaian
"""
