"""The ranking panels of the dashboard, all from one stored silver."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.operators import marts
from scorelake.plans import analysis
from scorelake.plans.silver import bronze_to_silver
from scorelake.sinks.writers import replace_tables
from scorelake.workspace import output_path

COLUMNS = ["provinsi", "kabupaten_kota", "kode_indikator", "indikator"]


def _panel(df: DataFrame, value: str) -> DataFrame:
    """One row per row of a ranking, with the columns that all panels share. A
    ranking without a rank of its own gets one: 1 + rows with a higher value."""
    rank = F.col("rank") if "rank" in df.columns else F.rank().over(Window.orderBy(F.desc(value)))
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in COLUMNS],
                     F.col(value).cast("double").alias("value"), rank.cast("bigint").alias("rank"))


def build_panels(silver: DataFrame) -> dict[str, DataFrame]:
    """The six panels over one silver table (lazy)."""
    performance = marts.region_performance(silver)
    extremes = analysis.top_regions(performance)
    return {
        "best_districts": _panel(extremes.where("side = 'top'"), "persentase_baik"),
        "worst_districts": _panel(extremes.where("side = 'bottom'"), "persentase_baik"),
        "provinces": _panel(analysis.province_ranking(silver), "persentase_baik"),
        "red_labels": _panel(analysis.red_labels(silver), "red_share"),
        "inequality": _panel(analysis.district_inequality(performance), "spread"),
        "indicators": _panel(analysis.indicator_shares(silver), "persentase_buruk"),
    }


def refresh_panels(silver: DataFrame, folder: str) -> DataFrame:
    """Build all panels into the new folder ``folder``, then replace their SQL
    tables ``dashboard_<panel>``, all or none. Returns the rows of all panels."""
    spark = silver.sparkSession
    rows = None
    for name, panel in build_panels(silver).items():
        named = panel.select(F.lit(name).alias("panel"), *panel.columns)
        rows = named if rows is None else rows.unionByName(named)
    rows.write.partitionBy("panel").parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder).select(rows.columns)
    replace_tables({f"dashboard_{name}": stored.where(F.col("panel") == name).drop("panel") for name in build_panels(silver)})
    return stored


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh every ranking panel of the dashboard from silver, cleaned once."""
    return refresh_panels(bronze_to_silver(spark, base_dir), output_path(spark, "dashboard", uuid4().hex))


def _sql(panel: str, query: str, value: str, columns: str, rank: str = "rank") -> str:
    return f"SELECT '{panel}' AS panel, {columns}, {value} AS value, CAST({rank} AS BIGINT) AS rank FROM ({query}) AS q"


_DISTRICT = "provinsi, kabupaten_kota, NULL AS kode_indikator, NULL AS indikator"
_PROVINCE = "provinsi, NULL AS kabupaten_kota, NULL AS kode_indikator, NULL AS indikator"
_INDICATOR = "NULL AS provinsi, NULL AS kabupaten_kota, kode_indikator, indikator"

DASHBOARD_REFRESH_SQL = " UNION ALL ".join([
    _sql("best_districts", analysis.TOP_BOTTOM_REGIONS_SQL, "persentase_baik", _DISTRICT) + " WHERE side = 'top'",
    _sql("worst_districts", analysis.TOP_BOTTOM_REGIONS_SQL, "persentase_baik", _DISTRICT) + " WHERE side = 'bottom'",
    _sql("provinces", analysis.PROVINCE_PERFORMANCE_RANK_SQL, "persentase_baik", _PROVINCE),
    _sql("red_labels", analysis.RED_LABEL_RANKING_SQL, "red_share", _PROVINCE),
    _sql("inequality", analysis.DISTRICT_INEQUALITY_INDEX_SQL, "spread", _PROVINCE, "rank() OVER (ORDER BY spread DESC)"),
    _sql("indicators", analysis.INDICATOR_CRITICAL_SHARE_SQL, "persentase_buruk", _INDICATOR, "rank() OVER (ORDER BY persentase_buruk DESC)"),
])
