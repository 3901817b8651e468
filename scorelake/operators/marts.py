"""Gold marts and the aggregates that build on them.

Every mart is one hash aggregate: Spark counts map-side, so a province
holding a third of all rows is reduced inside each input task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.labels import is_bad, is_good
from scorelake.profile import DEFAULT_PROFILE, Profile


def filter_labels(df: DataFrame, labels: Iterable[str], col: str = "label_capaian") -> DataFrame:
    """Keep rows whose label is exactly one of ``labels``."""
    return df.where(F.col(col).isin(*labels))


def percentage(part: Column | str, total: Column | str) -> Column:
    """part / total * 100, dividing first; NULL when total is 0."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(p, t) * F.lit(100)


def with_percentage(df: DataFrame, part: str, total: str, into: str) -> DataFrame:
    """Add an unrounded percentage from 0 to 100."""
    return df.withColumn(into, percentage(part, total))


def count_where(df: DataFrame, keys: Iterable[str], conditions: dict[str, Column],
                total: str = "total") -> DataFrame:
    """Total and conditional counts per group in one pass; no match gives 0."""
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    return df.groupBy(*keys).agg(*aggs)


def label_distribution(silver: DataFrame) -> DataFrame:
    """Rows per province, school type (uncleaned) and label."""
    return (silver.groupBy("provinsi", "jenis_satuan_pendidikan", "label_capaian")
            .agg(F.count(F.lit(1)).alias("jumlah_indikator")))


def critical_issues(silver: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Badly labelled rows per province, district and indicator; groups with
    none are absent."""
    return (filter_labels(silver, profile.bad_labels)
            .groupBy("provinsi", "kabupaten_kota", "kode_indikator", "indikator")
            .agg(F.count(F.lit(1)).alias("jumlah_isu_kritis")))


def performance(silver: DataFrame, keys: list[str], profile: Profile = DEFAULT_PROFILE,
                names: tuple[str, str, str, str] = ("total", "baik", "buruk", "persentase_baik")) -> DataFrame:
    """Total, good and bad rows per group, with the percentage good."""
    total, good, bad, pct = names
    counts = count_where(silver, keys, {
        good: is_good("label_capaian", profile),
        bad: is_bad("label_capaian", profile),
    }, total=total)
    return with_percentage(counts, good, total, pct)


def region_performance(silver: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per province and district: total, good, bad rows and percent good."""
    return performance(silver, ["provinsi", "kabupaten_kota"], profile,
                       ("total_indikator", "indikator_baik", "indikator_buruk", "persentase_baik"))
