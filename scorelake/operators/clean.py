"""Bronze to silver: deduplicate, normalise key text, fill blanks, drop rows
without a province, and type the score columns.

Order matters: duplicates are removed on the raw text *before* cleaning, so
'Baik' and 'BAIK' copies both survive and both count in the marts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.numbers import parse_number
from scorelake.functions.text import clean_key
from scorelake.profile import DEFAULT_PROFILE, Profile


class MissingColumnsError(ValueError):
    """Raised before any write when a layer lacks columns later steps need."""


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Stop the job when a needed column is absent (case-sensitive names)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    return df


def conform_text_columns(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Select the bronze text columns in table order; absent ones become NULL."""
    return df.select(*[
        F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string").alias(c)
        for c in profile.text_columns
    ])


def deduplicate(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Keep one row per combination of ``cols`` (all columns by default).
    NULLs compare equal; case and padding make values distinct. Spark
    removes copies map-side before the shuffle."""
    if cols is None:
        return df.distinct()
    cols = list(cols)
    return df.select(*cols).distinct()


def normalize_text(df: DataFrame, cols: Iterable[str] = DEFAULT_PROFILE.cleaned_columns,
                   unknown: str = DEFAULT_PROFILE.unknown) -> DataFrame:
    """Trim U+0020, lower-case, and fill NULL or '' with the unknown marker,
    in the listed columns that are present."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: clean_key(c, unknown) for c in present})


def fill_missing(df: DataFrame, cols: Iterable[str], value: str = DEFAULT_PROFILE.unknown) -> DataFrame:
    """Turn NULL and '' into ``value`` in the listed columns."""
    return df.withColumns({
        c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(value)) for c in cols if c in df.columns
    })


def drop_unknown(df: DataFrame, col: str = DEFAULT_PROFILE.province_column,
                 sentinel: str = DEFAULT_PROFILE.unknown) -> DataFrame:
    """Drop rows whose (cleaned) column is NULL or the unknown marker."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(sentinel)))


def to_silver(bronze: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Silver rows from bronze: deduplicate on the ten raw text columns,
    normalise the key columns, then drop rows without a province."""
    require_columns(bronze, [profile.province_column])
    distinct = deduplicate(conform_text_columns(bronze, profile))
    cleaned = normalize_text(distinct, profile.cleaned_columns, profile.unknown)
    return drop_unknown(cleaned, profile.province_column, profile.unknown)


def cast_columns(df: DataFrame, cols: Iterable[str] = ("nilai_capaian", "perubahan_capaian")) -> DataFrame:
    """Read score columns as doubles: decimal commas and thousands dots are
    understood, anything that is not a number becomes NULL."""
    return df.withColumns({c: parse_number(c) for c in cols if c in df.columns})


def with_score(df: DataFrame, into: str = "score", source: str = "nilai_capaian") -> DataFrame:
    """Add the numeric reading of the score text as a new column."""
    return df.withColumn(into, parse_number(source))


class EmptyLayerError(RuntimeError):
    """Raised instead of writing when a layer has no rows."""


def require_rows(df: DataFrame, what: str = "layer") -> DataFrame:
    """Stop before a sink when ``df`` has no rows (checks one row only)."""
    if df.isEmpty():
        raise EmptyLayerError(f"{what} has no rows; nothing written")
    return df
