"""Joins against a small side whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in bytes, that is shipped to every task.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """About the memory that the rows take: 16 bytes a value, and text lengths."""
    texts = [F.octet_length(name) for name, kind in df.dtypes if kind in ("string", "binary")]
    length = sum((F.coalesce(text, F.lit(0)) for text in texts), F.lit(16 * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(length)).first()[0] or 0


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
               max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its
    measured size is within ``max_bytes``; otherwise a shuffle join, where
    adaptive execution splits skewed keys. ``small`` should be cheap to compute
    or materialised, as it is read once more to measure it."""
    if measured_bytes(small) <= max_bytes:
        small = F.broadcast(small)
    return big.join(small, on, how)
