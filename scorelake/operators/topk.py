"""Top-k rows per group without sending a whole group to one task.

A plain ``row_number()`` window over ``partitionBy(group)`` sorts every row of
a group in a single task; a group holding a third of the data would stall the
job. Instead, rows are first ranked inside (group, bucket) slices, where the
bucket is a hash of the row's tie-breaking columns; only the k best of each
slice survive, and the final ranking sees at most k * buckets rows per group.
Both phases use the same total order, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", buckets: int = BUCKETS,
                    bucket_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (a total order),
    adding their 1-based position as ``rank_col``."""
    spread = bucket_cols if bucket_cols is not None else [c for c in df.columns if c not in group_cols]
    sliced = df.withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = (sliced.withColumn("_local", F.row_number().over(local))
                 .where(F.col("_local") <= k).drop("_local", "_bucket"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
