"""Running (prefix) aggregates without one task per partition key.

A running sum or max over ``Window.partitionBy(key).orderBy(...)`` sorts a
whole key in one task. Here rows are split into chunks (a column that is
monotone with the order, e.g. a line block or a day): every chunk is scanned
in its own window, chunk totals are prefix-combined over the chunks of a key
(few rows), and the two are merged. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, value: Column,
            name: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add ``name`` = running ``how`` ('sum' or 'max') of ``value`` per
    ``keys`` in ``order``, including the current row unless ``inclusive`` is
    False. ``chunk`` must not decrease along ``order`` within a key."""
    agg = F.sum if how == "sum" else F.max
    keys = list(keys)
    staged = df.withColumn("_v", value).withColumn("_chunk", chunk)
    totals = staged.groupBy(*keys, "_chunk").agg(agg("_v").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry", agg("_t").over(before)).drop("_t")
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    scanned = staged.withColumn("_local", agg("_v").over(inside)).join(carry, [*keys, "_chunk"])
    if how == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        total = F.greatest(F.col("_carry"), F.col("_local"))
    return scanned.withColumn(name, total).drop("_v", "_chunk", "_carry", "_local")
