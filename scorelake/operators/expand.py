"""Turn (row, count) pairs back into ``count`` copies of the row, spreading
the work of a very large count over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies generated per task-sized chunk.
CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (rows with 0 or less vanish).

    A group of copies holding a third of all rows would otherwise be
    generated by one task: rows are first split into chunks of at most
    ``chunk`` copies, the chunks are spread by hashing the row together with its chunk number, and
    each task generates only its chunks' copies.
    """
    n = F.col(count_col)
    chunks = (df.where(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int")))))
    spread = chunks.repartition(*[c for c in df.columns if c != count_col], "_chunk")
    copies = F.least(n - F.col("_chunk") * chunk, F.lit(chunk))
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
            .drop("_chunk", "_copy", count_col))
