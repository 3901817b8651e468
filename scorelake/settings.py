"""Session settings for large runs.

Jobs never change session settings themselves; pass these to
``SparkSession.builder.config(map=...)`` when creating the session.
"""

from __future__ import annotations

import math

# Target bytes per shuffle partition and per scan split.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(largest_shuffle_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized for the largest shuffle of a run (for silver, about the
    bytes of the bronze text columns).

    Shuffle partitions start at one per 256 MiB of the largest shuffle (at
    least twice the cores) and adaptive execution coalesces small ones, splits
    skewed ones (joins and rebalanced writes) and turns joins with a small
    measured side into broadcasts. Stream state goes to RocksDB so distinct
    rows kept for deduplication live on disk rather than on the heap.
    """
    partitions = max(2 * total_cores, math.ceil(largest_shuffle_bytes / PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
