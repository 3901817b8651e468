"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.workspace import ensure_checkpoint_dir


def _hang(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the node's smallest neighbour."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lowest, "a")


def _settled(links: DataFrame) -> bool:
    """Whether each node has one link, to a node that has none itself."""
    nodes = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return nodes.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node it is linked with) for
    each node of the two-column link table ``edges``; a node without a link to
    another one gets no row.

    Alternates large-star and small-star steps: each replaces links by links to
    a smaller node, so long chains fold in a few rounds. A step aggregates
    before it joins, and every round is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("x", "y").where("x <> y")
    links = edges.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    while not _settled(links):
        both = links.union(links.select("b", "a"))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        small = _hang(large)
        links = (small.select("a", F.col("low").alias("b"))
                 .union(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .distinct().checkpoint())
    return links.toDF("node", "root").union(links.select("b", "b").distinct())
