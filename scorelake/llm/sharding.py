"""Shuffling a corpus into training shards of equal length, in two passes.

The first pass scatters rows over buckets by a seeded hash; there are as many
buckets as keep each small enough for a task's memory. The second pass shuffles
every bucket by itself (Fisher-Yates). Read in order, the buckets are one random
order of the corpus, which is cut into equal shards.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import tables
from scorelake.operators.scan import running
from scorelake.workspace import output_path

BUCKET_BYTES = 32 << 20


def text_size(text: Column) -> Column:
    """Bytes a text takes in a shard: UTF-8 and one separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def shuffle_into_shards(rows: DataFrame, shards: int, key: list[Column], size: Column, seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Columns ``row`` (a struct of all columns of ``rows``), ``shard`` and
    ``slot`` (place in the shard, from 0 without gaps).

    Shards differ by one row at most. ``key`` tells rows apart: rows that agree
    in it share a bucket, so it must not repeat without bound. Every bucket is a
    task of its own: one that runs again after a loss gives the same order, and
    none holds more than its bucket. No rows give no shards.
    """
    count, total = rows.agg(F.count("*"), F.sum(size)).first()
    hashed = F.xxhash64(F.lit(seed), *key)
    buckets = (total or 0) // bucket_bytes + 1
    scattered = rows.select(F.pmod(hashed, F.lit(buckets)).cast("int").alias("bucket"), F.struct(hashed.alias("order"), F.struct("*").alias("row")).alias("entry"))
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n")).withColumn("all", F.lit(0))
    starts = running(counts, ["all"], ["bucket"], F.floor(F.col("bucket") / 4096), F.col("n"), "before", inclusive=False)
    nothing = F.lit(None).cast(scattered.schema["entry"].dataType)
    both = scattered.withColumn("before", F.lit(None).cast("bigint")).union(starts.select("bucket", nothing, "before"))
    mixed = (both.repartitionById(buckets, F.col("bucket")).groupBy("bucket")
             .agg(F.collect_list("entry").alias("entries"), F.max("before").alias("before"))
             .select("before", F.posexplode(F.shuffle(F.array_sort("entries"), F.lit(seed))).alias("at", "entry")))
    short, longer = count // shards, count % shards
    place, cut = F.col("before") + F.col("at"), longer * (short + 1)
    shard = F.when(place < cut, F.floor(place / (short + 1))).otherwise(longer + F.floor((place - cut) / max(short, 1)))
    start = F.col("shard") * short + F.least("shard", F.lit(longer))
    return (mixed.select(F.col("entry.row").alias("row"), place.alias("place"), shard.cast("int").alias("shard"))
            .select("row", "shard", (F.col("place") - start).cast("bigint").alias("slot")))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own. Every task writes the bucket it
    shuffled, so no shard has to fit one task; ``slot`` gives the order. The
    columns of a row stay in ``row``, so they may have any name."""
    shuffled.write.partitionBy("shard").parquet(path)


def shuffled_shards(spark: SparkSession, base_dir: str, shards: int = 16, seed: int = 0) -> DataFrame:
    """Which shard, and which place in it, did each document go to? Writes the
    shards to the output folder and reads the answer from them."""
    docs = tables.read(spark, base_dir, "documents")
    docs = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("line"))
    mixed = shuffle_into_shards(docs, shards, [F.col("file"), F.col("line")], text_size(F.col("text")), seed)
    path = output_path(spark, "shards", uuid4().hex)
    write_shards(mixed, path)
    text = F.col("row.text")
    return spark.read.schema(mixed.schema).parquet(path).select(F.col("row.doc_id").alias("doc_id"), text_size(text).alias("size"),
                        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
