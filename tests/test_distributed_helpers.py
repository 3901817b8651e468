"""The skew-safe helpers agree with their plain one-task versions, with
chunk and bucket sizes small enough that every split path is used.
Inputs are made up for the tests."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from scorelake.operators.expand import expand_counts
from scorelake.operators.joins import join_small
from scorelake.operators.scan import running
from scorelake.operators.topk import top_k_per_group


def _rows(n=300, keys=3, seed=7):
    rnd = random.Random(seed)
    return [(f"k{rnd.randrange(keys)}", i, rnd.choice([None, rnd.randrange(-5, 20)])) for i in range(n)]


def test_chunked_running_scan_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k string, pos int, v int")
    for how, agg in (("sum", F.sum), ("max", F.max)):
        for inclusive in (True, False):
            got = running(df, ["k"], ["pos"], F.floor(F.col("pos") / 7), F.col("v"), "r", how, inclusive)
            frame = (Window.unboundedPreceding, 0 if inclusive else -1)
            want = df.withColumn("r", agg("v").over(Window.partitionBy("k").orderBy("pos").rowsBetween(*frame)))
            if how == "sum":
                want = want.withColumn("r", F.coalesce("r", F.lit(0)))
            assert sorted(got.collect()) == sorted(want.collect()), (how, inclusive)


def test_expand_counts_in_small_chunks(spark):
    df = spark.createDataFrame([(k, n) for k, n in enumerate([0, 1, 2, 3, 7, 10, -1])], "k int, n int")
    got = expand_counts(df, "n", chunk=3).groupBy("k").count().collect()
    assert sorted((r.k, r["count"]) for r in got) == [(1, 1), (2, 2), (3, 3), (4, 7), (5, 10)]


def test_sliced_top_k_matches_plain_ranking(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b"]), f"s{i:04d}", rnd.randrange(5)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id string, score int")
    order = [F.desc("score"), F.asc("id")]
    got = top_k_per_group(df, ["g"], order, 5, buckets=8).select("g", "rank", "id").collect()
    plain = (df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
             .where("rank <= 5").select("g", "rank", "id").collect())
    assert sorted(got) == sorted(plain)


def test_join_small_both_paths(spark):
    big = spark.createDataFrame([(i % 5, i) for i in range(50)], "k int, v int")
    small = spark.createDataFrame([(k, f"n{k}") for k in range(4)], "k int, name string")
    broadcast = sorted(join_small(big, small, "k").collect())
    shuffled = sorted(join_small(big, small, "k", max_bytes=0).collect())
    assert broadcast == shuffled and len(broadcast) == 40
