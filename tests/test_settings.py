from scorelake.settings import PARTITION_BYTES, cluster_settings


def test_partitions_follow_the_largest_shuffle():
    big = cluster_settings(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // PARTITION_BYTES
    small = cluster_settings(10 * 2**20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
