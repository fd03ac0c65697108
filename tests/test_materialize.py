"""Tables that are computed once and read by several jobs."""

from pyspark.sql import functions as F

from edgecast.config import materialize


def test_a_small_table_does_not_keep_every_shuffle_partition(spark):
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
    assert counts.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert counts.count() == 100
