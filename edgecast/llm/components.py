"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Rounds of
    pointing each node's neighbours at its smallest one shorten all paths until
    every component is a star. A node of many links is aggregated before it is
    shuffled, and each round is written out, so a lost executor costs one round.
    """
    stars = stored(_downward(links), "links")
    size, found = None, _fingerprint(stars)
    while found != size:
        size = found
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(_downward(larger), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(_downward(smaller.unionByName(least.withColumnRenamed("least", "b"))), "links")
        found = _fingerprint(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
