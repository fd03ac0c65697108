"""Exact percentiles from brackets against Spark's own, which hold a column in one place."""

import pytest
from pyspark.sql import functions as F

from edgecast.operators import percentiles

SHARES = (0.0, 0.01, 0.25, 0.5, 0.75, 0.98, 1.0)


@pytest.mark.parametrize("accuracy", [10_000, 100])
def test_equal_to_percentile(spark, monkeypatch, accuracy):
    monkeypatch.setattr(percentiles, "ACCURACY", accuracy)
    monkeypatch.setattr(percentiles, "MARGIN", 3 / accuracy)
    hashed = F.abs(F.xxhash64("id"))
    rows = spark.range(20_000).repartition(7).select(
        F.when(hashed % 5 > 0, (hashed % 100_003) / 7).alias("spread"),
        F.when(hashed % 3 == 0, 0).otherwise(hashed % 11).alias("tied"),
        F.lit(None).cast("double").alias("none"),
        F.when(F.col("id") == 3, 1.5).alias("single"),
        F.when(F.col("id") % 2 == 0, F.col("id") % 4).alias("part"),
    )
    rows = rows.unionByName(spark.createDataFrame([(1.0, 2, None, None, 9), (2.0, 4, None, None, 9)], rows.schema)).cache()
    names = ("spread", "tied", "none", "single")
    for by in ((), ("part",)):
        found = percentiles.exact_percentiles(rows, {name: (F.col(name), SHARES) for name in names}, by)
        shares = F.array(*map(F.lit, SHARES))
        want = rows.groupBy(*by).agg(*[F.coalesce(F.percentile(name, shares), F.array_repeat(F.lit(None).cast("double"), 7)).alias(name) for name in names])
        assert sorted(found.collect(), key=str) == sorted(want.collect(), key=str)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "x double")
    assert percentiles.exact_percentiles(empty, {"x": (F.col("x"), (0.5,))}).collect() == [([None],)]
