"""Stores that grow batch by batch: order, repeats and cut-off batches must not change what is read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edgecast.operators.candles import append_candles, read_candle_store, stored_fetches, upsert_candles
from edgecast.sources.tables import market_pages
from edgecast.streaming.candles import FEED_SCHEMA, feed_stream, read_quotes, start_pregame_quotes

TIP = dt.datetime(2026, 1, 10, 20, 0, tzinfo=dt.timezone.utc)


def fetched(ticker, minutes_before, bid, hour, seq=0):
    """One feed row, made up for the test, with an ask two cents above the bid and a volume of 3."""
    end = int(TIP.timestamp()) - 60 * minutes_before
    book = [{"close_dollars": f"{price:.2f}"} for price in (bid, bid + 0.02)]
    return (ticker, end, *book, None, "3", None, TIP + dt.timedelta(hours=hour), seq)


@pytest.fixture
def batches(spark):
    first = [fetched("A", 30, 0.40, 1), fetched("A", 20, 0.50, 1), fetched("B", 60 * 30, 0.20, 1)]
    second = [fetched("A", 20, 0.60, 2), fetched("A", 30, 0.10, 0)]
    return [spark.createDataFrame(rows, FEED_SCHEMA) for rows in (first, second)]


def bids(candles):
    return sorted((r["ticker"], (int(TIP.timestamp()) - r["end_period_ts"]) // 60, r["yes_bid"]) for r in candles.collect())


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0, 0)])
def test_store_keeps_the_newest_fetch_in_any_order(spark, batches, tmp_path, order):
    store = str(tmp_path / "store")
    for number in order:
        merged = upsert_candles(spark, store, batches[number])
    assert bids(merged) == [("A", 20, 0.6), ("A", 30, 0.4), ("B", 1800, 0.2)]


def test_merged_batches_are_written_once(spark, batches, tmp_path):
    for batch in batches:
        upsert_candles(spark, str(tmp_path / "store"), batch)
    assert len(list((tmp_path / "store/candles").glob("part_of=*"))) == 2


def test_batch_cut_off_halfway_is_appended_again(spark, batches, tmp_path):
    store = str(tmp_path / "store")
    append_candles(batches[0], store)
    append_candles(batches[1].limit(1), store)
    append_candles(batches[1], store)
    assert bids(read_candle_store(spark, store)) == [("A", 20, 0.6), ("A", 30, 0.4), ("B", 1800, 0.2)]


def test_requote_reads_only_partitions_of_its_targets(spark, batches, tmp_path):
    store = str(tmp_path / "store")
    append_candles(batches[0], store)
    targets = spark.createDataFrame([("A", TIP)], "ticker string, tipoff_time_utc timestamp")
    near = stored_fetches(spark, store, targets, lookback_hours=6)
    plan = near._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("PushedFilters")[0]
    assert "candle_date" in filters and "candle_bucket" in filters
    assert {r["ticker"] for r in near.collect()} == {"A"}


def test_streamed_quotes_follow_late_candles_and_survive_a_replay(spark, batches, tmp_path):
    feed, quotes = (str(tmp_path / name) for name in ("feed", "quotes"))
    targets = spark.createDataFrame([("A", TIP), ("C", TIP)], "ticker string, tipoff_time_utc timestamp")
    seen = []
    for step, number in enumerate((0, 1, 1)):
        batches[number].write.mode("append").parquet(feed)
        checkpoint = str(tmp_path / ("later" if step == 2 else "checkpoint"))  # a new one replays everything
        start_pregame_quotes(feed_stream(spark, feed), targets, quotes, checkpoint).awaitTermination()
        rows = {r["ticker"]: r for r in read_quotes(spark, targets, quotes).collect()}
        assert rows["C"]["quote_status"] == "missing"
        seen.append((round(rows["A"]["market_prob"], 4), rows["A"]["pregame_volume"], rows["A"]["candlestick_count"]))
    assert seen == [(0.51, 6.0, 2), (0.61, 6.0, 2), (0.61, 6.0, 2)]


def test_streamed_batch_rewrites_only_the_days_it_touches(spark, batches, tmp_path):
    feed, quotes, checkpoint = (str(tmp_path / name) for name in ("feed", "quotes", "checkpoint"))
    earlier = TIP - dt.timedelta(days=5)
    targets = spark.createDataFrame([("A", TIP), ("D", earlier)], "ticker string, tipoff_time_utc timestamp")
    for batch in (batches[0], spark.createDataFrame([fetched("D", 5 * 24 * 60 + 30, 0.30, 1)], FEED_SCHEMA)):
        batch.write.mode("append").parquet(feed)
        start_pregame_quotes(feed_stream(spark, feed), targets, quotes, checkpoint).awaitTermination()
    days = sorted(path.name for path in (tmp_path / "quotes/window_candles").glob("part_of=*/candle_date=*"))
    assert days == ["candle_date=2026-01-05", "candle_date=2026-01-10"]
    counts = {r["ticker"]: r["candlestick_count"] for r in read_quotes(spark, targets, quotes).collect()}
    assert counts == {"A": 2, "D": 1}


def test_pages_of_one_file_are_many_tasks(spark, tmp_path):
    spark.range(40).withColumnRenamed("id", "page_id").coalesce(1).write.parquet(str(tmp_path / "market_pages.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert market_pages(spark, str(tmp_path)).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
