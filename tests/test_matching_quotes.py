"""Time-band matching, one-to-one linkage and the as-of pregame quote."""

import datetime as dt

from pyspark.sql import functions as F

from edgecast.operators.matching import match_contracts, time_band_candidates
from edgecast.operators.quotes import pregame_quotes, window_candles

T0 = dt.datetime(2026, 1, 10, 0, 0)
GAME_SCHEMA = (
    "league string, schedule_row bigint, game_id string, game_date date, tipoff_time_utc timestamp, "
    "home_team string, away_team string, source_url string"
)
CONTRACT_SCHEMA = (
    "ticker string, event_ticker string, yes_team string, game_time_utc timestamp, game_date date, settlement_value double"
)


def games(spark, rows):
    return spark.createDataFrame(rows, GAME_SCHEMA)


def contracts(spark, rows):
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def test_eight_hours_match_and_one_second_more_does_not(spark):
    g = games(
        spark,
        [
            ("L1", 0, "g0", T0.date(), T0, "A", "B", "u"),
            ("L1", 1, "g1", T0.date(), T0 + dt.timedelta(days=2), "A", "B", "u"),
        ],
    )
    c = contracts(
        spark,
        [
            ("E0-A", "E0", "A", T0 + dt.timedelta(hours=8), T0.date(), 1.0),
            ("E0-B", "E0", "B", T0 + dt.timedelta(hours=8), T0.date(), 0.0),
            ("E1-A", "E1", "A", T0 + dt.timedelta(days=2, hours=8, seconds=1), T0.date(), 1.0),
            ("E1-B", "E1", "B", T0 + dt.timedelta(days=2, hours=8, seconds=1), T0.date(), 0.0),
        ],
    )
    pairs = time_band_candidates(g, c).select("game_id", "ticker", "gap_seconds").collect()
    assert [(r["game_id"], r["ticker"], r["gap_seconds"]) for r in pairs] == [("g0", "E0-A", 8 * 3600)]


def test_event_must_list_the_away_team(spark):
    g = games(spark, [("L1", 0, "g0", T0.date(), T0, "A", "B", "u")])
    c = contracts(
        spark,
        [("E0-A", "E0", "A", T0, T0.date(), 1.0), ("E0-C", "E0", "C", T0, T0.date(), 0.0)],
    )
    assert time_band_candidates(g, c).count() == 0


def test_game_losing_its_contract_is_dropped_not_rematched(spark):
    g = games(
        spark,
        [
            ("L1", 0, "g0", T0.date(), T0, "A", "B", "u"),
            ("L1", 1, "g1", T0.date(), T0 + dt.timedelta(hours=1), "A", "B", "u"),
        ],
    )
    c = contracts(
        spark,
        [
            ("E0-A", "E0", "A", T0 + dt.timedelta(minutes=30), T0.date(), 1.0),
            ("E0-B", "E0", "B", T0 + dt.timedelta(minutes=30), T0.date(), 0.0),
            ("E1-A", "E1", "A", T0 + dt.timedelta(hours=3), T0.date(), 1.0),
            ("E1-B", "E1", "B", T0 + dt.timedelta(hours=3), T0.date(), 0.0),
        ],
    )
    links = match_contracts(time_band_candidates(g, c)).select("game_id", "ticker").collect()
    # Both games prefer E0-A (30 minutes away); g0 wins on the schedule row and g1,
    # whose second choice E1-A is free, is still dropped.
    assert [(r["game_id"], r["ticker"]) for r in links] == [("g0", "E0-A")]


CANDLE_SCHEMA = (
    "ticker string, end_period_ts bigint, candle_ts timestamp, yes_bid double, yes_ask double, "
    "last_trade double, volume double, seq int"
)


def candle(ticker, minutes_before, bid, ask, trade, volume, seq=0):
    ts = T0 - dt.timedelta(minutes=minutes_before)
    epoch = int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
    return (ticker, epoch, ts, bid, ask, trade, volume, seq)


def quote(spark, candles):
    c = spark.createDataFrame(candles, CANDLE_SCHEMA)
    t = spark.createDataFrame([("K", T0), ("NONE", T0)], "ticker string, tipoff_time_utc timestamp")
    return {r["ticker"]: r for r in pregame_quotes(c, t, salt_buckets=4).collect()}


def test_quote_is_the_last_usable_candle_at_least_fifteen_minutes_before(spark):
    q = quote(
        spark,
        [candle("K", 16, 0.40, 0.42, None, 5.0), candle("K", 15, 0.50, 0.52, None, 7.0), candle("K", 14, 0.6, 0.62, None, 100.0)],
    )
    assert q["K"]["quote_status"] == "available"
    assert q["K"]["market_prob"] == 0.51
    assert q["K"]["minutes_before_tip"] == 15.0
    assert q["K"]["pregame_volume"] == 12.0
    assert q["K"]["candlestick_count"] == 2
    assert q["NONE"]["quote_status"] == "missing"
    assert q["NONE"]["pregame_volume"] is None


def test_crossed_book_needs_a_trade(spark):
    with_trade = quote(spark, [candle("K", 30, 0.5, 0.52, None, 1.0), candle("K", 20, 0.6, 0.4, 0.55, 1.0)])
    assert with_trade["K"]["market_prob"] == 0.5
    assert with_trade["K"]["price_source"] == "bid_ask_midpoint"
    assert with_trade["K"]["minutes_before_tip"] == 20.0
    without = quote(spark, [candle("K", 30, 0.5, 0.52, None, 1.0), candle("K", 20, 0.6, 0.4, None, 1.0)])
    assert without["K"]["minutes_before_tip"] == 30.0
    assert without["K"]["candlestick_count"] == 2


def test_equal_time_candles_go_to_the_highest_seq(spark):
    q = quote(spark, [candle("K", 20, None, None, 0.3, 1.0, seq=1), candle("K", 20, None, None, 0.7, 1.0, seq=5)])
    assert q["K"]["market_prob"] == 0.7
    assert q["K"]["price_source"] == "last_trade"


def test_quote_ignores_partitioning(spark):
    rows = [candle("K", m, 0.4 + m / 1000, 0.45 + m / 1000, None, float(m)) for m in range(15, 300)]
    c = spark.createDataFrame(rows, CANDLE_SCHEMA)
    t = spark.createDataFrame([("K", T0)], "ticker string, tipoff_time_utc timestamp")
    a = pregame_quotes(c, t, salt_buckets=1).first()
    b = pregame_quotes(c.repartition(7), t, salt_buckets=16).first()
    assert a == b
    assert a["pregame_volume"] == float(sum(range(15, 300)))


def test_quotes_from_raw_feed_equal_quotes_from_deduplicated_candles(spark, small_dir):
    from edgecast.operators.candles import candle_ingest
    from edgecast.sources import tables
    from edgecast.sources.candle_feed import candle_fields

    feed = tables.candle_feed(spark, small_dir)
    tickers = candle_ingest(feed).groupBy("ticker").agg(F.max("candle_ts").alias("last"))
    # Targets whose tipoff sits two hours after each ticker's last candle.
    targets = tickers.select("ticker", (F.col("last") + F.expr("INTERVAL 2 HOURS")).alias("tipoff_time_utc"))
    a = pregame_quotes(candle_ingest(feed), targets)
    b = pregame_quotes(candle_fields(feed), targets, deduplicate=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("quote_status") == "available").count() > 0


def test_league_column_on_contracts_keeps_matches_inside_a_league(spark):
    g = games(
        spark,
        [("L1", 0, "g0", T0.date(), T0, "A", "B", "u"), ("L2", 0, "h0", T0.date(), T0, "A", "B", "u")],
    )
    c = spark.createDataFrame(
        [
            ("L1", "E0-A", "E0", "A", T0, T0.date(), 1.0),
            ("L1", "E0-B", "E0", "B", T0, T0.date(), 0.0),
        ],
        "league string, " + CONTRACT_SCHEMA,
    )
    pairs = time_band_candidates(g, c).select("league", "game_id", "ticker").collect()
    assert [(r["league"], r["game_id"], r["ticker"]) for r in pairs] == [("L1", "g0", "E0-A")]


def test_candles_are_cut_to_the_windows_before_any_shuffle(spark):
    candles = spark.sql("SELECT 'T' AS ticker, id * 60 AS end_period_ts, timestamp_seconds(id * 60) AS candle_ts FROM range(3000)")
    targets = spark.sql("SELECT 'T' AS ticker, timestamp_seconds(2000 * 60) AS tipoff_time_utc")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the size of the targets were not known
    try:
        inside = window_candles(candles, targets)
        assert "BroadcastHashJoin" in inside._jdf.queryExecution().executedPlan().toString()
        assert inside.count() == 24 * 60 - 15 + 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
