"""Structured Streaming over the candle feed: a candle store and live pregame quotes.

Feed files arrive in a folder in any order, late rows included:

* the candle store receives each batch's rows; the newest fetch per (ticker,
  minute) is found on reading;
* live quotes keep the minutes of each matched contract's pregame window in a
  stored table by date, and a quote store receives new quotes of the contracts
  that a batch touches; the latest quote of a contract counts.

Both stores are read as maxima over a total order, so replaying a batch after a
restart from the checkpoint never counts twice. Partitions of many files are
compacted now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgecast.config import QUOTE_LEAD_MINUTES, QUOTE_LOOKBACK_HOURS, materialize
from edgecast.operators.candles import MOST_PARTS, append_candles, candle_date, newest_fetch
from edgecast.operators.quotes import QUOTE_COLUMNS, pregame_quotes
from edgecast.sources.candle_feed import candle_fields
from edgecast.sources.snapshots import SnapshotStore, TableLayout

FEED_SCHEMA = (
    "ticker string, end_period_ts bigint, yes_bid map<string,string>, yes_ask map<string,string>, "
    "price map<string,string>, volume_fp string, volume string, fetched_at timestamp, seq int"
)

QUOTE_STORE = TableLayout(
    "quotes",
    "ticker string, quote_status string, market_prob double, yes_bid double, yes_ask double, last_trade double, bid_ask_spread double, "
    "price_source string, quote_time_utc timestamp, minutes_before_tip double, pregame_volume double, candlestick_count bigint, "
    "quoted_at timestamp, batch bigint",
)


def _latest_quotes(quotes: DataFrame) -> DataFrame:
    """The last quote of each ticker."""
    latest = F.max_by(F.struct(*quotes.columns), F.struct("quoted_at", "batch")).alias("quote")
    return quotes.groupBy("ticker").agg(latest).select("quote.*")


def feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The candle feed files of ``folder`` as a streaming DataFrame."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_candle_store(
    feed: DataFrame, store_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the newest fetch per contract minute in ``store_path`` as feed rows stream in."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_candles(batch, store_path)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


WINDOW_STORE = TableLayout(
    "window_candles",
    "ticker string, end_period_ts bigint, fetched_at timestamp, seq int, yes_bid double, yes_ask double, last_trade double, "
    "volume double, candle_date date",
    ("candle_date",),
)


def _newest_of_days(typed: DataFrame) -> DataFrame:
    """The newest fetch per contract minute, dealt by day so that few files arise."""
    return newest_fetch(typed, ("candle_date",)).hint("rebalance", "candle_date")


def start_pregame_quotes(
    feed: DataFrame,
    targets: DataFrame,
    quote_path: str,
    checkpoint_path: str,
    lead_minutes: float = QUOTE_LEAD_MINUTES,
    lookback_hours: float = QUOTE_LOOKBACK_HOURS,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain pregame quotes of ``targets`` (ticker, tipoff) while candles stream in.

    The quote store also keeps one candle for each minute of a target's pregame
    window, by UTC date, so late, repeated and unordered fetches count as they
    should. A batch rewrites only the dates that it touches, and contracts with
    new candles are quoted anew from the dates of their windows. ``targets``
    should be a materialized table.
    """
    tip = F.unix_seconds("tipoff_time_utc")
    inside = F.col("end_period_ts").between(tip - int(lookback_hours * 3600), tip - int(lead_minutes * 60))
    windows = targets.select("ticker", "tipoff_time_utc")
    wanted = candle_fields(feed.join(windows, "ticker").where(inside)).withColumn("candle_date", candle_date(F.col("end_period_ts")))

    def quote(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            store = SnapshotStore(targets.sparkSession, quote_path)
            changes = store.merge(WINDOW_STORE, batch, _newest_of_days)
            touched = materialize(targets.join(batch.select("ticker").distinct(), "ticker", "left_semi"))
            days = touched.agg(candle_date(F.min(tip) - int(lookback_hours * 3600)), candle_date(F.max(tip))).first()
            candles = store.read(WINDOW_STORE, changes).where(F.col("candle_date").between(*days))
            fresh = pregame_quotes(candles, touched, lead_minutes, lookback_hours)
            versioned = fresh.select(*QUOTE_COLUMNS, F.current_timestamp().alias("quoted_at"), F.lit(batch_id).cast("bigint").alias("batch"))
            store.publish(changes + store.write(QUOTE_STORE, versioned))
            if changes := store.compact(QUOTE_STORE, _latest_quotes, MOST_PARTS):
                store.publish(changes)
        batch.unpersist()

    writer = wanted.writeStream.foreachBatch(quote).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quotes(spark: SparkSession, targets: DataFrame, quote_path: str) -> DataFrame:
    """Current quotes of every target: stored ones, and ``missing`` for tickers never quoted."""
    stored = _latest_quotes(SnapshotStore(spark, quote_path).read(QUOTE_STORE)).select(*QUOTE_COLUMNS)
    quoted = targets.select("ticker").join(stored, "ticker", "left")
    return quoted.withColumn("quote_status", F.coalesce("quote_status", F.lit("missing"))).select(*QUOTE_COLUMNS)
