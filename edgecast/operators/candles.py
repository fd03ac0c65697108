"""Candle store: newest fetch per contract minute, pricing, and idempotent merges.

The candle feed is the largest input. Deduplication is one aggregate keyed
by (ticker, minute), so it combines on the map side before the shuffle and
spreads even a heavily polled contract over many tasks by minute.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.sources.candle_feed import CANDLE_FIELDS_SQL, candle_fields
from edgecast.sources.snapshots import Change, SnapshotStore, TableLayout

CANDLE_COLUMNS = (
    "ticker",
    "end_period_ts",
    "candle_ts",
    "yes_bid",
    "yes_ask",
    "last_trade",
    "volume",
    "fetched_at",
    "seq",
)

_VALUES = ("yes_bid", "yes_ask", "last_trade", "volume")


def newest_fetch(typed: DataFrame, placed_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (ticker, end_period_ts): the latest ``fetched_at``, then the highest ``seq``.

    Remaining ties are broken on the values themselves so the survivor never
    depends on input order. Columns ``placed_by`` that follow from the ticker and
    the minute stay.
    """
    row = F.struct(*[F.col(c) for c in ("fetched_at", "seq", *_VALUES)])
    best = typed.groupBy(*placed_by, "ticker", "end_period_ts").agg(F.max(row).alias("r"))
    return best.select(
        *placed_by,
        "ticker",
        "end_period_ts",
        F.timestamp_seconds(F.col("end_period_ts")).alias("candle_ts"),
        *[F.col("r").getField(c).alias(c) for c in _VALUES],
        F.col("r").getField("fetched_at").alias("fetched_at"),
        F.col("r").getField("seq").alias("seq"),
    )


def candle_ingest(feed: DataFrame) -> DataFrame:
    """Raw candle feed to typed candles, one per contract and minute, newest fetch kept."""
    return newest_fetch(candle_fields(feed))


# Ticker hash buckets inside each date partition of the stored table, so that a
# requote of some contracts reads only their buckets.
STORE_BUCKETS = 16
MOST_PARTS = 16  # of a partition before an append compacts it
PARTITION_COLUMNS = ("candle_date", "candle_bucket")


def candle_date(end_period_ts: Column) -> Column:
    """UTC calendar date of a candle, the first partition column of the stored table."""
    return F.date_from_unix_date(F.floor(end_period_ts / 86400).cast("int"))


def candle_bucket(ticker: Column) -> Column:
    """Ticker hash bucket, the second partition column of the stored table."""
    return F.pmod(F.xxhash64(ticker), F.lit(STORE_BUCKETS)).cast("int")


CANDLE_STORE = TableLayout(
    "candles",
    "ticker string, end_period_ts bigint, fetched_at timestamp, seq int, yes_bid double, yes_ask double, last_trade double, "
    "volume double, candle_date date, candle_bucket int",
    PARTITION_COLUMNS,
)


def _placed(typed: DataFrame) -> DataFrame:
    """Candles with their partition columns."""
    return typed.withColumn("candle_date", candle_date(F.col("end_period_ts"))).withColumn("candle_bucket", candle_bucket(F.col("ticker")))


def _newest_placed(typed: DataFrame) -> DataFrame:
    """The newest fetch per contract minute, with partition columns.

    Rows are dealt by partition before they are compared, so they move once and few files arise.
    """
    return newest_fetch(_placed(typed).repartition(*PARTITION_COLUMNS), PARTITION_COLUMNS)


def write_candles(store: SnapshotStore, batch_feed: DataFrame) -> list[Change]:
    """Store a feed batch, one row per contract minute, by UTC candle date and ticker bucket, without publishing it yet.

    The newest fetch of a minute is found on reading, as a maximum over a total
    order, so batches may come in any order and more than once.
    """
    return store.write(CANDLE_STORE, _newest_placed(candle_fields(batch_feed)))


def merge_candles(store: SnapshotStore, typed: DataFrame) -> list[Change]:
    """Rewrite the partitions that typed candles touch, once, with the newest fetch per contract minute, without publishing them yet."""
    return store.merge(CANDLE_STORE, _placed(typed), _newest_placed)


def compact_candles(
    store: SnapshotStore, least_parts: int = 2, partitions: set[str] | None = None, pending: Iterable[Change] = ()
) -> list[Change]:
    """Rewrite partitions of several parts with the newest fetch per contract minute only."""
    return store.compact(CANDLE_STORE, _newest_placed, least_parts, partitions, pending)


def append_candles(batch_feed: DataFrame, store_path: str, most_parts: int = MOST_PARTS) -> None:
    """Add a feed batch to the candle store, and compact partitions that got too many parts."""
    store = SnapshotStore(batch_feed.sparkSession, store_path)
    store.publish(write_candles(store, batch_feed))
    if changes := compact_candles(store, most_parts):
        store.publish(changes)


def stored_fetches(spark: SparkSession, store_path: str, targets: DataFrame, lookback_hours: float, pending: Iterable[Change] = ()) -> DataFrame:
    """Stored candles, repeated fetches included, in the partitions that the windows of ``targets`` can touch.

    The dates and ticker buckets of the targets (``ticker``, ``tipoff_time_utc``)
    are one small aggregate; as literals they prune the partitions of the scan.
    """
    tipoff = F.unix_seconds("tipoff_time_utc")
    needed = targets.agg(
        candle_date(F.min(tipoff) - int(lookback_hours * 3600)).alias("first"),
        candle_date(F.max(tipoff)).alias("last"),
        F.collect_set(candle_bucket(F.col("ticker"))).alias("buckets"),
    ).first()
    near = F.col("candle_date").between(needed["first"], needed["last"]) & F.col("candle_bucket").isin(needed["buckets"])
    return SnapshotStore(spark, store_path).read(CANDLE_STORE, pending).where(near).drop(*PARTITION_COLUMNS)


def read_candle_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored candles in ``candle_ingest`` form: the newest fetch per contract minute.

    Each part holds a minute once, so only partitions of several parts are compared.
    """
    store = SnapshotStore(spark, store_path)
    rows = store.read(CANDLE_STORE)
    if store.is_compact(CANDLE_STORE):
        return rows.withColumn("candle_ts", F.timestamp_seconds("end_period_ts")).select(*CANDLE_COLUMNS)
    return newest_fetch(rows).select(*CANDLE_COLUMNS)


def upsert_candles(spark: SparkSession, store_path: str, batch_feed: DataFrame) -> DataFrame:
    """Merge a feed batch into the candle store, rewriting only the partitions it touches; returns the merged candles."""
    store = SnapshotStore(spark, store_path)
    if changes := merge_candles(store, candle_fields(batch_feed)):
        store.publish(changes)
    return read_candle_store(spark, store_path)


def usable(bid: Column, ask: Column, trade: Column) -> Column:
    """A candle is usable with a valid two-sided book ``0 <= bid <= ask <= 1`` or a trade."""
    book = bid.isNotNull() & ask.isNotNull() & (bid >= 0) & (bid <= ask) & (ask <= 1)
    return book | trade.isNotNull()


def priced(candles: DataFrame) -> DataFrame:
    """Add ``usable``, ``market_prob``, ``price_source`` and ``bid_ask_spread`` to typed candles.

    The price is the midpoint whenever both sides exist (even a crossed book
    with a trade), else the last trade.
    """
    bid, ask, trade = F.col("yes_bid"), F.col("yes_ask"), F.col("last_trade")
    both = bid.isNotNull() & ask.isNotNull()
    return (
        candles.withColumn("usable", usable(bid, ask, trade))
        .withColumn("market_prob", F.when(both, (bid + ask) / 2).otherwise(trade))
        .withColumn(
            "price_source",
            F.when(both, F.lit("bid_ask_midpoint")).when(trade.isNotNull(), F.lit("last_trade")),
        )
        .withColumn("bid_ask_spread", F.when(both, ask - bid))
    )


# Reference SQL (DuckDB dialect) of candle_ingest over the raw table ``candle_feed``:
# candle_fields, then the newest fetch (then highest seq) per contract minute.
CANDLE_INGEST_SQL = f"""
WITH fields AS ({CANDLE_FIELDS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, end_period_ts
    ORDER BY fetched_at DESC, seq DESC, yes_bid DESC NULLS LAST, yes_ask DESC NULLS LAST,
             last_trade DESC NULLS LAST, volume DESC
  ) AS rn
  FROM fields
)
SELECT ticker, end_period_ts, to_timestamp(end_period_ts) AS candle_ts, yes_bid, yes_ask, last_trade, volume,
       fetched_at, seq
FROM ranked WHERE rn = 1
"""

# Reference SQL (DuckDB dialect) of priced_candles over the raw table ``candle_feed``.
PRICED_CANDLES_SQL = f"""
WITH c AS ({CANDLE_INGEST_SQL})
SELECT ticker, end_period_ts,
       (yes_bid IS NOT NULL AND yes_ask IS NOT NULL AND yes_bid >= 0 AND yes_bid <= yes_ask AND yes_ask <= 1)
         OR last_trade IS NOT NULL AS usable,
       CASE WHEN yes_bid IS NOT NULL AND yes_ask IS NOT NULL THEN (yes_bid + yes_ask) / 2 ELSE last_trade END AS market_prob,
       CASE WHEN yes_bid IS NOT NULL AND yes_ask IS NOT NULL THEN 'bid_ask_midpoint'
            WHEN last_trade IS NOT NULL THEN 'last_trade' END AS price_source,
       CASE WHEN yes_bid IS NOT NULL AND yes_ask IS NOT NULL THEN yes_ask - yes_bid END AS bid_ask_spread
FROM c
"""
