"""Typed fields of raw one-minute candles.

Price blocks are ``MAP<STRING,STRING>`` so that a key that is present with
a null value can be told apart from an absent key: ``close_dollars`` wins
whenever it is present, and only an absent one falls back to ``close``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgecast.functions.scoring import to_double

PRIMARY_KEY = "close_dollars"
LEGACY_KEY = "close"


def block_value(block: Column) -> Column:
    """Dollar value of a price block by key presence; bad text, a null map or no key give null."""
    value = F.when(
        F.map_contains_key(block, F.lit(PRIMARY_KEY)), F.try_element_at(block, F.lit(PRIMARY_KEY))
    ).otherwise(F.try_element_at(block, F.lit(LEGACY_KEY)))
    return to_double(value)


def candle_volume(volume_fp: Column, volume: Column) -> Column:
    """Contracts traded: ``volume_fp`` when non-null, else legacy ``volume``; bad or missing gives 0."""
    return F.coalesce(to_double(F.coalesce(volume_fp, volume)), F.lit(0.0))


_CANDLE_PAGE_SCHEMA = "candlesticks ARRAY<MAP<STRING,STRING>>"
_BLOCK_SCHEMA = "MAP<STRING,STRING>"


def candle_pages_flatten(responses: DataFrame) -> DataFrame:
    """Stored candle responses (``ticker``, ``fetched_at``, ``body``) to raw feed rows.

    ``body`` is JSON ``{"candlesticks": [...]}``; an absent or null list
    means no candles. Each element becomes one row in the feed's form, with
    its position in the response as ``seq``; price blocks stay string maps
    so that key presence survives.
    """
    parsed = responses.select(
        "ticker",
        "fetched_at",
        F.from_json(F.col("body"), _CANDLE_PAGE_SCHEMA).getField("candlesticks").alias("c"),
    )
    rows = parsed.select("ticker", "fetched_at", F.posexplode("c").alias("seq", "m"))

    def block(name: str) -> Column:
        return F.from_json(F.try_element_at(F.col("m"), F.lit(name)), _BLOCK_SCHEMA)

    return rows.select(
        "ticker",
        F.try_element_at(F.col("m"), F.lit("end_period_ts")).try_cast("bigint").alias("end_period_ts"),
        block("yes_bid").alias("yes_bid"),
        block("yes_ask").alias("yes_ask"),
        block("price").alias("price"),
        F.try_element_at(F.col("m"), F.lit("volume_fp")).alias("volume_fp"),
        F.try_element_at(F.col("m"), F.lit("volume")).alias("volume"),
        "fetched_at",
        F.col("seq").cast("int").alias("seq"),
    )


def candle_fields(feed: DataFrame) -> DataFrame:
    """One typed row per feed row (repeats kept): bid, ask, last trade and volume."""
    return feed.select(
        "ticker",
        "end_period_ts",
        "fetched_at",
        "seq",
        block_value(F.col("yes_bid")).alias("yes_bid"),
        block_value(F.col("yes_ask")).alias("yes_ask"),
        block_value(F.col("price")).alias("last_trade"),
        candle_volume(F.col("volume_fp"), F.col("volume")).alias("volume"),
    )


# Reference SQL (DuckDB dialect) of candle_fields over the raw table ``candle_feed``.
CANDLE_FIELDS_SQL = """
WITH parsed AS (
  SELECT ticker, end_period_ts, fetched_at, seq,
         CASE WHEN map_contains(yes_bid, 'close_dollars') THEN yes_bid['close_dollars'] ELSE yes_bid['close'] END AS bid_text,
         CASE WHEN map_contains(yes_ask, 'close_dollars') THEN yes_ask['close_dollars'] ELSE yes_ask['close'] END AS ask_text,
         CASE WHEN map_contains(price, 'close_dollars') THEN price['close_dollars'] ELSE price['close'] END AS trade_text,
         coalesce(volume_fp, volume) AS volume_text
  FROM candle_feed
)
SELECT ticker, end_period_ts, fetched_at, seq,
       CASE WHEN isfinite(try_cast(bid_text AS DOUBLE)) THEN try_cast(bid_text AS DOUBLE) END AS yes_bid,
       CASE WHEN isfinite(try_cast(ask_text AS DOUBLE)) THEN try_cast(ask_text AS DOUBLE) END AS yes_ask,
       CASE WHEN isfinite(try_cast(trade_text AS DOUBLE)) THEN try_cast(trade_text AS DOUBLE) END AS last_trade,
       coalesce(CASE WHEN isfinite(try_cast(volume_text AS DOUBLE)) THEN try_cast(volume_text AS DOUBLE) END, 0.0) AS volume
FROM parsed
"""
