"""Minutes at which both sides of a game could be bought for less than the sure payout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecast.config import TAKER_FEE_RATE
from edgecast.functions.scoring import taker_fee


def two_sided_events(contracts: DataFrame) -> DataFrame:
    """``event_ticker`` and ``ticker`` of events with exactly two contracts, which back different teams."""
    events = contracts.where(F.col("event_ticker").isNotNull()).groupBy("event_ticker").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("yes_team").alias("named"),
        F.min("yes_team").alias("one_team"),
        F.max("yes_team").alias("other_team"),
        F.array(F.min("ticker"), F.max("ticker")).alias("tickers"),
    )
    paired = (F.col("contracts") == 2) & (F.col("named") == 2) & (F.col("one_team") != F.col("other_team"))
    return events.where(paired).select("event_ticker", F.explode("tickers").alias("ticker"))


def locked_profits(contracts: DataFrame, candles: DataFrame, fee_rate: float = TAKER_FEE_RATE) -> DataFrame:
    """One row per event, minute and side (``both_yes`` or ``both_no``) with a profit after fees.

    Both contracts need a candle of that very minute with
    ``0 <= yes_bid <= yes_ask <= 1``. ``candles`` hold one row per contract and
    minute. Both are added up per event and minute, so no candle meets another
    in a join.
    """
    bid, ask = F.col("yes_bid"), F.col("yes_ask")
    quoted = candles.where((bid >= 0) & (bid <= ask) & (ask <= 1)).join(two_sided_events(contracts), "ticker")
    sides = {"both_yes": ask, "both_no": F.lit(1.0) - bid}
    minutes = quoted.groupBy("event_ticker", "end_period_ts").agg(
        F.count(F.lit(1)).alias("contracts"),
        *[F.sum(price).alias(f"{side}_price") for side, price in sides.items()],
        *[F.sum(taker_fee(price, 1, fee_rate)).alias(f"{side}_fees") for side, price in sides.items()],
    )
    offers = F.array(
        *[
            F.struct(
                F.lit(side).alias("side"),
                (F.col(f"{side}_price") + F.col(f"{side}_fees")).alias("cost"),
                F.col(f"{side}_fees").alias("fees"),
            )
            for side in sides
        ]
    )
    return (
        minutes.where(F.col("contracts") == 2)
        .select("event_ticker", "end_period_ts", F.inline(offers))
        .withColumn("profit", F.round(F.lit(1.0) - F.col("cost"), 6))
        .where(F.col("profit") > 0)
    )
