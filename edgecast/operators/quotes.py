"""Pregame quotes: a backward as-of join of contracts to their candles.

For every target contract (ticker and tipoff) the quote is the usable
candle with the latest time in ``[tipoff - lookback, tipoff - lead]``, and
the pregame volume and candle count cover every candle in that window.

The join is salted: the target side is replicated over ``salt_buckets``
buckets and each candle goes to the bucket of its minute, so a contract
polled far more often than others is spread over many tasks. Each bucket
is reduced to one partial result and the partials are combined per ticker,
so no task ever holds all candles of one contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from edgecast.config import DEFAULT_SALT_BUCKETS, QUOTE_LEAD_MINUTES, QUOTE_LOOKBACK_HOURS
from edgecast.functions.times import minutes_between
from edgecast.operators.candles import priced

QUOTE_COLUMNS = (
    "ticker",
    "quote_status",
    "market_prob",
    "yes_bid",
    "yes_ask",
    "last_trade",
    "bid_ask_spread",
    "price_source",
    "quote_time_utc",
    "minutes_before_tip",
    "pregame_volume",
    "candlestick_count",
)

_BEST = ("candle_ts", "seq", "market_prob", "yes_bid", "yes_ask", "last_trade", "bid_ask_spread", "price_source")


# Up to so many targets (times salt buckets) go to every task that reads candles, some 100 MB.
# The candles are then cut to the windows where they are read; with more, both sides are shuffled.
MOST_BROADCAST_TARGETS = 1_000_000


def _within_all_windows(candles: DataFrame, bounds: Row, lead_minutes: float, lookback_hours: float) -> DataFrame:
    """Candles inside the span of all pregame windows, as a literal filter on ``end_period_ts``.

    ``bounds`` hold the first and last tipoff (``lo``, ``hi``); as literals they
    reach the Parquet scan, which skips row groups (and date partitions of a
    stored candle table) outside every window.
    """
    if bounds["lo"] is None:
        return candles.where(F.lit(False))
    lo = int(bounds["lo"] - lookback_hours * 3600) - 1
    hi = int(bounds["hi"] - lead_minutes * 60) + 1
    return candles.where(F.col("end_period_ts").between(lo, hi))


def window_candles(
    candles: DataFrame,
    targets: DataFrame,
    lead_minutes: float = QUOTE_LEAD_MINUTES,
    lookback_hours: float = QUOTE_LOOKBACK_HOURS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Candles of each target inside its pregame window, tagged with their salt bucket."""
    salted_targets = targets.select(
        "ticker",
        F.col("tipoff_time_utc").alias("__tipoff"),
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("__salt"),
    )
    tipoff = F.unix_seconds("tipoff_time_utc")
    bounds = targets.agg(F.min(tipoff).alias("lo"), F.max(tipoff).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] * salt_buckets <= MOST_BROADCAST_TARGETS:
        salted_targets = F.broadcast(salted_targets)
    salted = _within_all_windows(candles, bounds, lead_minutes, lookback_hours).withColumn(
        "__salt", F.pmod(F.floor(F.col("end_period_ts") / 60), F.lit(salt_buckets)).cast("int")
    )
    ts_us = F.unix_micros(F.col("candle_ts"))
    tip_us = F.unix_micros(F.col("__tipoff"))
    lo = tip_us - F.lit(int(lookback_hours * 3600 * 1_000_000))
    hi = tip_us - F.lit(int(lead_minutes * 60 * 1_000_000))
    return salted.join(salted_targets, ["ticker", "__salt"], "inner").where((ts_us >= lo) & (ts_us <= hi))


def _priced_window(
    candles: DataFrame,
    targets: DataFrame,
    lead_minutes: float,
    lookback_hours: float,
    salt_buckets: int,
    deduplicate: bool,
) -> DataFrame:
    """Candles inside the windows with usability and price; of repeated fetches of a minute only the newest."""
    if "candle_ts" not in candles.columns:
        candles = candles.withColumn("candle_ts", F.timestamp_seconds(F.col("end_period_ts")))
    inside = window_candles(candles, targets, lead_minutes, lookback_hours, salt_buckets)
    if deduplicate:
        values = ("yes_bid", "yes_ask", "last_trade", "volume")
        newest = F.max(F.struct(*[F.col(c) for c in ("fetched_at", "seq", *values)])).alias("r")
        inside = inside.groupBy("ticker", "__salt", "end_period_ts", "candle_ts", "__tipoff").agg(newest).select(
            "ticker", "__salt", "end_period_ts", "candle_ts", "__tipoff",
            *[F.col("r").getField(c).alias(c) for c in ("seq", *values)],
        )
    return priced(inside)


def pregame_quotes(
    candles: DataFrame,
    targets: DataFrame,
    lead_minutes: float = QUOTE_LEAD_MINUTES,
    lookback_hours: float = QUOTE_LOOKBACK_HOURS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    deduplicate: bool = False,
) -> DataFrame:
    """One quote per target ticker: ``available`` with price fields, or ``missing``.

    ``candles`` are typed candles (``ticker, end_period_ts, yes_bid, yes_ask,
    last_trade, volume, seq``, plus ``fetched_at`` when ``deduplicate``);
    ``targets`` hold ``ticker`` and ``tipoff_time_utc``, one row per ticker.
    Equal-time candles go to the highest ``seq``.

    With ``deduplicate=True`` the candles may repeat a contract minute (raw
    feed rows); the newest fetch per minute is kept *after* the window
    filter, which is equivalent because all fetches of a minute share its
    time. The feed is then shuffled once, already cut to the windows, and
    the per-minute survivor is found inside the (ticker, salt) partitions of
    the join, with no further exchange.
    """
    inside = _priced_window(candles, targets, lead_minutes, lookback_hours, salt_buckets, deduplicate)
    order = F.when(F.col("usable"), F.struct("candle_ts", "seq"))
    best = F.struct(*[F.col(c) for c in _BEST])
    partial = inside.groupBy("ticker", "__salt").agg(
        F.max_by(best, order).alias("best"),
        F.max(order).alias("best_key"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n"),
    )
    combined = partial.groupBy("ticker").agg(
        F.max_by("best", "best_key").alias("best"),
        F.sum("volume").alias("pregame_volume"),
        F.sum("n").alias("candlestick_count"),
    )
    found = F.col("best").isNotNull()
    joined = targets.select("ticker", "tipoff_time_utc").join(combined, "ticker", "left")
    quote_time = F.col("best").getField("candle_ts")
    return joined.select(
        "ticker",
        F.when(found, F.lit("available")).otherwise(F.lit("missing")).alias("quote_status"),
        *[F.col("best").getField(c).alias(c) for c in _BEST[2:7]],
        F.col("best").getField("price_source").alias("price_source"),
        quote_time.alias("quote_time_utc"),
        F.when(found, minutes_between(F.col("tipoff_time_utc"), quote_time)).alias("minutes_before_tip"),
        F.when(found, F.col("pregame_volume")).alias("pregame_volume"),
        F.when(found, F.col("candlestick_count")).cast("bigint").alias("candlestick_count"),
    )


def prices_by_lead(
    candles: DataFrame,
    targets: DataFrame,
    leads: tuple[int, ...],
    lookback_hours: float = QUOTE_LOOKBACK_HOURS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    deduplicate: bool = False,
) -> DataFrame:
    """The price of every target at several leads before tipoff, in minutes: one column ``price_<lead>`` each.

    Each is the price that :func:`pregame_quotes` finds with that lead, null
    without a usable candle. The candles are read and reduced once for all leads.
    """
    inside = _priced_window(candles, targets, min(leads), lookback_hours, salt_buckets, deduplicate)
    before_tip = F.unix_micros("__tipoff") - F.unix_micros("candle_ts")
    known = {lead: F.col("usable") & (before_tip >= int(lead * 60_000_000)) for lead in leads}
    prices = inside.groupBy("ticker").agg(
        *[
            F.max_by("market_prob", F.when(known[lead], F.struct("candle_ts", "seq"))).alias(f"price_{lead}")
            for lead in leads
        ]
    )
    return targets.join(prices, "ticker", "left")


def resume_quotes(
    logged: DataFrame,
    candles: DataFrame,
    targets: DataFrame,
    lead_minutes: float = QUOTE_LEAD_MINUTES,
    lookback_hours: float = QUOTE_LOOKBACK_HOURS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    deduplicate: bool = False,
) -> DataFrame:
    """Quotes of all target tickers, reusing logged ones and computing only the rest.

    ``logged`` holds the last logged record per ticker (any status counts as
    done, so a logged ``missing`` quote is never retried). Targets absent
    from the log are quoted from ``candles``; ``from_log`` tells the two
    apart. Appending the new rows to the log and running again adds nothing.
    """
    target_keys = targets.select("ticker")
    kept = logged.join(target_keys, "ticker", "left_semi").select(*QUOTE_COLUMNS).withColumn(
        "from_log", F.lit(True)
    )
    pending = targets.join(logged.select("ticker"), "ticker", "left_anti")
    fresh = pregame_quotes(candles, pending, lead_minutes, lookback_hours, salt_buckets, deduplicate).select(
        *QUOTE_COLUMNS
    )
    return kept.unionByName(fresh.withColumn("from_log", F.lit(False)))


def append_to_log(quotes: DataFrame, log_path: str, first_line_no: int = 0) -> None:
    """Append quote records to a JSON-lines log folder (one JSON object per line).

    Each record keeps every field, nulls included, so a later scan reads
    the same values back. New lines get unique, increasing numbers from
    ``first_line_no`` on (not dense), assigned per partition without a
    global sort.
    """
    numbered = quotes.withColumn("line_no", F.lit(first_line_no) + F.monotonically_increasing_id())
    numbered.select(
        "line_no",
        F.current_timestamp().alias("logged_at"),
        F.to_json(F.struct(*QUOTE_COLUMNS), {"ignoreNullFields": "false"}).alias("line"),
    ).write.mode("append").parquet(log_path)
