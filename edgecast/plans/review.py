"""Jobs that check earlier work: logged quotes against stored candles, and matches that may be wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import QUOTE_LEAD_MINUTES
from edgecast.plans.collection import Collection
from edgecast.sources import tables
from edgecast.sources.quote_log import quote_log_scan

TICKER_LEAGUE = r"^XQ([0-9]+)GAME-"  # digits of the league in a contract's ticker


def audited_quotes(logged: DataFrame, quotes: DataFrame, targets: DataFrame, lead_minutes: float = QUOTE_LEAD_MINUTES) -> DataFrame:
    """One ``verdict`` for each ticker that was logged and is matched, from its logged and its present quote.

    The first that applies: ``too_late`` (the logged price is from after the last allowed minute), ``now_available``, ``now_missing``,
    ``both_missing``, ``price_differs``, ``same``.
    """
    before = logged.select(
        "ticker",
        F.col("quote_status").alias("logged_status"),
        F.col("market_prob").alias("logged_prob"),
        F.col("quote_time_utc").alias("logged_time"),
    )
    both = targets.select("ticker", "tipoff_time_utc").join(before, "ticker").join(quotes, "ticker")
    was, now = (F.coalesce(F.col(c) == "available", F.lit(False)) for c in ("logged_status", "quote_status"))
    late = F.unix_micros("logged_time") > F.unix_micros("tipoff_time_utc") - int(lead_minutes * 60_000_000)
    verdict = (
        F.when(late, "too_late")
        .when(~was & now, "now_available")
        .when(was & ~now, "now_missing")
        .when(~was, "both_missing")
        .when(F.coalesce(F.abs(F.col("logged_prob") - F.col("market_prob")) > 1e-6, F.lit(True)), "price_differs")
        .otherwise("same")
    )
    return both.select(
        "ticker", verdict.alias("verdict"), "logged_status", "quote_status", "logged_prob", "market_prob", "logged_time", "quote_time_utc"
    )


def doubtful_matches(matched: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row for each matched game and ``reason`` to doubt its contract.

    ``other_league`` (by the ticker), ``other_date``, ``settlement`` (it disagrees with the score or is unknown) and ``equal_rival``
    (another contract of the pairing is as near in time). A rival lies at one of two instants, so it is found by equality and not by range.
    """
    listed = contracts.select("event_ticker", F.col("yes_team").alias("away_team")).where("away_team is not null").distinct()
    offers = contracts.select("event_ticker", "ticker", F.col("yes_team").alias("home_team"), F.unix_micros("game_time_utc").alias("at"))
    offers = offers.join(listed, "event_ticker").groupBy("home_team", "away_team", "at").agg(F.count_distinct("ticker").alias("tickers"))
    tip, time = F.unix_micros("tipoff_time_utc"), F.unix_micros("game_time_utc")
    instants = matched.select("ticker", "home_team", "away_team", F.explode(F.array_distinct(F.array(time, 2 * tip - time))).alias("at"))
    near = instants.join(offers, ["home_team", "away_team", "at"]).groupBy("ticker").agg(F.sum("tickers").alias("near"))
    digits = F.regexp_extract("ticker", TICKER_LEAGUE, 1)
    reasons = {
        "other_league": (digits != "") & ~F.concat(F.lit("L"), digits).eqNullSafe(F.col("league")),
        "other_date": ~F.col("market_event_date").eqNullSafe(F.col("game_date")),
        "settlement": ~F.coalesce("settlement_agrees", F.lit(False)),
        "equal_rival": F.coalesce(F.col("near") > 1, F.lit(False)),
    }
    found = F.array_compact(F.array(*[F.when(applies, reason) for reason, applies in reasons.items()]))
    return matched.join(near, "ticker", "left").select(
        "ticker", F.explode(found).alias("reason"), "league", "game_id", "game_date", "market_event_date"
    )


def quote_log_audit(spark: SparkSession, base: str) -> DataFrame:
    """Logged quotes checked against the stored candles, to tell which tickers to collect again."""
    job = Collection(spark, base)
    return audited_quotes(quote_log_scan(tables.quote_log(spark, base)), job.quotes, job.targets, job.lead_minutes)


def match_review(spark: SparkSession, base: str) -> DataFrame:
    """Matched games whose contract may be the wrong one, with the reasons."""
    job = Collection(spark, base)
    return doubtful_matches(job.matched, job.contracts)
