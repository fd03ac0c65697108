"""Record linkage of schedule games to their home-team contracts.

Candidates come from a range join on team and time: both sides get a coarse
time bucket of the tolerance's width, the game side is repeated into its own
and both neighbouring buckets, and the exact gap is a residual filter. No
pair of rows is ever compared outside its bucket, so there is no nested
loop join.

Matching is two greedy passes, not an optimal assignment: each game keeps
its nearest contract, then each contract keeps its nearest game, and a game
that loses the second pass is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgecast.config import MATCH_TOLERANCE_SECONDS

GAME_KEY = ("league", "game_date", "away_team", "home_team", "source_url")


def time_band_candidates(
    games: DataFrame,
    contracts: DataFrame,
    tolerance_seconds: int = MATCH_TOLERANCE_SECONDS,
    one_per_time: bool = False,
) -> DataFrame:
    """All (game, contract) pairs that could match.

    ``yes_team = home_team``, ``|game_time_utc - tipoff_time_utc| <= tolerance``
    (inclusive), and the contract's event also lists ``away_team``. Adds
    ``gap_micros`` and ``gap_seconds``; keeps every game column and the
    contract columns prefixed as needed by :func:`match_contracts`. When the
    contracts carry a ``league`` column, it is part of the join key, since
    team names recur across leagues. With ``one_per_time`` only the smallest
    ticker of each pairing and contract time takes part, which is the one
    :func:`match_contracts` would choose; the rows then grow with the games.
    """
    width = tolerance_seconds * 1_000_000
    game_us = F.unix_micros(F.col("tipoff_time_utc"))
    banded_games = games.withColumn(
        "__band", F.explode(F.array(*[F.floor(game_us / width) + d for d in (-1, 0, 1)]))
    )
    by_league = ["league"] if "league" in contracts.columns else []
    c = contracts.select(
        *by_league,
        "ticker",
        "event_ticker",
        F.col("yes_team").alias("home_team"),
        "game_time_utc",
        F.col("game_date").alias("market_event_date"),
        "settlement_value",
        F.floor(F.unix_micros(F.col("game_time_utc")) / width).alias("__band"),
    ).where(F.col("game_time_utc").isNotNull())
    # The event's other teams join the contract first, so games meet only contracts of both their teams.
    listed = contracts.select(
        *by_league, F.col("event_ticker"), F.col("yes_team").alias("away_team")
    ).where(F.col("yes_team").isNotNull())
    c = c.join(listed.distinct(), [*by_league, "event_ticker"])
    if one_per_time:
        same = [*by_league, "home_team", "away_team", "__band", "game_time_utc"]
        rest = ("ticker", "event_ticker", "market_event_date", "settlement_value")
        c = c.groupBy(*same).agg(F.min_by(F.struct(*rest), "ticker").alias("__c")).select(*same, "__c.*")
    pairs = banded_games.join(c, [*by_league, "home_team", "away_team", "__band"], "inner").drop("__band")
    gap = F.abs(F.unix_micros(F.col("game_time_utc")) - F.unix_micros(F.col("tipoff_time_utc")))
    pairs = pairs.withColumn("gap_micros", gap).where(F.col("gap_micros") <= width)
    return pairs.withColumn("gap_seconds", F.floor(F.col("gap_micros") / 1_000_000).cast("bigint"))


def _first(df: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def match_contracts(candidates: DataFrame) -> DataFrame:
    """One-to-one links from candidate pairs, by two greedy passes.

    Each game (``league``, ``schedule_row``) keeps its candidate with the
    least gap, then the earliest contract time, then the smallest ticker.
    Each ticker then keeps the game with the least gap, then the lowest
    ``schedule_row`` (then league). Losing games are dropped.
    """
    per_game = _first(
        candidates,
        ["league", "schedule_row"],
        [F.col("gap_micros"), F.col("game_time_utc"), F.col("ticker")],
    )
    return _first(per_game, ["ticker"], [F.col("gap_micros"), F.col("schedule_row"), F.col("league")])


def settlement_columns(df: DataFrame) -> DataFrame:
    """Add ``market_home_win`` (settlement rounded half to even) and ``settlement_agrees``."""
    market_home_win = F.bround(F.col("settlement_value")).cast("int")
    return df.withColumn("market_home_win", market_home_win).withColumn(
        "settlement_agrees", F.col("market_home_win") == F.col("home_win")
    )


def unique_on(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Pass ``df`` through, failing the job if any key combination repeats.

    The check is part of the plan (a count per key and a guarded filter), so
    it costs no separate job and fires wherever the rows are computed.
    """
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = F.lit(f"{what}: key ({', '.join(keys)}) repeats")
    return (
        df.withColumn("__key_count", cnt)
        .where(F.when(F.col("__key_count") > 1, F.raise_error(message)).otherwise(F.lit(True)))
        .drop("__key_count")
    )
