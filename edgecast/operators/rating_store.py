"""Stored team ratings that new games extend, without replaying all seasons.

The store holds the ratings before each game. New games start from the ratings
that their league's teams had after their last earlier game. A game that comes
late changes all later ratings of its league, so the fold starts again from its
date. Only the months it reaches are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecast.config import ELO_HOME_ADVANTAGE, ELO_K, ELO_SCALE, ELO_START, materialize
from edgecast.operators.backtest import elo_expectation
from edgecast.operators.features import elo_ratings
from edgecast.operators.schedule import GAME_ORDER
from edgecast.sources.snapshots import SnapshotStore, TableLayout

RATED_GAMES = TableLayout(
    "rated_games",
    "league string, game_date date, tipoff_time_utc timestamp, game_id string, source_url string, away_score double, home_score double, "
    "home_team string, away_team string, home_win int, home_elo double, away_elo double, month date",
    ("month",),
)
_GAME = ("league", *GAME_ORDER, "home_team", "away_team", "home_win")


def ratings_after(rated: DataFrame, k: float = ELO_K, home_advantage: float = ELO_HOME_ADVANTAGE, scale: float = ELO_SCALE) -> DataFrame:
    """``league``, ``team`` and ``rating`` after each team's last rated game."""
    gain = k * (F.col("home_win") - elo_expectation(F.col("home_elo"), F.col("away_elo"), home_advantage, scale))
    gain = F.coalesce(gain, F.lit(0.0))
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), (F.col("home_elo") + gain).alias("rating")),
        F.struct(F.col("away_team").alias("team"), (F.col("away_elo") - gain).alias("rating")),
    )
    after = rated.select("league", F.struct(*GAME_ORDER).alias("at"), F.inline(sides))
    return after.groupBy("league", "team").agg(F.max_by("rating", "at").alias("rating"))


def add_games(
    store: SnapshotStore,
    games: DataFrame,
    start: float = ELO_START,
    k: float = ELO_K,
    home_advantage: float = ELO_HOME_ADVANTAGE,
    scale: float = ELO_SCALE,
) -> DataFrame:
    """Rate games that the store lacks, and return all rated games.

    ``games`` are clean schedule rows with ``game_id``; those already stored
    are ignored. The result equals one fold over all games in order, however
    they are divided. The parameters must stay the same for one store.
    """
    stored = store.read(RATED_GAMES)
    fresh = materialize(games.select(*_GAME).subtract(stored.select(*_GAME)))
    if fresh.isEmpty():
        return stored
    since = fresh.groupBy(F.col("league").alias("__league")).agg(F.min("game_date").alias("since"))
    touched = stored.join(since, F.col("league").eqNullSafe(F.col("__league")), "left").drop("__league")
    before = touched.where("game_date < since").drop("since")
    again = touched.where("game_date >= since").select(*_GAME)
    replayed = fresh.unionByName(again).withColumn("schedule_row", F.lit(None).cast("bigint"))
    ratings = elo_ratings(replayed, start, k, home_advantage, scale, initial=ratings_after(before, k, home_advantage, scale), keep=_GAME)
    month = F.trunc("game_date", "month")
    ratings = materialize(ratings.select(*_GAME, "home_elo", "away_elo", month.alias("month")))
    months = [row["month"] for row in ratings.select("month").distinct().collect()]
    others = touched.where(F.col("month").isin(months) & (F.col("since").isNull() | (F.col("game_date") < F.col("since")))).drop("since")
    store.publish(store.write_partitions(RATED_GAMES, ratings.unionByName(others)))
    return store.read(RATED_GAMES)
