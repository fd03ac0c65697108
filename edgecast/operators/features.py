"""Leakage-safe pregame team features: form, rest and Elo ratings.

Each game becomes two team rows (home and away). Form and rest are window
functions partitioned by team and ordered chronologically, framed to end one
row before the current game, so a game's own result never reaches its
features. A game without a result (``home_win`` null) gets features like any
other but never counts towards those of later games. Elo ratings are a recurrence shared by all teams of a league, so
they are an ordered fold: games are hash-partitioned by league, sorted
within partitions and streamed through a small per-team rating state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgecast.config import ELO_HOME_ADVANTAGE, ELO_K, ELO_SCALE, ELO_START, FORM_WINDOWS
from edgecast.operators.schedule import GAME_ORDER

GAME_IDENTITY = ("league", "schedule_row")


def team_game_log(games: DataFrame) -> DataFrame:
    """Two rows per schedule row: the home side (won = home_win, margin = point_diff)
    and the away side (won = 1 - home_win, margin = -point_diff).

    ``game_no`` numbers each team's finished games from 1 in chronological order
    within its league; an unplayed game has the number of the next one to be
    finished. ``games`` needs ``game_id`` and ``schedule_row``.
    """
    sides = F.array(
        F.struct(
            F.lit("home").alias("side"),
            F.col("home_team").alias("team"),
            F.col("home_win").cast("int").alias("won"),
            F.col("point_diff").alias("margin"),
        ),
        F.struct(
            F.lit("away").alias("side"),
            F.col("away_team").alias("team"),
            (F.lit(1) - F.col("home_win")).cast("int").alias("won"),
            (-F.col("point_diff")).alias("margin"),
        ),
    )
    log = games.select(*GAME_IDENTITY, *GAME_ORDER, F.inline(sides))
    earlier = Window.partitionBy("league", "team").orderBy(*GAME_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    return log.withColumn("game_no", F.count("won").over(earlier) + 1)


def _team_window() -> Window:
    return Window.partitionBy("league", "team").orderBy("game_no")


def rolling_form(log: DataFrame, windows: tuple[int, ...] = FORM_WINDOWS) -> DataFrame:
    """Add ``win_pct_n`` and ``point_diff_n``: means over the team's previous ``n`` games.

    Fewer earlier games are allowed; none gives null.
    """
    out = log
    for n in windows:
        frame = _team_window().rangeBetween(-n, -1)
        out = out.withColumn(f"win_pct_{n}", F.avg(F.col("won").cast("double")).over(frame))
        out = out.withColumn(f"point_diff_{n}", F.avg("margin").over(frame))
    return out


def rest_days(log: DataFrame) -> DataFrame:
    """Add ``rest_days`` (days between games minus one, at least 0; null for a first game)
    and ``back_to_back`` (1 when rest is 0, else 0)."""
    finished = F.when(F.col("won").isNotNull(), F.col("game_date"))
    prev = F.max(finished).over(_team_window().rangeBetween(-1, -1))
    days = F.datediff(F.col("game_date"), prev) - 1
    rest = F.when(prev.isNotNull(), F.greatest(days, F.lit(0))).cast("int")
    return log.withColumn("rest_days", rest).withColumn(
        "back_to_back", F.when(F.col("rest_days") == 0, 1).otherwise(0).cast("int")
    )


def _elo_fold(start: float, k: float, home_advantage: float, scale: float, keep: list[str]):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[tuple[str, str], float] = {}
        for batch in batches:
            n = len(batch)
            home_elo = [0.0] * n
            away_elo = [0.0] * n
            leagues = batch["league"].tolist()
            homes = batch["home_team"].tolist()
            aways = batch["away_team"].tolist()
            wins = batch["home_win"].tolist()
            known = batch["__rating"].tolist()
            for i in range(n):
                hk, ak = (leagues[i], homes[i]), (leagues[i], aways[i])
                if not pd.isna(known[i]):  # a team's rating from before, not a game
                    ratings[hk] = known[i]
                    continue
                h = ratings.get(hk, start)
                a = ratings.get(ak, start)
                home_elo[i], away_elo[i] = h, a
                if pd.isna(wins[i]):
                    continue
                expected = 1.0 / (1.0 + 10.0 ** (-(h + home_advantage - a) / scale))
                shift = k * (wins[i] - expected)
                ratings[hk] = h + shift
                ratings[ak] = a - shift
            out = batch[keep].copy()
            out["home_elo"] = home_elo
            out["away_elo"] = away_elo
            out["elo_diff"] = out["home_elo"] - out["away_elo"]
            yield out[batch["__rating"].isna()]

    return fold


def elo_ratings(
    games: DataFrame,
    start: float = ELO_START,
    k: float = ELO_K,
    home_advantage: float = ELO_HOME_ADVANTAGE,
    scale: float = ELO_SCALE,
    partitions: int | None = None,
    initial: DataFrame | None = None,
    keep: tuple[str, ...] = ("league", "schedule_row", "game_id", "source_url"),
) -> DataFrame:
    """Pregame Elo ratings of both teams for every schedule row, game by game per league.

    Every team starts at ``start``, or at its rating in ``initial`` (``league``,
    ``team``, ``rating``). After emitting the pregame ratings, the home
    team gains ``k * (home_win - E)`` and the away team loses it, with
    ``E = 1 / (1 + 10^(-(home + home_advantage - away) / scale))``.
    ``elo_diff`` excludes the home advantage. An unplayed game (``home_win``
    null) gets ratings but changes none. Leagues are independent and run
    in parallel; within a league only the ratings are held in memory. The
    columns ``keep`` of the games stay.
    """
    cols = dict.fromkeys(["league", "home_team", "away_team", "home_win", *GAME_ORDER, *keep])
    rows = games.select(*cols, F.lit(None).cast("double").alias("__rating"))
    if initial is not None:
        known = initial.select("league", F.col("team").alias("home_team"), F.col("rating").alias("__rating"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    by_league = rows.repartition(partitions, "league") if partitions else rows.repartition("league")
    ordered = by_league.sortWithinPartitions("league", F.col("__rating").isNull(), *GAME_ORDER)
    needed = dict.fromkeys(["league", "home_team", "away_team", "home_win", "__rating", *keep])
    layout = ", ".join(f"{name} {games.schema[name].dataType.simpleString()}" for name in keep)
    return ordered.select(*needed).mapInPandas(
        _elo_fold(start, k, home_advantage, scale, list(keep)), f"{layout}, home_elo double, away_elo double, elo_diff double"
    )


SIDE_FEATURES = ("win_pct_5", "point_diff_5", "win_pct_10", "point_diff_10", "rest_days", "back_to_back")

FEATURE_COLUMNS = (
    "league",
    "game_date",
    "home_team",
    "away_team",
    "source_url",
    "home_win_pct_5",
    "away_win_pct_5",
    "recent_win_pct_5_diff",
    "home_point_diff_5",
    "away_point_diff_5",
    "recent_point_diff_5_diff",
    "home_win_pct_10",
    "away_win_pct_10",
    "recent_win_pct_10_diff",
    "home_point_diff_10",
    "away_point_diff_10",
    "recent_point_diff_10_diff",
    "home_rest_days",
    "home_back_to_back",
    "away_rest_days",
    "away_back_to_back",
    "rest_diff",
    "home_elo",
    "away_elo",
    "elo_diff",
)


def feature_table(games: DataFrame, elo: DataFrame | None = None, **elo_kwargs) -> DataFrame:
    """All pregame features of every schedule row, home minus away differences included.

    ``games`` are clean schedule rows with ``game_id`` and ``schedule_row``.
    Keeps ``schedule_row`` and ``game_id`` beside the feature
    columns so callers can join one-to-one on the schedule row. ``elo`` may
    pass ratings already computed by :func:`elo_ratings`.
    """
    log = rest_days(rolling_form(team_game_log(games)))
    folded = log.groupBy(*GAME_IDENTITY).agg(
        *[
            F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}")
            for side in ("home", "away")
            for c in SIDE_FEATURES
        ]
    )
    ratings = elo if elo is not None else elo_ratings(games, **elo_kwargs)
    elo = ratings.select(*GAME_IDENTITY, "home_elo", "away_elo", "elo_diff")
    base = games.select(*GAME_IDENTITY, "game_date", "home_team", "away_team", "source_url", "game_id")
    joined = base.join(folded, list(GAME_IDENTITY), "left").join(elo, list(GAME_IDENTITY), "left")

    def diff(name: str) -> F.Column:
        return (F.col(f"home_{name}") - F.col(f"away_{name}")).cast("double")

    return joined.select(
        "league",
        "game_date",
        "home_team",
        "away_team",
        "home_win_pct_5",
        "away_win_pct_5",
        diff("win_pct_5").alias("recent_win_pct_5_diff"),
        "home_point_diff_5",
        "away_point_diff_5",
        diff("point_diff_5").alias("recent_point_diff_5_diff"),
        "home_win_pct_10",
        "away_win_pct_10",
        diff("win_pct_10").alias("recent_win_pct_10_diff"),
        "home_point_diff_10",
        "away_point_diff_10",
        diff("point_diff_10").alias("recent_point_diff_10_diff"),
        "home_rest_days",
        "home_back_to_back",
        "away_rest_days",
        "away_back_to_back",
        diff("rest_days").alias("rest_diff"),
        "home_elo",
        "away_elo",
        "elo_diff",
        "schedule_row",
        "source_url",
        "game_id",
    )
