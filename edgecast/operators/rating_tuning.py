"""Forecasts of many rating settings in one pass over the games."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecast.config import ELO_SCALE, ELO_START
from edgecast.operators.schedule import GAME_ORDER


def rated_forecasts(
    games: DataFrame, settings: list[tuple[float, float]], start: float = ELO_START, scale: float = ELO_SCALE
) -> DataFrame:
    """Home-win probability of every game under each setting (update size, home advantage), from earlier games only.

    Columns ``league``, ``schedule_row`` and ``forecasts``, one value per setting. The ratings are those of
    :func:`edgecast.operators.features.elo_ratings`; a team's ratings under all settings are updated together.
    """
    k, advantage = (np.array(values, float) for values in zip(*settings))

    def fold(batches):
        ratings: dict[tuple[str, str], np.ndarray] = {}
        new = np.full(len(k), start)
        for batch in batches:
            found = []
            for league, home, away, won in zip(*(batch[c].to_pylist() for c in ("league", "home_team", "away_team", "home_win"))):
                home_elo, away_elo = ratings.get((league, home), new), ratings.get((league, away), new)
                expected = 1 / (1 + 10 ** (-(home_elo + advantage - away_elo) / scale))
                found.append(expected)
                if won is not None:
                    gain = k * (won - expected)
                    ratings[league, home], ratings[league, away] = home_elo + gain, away_elo - gain
            yield pa.RecordBatch.from_arrays(
                [batch["league"], batch["schedule_row"], pa.array(found, pa.list_(pa.float64()))], names=["league", "schedule_row", "forecasts"]
            )

    ordered = games.repartition("league").sortWithinPartitions("league", *GAME_ORDER)
    rows = ordered.select("league", "schedule_row", "home_team", "away_team", "home_win")
    return rows.mapInArrow(fold, "league string, schedule_row bigint, forecasts array<double>")
