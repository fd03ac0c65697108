"""Leakage-safe form, rest and Elo features."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edgecast.operators.features import feature_table
from edgecast.operators.schedule import with_game_ids, with_schedule_row

SCHEDULE_SCHEMA = (
    "league string, game_date date, tipoff_time_utc timestamp, away_team string, home_team string, "
    "away_score double, home_score double, home_win int, point_diff double, source_url string"
)


def schedule(spark, rows):
    return with_schedule_row(with_game_ids(spark.createDataFrame(rows, SCHEDULE_SCHEMA)))


def game(league, day, hour, away, home, margin):
    """A finished game made up for these tests; the away side always scores 95."""
    date = dt.date(2025, 11, 2) + dt.timedelta(days=day)
    return (league, date, dt.datetime.combine(date, dt.time(hour)), away, home, 95.0, 95.0 + margin, int(margin > 0), float(margin), "page")


def test_history_of_two_rivals_by_hand(spark):
    rows = [game("L7", 0, 20, "Y", "X", 8), game("L7", 1, 20, "Y", "X", -5), game("L7", 5, 20, "X", "Y", 3)]
    first, second, third = feature_table(schedule(spark, rows)).orderBy("game_date").collect()
    assert first["home_win_pct_5"] is None and first["home_rest_days"] is None and first["elo_diff"] == 0.0
    assert (second["home_win_pct_5"], second["away_win_pct_5"]) == (1.0, 0.0)
    assert (second["home_rest_days"], second["home_back_to_back"], second["away_back_to_back"]) == (0, 1, 1)
    assert (third["home_win_pct_5"], third["away_win_pct_5"], third["home_rest_days"]) == (0.5, 0.5, 3)
    assert third["recent_point_diff_5_diff"] == pytest.approx(-3.0)
    # X gains 20 * (1 - 0.640065) at first, then loses 20 * 0.658930.
    assert second["elo_diff"] == pytest.approx(14.3974, abs=1e-3)
    assert third["elo_diff"] == pytest.approx(11.960, abs=1e-2)


def test_changing_a_result_never_changes_that_or_earlier_features(spark):
    base = []
    teams = ["A", "B", "C", "D"]
    for i in range(12):
        home, away = teams[i % 4], teams[(i + 1 + i // 4) % 4]
        hs, as_ = 100.0 + (i * 7) % 13, 100.0 + (i * 5) % 11
        base.append(("L1", dt.date(2025, 10, 1) + dt.timedelta(days=i), dt.datetime(2025, 10, 1, 23) + dt.timedelta(days=i),
                     away, home, as_, hs, int(hs > as_), hs - as_, "u"))
    changed = list(base)
    r = changed[6]
    changed[6] = r[:5] + (r[6], r[5], int(r[6] > r[5]), r[5] - r[6], r[9])
    cols = ["home_win_pct_5", "away_win_pct_5", "home_point_diff_10", "home_rest_days", "home_elo", "away_elo"]
    a = feature_table(schedule(spark, base)).orderBy("game_date").select(*cols).collect()
    b = feature_table(schedule(spark, changed)).orderBy("game_date").select(*cols).collect()
    assert a[:7] == b[:7]
    assert a[7:] != b[7:]


def test_league_ratings_sum_to_a_constant(spark):
    pairings = (("A", "B", "C", "D"), ("C", "A", "D", "B"), ("D", "A", "B", "C"))
    rows = []
    for league in ("L1", "L2"):
        for day in range(12):
            a, b, c, d = pairings[day % 3]
            rows += [game(league, day, 18, a, b, (day * 5) % 9 - 4.5), game(league, day, 21, c, d, (day * 7) % 11 - 5.5)]
    totals = feature_table(schedule(spark, rows)).groupBy("league", "game_date").agg(F.sum(F.col("home_elo") + F.col("away_elo")).alias("total"))
    late = totals.where("game_date > '2025-11-03'").collect()
    assert len(late) == 20
    # The second game of a day uses ratings from before it, and no team plays twice a day.
    assert [r["total"] for r in late] == pytest.approx([6000.0] * 20)
