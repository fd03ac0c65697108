"""Audit of logged quotes, doubtful matches and rating settings on rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edgecast.operators.features import elo_ratings
from edgecast.operators.rating_tuning import rated_forecasts
from edgecast.plans.forecast import combined_forecasts, tuned_ratings
from edgecast.plans.review import audited_quotes, doubtful_matches

TIP = dt.datetime(2026, 1, 10, 20, 0)


def minutes(n):
    return TIP + dt.timedelta(minutes=n)


def test_verdicts(spark):
    cases = {
        "a": (("available", 0.5, -14), ("available", 0.5), "too_late"),
        "b": (("available", 0.5, -15), ("available", 0.5000005), "same"),
        "c": (("Available", 0.5, None), ("available", 0.5), "now_available"),
        "d": (("available", 0.5, None), ("missing", None), "now_missing"),
        "e": ((None, None, None), ("missing", None), "both_missing"),
        "f": (("available", None, -20), ("available", 0.5), "price_differs"),
        "g": (("available", 0.51, -20), ("available", 0.5), "price_differs"),
        "h": (("missing", None, -1), ("missing", None), "too_late"),
    }
    quote = "ticker string, quote_status string, market_prob double, quote_time_utc timestamp"
    logged = [(t, s, p, None if m is None else minutes(m)) for t, ((s, p, m), _, _) in cases.items()] + [("x", "available", 0.1, None)]
    now = [(t, s, p, minutes(-30)) for t, (_, (s, p), _) in cases.items()]
    targets = spark.createDataFrame([(t, TIP) for t in cases], "ticker string, tipoff_time_utc timestamp")
    rows = audited_quotes(spark.createDataFrame(logged, quote), spark.createDataFrame(now, quote), targets).collect()
    assert {row["ticker"]: row["verdict"] for row in rows} == {t: verdict for t, (_, _, verdict) in cases.items()}


def test_reasons(spark):
    day = TIP.date()
    matched = spark.createDataFrame(
        [
            ("XQ0001GAME-A", "L0001", "g1", day, day, "H", "V", TIP, minutes(60), True),
            ("XQ0002GAME-B", "L0001", "g2", day, dt.date(2026, 1, 11), "I", "W", TIP, TIP, None),
            ("other", "L0001", "g3", day, day, "J", "X", TIP, minutes(5), True),
        ],
        "ticker string, league string, game_id string, game_date date, market_event_date date, home_team string, away_team string, "
        "tipoff_time_utc timestamp, game_time_utc timestamp, settlement_agrees boolean",
    )
    offers = [("e1", "XQ0001GAME-A", "H", 60), ("e1", "v1", "V", 60), ("e4", "r", "H", -60), ("e4", "v4", "V", -60), ("e2", "XQ0002GAME-B", "I", 0),
              ("e2", "v2", "W", 0), ("e3", "other", "J", 5), ("e3", "v3", "X", 5), ("e5", "y", "J", -5), ("e5", "v5", "H", -5)]
    contracts = spark.createDataFrame([(e, t, team, minutes(m)) for e, t, team, m in offers], "event_ticker string, ticker string, yes_team string, game_time_utc timestamp")
    rows = doubtful_matches(matched, contracts).collect()
    assert sorted((row["game_id"], row["reason"]) for row in rows) == [
        ("g1", "equal_rival"), ("g2", "other_date"), ("g2", "other_league"), ("g2", "settlement"),
    ]


@pytest.fixture(scope="module")
def games(spark):
    rows = []
    for i in range(80):
        home, away = "ABCD"[i % 4], "ABCD"[(i + 1 + i // 4 % 3) % 4]
        won = int((home < away) != (i % 5 == 0))
        day = dt.date(2026, 1, 1) + dt.timedelta(days=i)
        split = "train" if i < 48 else "validation" if i < 64 else "test"
        rows.append(("L1", i, day, dt.datetime.combine(day, dt.time(20)), f"g{i}", "u", 1.0, 2.0, home, away, won, 0.3 + 0.4 * (home < away) + i % 3 / 50, split, float(i % 7)))
    return spark.createDataFrame(
        rows,
        "league string, schedule_row long, game_date date, tipoff_time_utc timestamp, game_id string, source_url string, away_score double, "
        "home_score double, home_team string, away_team string, home_win int, market_prob double, split string, form double",
    ).cache()


def test_settings_give_the_ratings_of_one_fold_each(games):
    found = {r["schedule_row"]: r["forecasts"] for r in rated_forecasts(games, [(20.0, 100.0), (40.0, 0.0)]).collect()}
    for place, (k, advantage) in enumerate([(20.0, 100.0), (40.0, 0.0)]):
        for row in elo_ratings(games, k=k, home_advantage=advantage).collect():
            assert found[row["schedule_row"]][place] == pytest.approx(1 / (1 + 10 ** (-(row["elo_diff"] + advantage) / 400)), abs=1e-12)


def test_validation_games_choose_the_setting(games):
    rows = tuned_ratings(games, games, [(20.0, 100.0), (40.0, 0.0), (0.0, 0.0), (0.0, -0.0)]).collect()
    best = min(rows, key=lambda r: (r["validation_brier"], r["validation_log_loss"], r["k"], r["home_advantage"]))
    assert len(rows) == 4 and [r for r in rows if r["selected"]][0] == best
    assert {r["test_brier"] for r in rows if r["k"] == 0} == {0.25}


def test_combined_forecasts_never_learn_from_test_games(games):
    turned = games.withColumn("home_win", F.when(F.col("split") == "test", 1 - F.col("home_win")).otherwise(F.col("home_win")))
    one, other = ({r["forecast"]: r for r in combined_forecasts(rows, features=("form",)).collect()} for rows in (games, turned))
    assert set(one) == {"market", "market_recalibrated", "market_and_form"} and {r["n"] for r in one.values()} == {16}
    for name in one:
        assert one[name]["accuracy"] == pytest.approx(1 - other[name]["accuracy"])
