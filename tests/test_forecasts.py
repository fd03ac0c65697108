"""Forecast jobs on games made up for these tests, against plain computations and results worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgecast.config import MODEL_FEATURES
from edgecast.operators.features import FEATURE_COLUMNS, feature_table
from edgecast.operators.forecasts import accuracy_by_lead, lead_over_market, walk_forward
from edgecast.operators.locked_profit import locked_profits
from edgecast.operators.quotes import prices_by_lead, pregame_quotes
from edgecast.operators.schedule import SCHEDULE_COLUMNS, clean_schedule, upcoming_games, with_game_ids, with_schedule_row
from edgecast.plans.forecast import upcoming_features
from edgecast.plans.study import study_run, study_table
from edgecast.sources import tables
from edgecast.sources.candle_feed import candle_fields

CELLS = "page_id int, fetched_at int, row_pos int, league string, source_url string, date_text string, start_et string, visitor string, pts string, home string, pts_1 string"


@pytest.fixture(scope="module")
def listing(spark):
    """Ten finished games, two to come (one listed twice), and one that a later page completes."""
    def row(page, pos, day, start, away, away_points, home, home_points):
        return (page, page, pos, "L", f"page{page}", f"Sat, Jan {day}, 2026", start, away, away_points, home, home_points)

    teams = "ABCD"
    done = [row(1, i, 1 + i, "7:00p", teams[i % 4], str(90 + i * 7 % 10), teams[(i + 1 + i // 4) % 4], "95") for i in range(10)]
    still_open = [
        row(1, 20, 8, "9:00p", "A", "", "B", ""),
        row(2, 3, 8, "9:30p", "A", None, "B", None),
        row(1, 21, 12, "7:00p", "B", "", "C", "12"),
        row(1, 22, 3, "7:00p", done[2][7], "", done[2][9], ""),
        row(1, 23, 9, "", "C", "", "D", ""),
    ]
    return spark.createDataFrame(done + still_open, CELLS)


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([], "alias string, ticker_code string, team_name string")


def test_games_to_come_are_listed_once_with_the_latest_tipoff(spark, listing, aliases):
    games = upcoming_games(listing, aliases, clean_schedule(listing, aliases)).orderBy("game_date").collect()
    assert [(r["away_team"], r["home_team"], r["source_url"]) for r in games] == [("A", "B", "page2"), ("B", "C", "page1")]
    assert games[0]["tipoff_time_utc"] == dt.datetime(2026, 1, 9, 2, 30)


def test_each_game_to_come_is_rated_as_if_it_were_the_only_one(spark, listing, aliases):
    finished = clean_schedule(listing, aliases)
    upcoming = upcoming_games(listing, aliases, finished)
    found = {r["home_team"]: r for r in upcoming_features(finished, upcoming).select(*FEATURE_COLUMNS).collect()}
    assert set(found) == {"B", "C"}
    for home, features in found.items():
        alone = upcoming.where(F.col("home_team") == home).withColumns({"home_win": F.lit(1), "point_diff": F.lit(5.0)})
        games = with_schedule_row(with_game_ids(finished.select(*SCHEDULE_COLUMNS).unionByName(alone)))
        expected = feature_table(games).where((F.col("home_team") == home) & (F.col("game_date") == F.lit(features["game_date"])))
        assert features in expected.select(*FEATURE_COLUMNS).collect()


def plain_logistic(x, y, penalty):
    """Newton's method on the summed log loss plus half the penalty times the squared weights."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = penalty * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ w)
    return w


def test_months_are_forecast_from_all_earlier_ones(spark):
    rng = np.random.default_rng(5)
    n = 90
    x = rng.normal(size=(n, len(MODEL_FEATURES))).round(3)
    y = (x[:, 0] + rng.normal(size=n) > 0).astype(int)
    months = np.repeat([1, 2, 3], n // 3)
    rows = [
        (f"g{i}", dt.date(2026, int(months[i]), 1 + i % 28), int(y[i]), 0.5, *[None if i == 4 and j == 2 else float(v) for j, v in enumerate(x[i])])
        for i in range(n)
    ]
    schema = "game_id string, game_date date, home_win int, market_prob double, " + ", ".join(f"{f} double" for f in MODEL_FEATURES)
    frame = spark.createDataFrame(rows, schema)
    february, march = walk_forward(frame).orderBy("month").collect()
    x[4, 2] = np.nan
    for result, month in ((february, 2), (march, 3)):
        past, now = months < month, months == month
        filled = np.where(np.isnan(x), np.nanmedian(x[past], axis=0), x)
        scaled = (filled - filled[past].mean(axis=0)) / filled[past].std(axis=0)
        w = plain_logistic(scaled[past], y[past], 1.0)
        p = 1 / (1 + np.exp(-(w[0] + scaled[now] @ w[1:])))
        assert (result["month"], result["training_rows"], result["n"]) == (dt.date(2026, month, 1), past.sum(), 30)
        assert result["model_brier"] == pytest.approx(((p - y[now]) ** 2).mean(), abs=1e-6)
        assert result["model_accuracy"] == pytest.approx(((p >= 0.5) == y[now]).mean())
        assert (result["market_brier"], result["market_log_loss"]) == pytest.approx((0.25, math.log(2)))
    assert walk_forward(frame.where("home_win = 1")).collect() == []


def test_prices_at_each_lead_are_those_of_separate_quotes(spark, small_dir):
    feed = tables.candle_feed(spark, small_dir)
    targets = feed.groupBy("ticker").agg(F.timestamp_seconds(F.max("end_period_ts") - 10_800).alias("tipoff_time_utc"))
    found = prices_by_lead(candle_fields(feed), targets, (15, 360), deduplicate=True).cache()
    assert found.where("price_360 is not null and price_15 <> price_360").count() > 0
    for lead in (15, 360):
        quotes = pregame_quotes(candle_fields(feed), targets, lead, deduplicate=True).select("ticker", "market_prob")
        assert sorted(found.select("ticker", f"price_{lead}").collect()) == sorted(quotes.collect())


def test_leads_are_compared_on_the_games_priced_at_all_of_them(spark):
    games = spark.createDataFrame([(1, 0.8, 0.6), (0, 0.4, 0.5), (1, 0.9, None), (1, 0.7, 1.5)], "home_win int, price_15 double, price_60 double")
    late, early = accuracy_by_lead(games, (15, 60)).orderBy("lead_minutes").collect()
    assert (late["quoted_games"], late["n"], early["quoted_games"], early["n"]) == (4, 2, 2, 2)
    assert (late["mean_forecast"], late["accuracy"], late["brier"], late["mean_move"]) == pytest.approx((0.6, 1.0, 0.1, 0.0))
    assert (early["mean_forecast"], early["accuracy"], early["brier"], early["mean_move"]) == pytest.approx((0.55, 0.5, 0.205, 0.15))
    nothing = accuracy_by_lead(games.limit(0), (15, 60)).collect()
    assert [(r["n"], r["brier"]) for r in nothing] == [(0, None), (0, None)]


def test_profit_is_locked_where_both_sides_are_cheap_in_one_minute(spark):
    contracts = spark.createDataFrame(
        [("E", "E-A", "A"), ("E", "E-B", "B"), ("F", "F-A", "A"), ("F", "F-B", "A"), ("G", "G-A", "A"), ("G", "G-B", None)],
        "event_ticker string, ticker string, yes_team string",
    )
    candles = [
        ("E-A", 60, 0.38, 0.40), ("E-B", 60, 0.48, 0.50),  # 0.90 and fees of 0.02 each
        ("E-A", 120, 0.60, 0.62), ("E-B", 120, 0.55, 0.57),  # 0.40 + 0.45 and fees of 0.02 each
        ("E-A", 180, 0.38, 0.40), ("E-B", 240, 0.48, 0.50),
        ("E-A", 300, 0.48, 0.50), ("E-B", 300, 0.48, 0.50),
        ("E-A", 360, 0.42, 0.40), ("E-B", 360, None, 0.10),
        ("F-A", 60, 0.10, 0.10), ("F-B", 60, 0.10, 0.10), ("G-A", 60, 0.10, 0.10), ("G-B", 60, 0.10, 0.10),
    ]
    quotes = spark.createDataFrame(candles, "ticker string, end_period_ts long, yes_bid double, yes_ask double")
    found = locked_profits(contracts, quotes).orderBy("end_period_ts").collect()
    assert [(r["event_ticker"], r["end_period_ts"], r["side"], r["profit"]) for r in found] == [
        ("E", 60, "both_yes", 0.06), ("E", 120, "both_no", 0.11)
    ]
    assert (found[0]["cost"], found[0]["fees"]) == pytest.approx((0.94, 0.04))


def test_lead_over_the_market_allows_for_games_of_one_date(spark):
    one, two = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = [("f", one, 1, 0.5, 0.9), ("f", one, 1, 0.5, 0.5), ("f", two, 0, 0.5, 0.0), ("g", one, 1, 0.5, 0.4)]
    many, single = (
        lead_over_market(spark.createDataFrame(rows, "forecast string, game_date date, home_win int, market_prob double, p double"))
        .orderBy("forecast").collect()
    )
    # Differences of -0.24, 0 and -0.25 have the mean -0.49/3; sums around it are 0.26/3 and -0.26/3.
    assert (many["n"], many["n_dates"], many["mean_difference"]) == (3, 2, pytest.approx(-0.49 / 3))
    assert many["std_error"] == pytest.approx(math.sqrt(2 * 2 * (0.26 / 3) ** 2) / 3)
    assert many["upper_95"] == pytest.approx(many["mean_difference"] + 1.96 * many["std_error"]) and many["significant"]
    assert (single["mean_difference"], single["std_error"], single["significant"]) == (pytest.approx(0.11), None, None)


def test_a_second_study_replaces_the_first(spark, data_dir, tmp_path):
    grids = {"logistic_regression": ({"l2_penalty": 1.0},), "random_forest": ({"n_estimators": 2, "max_depth": 2, "min_samples_leaf": 5},)}
    first, second = [study_run(spark, f"{data_dir}/sf0.01", str(tmp_path), grids=grids).collect() for _ in range(2)]
    assert first == second and len(first) == 8
    for name, rows in second:
        assert study_table(spark, str(tmp_path), name).count() == rows
    assert study_table(spark, str(tmp_path), "positions").count() > 0
