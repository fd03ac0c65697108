"""The market analysis on eight games made up for these tests, with results worked out by hand."""

import datetime as dt

import pytest

from edgecast.operators.analysis import eligible, quantile_label, quartile_edges, with_scores
from edgecast.operators.calibration import (
    accuracy_by_volume,
    calibration_error,
    calibration_table,
    form_trend,
    market_overview,
    market_overview_by_league,
    outcome_histogram,
)
from edgecast.operators.matching import settlement_columns
from edgecast.operators.profiling import category_counts, largest_errors, missingness, numeric_summary

SCHEMA = (
    "league string, game_id string, ticker string, game_date date, tipoff_time_utc timestamp, home_team string, away_team string, home_win int, "
    "quote_status string, market_prob double, minutes_before_tip double, settlement_agrees boolean, pregame_volume double, "
    "recent_win_pct_5_diff double"
)


@pytest.fixture(scope="module")
def games(spark):
    def game(i, won, price, volume, form, lead=20.0, status="available", agrees=True):
        day = dt.date(2026, 3, 1 + i)
        return ("AB"[i % 2], f"g{i}", f"T{i}", day, dt.datetime.combine(day, dt.time(2)), "H", "V", won, status, price, lead, agrees, volume, form)

    return spark.createDataFrame(
        [
            game(0, 1, 0.75, 10.0, 0.0),
            game(1, 0, 0.72, 20.0, 0.2),
            game(2, 1, 0.31, 30.0, 0.4),
            game(3, 0, 0.35, 40.0, 0.6),
            game(4, 0, 0.75, 50.0, None, lead=14.0),
            game(5, 1, None, 60.0, 0.1, status="missing"),
            game(6, 1, 0.50, 70.0, 0.1, agrees=False),
            game(7, 1, 0.50, 80.0, 0.1, agrees=None),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def analysis(games):
    scored = with_scores(eligible(games))
    label = quantile_label(scored["pregame_volume"], quartile_edges(scored))
    return scored.withColumn("volume_quartile", label).cache()


def test_only_usable_quotes_are_eligible(analysis):
    assert sorted(r["game_id"] for r in analysis.collect()) == ["g0", "g1", "g2", "g3"]


def test_quartiles_close_on_the_right(spark, analysis):
    # Edges of 10, 20, 30, 40 are 10, 17.5, 25, 32.5 and 40.
    labels = {r["pregame_volume"]: r["volume_quartile"] for r in analysis.collect()}
    assert labels == {10.0: "Q1 lowest", 20.0: "Q2", 30.0: "Q3", 40.0: "Q4 highest"}
    ties = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (9.0,), (None,)], "pregame_volume double")
    tied = ties.select("pregame_volume", quantile_label(ties["pregame_volume"], quartile_edges(ties)).alias("q")).collect()
    assert {r["pregame_volume"]: r["q"] for r in tied} == {5.0: "Insufficient variation", 9.0: "Insufficient variation", None: None}


def test_calibration(spark, analysis):
    bins = {r["probability_bin"]: r for r in calibration_table(analysis).collect()}
    assert sorted(bins) == [3, 7]
    assert (bins[7]["n"], bins[7]["mean_forecast"], bins[7]["observed_rate"]) == (2, pytest.approx(0.735), 0.5)
    assert (bins[7]["gap"], bins[3]["gap"]) == (pytest.approx(-0.235), pytest.approx(0.17))
    assert bins[7]["brier"] == pytest.approx((0.25**2 + 0.72**2) / 2)
    error = calibration_error(calibration_table(analysis)).first()
    assert (error["ece"], error["n_games"]) == (pytest.approx(0.2025), 4)
    counts = {r["probability_bin"]: (r["home_losses"], r["home_wins"]) for r in outcome_histogram(spark, analysis).collect()}
    assert len(counts) == 10 and (counts[3], counts[7], counts[0]) == ((1, 1), (1, 1), (0, 0))


def test_overview_volume_and_trend(analysis):
    whole = market_overview(analysis).first()
    assert (whole["games"], whole["accuracy"], whole["base_rate"], whole["median_lead"]) == (4, 0.5, 0.5, 20.0)
    assert (whole["mean_forecast"], whole["ece"]) == (pytest.approx(0.5325), pytest.approx(0.2025))
    leagues = {r["league"]: (r["games"], r["accuracy"]) for r in market_overview_by_league(analysis).collect()}
    assert leagues == {"A": (2, 0.5), "B": (2, 0.5)}
    volume = {r["volume_quartile"]: (r["n"], r["median_volume"], r["accuracy"]) for r in accuracy_by_volume(analysis).collect()}
    assert volume["Q1 lowest"] == (1, 10.0, 1.0) and volume["Q2"] == (1, 20.0, 0.0)
    # Deviations of x are -.3, -.1, .1, .3 and their squares sum to .2; products with y sum to -.161.
    trend = form_trend(analysis).first()
    assert (trend["n"], trend["slope"], trend["x_limit"]) == (4, pytest.approx(-0.805), 10.0)
    assert trend["intercept"] == pytest.approx(0.5325 + 0.805 * 0.3)


def test_profiles(games, analysis):
    volume = numeric_summary(games, ("pregame_volume",)).first()
    assert (volume["count"], volume["mean"], volume["min"], volume["max"]) == (8, 45.0, 10.0, 80.0)
    counts = {r["value"]: r["n"] for r in category_counts(games, ("settlement_agrees",)).collect()}
    assert counts == {"true": 6, "false": 1, None: 1}
    missing = {r[0]: (r[1], r[2]) for r in missingness(games, ("market_prob", "recent_win_pct_5_diff", "game_id")).collect()}
    assert missing == {"market_prob": (1, 12.5), "recent_win_pct_5_diff": (1, 12.5), "game_id": (0, 0.0)}
    assert [r["game_id"] for r in largest_errors(analysis, 2).orderBy("rank").collect()] == ["g1", "g2"]


def test_settlement_rounds_half_to_even(spark):
    rows = spark.createDataFrame([(0.5, 0), (1.0, 0), (None, 1)], "settlement_value double, home_win int")
    got = [(r["market_home_win"], r["settlement_agrees"]) for r in settlement_columns(rows).collect()]
    assert got == [(0, True), (1, False), (None, None)]
