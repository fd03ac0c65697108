"""Model-data gates, chronological split, preprocessing, metrics and the backtest."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from edgecast.operators.backtest import backtest_summary, edge_positions
from edgecast.operators.metrics import classification_metrics
from edgecast.operators.preprocess import fit_preprocessor, standardize_long
from edgecast.operators.quality import clean_model_rows, cleaning_audit, enforce_schema
from edgecast.operators.splits import chronological_split

MODEL_SCHEMA = (
    "game_id string, ticker string, game_date date, tipoff_time_utc timestamp, home_win int, quote_status string, "
    "market_prob double, yes_bid double, yes_ask double, minutes_before_tip double, settlement_agrees boolean, "
    "home_back_to_back int, away_back_to_back int, recent_win_pct_5_diff double, recent_win_pct_10_diff double, "
    "recent_point_diff_5_diff double, recent_point_diff_10_diff double, rest_diff double, elo_diff double"
)


def season(days=25, per_day=2):
    """Games made up for these tests: strengths repeat every five games, and every seventh is an upset."""
    strengths = (9, -4, 2, -7, 5)
    rows = []
    for i in range(days * per_day):
        day = dt.date(2026, 1, 3) + dt.timedelta(days=i // per_day)
        edge = strengths[i % 5]
        won = int((edge > 0) != (i % 7 == 6))
        price = 0.5 + edge / 25
        rows.append(
            (f"S{i}", f"HOME-{i}", day, dt.datetime.combine(day, dt.time(1 + i % per_day)), won, "available",
             price, price - 0.02, price + 0.03, 22.0, True, int(i % 4 == 0), int(i % 6 == 0),
             edge / 20, edge / 30, float(edge), edge - 1.5, float(i % 5 - 2), edge * 11.0)
        )
    return rows


def changed(row, **values):
    """A game with some of its columns replaced."""
    names = [column.split()[0] for column in MODEL_SCHEMA.split(", ")]
    return tuple(values.get(name, value) for name, value in zip(names, row))


def test_each_gate_counts_the_rows_it_stops(spark):
    games = season(days=5)
    games[0] = changed(games[0], home_win=None)
    games[3] = changed(games[3], yes_bid=0.2, yes_ask=0.7)
    games[4] = changed(games[4], minutes_before_tip=3.0)
    games[7] = changed(games[7], settlement_agrees=False)
    games.append(games[9])
    df = spark.createDataFrame(games, MODEL_SCHEMA)
    assert sorted(r["game_id"] for r in clean_model_rows(df).collect()) == ["S1", "S2", "S5", "S6", "S8", "S9"]
    audit = cleaning_audit(df).first().asDict()
    assert {k: audit[k] for k in ("input_rows", "invalid_key_or_label", "invalid_quote", "wide_spread", "bad_timing", "settlement_disagrees")} == {
        "input_rows": 11, "invalid_key_or_label": 1, "invalid_quote": 0, "wide_spread": 1, "bad_timing": 1, "settlement_disagrees": 1,
    }
    assert (audit["duplicate_rows"], audit["duplicates_removed"], audit["output_rows"]) == (2, 1, 6)


def test_schema_turns_impossible_numbers_to_null_and_names_missing_columns(spark):
    df = spark.createDataFrame(season(days=1), MODEL_SCHEMA)
    odd = df.withColumn("minutes_before_tip", F.lit(float("nan"))).withColumn("home_win", F.lit(0.9))
    row = enforce_schema(odd).first()
    assert row["minutes_before_tip"] is None and row["home_win"] is None
    with pytest.raises(ValueError, match="home_back_to_back"):
        enforce_schema(df.drop("home_back_to_back"))


def test_every_number_and_flag_is_coerced(spark):
    df = spark.createDataFrame(season(days=1)[:1], MODEL_SCHEMA)
    text = df.select(*[F.lit("n/a").alias(c) if c not in ("game_id", "ticker", "settlement_agrees") else F.col(c).cast("string") for c in df.columns])
    row = enforce_schema(text).first().asDict()
    assert row.pop("settlement_agrees") is True
    assert {name for name, value in row.items() if value is not None} == {"game_id", "ticker", "tipoff_time_utc", "quote_status"}
    with pytest.raises(ValueError, match="spread limit"):
        clean_model_rows(df, max_spread=1.5)


def test_games_chained_by_either_key_are_duplicates(spark):
    first, second, third = season(days=2)[:3]
    rows = [changed(first, game_id="x", ticker="p"), changed(second, game_id="x", ticker="q"), changed(third, game_id="z", ticker="q")]
    df = spark.createDataFrame(rows, MODEL_SCHEMA)
    assert cleaning_audit(df).first()["duplicate_rows"] == 3
    assert clean_model_rows(df).count() == 2


def test_split_never_divides_a_date(spark):
    out = chronological_split(spark.createDataFrame(season(), MODEL_SCHEMA))
    dates = {r["split"]: (r["n"], str(r["a"]), str(r["b"])) for r in out.groupBy("split").agg(F.count("*").alias("n"), F.min("game_date").alias("a"), F.max("game_date").alias("b")).collect()}
    assert dates == {
        "train": (30, "2026-01-03", "2026-01-17"), "validation": (10, "2026-01-18", "2026-01-22"), "test": (10, "2026-01-23", "2026-01-27"),
    }


def test_split_on_one_date_fails(spark):
    with pytest.raises(Exception):
        chronological_split(spark.createDataFrame(season(days=1, per_day=9), MODEL_SCHEMA)).collect()


def test_preprocessor_median_mean_and_population_scale(spark):
    train = spark.createDataFrame([(2.0, 7.0), (8.0, 7.0), (None, 7.0), (11.0, 7.0)], "gap double, flat double")
    fitted = fit_preprocessor(train, ("gap", "flat"))
    stats = {r["feature"]: r for r in fitted.collect()}
    assert (stats["gap"]["median"], stats["gap"]["mean"]) == (8.0, 7.25)
    assert stats["gap"]["scale"] == pytest.approx(math.sqrt(10.6875))
    assert stats["flat"]["scale"] == 1.0
    rows = spark.createDataFrame([("u", None, 9.0)], "game_id string, gap double, flat double")
    values = {r["feature"]: r["value"] for r in standardize_long(rows, fitted, features=("gap", "flat")).collect()}
    assert values == {"gap": pytest.approx(0.75 / math.sqrt(10.6875)), "flat": 2.0}


def test_classification_metrics_by_hand(spark):
    rows = spark.createDataFrame([("a", 1, 0.6), ("a", 0, 0.7), ("a", 0, 0.2)], "group string, y int, p double")
    m = classification_metrics(rows).first()
    assert (m["n"], m["accuracy"], m["brier"]) == (3, pytest.approx(2 / 3), pytest.approx(0.23))
    assert m["log_loss"] == pytest.approx(-math.log(0.6 * 0.3 * 0.8) / 3)


def test_classification_metrics_need_rows(spark):
    with pytest.raises(Exception, match="at least one row"):
        classification_metrics(spark.createDataFrame([], "group string, y int, p double")).collect()


def test_classification_metrics_rejects_bad_labels(spark):
    rows = spark.createDataFrame([("m", 2, 0.1)], "group string, y int, p double")
    with pytest.raises(Exception):
        classification_metrics(rows).collect()


BT_SCHEMA = "game_id string, game_date date, yes_bid double, yes_ask double, home_win int, p double"


def test_edge_positions_by_hand(spark):
    rows = spark.createDataFrame(
        [
            ("k", dt.date(2026, 2, 5), 0.52, 0.55, 1, 0.80),
            ("l", dt.date(2026, 2, 6), 0.62, 0.66, 0, 0.40),
            ("m", dt.date(2026, 2, 9), 0.48, 0.50, 0, 0.90),
        ],
        BT_SCHEMA,
    )
    trades = {r["game_id"]: r for r in edge_positions(rows, "p", (0.10,)).collect()}
    assert [(trades[k]["side"], round(trades[k]["purchase_price"], 6)) for k in "klm"] == [("home_yes", 0.55), ("home_no", 0.38), ("home_yes", 0.5)]
    assert [trades[k]["profit"] for k in "klm"] == pytest.approx([0.43, 0.60, -0.52])
    assert [trades[k]["cumulative_profit"] for k in "klm"] == pytest.approx([0.43, 1.03, 0.51])
    summary = backtest_summary(spark, edge_positions(rows, "p", (0.10,)), (0.10,)).first()
    assert (summary["positions"], summary["wins"], summary["cost"]) == (3, 2, pytest.approx(1.49))


def test_edge_just_below_threshold_takes_no_position(spark):
    rows = spark.createDataFrame([("a", dt.date(2026, 1, 1), 0.49, 0.5, 1, 0.6)], BT_SCHEMA)
    trades = edge_positions(rows, "p", (0.10,))
    assert trades.count() == 0
    summary = backtest_summary(spark, trades, (0.10,)).first()
    assert summary["positions"] == 0 and summary["win_rate"] is None and summary["roi"] is None


def newton_logistic(x, y, l2):
    """Minimize the summed log loss plus (l2/2)|w|^2 (intercept unpenalized) by Newton steps."""
    import numpy as np

    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    penalty = np.eye(xb.shape[1]) * l2
    penalty[0, 0] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + penalty @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


@pytest.mark.parametrize("l2", [0.0, 1.0, 10.0])
def test_logistic_regression_matches_summed_objective(spark, l2):
    import numpy as np

    from edgecast.operators.models import assemble, fit_family

    rng = np.random.default_rng(7)
    x = rng.normal(size=(120, 3))
    y = (x @ np.array([1.0, -0.5, 0.25]) + rng.normal(size=120) > 0).astype(float)
    rows = spark.createDataFrame(
        [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)], "a double, b double, c double, home_win int"
    )
    model = fit_family("logistic_regression", assemble(rows, ("a", "b", "c")), {"l2_penalty": l2})
    want = newton_logistic(x, y, l2)
    assert model.intercept == pytest.approx(want[0], abs=1e-6)
    assert list(model.coefficients.toArray()) == pytest.approx(list(want[1:]), abs=1e-6)


def test_selection_and_holdout_score_test_rows_only(spark):
    from edgecast.operators.models import holdout_scores, select_model_families

    df = spark.createDataFrame(season(), MODEL_SCHEMA).withColumn(
        "back_to_back_diff", (F.col("home_back_to_back") - F.col("away_back_to_back")).cast("double")
    )
    rows = chronological_split(df)
    grids = {
        "logistic_regression": ({"l2_penalty": 0.0}, {"l2_penalty": 1.0}),
        "random_forest": ({"n_estimators": 5, "max_depth": 2, "min_samples_leaf": 2},),
        "gradient_boosting": ({"n_estimators": 5, "max_depth": 1, "learning_rate": 0.1, "min_samples_leaf": 2},),
    }
    selection = select_model_families(rows.where("split = 'train'"), rows.where("split = 'validation'"), grids)
    assert [(r["family"], r["candidate"]) for r in selection.tuning] == [
        ("logistic_regression", 0), ("logistic_regression", 1), ("random_forest", 0), ("gradient_boosting", 0)
    ]
    assert selection.selected_family in ("logistic_regression", "random_forest", "gradient_boosting")
    again = select_model_families(rows.where("split = 'train'"), rows.where("split = 'validation'"), grids)
    assert [r["brier"] for r in again.tuning] == pytest.approx([r["brier"] for r in selection.tuning])
    scored, summaries = holdout_scores(rows, selection)
    assert scored.count() == 10
    assert {s["family"] for s in summaries} == {"logistic_regression", "random_forest", "gradient_boosting"}
    for family in ("logistic_regression", "random_forest", "gradient_boosting"):
        probs = [r[0] for r in scored.select(f"{family}_probability").collect()]
        assert all(0.0 <= p <= 1.0 for p in probs)
    assert [s["n_trees"] for s in summaries if s["family"] == "random_forest"] == [5]


def test_training_refuses_empty_and_other_labels(spark):
    from edgecast.operators.models import assemble, fit_family

    rows = spark.createDataFrame([(0.5, 0), (0.1, 2)], "a double, home_win int")
    tree = {"n_estimators": 2, "max_depth": 1, "min_samples_leaf": 1}
    with pytest.raises(ValueError, match="0 or 1"):
        fit_family("random_forest", assemble(rows, ("a",)), tree)
    with pytest.raises(ValueError, match="empty"):
        fit_family("random_forest", assemble(rows.where("a > 1"), ("a",)), tree)


def test_first_stages_of_an_ensemble_are_the_smaller_ensemble(spark):
    from edgecast.config import MODEL_FEATURES
    from edgecast.operators.models import assemble, fit_family, predict, predict_by_first_stages

    train = assemble(clean_model_rows(spark.createDataFrame(season(), MODEL_SCHEMA)), MODEL_FEATURES).cache()
    params = {"max_depth": 2, "learning_rate": 0.1, "min_samples_leaf": 3}
    large, small = (fit_family("gradient_boosting", train, {**params, "n_estimators": n}) for n in (8, 4))
    staged = {r["ticker"]: r["probability_home"] for r in predict_by_first_stages(large, train, 4).collect()}
    whole = {r["ticker"]: r["probability_home"] for r in predict(small, train).collect()}
    assert len(set(whole.values())) > 2 and staged == pytest.approx(whole, abs=1e-12)
