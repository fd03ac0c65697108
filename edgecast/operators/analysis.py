"""Analysis table: eligible matched games with features, forecast scores and bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgecast.config import ANALYSIS_LOG_LOSS_EPS, QUOTE_LEAD_MINUTES
from edgecast.functions.scoring import brier, correct_prediction, log_loss, probability_bin
from edgecast.operators.features import FEATURE_COLUMNS
from edgecast.operators.matching import unique_on
from edgecast.operators.percentiles import exact_percentiles

ANALYSIS_COLUMNS = (
    "game_id",
    "ticker",
    "game_date",
    "home_win",
    "market_prob",
    "minutes_before_tip",
    "pregame_volume",
    "elo_diff",
    "recent_win_pct_5_diff",
    "rest_diff",
    "brier",
    "log_loss",
    "correct_prediction",
    "absolute_error",
    "probability_bin",
    "volume_quartile",
    "league",
    "tipoff_time_utc",
    "yes_bid",
    "yes_ask",
    "settlement_agrees",
    "recent_win_pct_10_diff",
    "recent_point_diff_5_diff",
    "recent_point_diff_10_diff",
    "home_back_to_back",
    "away_back_to_back",
)

# Types of the analysis table, as stored in files without types.
ANALYSIS_SCHEMA = (
    "game_id string, ticker string, game_date date, home_win int, market_prob double, minutes_before_tip double, pregame_volume double, "
    "elo_diff double, recent_win_pct_5_diff double, rest_diff double, brier double, log_loss double, correct_prediction int, "
    "absolute_error double, probability_bin int, volume_quartile string, league string, tipoff_time_utc timestamp, yes_bid double, "
    "yes_ask double, settlement_agrees string, recent_win_pct_10_diff double, recent_point_diff_5_diff double, "
    "recent_point_diff_10_diff double, home_back_to_back int, away_back_to_back int"
)

QUARTILE_LABELS = ("Q1 lowest", "Q2", "Q3", "Q4 highest")
NO_VARIATION = "Insufficient variation"

# Join key of matched games to features: one schedule row.
SCHEDULE_ROW_KEY = ["league", "game_date", "home_team", "away_team", "source_url"]


def attach_features(matched: DataFrame, features: DataFrame) -> DataFrame:
    """One-to-one left join of matched games to features on the schedule row; fails on repeats."""
    feature_cols = [c for c in FEATURE_COLUMNS if c not in SCHEDULE_ROW_KEY]
    right = features.select(*SCHEDULE_ROW_KEY, *feature_cols)
    left = unique_on(matched, SCHEDULE_ROW_KEY, "matched games")
    return left.join(unique_on(right, SCHEDULE_ROW_KEY, "features"), SCHEDULE_ROW_KEY, "left")


def eligible(df: DataFrame, min_lead_minutes: float = QUOTE_LEAD_MINUTES) -> DataFrame:
    """Rows with an available quote, probability in [0, 1], enough lead and agreeing settlement.

    A null in any test rejects the row.
    """
    ok = (
        (F.col("quote_status") == "available")
        & F.col("market_prob").between(0, 1)
        & (F.col("minutes_before_tip") >= min_lead_minutes)
        & (F.col("settlement_agrees") == F.lit(True))
    )
    return df.where(F.coalesce(ok, F.lit(False)))


def with_scores(df: DataFrame, eps: float = ANALYSIS_LOG_LOSS_EPS) -> DataFrame:
    """Add per-row ``brier``, ``log_loss``, ``correct_prediction``, ``absolute_error`` and ``probability_bin``."""
    p, y = F.col("market_prob"), F.col("home_win")
    return (
        df.withColumn("brier", brier(p, y))
        .withColumn("log_loss", log_loss(p, y, eps))
        .withColumn("correct_prediction", correct_prediction(p, y))
        .withColumn("absolute_error", F.abs(p - y))
        .withColumn("probability_bin", probability_bin(p))
    )


def quartile_edges(df: DataFrame, column: str = "pregame_volume", approximate: bool = False) -> Column:
    """Scalar-subquery column holding the five quartile edges of ``column`` (exact by default)."""
    shares = (0.0, 0.25, 0.5, 0.75, 1.0)
    if approximate:
        return df.select(F.percentile_approx(column, F.array(*map(F.lit, shares)), 10000).cast("array<double>")).scalar()
    return exact_percentiles(df, {"edges": (F.col(column), shares)}).scalar()


def quantile_label(value: Column, edges: Column) -> Column:
    """Right-closed quartile label of ``value`` given five ``edges``; lowest edge included.

    When any two edges coincide every row gets 'Insufficient variation'; a null
    value gives null.
    """
    e = [F.element_at(edges, i + 1) for i in range(5)]
    distinct = F.size(F.array_distinct(edges)) == 5
    label = F.when(value <= e[1], F.lit(QUARTILE_LABELS[0]))
    for i in range(1, 4):
        label = label.when(value <= e[i + 1], F.lit(QUARTILE_LABELS[i]))
    return F.when(value.isNull(), F.lit(None).cast("string")).when(~distinct, F.lit(NO_VARIATION)).otherwise(label)


def quartile_order(label: Column) -> Column:
    """1..4 for the quartile labels, 0 for 'Insufficient variation'."""
    order = F.when(label == NO_VARIATION, 0)
    for i, name in enumerate(QUARTILE_LABELS):
        order = order.when(label == name, i + 1)
    return order.cast("int")


def analysis_table(matched_full: DataFrame, features: DataFrame, **kwargs) -> DataFrame:
    """Eligible matched games with features, scores, probability bin and volume quartile.

    Returns every joined column; select ``ANALYSIS_COLUMNS`` for the published table.
    """
    scored = with_scores(eligible(attach_features(matched_full, features), **kwargs))
    edges = quartile_edges(scored)
    return scored.withColumn("volume_quartile", quantile_label(F.col("pregame_volume"), edges))
