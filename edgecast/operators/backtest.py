"""Fee-aware edge backtest over historical quotes.

Each position depends on one row, so the backtest is a set of table
operators: thresholds are exploded onto every row (a handful of literals,
not a join), positions are filtered, and the running profit per threshold
is a window over a small per-(threshold, date) table added back to the rows
of each date, so no task ever sorts all positions of a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgecast.config import EDGE_THRESHOLDS, TAKER_FEE_RATE
from edgecast.functions.scoring import taker_fee

TRADE_COLUMNS = (
    "threshold",
    "game_id",
    "game_date",
    "side",
    "model_probability",
    "purchase_price",
    "model_edge",
    "fee",
    "payout",
    "profit",
    "cumulative_profit",
)


def elo_expectation(home_elo: F.Column, away_elo: F.Column, home_advantage: float = 100.0, scale: float = 400.0):
    """Home win probability implied by two Elo ratings and the home advantage."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -(home_elo + F.lit(home_advantage) - away_elo) / F.lit(scale)))


def edge_positions(
    rows: DataFrame,
    probability: str = "p",
    thresholds: tuple[float, ...] = EDGE_THRESHOLDS,
    fee_rate: float = TAKER_FEE_RATE,
) -> DataFrame:
    """Positions taken where the forecast's edge over the quote reaches each threshold.

    ``rows`` need ``game_id, game_date, yes_bid, yes_ask, home_win`` and the
    forecast column. For each threshold, ``yes_edge = p - ask`` and
    ``no_edge = bid - p``; a position is taken when the larger reaches the
    threshold (doubles, no tolerance). Yes is bought at the ask when
    ``yes_edge >= no_edge``; otherwise No is bought at ``1 - bid``.
    Forecasts or thresholds outside [0, 1] fail the job.
    """
    if any(not (0.0 <= float(t) <= 1.0) for t in thresholds):
        raise ValueError("edge thresholds must lie in [0, 1]")
    p = F.col(probability).cast("double")
    checked = rows.withColumn(
        "__p",
        F.when(p.isNull() | (p < 0) | (p > 1), F.raise_error(F.lit("forecast must lie in [0, 1]"))).otherwise(p),
    )
    bid, ask = F.col("yes_bid"), F.col("yes_ask")
    with_t = checked.withColumn(
        "threshold", F.explode(F.array(*[F.lit(float(t)).cast("double") for t in thresholds]))
    )
    yes_edge = F.col("__p") - ask
    no_edge = bid - F.col("__p")
    buy_yes = yes_edge >= no_edge
    edge = F.greatest(yes_edge, no_edge)
    price = F.when(buy_yes, ask).otherwise(F.lit(1.0) - bid)
    positions = with_t.where(F.coalesce(edge >= F.col("threshold"), F.lit(False))).select(
        "threshold",
        "game_id",
        "game_date",
        F.when(buy_yes, F.lit("home_yes")).otherwise(F.lit("home_no")).alias("side"),
        F.when(buy_yes, F.col("__p")).otherwise(F.lit(1.0) - F.col("__p")).alias("model_probability"),
        price.alias("purchase_price"),
        edge.alias("model_edge"),
        F.when(buy_yes, F.col("home_win")).otherwise(F.lit(1) - F.col("home_win")).cast("int").alias("payout"),
    )
    priced = positions.withColumn("fee", taker_fee(F.col("purchase_price"), 1, fee_rate)).withColumn(
        "profit", F.col("payout") - F.col("purchase_price") - F.col("fee")
    )
    return with_cumulative_profit(priced).select(*TRADE_COLUMNS)


def with_cumulative_profit(positions: DataFrame) -> DataFrame:
    """Running profit per threshold in (game_date, game_id) order.

    Profit is summed per (threshold, date); a running sum over that small
    table gives the profit of earlier dates, and a window within
    (threshold, date) adds the running sum inside the date.
    """
    per_date = positions.groupBy("threshold", "game_date").agg(F.sum("profit").alias("__day"))
    earlier = Window.partitionBy("threshold").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.withColumn("__before", F.coalesce(F.sum("__day").over(earlier), F.lit(0.0))).drop("__day")
    within = Window.partitionBy("threshold", "game_date").orderBy("game_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        positions.withColumn("__in_day", F.sum("profit").over(within))
        .join(offsets, ["threshold", "game_date"], "left")
        .withColumn("cumulative_profit", F.col("__before") + F.col("__in_day"))
        .drop("__before", "__in_day")
    )


def backtest_summary(spark, trades: DataFrame, thresholds: tuple[float, ...] = EDGE_THRESHOLDS) -> DataFrame:
    """Per threshold: positions, wins, win rate, cost with fees, profit and ROI.

    Every threshold is present; one without positions has zero counts and
    sums and null rates. Thresholds are matched on their value rounded to
    eight decimals, an equi-join that tolerates floating-point noise.
    """
    agg = trades.groupBy(F.round(F.col("threshold"), 8).alias("__t")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("payout") == 1).alias("wins"),
        F.sum(F.col("purchase_price") + F.col("fee")).alias("cost"),
        F.sum("profit").alias("profit"),
    )
    grid = spark.createDataFrame([(float(t), round(float(t), 8)) for t in thresholds], "threshold double, __t double")
    joined = grid.join(agg, "__t", "left")
    positions = F.coalesce(F.col("positions"), F.lit(0)).cast("bigint")
    wins = F.coalesce(F.col("wins"), F.lit(0)).cast("bigint")
    cost = F.coalesce(F.col("cost"), F.lit(0.0))
    profit = F.coalesce(F.col("profit"), F.lit(0.0))
    return joined.select(
        "threshold",
        positions.alias("positions"),
        wins.alias("wins"),
        F.try_divide(wins.cast("double"), F.when(positions > 0, positions.cast("double"))).alias("win_rate"),
        cost.alias("cost"),
        profit.alias("profit"),
        F.try_divide(profit, F.when(cost != 0, cost)).alias("roi"),
    )
