"""Market calibration and forecast-quality summaries over the analysis table.

Every summary is one aggregate pass (partial aggregation before the
shuffle); small grids such as the ten probability bins are generated with
``spark.range`` and left-joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.functions.scoring import probability_bin_label
from edgecast.operators.analysis import NO_VARIATION, quartile_order
from edgecast.operators.percentiles import exact_percentiles


def calibration_table(analysis: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per non-empty probability bin (and grouping columns): count, mean forecast,
    observed rate, Brier score and gap = observed - forecast."""
    return (
        analysis.where(F.col("probability_bin").isNotNull())
        .groupBy(*by, "probability_bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("market_prob").alias("mean_forecast"),
            F.avg(F.col("home_win").cast("double")).alias("observed_rate"),
            F.avg("brier").alias("brier"),
        )
        .withColumn("gap", F.col("observed_rate") - F.col("mean_forecast"))
        .withColumn("bin_label", probability_bin_label(F.col("probability_bin")))
        .select(*by, "probability_bin", "bin_label", "n", "mean_forecast", "observed_rate", "brier", "gap")
    )


def calibration_error(bins: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Expected calibration error: count-weighted mean absolute gap (null when no bins)."""
    return bins.groupBy(*by).agg(
        F.try_divide(F.sum(F.col("n") * F.abs(F.col("gap"))), F.sum("n").cast("double")).alias("ece"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_games"),
    )


def outcome_histogram(spark: SparkSession, analysis: DataFrame, bins: int = 10) -> DataFrame:
    """Counts of games by probability bin and outcome; every bin present, zeros filled."""
    counts = analysis.groupBy("probability_bin").agg(
        F.count_if(F.col("home_win") == 0).alias("home_losses"),
        F.count_if(F.col("home_win") == 1).alias("home_wins"),
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("probability_bin"))
    return grid.join(counts, "probability_bin", "left").select(
        "probability_bin",
        F.coalesce("home_losses", F.lit(0)).cast("bigint").alias("home_losses"),
        F.coalesce("home_wins", F.lit(0)).cast("bigint").alias("home_wins"),
    )


def accuracy_by_volume(analysis: DataFrame) -> DataFrame:
    """Per volume quartile: count, exact median volume, Brier score and accuracy."""
    rows = analysis.where(F.col("volume_quartile").isNotNull())
    medians = exact_percentiles(rows, {"volume": (F.col("pregame_volume"), (0.5,))}, by=("volume_quartile",))
    return (
        rows.groupBy("volume_quartile")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("brier").alias("brier"),
            F.avg(F.col("correct_prediction").cast("double")).alias("accuracy"),
        )
        .join(medians.select("volume_quartile", F.col("volume")[0].alias("median_volume")), "volume_quartile")
        .withColumn("quartile_order", quartile_order(F.col("volume_quartile")))
        .select("volume_quartile", "quartile_order", "n", "median_volume", "brier", "accuracy")
    )


def form_trend(analysis: DataFrame, x: str = "recent_win_pct_5_diff", y: str = "market_prob") -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over complete pairs, with display limit
    ``max(10, p98(|x|))``. Slope and intercept are null for fewer than 2 pairs or constant x."""
    pairs = analysis.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    p98 = exact_percentiles(pairs, {"x": (F.abs(F.col(x)), (0.98,))}).scalar()[0]
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    ).select(
        "n",
        "slope",
        "intercept",
        F.greatest(F.lit(10.0), F.coalesce(p98, F.lit(10.0))).alias("x_limit"),
    )


def _overview_aggs():
    return [
        F.count(F.lit(1)).alias("games"),
        F.avg(F.col("correct_prediction").cast("double")).alias("accuracy"),
        F.avg("brier").alias("brier"),
        F.avg("log_loss").alias("log_loss"),
        F.avg("market_prob").alias("mean_forecast"),
        F.avg(F.col("home_win").cast("double")).alias("base_rate"),
        F.count_if(F.col("settlement_agrees") == F.lit(False)).alias("settlement_disagreements"),
    ]


def market_overview(analysis: DataFrame) -> DataFrame:
    """Headline accuracy, Brier, log loss, mean forecast, base rate, ECE, median lead
    and settlement disagreements of the market forecast."""
    ece = calibration_error(calibration_table(analysis)).select("ece").scalar()
    median_lead = exact_percentiles(analysis, {"lead": (F.col("minutes_before_tip"), (0.5,))}).scalar()[0]
    return analysis.agg(*_overview_aggs()).select(
        F.col("games").cast("bigint"),
        "accuracy",
        "brier",
        "log_loss",
        "mean_forecast",
        "base_rate",
        ece.alias("ece"),
        median_lead.alias("median_lead"),
        F.col("settlement_disagreements").cast("bigint"),
    )


def market_overview_by_league(analysis: DataFrame) -> DataFrame:
    """Accuracy, Brier score, log loss and base rate of the market per league."""
    return analysis.groupBy("league").agg(*_overview_aggs()).select(
        "league", F.col("games").cast("bigint"), "accuracy", "brier", "log_loss", "base_rate"
    )


def calibration_by_league_month(analysis: DataFrame) -> DataFrame:
    """Per league and calendar month: count, mean forecast, observed rate, gap, Brier and ECE."""
    monthly = analysis.withColumn("month", F.trunc(F.col("game_date"), "month"))
    by = ("league", "month")
    summary = monthly.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("market_prob").alias("mean_forecast"),
        F.avg(F.col("home_win").cast("double")).alias("observed_rate"),
        F.avg("brier").alias("brier"),
    )
    ece = calibration_error(calibration_table(monthly, by), by).select(*by, "ece")
    return summary.join(ece, list(by), "left").select(
        "league",
        "month",
        "n",
        "mean_forecast",
        "observed_rate",
        (F.col("observed_rate") - F.col("mean_forecast")).alias("gap"),
        "brier",
        "ece",
    )


def approx_volume_quartiles(analysis: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate volume quartile edges for very large inputs; min, max and n exact.

    ``percentile_approx`` keeps a bounded sketch per task instead of every
    value, with rank error at most ``1 / accuracy`` of the row count.
    """
    v = F.col("pregame_volume")
    return (
        analysis.where(v.isNotNull())
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(v).alias("q0"),
            F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("q"),
            F.max(v).alias("q4"),
        )
        .select(
            "n",
            "q0",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("q2"),
            F.col("q")[2].alias("q3"),
            "q4",
        )
    )


__all__ = [
    "NO_VARIATION",
    "accuracy_by_volume",
    "approx_volume_quartiles",
    "calibration_by_league_month",
    "calibration_error",
    "calibration_table",
    "form_trend",
    "market_overview",
    "market_overview_by_league",
    "outcome_histogram",
]
