"""How forecasts fare against the market: over months, over lead times, and beyond chance."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecast.config import ANALYSIS_LOG_LOSS_EPS, MODEL_FEATURES
from edgecast.functions.scoring import brier, correct_prediction, log_loss
from edgecast.operators.metrics import classification_metrics
from edgecast.operators.models import DEFAULT_PARALLELISM, FITTED_LOGISTIC, fit_logistic, logistic_probability

METRICS = ("accuracy", "brier", "log_loss")


def walk_forward(rows: DataFrame, l2_penalty: float = 1.0, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Per calendar month: a logistic forecast trained on all earlier months, and the market, on its games.

    ``rows`` are clean model rows. Months whose earlier rows lack an outcome or
    any value of a feature are absent. One model per month is fitted, several
    at once; its few parameters are joined to the month's rows, so one job
    scores all months.
    """
    spark = rows.sparkSession
    monthly = rows.withColumn("month", F.trunc("game_date", "month"))
    contents = monthly.groupBy("month").agg(
        F.count_if(F.col("home_win") == 1), F.count_if(F.col("home_win") == 0), *[F.count(f) for f in features]
    )
    trainable, seen = [], [0] * (len(features) + 2)
    for month, *counts in contents.orderBy("month").collect():
        if all(seen):
            trainable.append(month)
        seen = [a + b for a, b in zip(seen, counts)]

    def fitted(month):
        return month, *fit_logistic(monthly.where(F.col("month") < F.lit(month)), l2_penalty, features)

    if not trainable:
        kinds = [f"{by}_{m} double" for by in ("model", "market") for m in METRICS]
        return spark.createDataFrame([], ", ".join(["month date, training_rows bigint, n bigint", *kinds]))
    with ThreadPoolExecutor(DEFAULT_PARALLELISM) as pool:
        models = spark.createDataFrame(list(pool.map(fitted, trainable)), f"month date, {FITTED_LOGISTIC}")
    forecasts = F.array(
        F.struct(F.lit("model").alias("by"), logistic_probability(features).alias("p")),
        F.struct(F.lit("market").alias("by"), F.col("market_prob").alias("p")),
    )
    scored = monthly.join(models, "month").select(
        F.struct("month", "training_rows").alias("period"), F.col("home_win").alias("y"), F.inline(forecasts)
    )
    metrics = classification_metrics(scored.withColumn("group", F.struct("period", "by")))
    of = {by: F.col("group.by") == by for by in ("model", "market")}
    return (
        metrics.groupBy("group.period")
        .agg(
            F.max("n").cast("bigint").alias("n"),
            *[F.max(F.when(of[by], F.col(m))).alias(f"{by}_{m}") for by in of for m in METRICS],
        )
        .select("period.*", "n", *[f"{by}_{m}" for by in of for m in METRICS])
    )


def accuracy_by_lead(games: DataFrame, leads: tuple[int, ...]) -> DataFrame:
    """Per lead: games with a price, and the quality of the price on the games that have one at every lead.

    ``games`` hold ``home_win`` and one ``price_<lead>`` per lead; a price
    outside [0, 1] counts as none. ``mean_move`` is the mean distance from the
    price at the shortest lead. Without a common game the means are null.
    """
    y, last = F.col("home_win"), F.col(f"price_{min(leads)}")
    priced = {lead: F.coalesce(F.col(f"price_{lead}").between(0, 1), F.lit(False)) for lead in leads}
    common = games.withColumn("common", F.forall(F.array(*priced.values()), lambda x: x))

    def mean(value):
        return F.avg(F.when(F.col("common"), value))

    def summary(lead):
        p = F.col(f"price_{lead}")
        return F.struct(
            F.lit(lead).cast("int").alias("lead_minutes"),
            F.count_if(priced[lead]).alias("quoted_games"),
            F.count_if("common").alias("n"),
            mean(p).alias("mean_forecast"),
            mean(correct_prediction(p, y)).alias("accuracy"),
            mean(brier(p, y)).alias("brier"),
            mean(log_loss(p, y, ANALYSIS_LOG_LOSS_EPS)).alias("log_loss"),
            mean(F.abs(p - last)).alias("mean_move"),
        )

    return common.agg(F.array(*[summary(lead) for lead in leads]).alias("leads")).select(F.inline("leads"))


def lead_over_market(rows: DataFrame) -> DataFrame:
    """Per forecast: its mean Brier difference to the market with a 95% interval; below 0 it beats the market.

    ``rows`` hold ``forecast``, ``game_date``, ``home_win``, ``market_prob`` and
    ``p``, one per game and forecast. Games of one date may move together, so
    the error is that of sums per date; with a single date it is null.
    """
    y = F.col("home_win")
    dates = rows.groupBy("forecast", "game_date").agg(
        F.count(F.lit(1)).alias("games"), F.sum(brier(F.col("p"), y) - brier(F.col("market_prob"), y)).alias("total")
    )
    means = dates.groupBy("forecast").agg(
        F.sum("games").alias("n"), F.count(F.lit(1)).alias("n_dates"), (F.sum("total") / F.sum("games")).alias("mean_difference")
    )
    apart = F.sum(F.pow(F.col("total") - F.col("games") * F.col("mean_difference"), 2))
    found = ["forecast", "n", "n_dates", "mean_difference"]
    days = F.col("n_dates")
    error = F.when(days > 1, F.sqrt(days / F.nullif(days - 1, F.lit(0)) * F.col("apart")) / F.col("n"))
    return (
        dates.join(means, "forecast")
        .groupBy(*found)
        .agg(apart.alias("apart"))
        .select(*found, error.alias("std_error"))
        .withColumn("lower_95", F.col("mean_difference") - 1.96 * F.col("std_error"))
        .withColumn("upper_95", F.col("mean_difference") + 1.96 * F.col("std_error"))
        .withColumn("significant", (F.col("lower_95") > 0) | (F.col("upper_95") < 0))
    )
