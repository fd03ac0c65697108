"""Forecast jobs: games to come, months replayed one by one, lead times, and tests against chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import ELO_HOME_ADVANTAGE, ELO_SCALE, MODEL_FEATURES, materialize
from edgecast.functions.scoring import clip_probability
from edgecast.operators.backtest import elo_expectation
from edgecast.operators.features import feature_table
from edgecast.operators.forecasts import accuracy_by_lead, lead_over_market, walk_forward
from edgecast.operators.locked_profit import locked_profits
from edgecast.operators.metrics import classification_metrics
from edgecast.operators.models import FAMILIES, FITTED_LOGISTIC, fit_logistic, logistic_probability
from edgecast.operators.quotes import prices_by_lead
from edgecast.operators.rating_tuning import rated_forecasts
from edgecast.operators.schedule import SCHEDULE_COLUMNS, upcoming_games, with_game_ids, with_schedule_row
from edgecast.plans.collection import Collection
from edgecast.plans.market import MarketAnalysis
from edgecast.plans.model import ModelBacktest
from edgecast.sources.schedule_pages import schedule_table_rows

LEAD_MINUTES = (15, 60, 180, 360, 720)


def upcoming_features(finished: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Pregame features of the ``upcoming`` games from the ``finished`` ones before each (clean schedule rows)."""
    games = materialize(with_schedule_row(with_game_ids(finished.select(*SCHEDULE_COLUMNS).unionByName(upcoming))))
    to_come = games.where(F.col("home_win").isNull()).select("league", "schedule_row", "tipoff_time_utc")
    features = feature_table(games).join(to_come, ["league", "schedule_row"])
    return features.withColumn("back_to_back_diff", F.col("home_back_to_back") - F.col("away_back_to_back"))


def upcoming_forecasts(spark: SparkSession, base: str, l2_penalty: float = 1.0) -> DataFrame:
    """Home-win probability of every listed game still to be played, by rating and by a model of all past games."""
    job = ModelBacktest(spark, base)
    fitted = spark.createDataFrame([fit_logistic(job.clean_rows, l2_penalty, job.model_features)], FITTED_LOGISTIC)
    upcoming = upcoming_games(schedule_table_rows(job.schedule_pages), job.aliases, job.schedule)
    rated = elo_expectation(F.col("home_elo"), F.col("away_elo"), ELO_HOME_ADVANTAGE, ELO_SCALE)
    games = upcoming_features(job.schedule, upcoming).withColumn("model", fitted.select(F.struct("*")).scalar())
    return games.select("*", "model.*").select(
        "league",
        "game_date",
        "away_team",
        "home_team",
        "tipoff_time_utc",
        "elo_diff",
        rated.alias("elo_probability"),
        logistic_probability(job.model_features).alias("model_probability"),
        "training_rows",
    )


def walk_forward_evaluation(spark: SparkSession, base: str, l2_penalty: float = 1.0) -> DataFrame:
    """The model retrained month by month on all earlier games, against the market."""
    job = ModelBacktest(spark, base)
    return walk_forward(job.clean_rows, l2_penalty, job.model_features)


def forecast_by_lead_time(spark: SparkSession, base: str, leads: tuple[int, ...] = LEAD_MINUTES) -> DataFrame:
    """Quality of the market price at several leads before tipoff, on the same games."""
    job = MarketAnalysis(spark, base)
    games = job.analysis.select("ticker", "tipoff_time_utc", "home_win")
    return accuracy_by_lead(prices_by_lead(job.typed_feed, games, leads, deduplicate=True), leads)


def locked_profit_scan(spark: SparkSession, base: str) -> DataFrame:
    """Minutes at which both sides of a game cost less than the sure payout, fees included."""
    job = Collection(spark, base)
    return locked_profits(job.contracts, job.candles)


def forecast_significance(spark: SparkSession, base: str) -> DataFrame:
    """Whether each forecast's lead or lag against the market in the test period is more than chance."""
    rated = elo_expectation(F.col("home_elo"), F.col("away_elo"), ELO_HOME_ADVANTAGE, ELO_SCALE)
    forecasts = {family: F.col(f"{family}_probability") for family in FAMILIES} | {"elo": rated}
    each = F.array(*[F.struct(F.lit(name).alias("forecast"), p.alias("p")) for name, p in forecasts.items()])
    scores = ModelBacktest(spark, base).test_scores
    return lead_over_market(scores.select("game_date", "home_win", "market_prob", F.inline(each)))


MARKET_CLIP = 0.001
UPDATE_SIZES = (10.0, 20.0, 30.0, 40.0)
HOME_ADVANTAGES = (0.0, 50.0, 100.0, 150.0)


def combined_forecasts(rows: DataFrame, l2_penalty: float = 1.0, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Test-period metrics of the market price, of the price recalibrated, and of price, form and ratings together.

    ``rows`` are clean model rows with their ``split``. Models are fitted on all rows before the test period.
    """
    q = clip_probability(F.col("market_prob"), MARKET_CLIP)
    rows = rows.withColumn("market_log_odds", F.log(q / (1 - q)))
    fit_rows, scored = rows.where("split <> 'test'"), rows.where("split = 'test'")
    forecasts = [F.struct(F.lit("market").alias("forecast"), F.col("market_prob").alias("p"))]
    for name, used in (("market_recalibrated", ("market_log_odds",)), ("market_and_form", ("market_log_odds", *features))):
        fitted = rows.sparkSession.createDataFrame([fit_logistic(fit_rows, l2_penalty, used)], FITTED_LOGISTIC)
        scored = scored.withColumn("model", fitted.select(F.struct("*")).scalar()).select("*", "model.*")
        scored = scored.withColumn(name, logistic_probability(used)).drop("model", *fitted.columns)
        forecasts.append(F.struct(F.lit(name).alias("forecast"), F.col(name).alias("p")))
    return classification_metrics(scored.select(F.col("home_win").alias("y"), F.inline(F.array(*forecasts))), group="forecast")


def market_combined_forecast(spark: SparkSession, base: str, l2_penalty: float = 1.0) -> DataFrame:
    """Whether team form and ratings add anything to the market price."""
    job = ModelBacktest(spark, base)
    return combined_forecasts(job.split_rows, l2_penalty, job.model_features)


def tuned_ratings(games: DataFrame, rows: DataFrame, settings: list[tuple[float, float]]) -> DataFrame:
    """Validation and test metrics of every rating setting (``k``, ``home_advantage``), and which one the validation games select.

    ``games`` are all schedule rows, ``rows`` the clean model rows with their ``split`` and ``schedule_row``.
    """
    forecasts = rated_forecasts(games, settings)
    scored = rows.select("league", "schedule_row", "split", F.col("home_win").alias("y")).join(forecasts, ["league", "schedule_row"])
    scored = materialize(scored.select("split", "y", F.posexplode("forecasts").alias("setting", "p")))
    result = rows.sparkSession.createDataFrame([(i, *map(float, x)) for i, x in enumerate(settings)], "setting int, k double, home_advantage double")
    for split in ("validation", "test"):
        metrics = classification_metrics(scored.where(F.col("split") == split), group="setting")
        result = result.join(metrics.select("setting", *[F.col(c).alias(f"{split}_{c}") for c in ("brier", "log_loss")]), "setting")
    result = materialize(result.drop("setting"))
    order = F.struct("validation_brier", "validation_log_loss", "k", "home_advantage")
    best = result.agg(F.min(order)).scalar()
    return result.withColumn("selected", order == best)


def rating_tuning(
    spark: SparkSession, base: str, update_sizes: tuple[float, ...] = UPDATE_SIZES, home_advantages: tuple[float, ...] = HOME_ADVANTAGES
) -> DataFrame:
    """Choose the update size and home advantage of the ratings on validation games, and score every choice on later games."""
    job = ModelBacktest(spark, base)
    return tuned_ratings(job.games, job.split_rows, [(k, advantage) for k in update_sizes for advantage in home_advantages])
