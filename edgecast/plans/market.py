"""Market analysis job: matched games and schedule to the scored analysis table and its report."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import ELO_HOME_ADVANTAGE, ELO_SCALE, materialize, shared_root
from edgecast.operators import calibration, profiling
from edgecast.operators.analysis import ANALYSIS_COLUMNS, ANALYSIS_SCHEMA, analysis_table
from edgecast.operators.backtest import elo_expectation
from edgecast.operators.features import (
    FEATURE_COLUMNS,
    elo_ratings,
    feature_table,
    rest_days,
    rolling_form,
    team_game_log,
)
from edgecast.operators.metrics import classification_metrics
from edgecast.operators.quality import REQUIRED_COLUMNS, enforce_schema
from edgecast.plans.collection import Collection
from edgecast.sources.files import read_csv, write_csv, written


class MarketAnalysis(Collection):
    """A collection run extended with pregame features and the market analysis."""

    @cached_property
    def elo(self) -> DataFrame:
        """Pregame Elo ratings of every schedule row, keyed by (league, schedule_row)."""
        return elo_ratings(self.games)

    @cached_property
    def features(self) -> DataFrame:
        """Features of every schedule row (quoted or not), keyed by schedule row (materialized,
        so the Elo fold runs once however often the analysis reads the features)."""
        return materialize(feature_table(self.games, elo=self.elo))

    @cached_property
    def team_log(self) -> DataFrame:
        return team_game_log(self.games)

    @cached_property
    def analysis_full(self) -> DataFrame:
        """Eligible, scored games with every matched and feature column (materialized)."""
        return materialize(analysis_table(self.matched_full, self.features))

    @cached_property
    def analysis(self) -> DataFrame:
        """The published analysis table (``ANALYSIS_COLUMNS``)."""
        return self.analysis_full.select(*ANALYSIS_COLUMNS)

    @cached_property
    def calibration(self) -> DataFrame:
        return calibration.calibration_table(self.analysis)


def market_report(job: MarketAnalysis) -> DataFrame:
    """One nested row: overview, calibration, volume quartiles, profiles and largest errors.

    Each section is a small aggregate folded with ``collect_list`` of structs
    in a fixed order, and the report is serializable with ``to_json``.
    """
    a = job.analysis

    def packed(df: DataFrame, order: list[str]):
        return df.agg(F.array_sort(F.collect_list(F.struct(*order, *[c for c in df.columns if c not in order]))).alias("x")).select("x").scalar()

    overview = calibration.market_overview(a).select(F.struct("*").alias("x")).scalar()
    spark = a.sparkSession
    return spark.range(1).select(
        F.lit(len(a.columns)).alias("analysis_columns"),
        overview.alias("overview"),
        packed(job.calibration, ["probability_bin"]).alias("calibration"),
        packed(calibration.accuracy_by_volume(a), ["quartile_order"]).alias("volume_quartiles"),
        packed(calibration.outcome_histogram(spark, a), ["probability_bin"]).alias("outcome_histogram"),
        calibration.form_trend(a).select(F.struct("*")).scalar().alias("form_trend"),
        packed(profiling.numeric_summary(a), ["column_name"]).alias("numeric_summary"),
        packed(profiling.category_counts(a), ["column_name", "value"]).alias("category_counts"),
        packed(profiling.missingness(a), ["column_name"]).alias("missingness"),
        packed(profiling.largest_errors(a), ["rank"]).alias("largest_errors"),
    )


# Jobs over a folder of stored extracts ------------------------------------------


def feature_table_job(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """Leakage-safe pregame features of every schedule game; written to ``output_path`` if given."""
    return written(MarketAnalysis(spark, base).features.select(*FEATURE_COLUMNS), output_path)


def team_game_log_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per team per schedule game."""
    return MarketAnalysis(spark, base).team_log.select(
        "league", "team", "game_id", "game_date", "side", "won", "margin", "game_no"
    )


def rolling_form_job(spark: SparkSession, base: str) -> DataFrame:
    """Win rate and mean margin over each team's previous 5 and 10 games."""
    return rolling_form(MarketAnalysis(spark, base).team_log).select(
        "league", "team", "game_no", "game_id", "win_pct_5", "point_diff_5", "win_pct_10", "point_diff_10"
    )


def rest_days_job(spark: SparkSession, base: str) -> DataFrame:
    """Days of rest and back-to-back flag of each team before each game."""
    return rest_days(MarketAnalysis(spark, base).team_log).select(
        "league", "team", "game_no", "game_id", "rest_days", "back_to_back"
    )


def elo_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    """Pregame ratings of both teams of every game, per league."""
    return MarketAnalysis(spark, base).elo.select("league", "game_id", "source_url", "home_elo", "away_elo", "elo_diff")


def analysis_table_job(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """Eligible matched games with features, scores, bin and volume quartile; written to ``output_path`` if given."""
    return written(MarketAnalysis(spark, base).analysis, output_path)


def load_game_table(spark: SparkSession, path: str) -> DataFrame:
    """Games for modelling from CSV files, typed as in the analysis table.

    Fails with the names of all missing columns that modelling needs; others are null. Text that is no number or date gives null,
    and a settlement agrees only where the text is 'true' in any case.
    """
    needed = tuple(name for name in REQUIRED_COLUMNS if name in ANALYSIS_COLUMNS)
    return enforce_schema(read_csv(spark, path, ANALYSIS_SCHEMA, needed), needed)


def game_table_import(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """Hand the analysis table over as CSV files in ``output_path`` and load it back, typed for modelling.

    The default folder is ``game-table`` in the session's shared folder. A rerun replaces the files, and one that fails leaves them whole.
    """
    path = output_path or f"{shared_root(spark)}/game-table"
    write_csv(MarketAnalysis(spark, base).analysis, path)
    return load_game_table(spark, path)


def calibration_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Market calibration by probability decile."""
    return MarketAnalysis(spark, base).calibration


def calibration_error_job(spark: SparkSession, base: str) -> DataFrame:
    """Expected calibration error of the market."""
    return calibration.calibration_error(MarketAnalysis(spark, base).calibration)


def accuracy_by_volume_job(spark: SparkSession, base: str) -> DataFrame:
    """Market forecast quality per pregame volume quartile."""
    return calibration.accuracy_by_volume(MarketAnalysis(spark, base).analysis)


def outcome_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    """Eligible games by probability bin and outcome, zeros filled."""
    return calibration.outcome_histogram(spark, MarketAnalysis(spark, base).analysis)


def form_trend_job(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of market probability on 5-game form difference."""
    return calibration.form_trend(MarketAnalysis(spark, base).analysis)


def market_overview_job(spark: SparkSession, base: str) -> DataFrame:
    """Headline quality of the market forecast."""
    return calibration.market_overview(MarketAnalysis(spark, base).analysis)


def market_overview_by_league_job(spark: SparkSession, base: str) -> DataFrame:
    """Market accuracy, Brier score and log loss per league."""
    return calibration.market_overview_by_league(MarketAnalysis(spark, base).analysis)


def calibration_by_league_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Calibration gap, Brier score and ECE per league and month."""
    return calibration.calibration_by_league_month(MarketAnalysis(spark, base).analysis)


def approx_volume_quartiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate volume quartile edges of eligible games."""
    return calibration.approx_volume_quartiles(MarketAnalysis(spark, base).analysis)


def numeric_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Seven-number summaries of eight numeric analysis columns."""
    return profiling.numeric_summary(MarketAnalysis(spark, base).analysis)


def category_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Value frequencies of four categorical analysis columns."""
    return profiling.category_counts(MarketAnalysis(spark, base).analysis)


def missingness_job(spark: SparkSession, base: str) -> DataFrame:
    """Null count and percentage of every analysis column."""
    return profiling.missingness(MarketAnalysis(spark, base).analysis)


def largest_errors_job(spark: SparkSession, base: str) -> DataFrame:
    """The six eligible games the market missed by most."""
    return profiling.largest_errors(MarketAnalysis(spark, base).analysis)


def classification_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, Brier score and log loss of the market as one forecast group."""
    a = MarketAnalysis(spark, base).analysis
    rows = a.select(F.lit("market").alias("group"), F.col("home_win").alias("y"), F.col("market_prob").alias("p"))
    return classification_metrics(rows)


def elo_forecast_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """The Elo expectation and the market as forecasts of the same eligible games."""
    rows = MarketAnalysis(spark, base).analysis_full
    p_elo = elo_expectation(F.col("home_elo"), F.col("away_elo"), ELO_HOME_ADVANTAGE, ELO_SCALE)
    both = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("elo").alias("group"), p_elo.alias("p")),
                F.struct(F.lit("market").alias("group"), F.col("market_prob").alias("p")),
            )
        ).alias("f"),
        F.col("home_win").alias("y"),
    ).select("f.group", "y", "f.p")
    return classification_metrics(both)


def market_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Nested report of the market analysis."""
    return market_report(MarketAnalysis(spark, base))
