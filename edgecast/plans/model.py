"""Model job: clean the analysis rows, split them by date, select a classifier
family on the validation period, refit on train plus validation, score the
test period and backtest fee-aware edge trades.

The cleaned and split rows are materialized once (checkpointed into the
session's checkpoint folder when one is set), because model selection runs
one small Spark job per candidate over them. Everything else stays lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import (
    EDGE_THRESHOLDS,
    ELO_HOME_ADVANTAGE,
    ELO_SCALE,
    MODEL_FEATURES,
    MODEL_LOG_LOSS_EPS,
    TAKER_FEE_RATE,
    materialize,
)
from edgecast.operators.backtest import backtest_summary, edge_positions, elo_expectation
from edgecast.operators.metrics import classification_metrics
from edgecast.operators.models import (
    FAMILIES,
    assemble,
    default_grids,
    fit_family,
    holdout_scores,
    model_summary_row,
    predict,
    select_model_families,
    tuning_frame,
)
from edgecast.operators.preprocess import fit_preprocessor, standardize_long, standardize_wide
from edgecast.operators.quality import cleaning_audit, clean_model_rows, enforce_schema
from edgecast.operators.splits import chronological_split, split_summary
from edgecast.plans.market import MarketAnalysis

MODEL_ROW_COLUMNS = (
    "game_id",
    "ticker",
    "game_date",
    "home_win",
    "market_prob",
    "yes_bid",
    "yes_ask",
    "back_to_back_diff",
)

class ModelBacktest(MarketAnalysis):
    """Market analysis extended with model selection, holdout scoring and the backtest."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        *,
        grids: dict | None = None,
        thresholds: tuple[float, ...] = EDGE_THRESHOLDS,
        fee_rate: float = TAKER_FEE_RATE,
        features: tuple[str, ...] = MODEL_FEATURES,
        **kwargs,
    ) -> None:
        super().__init__(spark, base, **kwargs)
        self.grids = grids if grids is not None else default_grids()
        self.thresholds = thresholds
        self.fee_rate = fee_rate
        self.model_features = features

    # Cleaning and split ------------------------------------------------------
    @cached_property
    def model_input(self) -> DataFrame:
        return enforce_schema(self.analysis_full)

    @cached_property
    def clean_rows(self) -> DataFrame:
        """Rows passing the five gates, one per game and ticker (materialized)."""
        return materialize(clean_model_rows(self.model_input))

    @cached_property
    def audit(self) -> DataFrame:
        return cleaning_audit(self.model_input)

    @cached_property
    def split_rows(self) -> DataFrame:
        """Clean rows labelled train, validation or test (materialized)."""
        return materialize(chronological_split(self.clean_rows))

    def period(self, name: str) -> DataFrame:
        return self.split_rows.where(F.col("split") == name)

    @cached_property
    def preprocessor(self) -> DataFrame:
        return fit_preprocessor(self.period("train"), self.model_features)

    @cached_property
    def standardized(self) -> DataFrame:
        return standardize_long(self.split_rows, self.preprocessor, features=self.model_features)

    # Selection and holdout ---------------------------------------------------
    @cached_property
    def selection(self):
        return select_model_families(
            self.period("train"), self.period("validation"), self.grids, self.model_features
        )

    @cached_property
    def tuning(self) -> DataFrame:
        return tuning_frame(self.spark, self.selection)

    @cached_property
    def _holdout(self):
        return holdout_scores(self.split_rows, self.selection, self.model_features)

    @cached_property
    def test_scores(self) -> DataFrame:
        """Test rows with one probability column per family and the selected one."""
        scored, _ = self._holdout
        chosen = f"{self.selection.selected_family}_probability"
        return scored.withColumn("selected_model_probability", F.col(chosen))

    @cached_property
    def summaries(self) -> DataFrame:
        _, rows = self._holdout
        data = [
            (
                r["family"],
                r["family"] == self.selection.selected_family,
                {k: float(v) for k, v in r["parameters"].items()},
                int(r["training_rows"]),
                r["intercept"],
                r["coefficients"],
                r["n_trees"],
            )
            for r in rows
        ]
        schema = (
            "family string, selected boolean, parameters map<string,double>, training_rows bigint, "
            "intercept double, coefficients map<string,double>, n_trees int"
        )
        return self.spark.createDataFrame(data, schema)

    @cached_property
    def holdout_metrics(self) -> DataFrame:
        """Test-period accuracy, Brier score and log loss of every family and of the market."""
        families = [f for f in FAMILIES if f"{f}_probability" in self.test_scores.columns]
        forecasts = [F.struct(F.lit(f).alias("group"), F.col(f"{f}_probability").alias("p")) for f in families]
        forecasts.append(F.struct(F.lit("market").alias("group"), F.col("market_prob").alias("p")))
        long = self.test_scores.select(F.explode(F.array(*forecasts)).alias("f"), F.col("home_win").alias("y"))
        metrics = classification_metrics(long.select("f.group", "y", "f.p"), eps=MODEL_LOG_LOSS_EPS)
        return metrics.withColumn("selected", F.col("group") == F.lit(self.selection.selected_family))

    @cached_property
    def model_vs_market(self) -> DataFrame:
        """Selected model minus market for each test-period metric."""
        m = self.holdout_metrics
        model = m.where(F.col("selected")).select(
            F.col("group").alias("model"), "n", *[F.col(c).alias(f"model_{c}") for c in ("accuracy", "brier", "log_loss")]
        )
        market = m.where(F.col("group") == "market").select(
            F.struct(*[F.col(c).alias(f"market_{c}") for c in ("accuracy", "brier", "log_loss")]).alias("m")
        ).scalar()
        joined = model.select("*", *[market.getField(f"market_{c}").alias(f"market_{c}") for c in ("accuracy", "brier", "log_loss")])
        return joined.select(
            "model",
            "n",
            *[F.col(f"model_{c}") for c in ("accuracy", "brier", "log_loss")],
            *[F.col(f"market_{c}") for c in ("accuracy", "brier", "log_loss")],
            *[(F.col(f"model_{c}") - F.col(f"market_{c}")).alias(f"{c}_delta") for c in ("accuracy", "brier", "log_loss")],
        )

    @cached_property
    def model_ready(self) -> DataFrame:
        """Every clean row with its split; family probabilities on test rows only."""
        probs = [c for c in self.test_scores.columns if c.endswith("_probability")]
        scores = self.test_scores.select("game_id", *probs)
        return self.split_rows.join(scores, "game_id", "left")

    # Backtests -----------------------------------------------------------------
    @cached_property
    def trades(self) -> DataFrame:
        """Edge positions of the selected model on the test period."""
        return edge_positions(
            self.test_scores, "selected_model_probability", self.thresholds, self.fee_rate
        )

    @cached_property
    def trade_summary(self) -> DataFrame:
        return backtest_summary(self.spark, self.trades, self.thresholds)

    @cached_property
    def elo_trades(self) -> DataFrame:
        """Edge positions of the Elo expectation against test-period quotes.

        The clean rows carry the pregame ratings of both teams from the feature table.
        """
        rows = self.period("test")
        p = elo_expectation(F.col("home_elo"), F.col("away_elo"), ELO_HOME_ADVANTAGE, ELO_SCALE)
        return edge_positions(rows.withColumn("p", p), "p", self.thresholds, self.fee_rate)

    @cached_property
    def rating_trades(self) -> DataFrame:
        """Edge positions of ``0.5 + elo_diff / 1000`` (clipped to [0, 1]) over all clean rows."""
        p = F.least(F.greatest(F.lit(0.5) + F.col("elo_diff") / F.lit(1000.0), F.lit(0.0)), F.lit(1.0))
        return edge_positions(self.clean_rows.withColumn("p", p), "p", self.thresholds, self.fee_rate)

    def report(self) -> DataFrame:
        """One nested row: audit, splits, tuning, test metrics, summaries and backtest."""

        def packed(df: DataFrame, order: list[str]):
            # Maps are not orderable, so they travel as JSON text inside the sorted sections.
            kinds = dict(df.dtypes)
            cols = [
                F.to_json(F.col(c)).alias(c) if kinds[c].startswith("map") else F.col(c)
                for c in [*order, *[c for c in df.columns if c not in order]]
            ]
            return df.agg(F.array_sort(F.collect_list(F.struct(*cols))).alias("x")).select("x").scalar()

        return self.spark.range(1).select(
            self.audit.select(F.struct("*")).scalar().alias("cleaning_audit"),
            packed(split_summary(self.split_rows), ["split"]).alias("splits"),
            packed(self.tuning, ["family", "candidate"]).alias("tuning"),
            F.lit(self.selection.selected_family).alias("selected_family"),
            packed(self.holdout_metrics, ["group"]).alias("test_metrics"),
            packed(self.model_vs_market, ["model"]).alias("model_vs_market"),
            packed(self.summaries, ["family"]).alias("models"),
            packed(self.trade_summary, ["threshold"]).alias("backtest"),
        )


# Jobs over a folder of stored extracts ------------------------------------------


def _job(spark: SparkSession, base: str, grids: dict | None = None) -> ModelBacktest:
    return ModelBacktest(spark, base, grids=grids)


def model_row_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Analysis rows passing the model gates, one per game and ticker."""
    return _job(spark, base).clean_rows.select(*MODEL_ROW_COLUMNS)


def cleaning_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Funnel counts of the model-data cleaning."""
    return _job(spark, base).audit


def chronological_split_job(spark: SparkSession, base: str) -> DataFrame:
    """Train, validation or test label of every clean row."""
    return _job(spark, base).split_rows.select("game_id", "game_date", "split")


def split_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows and date range per split."""
    return split_summary(_job(spark, base).split_rows)


def fit_preprocessor_job(spark: SparkSession, base: str) -> DataFrame:
    """Median, mean and scale of each model feature from training rows."""
    return _job(spark, base).preprocessor


def standardize_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Standardized feature values of every clean row."""
    return _job(spark, base).standardized


def _train_vectors(job: ModelBacktest) -> DataFrame:
    stats = job.preprocessor
    return assemble(standardize_wide(job.period("train"), stats, job.model_features), job.model_features)


def logistic_regression_fit(spark: SparkSession, base: str, l2_penalty: float = 0.0) -> DataFrame:
    """Coefficients of an L2 logistic regression fitted on the training rows."""
    job = _job(spark, base)
    train = _train_vectors(job)
    model = fit_family("logistic_regression", train, {"l2_penalty": l2_penalty})
    row = model_summary_row("logistic_regression", model, {"l2_penalty": l2_penalty}, job.model_features, 0)
    data = [(f, float(c)) for f, c in row["coefficients"].items()] + [("intercept", float(row["intercept"]))]
    return spark.createDataFrame(data, "feature string, coefficient double")


def _scored_rows(job: ModelBacktest, family: str, params: dict) -> DataFrame:
    stats = job.preprocessor
    model = fit_family(family, _train_vectors(job), params)
    rows = assemble(standardize_wide(job.split_rows, stats, job.model_features), job.model_features)
    scored = predict(model, rows, "probability_home")
    return scored.select("game_id", "split", "home_win", F.col("probability_home").alias("probability"))


def random_forest_fit(spark: SparkSession, base: str) -> DataFrame:
    """A bootstrap forest fitted on training rows, scoring every clean row."""
    params = {"n_estimators": 100, "max_depth": 5, "min_samples_leaf": 8}
    return _scored_rows(_job(spark, base), "random_forest", params)


def gradient_boosting_fit(spark: SparkSession, base: str) -> DataFrame:
    """Boosted shallow trees fitted on training rows, scoring every clean row."""
    params = {"n_estimators": 100, "max_depth": 1, "learning_rate": 0.05, "min_samples_leaf": 10}
    return _scored_rows(_job(spark, base), "gradient_boosting", params)


def regularization_selection(spark: SparkSession, base: str) -> DataFrame:
    """Validation Brier score and log loss of each logistic penalty; the best is selected."""
    job = _job(spark, base, {"logistic_regression": default_grids()["logistic_regression"]})
    rows = [(float(r["parameters"]["l2_penalty"]), r["brier"], r["log_loss"]) for r in job.selection.tuning]
    best = job.selection.best["logistic_regression"]
    data = [(lam, b, ll, lam == float(best["parameters"]["l2_penalty"])) for lam, b, ll in rows]
    return spark.createDataFrame(data, "l2_penalty double, brier double, log_loss double, selected boolean")


def model_family_selection(spark: SparkSession, base: str) -> DataFrame:
    """Validation metrics of every candidate, the best per family and the chosen family flagged."""
    return _job(spark, base).tuning


def holdout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Test-period metrics of each family's refitted best candidate and of the market."""
    return _job(spark, base).holdout_metrics


def model_vs_market(spark: SparkSession, base: str) -> DataFrame:
    """Selected model minus market on the test period."""
    return _job(spark, base).model_vs_market


def model_ready_table(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with split labels and test-period family probabilities."""
    return _job(spark, base).model_ready


def model_summary(spark: SparkSession, base: str) -> DataFrame:
    """Parameters, training rows and coefficients or tree counts of each refitted family."""
    return _job(spark, base).summaries


def model_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Fee-aware edge trades of the selected model on the test period."""
    return _job(spark, base).trades


def model_report(spark: SparkSession, base: str) -> DataFrame:
    """Nested report of the model job."""
    return _job(spark, base).report()


def elo_edge_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Edge trades of the Elo expectation on the test period."""
    return ModelBacktest(spark, base).elo_trades


def market_edge_positions(spark: SparkSession, base: str) -> DataFrame:
    """Edge positions of a fixed rating-based forecast over all clean rows."""
    return ModelBacktest(spark, base).rating_trades


def backtest_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-threshold summary of the Elo edge backtest."""
    job = ModelBacktest(spark, base)
    return backtest_summary(spark, job.elo_trades, job.thresholds)
