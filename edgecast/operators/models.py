"""Classifier families, chronological model selection and holdout evaluation.

The three families are MLlib estimators, so every fit and score is a
distributed job over cached feature vectors; only fitted parameters and
one metrics row per candidate come back to the driver, which loops over
the (small) candidate grids the way MLlib's own tuners do. Selection uses
the chronological validation period, never a random split, so no future
game informs a past choice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import (
    BOOSTING_GRID,
    FOREST_GRID,
    L2_PENALTIES,
    MODEL_FEATURES,
    MODEL_LOG_LOSS_EPS,
    RANDOM_SEED,
)
from edgecast.operators.metrics import classification_metrics
from edgecast.operators.preprocess import fit_preprocessor, standardize_wide

FAMILIES = ("logistic_regression", "random_forest", "gradient_boosting")

# Candidates fitted at once from driver threads; each fit is itself a distributed job.
DEFAULT_PARALLELISM = 4

# Training rows per partition of the cached feature vectors. Iterative
# solvers launch one job per iteration, so a few well-filled partitions
# beat many nearly empty ones.
ROWS_PER_PARTITION = 100_000


def sized(vectors: DataFrame, n_rows: int) -> DataFrame:
    """Repartition feature vectors to about ``ROWS_PER_PARTITION`` rows each.

    Rows are placed and ordered by game, so that bootstrap samples repeat.
    """
    order = F.xxhash64("game_id")
    return vectors.repartition(max(1, -(-n_rows // ROWS_PER_PARTITION)), order).sortWithinPartitions(order)


def assemble(df: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Add the ``features`` vector and a double ``label`` from ``home_win``."""
    vec = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return vec.transform(df).withColumn("label", F.col("home_win").cast("double"))


def _check_params(family: str, params: dict) -> None:
    if family == "logistic_regression":
        if params.get("l2_penalty", 0.0) < 0:
            raise ValueError("l2_penalty must be non-negative")
    elif family in ("random_forest", "gradient_boosting"):
        if params.get("n_estimators", 1) < 1 or params.get("max_depth", 1) < 1 or params.get("min_samples_leaf", 1) < 1:
            raise ValueError(f"{family} parameters must be positive")
        if family == "gradient_boosting" and not (0 < params.get("learning_rate", 0.1) <= 1):
            raise ValueError("learning_rate must lie in (0, 1]")
    else:
        raise ValueError(f"unknown model family: {family}")


def fit_family(family: str, train: DataFrame, params: dict, n_rows: int | None = None, seed: int = RANDOM_SEED):
    """Fit one candidate of ``family`` on assembled rows (``features``, ``label``).

    Logistic regression minimizes the summed log loss plus ``(l2/2)|w|^2``;
    MLlib averages the loss, so its ``regParam`` is ``l2 / n``. A zero
    penalty stands for a vanishing one (``1e-12``). Fails without rows or with
    a label other than 0 and 1.
    """
    _check_params(family, params)
    binary = F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))
    rows, odd = train.agg(F.count(F.lit(1)), F.count_if(~binary)).first()
    if not rows:
        raise ValueError("cannot fit on an empty training set")
    if odd:
        raise ValueError("training labels must be 0 or 1")
    if family == "logistic_regression":
        n = n_rows if n_rows is not None else rows
        l2 = float(params.get("l2_penalty", 0.0)) or 1e-12
        est = LogisticRegression(
            regParam=l2 / n,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=int(params.get("max_iter", 1000)),
            tol=1e-12,
        )
    elif family == "random_forest":
        est = RandomForestClassifier(
            numTrees=int(params["n_estimators"]),
            maxDepth=int(params["max_depth"]),
            minInstancesPerNode=int(params["min_samples_leaf"]),
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            seed=seed,
        )
    else:
        est = GBTClassifier(
            maxIter=int(params["n_estimators"]),
            maxDepth=int(params["max_depth"]),
            stepSize=float(params["learning_rate"]),
            minInstancesPerNode=int(params.get("min_samples_leaf", 1)),
            seed=seed,
        )
    return est.fit(train)


def predict(model, rows: DataFrame, out: str = "probability_home") -> DataFrame:
    """Positive-class probability of every assembled row."""
    scored = model.transform(rows)
    return scored.withColumn(out, vector_to_array(F.col("probability")).getItem(1)).drop(
        "rawPrediction", "probability", "prediction"
    )


def predict_by_first_stages(model, rows: DataFrame, stages: int, out: str = "probability_home") -> DataFrame:
    """Positive-class probability from the first ``stages`` trees of a boosted ensemble.

    Later trees never change earlier ones, so this is what an ensemble of that size gives.
    """
    scored, margin, names = rows, F.lit(0.0), []
    for number, (tree, weight) in enumerate(zip(model.trees[:stages], model.treeWeights)):
        names.append(f"__stage_{number}")
        scored = tree.setPredictionCol(names[-1]).transform(scored)
        margin += F.lit(float(weight)) * F.col(names[-1])
    return scored.withColumn(out, 1 / (1 + F.exp(-2 * margin))).drop(*names)


FITTED_LOGISTIC = (
    "training_rows bigint, intercept double, "
    "weights array<struct<median: double, mean: double, scale: double, coefficient: double>>"
)


def fit_logistic(train: DataFrame, l2_penalty: float, features: tuple[str, ...] = MODEL_FEATURES) -> tuple:
    """Fit preprocessing and an L2 logistic regression on raw model rows; one row of ``FITTED_LOGISTIC``.

    Fails unless the rows hold both outcomes and a value of every feature.
    """
    rows, outcomes = train.agg(F.count(F.lit(1)), F.count_distinct("home_win")).first()
    if outcomes != 2:
        raise ValueError("training rows must hold both outcomes")
    stats = fit_preprocessor(train, features)
    fitted = {r["feature"]: r for r in stats.collect()}
    vectors = sized(assemble(standardize_wide(train, stats, features), features), rows)
    model = fit_family("logistic_regression", vectors, {"l2_penalty": l2_penalty}, rows)
    weights = [
        (fitted[f]["median"], fitted[f]["mean"], fitted[f]["scale"], float(c))
        for f, c in zip(features, model.coefficients.toArray())
    ]
    return rows, float(model.intercept), weights


def logistic_probability(features: tuple[str, ...] = MODEL_FEATURES) -> Column:
    """Home-win probability of a raw model row that carries the columns of ``FITTED_LOGISTIC``."""
    score = F.col("intercept")
    for i, name in enumerate(features):
        w = F.col("weights")[i]
        x = F.coalesce(F.col(name).cast("double"), w["median"])
        score = score + w["coefficient"] * (x - w["mean"]) / w["scale"]
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def model_summary_row(family: str, model, params: dict, features: tuple[str, ...], training_rows: int) -> dict:
    """Parameters, training rows, and intercept and coefficients or the tree count."""
    row = {"family": family, "parameters": {k: float(v) for k, v in params.items()}, "training_rows": training_rows}
    if family == "logistic_regression":
        row["intercept"] = float(model.intercept)
        row["coefficients"] = {f: float(c) for f, c in zip(features, model.coefficients.toArray())}
        row["n_trees"] = None
    else:
        row["intercept"] = None
        row["coefficients"] = {}
        row["n_trees"] = int(model.getNumTrees) if hasattr(model, "getNumTrees") else len(model.trees)
    return row


def default_grids() -> dict[str, tuple[dict, ...]]:
    """Full candidate grids of the three families."""
    return {
        "logistic_regression": tuple({"l2_penalty": v} for v in L2_PENALTIES),
        "random_forest": FOREST_GRID,
        "gradient_boosting": BOOSTING_GRID,
    }


@dataclass
class Selection:
    """Outcome of model selection on the validation period."""

    tuning: list[dict] = field(default_factory=list)
    best: dict[str, dict] = field(default_factory=dict)
    selected_family: str | None = None


def _metrics_row(scored: DataFrame, prob: str, eps: float) -> dict:
    m = classification_metrics(
        scored.select(F.col("home_win").alias("y"), F.col(prob).alias("p")), group=None, eps=eps
    ).collect()[0]
    return {"n": int(m["n"]), "accuracy": float(m["accuracy"]), "brier": float(m["brier"]), "log_loss": float(m["log_loss"])}


def select_model_families(
    train: DataFrame,
    validation: DataFrame,
    grids: dict[str, tuple[dict, ...]] | None = None,
    features: tuple[str, ...] = MODEL_FEATURES,
    eps: float = MODEL_LOG_LOSS_EPS,
    parallelism: int = DEFAULT_PARALLELISM,
) -> Selection:
    """Fit every candidate on the training rows and score the validation rows.

    The best candidate per family, and then the best family, minimize
    (Brier score, log loss); the earlier candidate wins a tie. ``train`` and
    ``validation`` are raw model rows; the preprocessor is fitted on ``train``.
    Boosted candidates that differ only in their number of trees share one fit.
    Up to ``parallelism`` fits run at once from driver threads, as in MLlib's
    own tuners; the choice never depends on finishing order.
    """
    grids = grids or default_grids()
    stats = fit_preprocessor(train, features).persist()
    n_train = train.count()
    n_valid = validation.count()
    tr = sized(assemble(standardize_wide(train, stats, features), features), n_train).select(
        "features", "label", "home_win"
    ).persist()
    va = sized(assemble(standardize_wide(validation, stats, features), features), n_valid).select(
        "features", "label", "home_win"
    ).persist()
    tr.count()
    va.count()
    result = Selection()
    fits: dict[tuple, list[tuple[int, dict]]] = {}
    for family in FAMILIES:
        for index, params in enumerate(grids.get(family, ())):
            shared = {k: v for k, v in params.items() if k != "n_estimators"} if family == "gradient_boosting" else params
            fits.setdefault((family, *sorted(shared.items())), []).append((index, params))

    def evaluate(fit):
        (family, *_), candidates = fit
        most = max((params for _, params in candidates), key=lambda params: params.get("n_estimators", 0))
        model, rows = fit_family(family, tr, most, n_train), []
        for index, params in candidates:
            scored = predict(model, va) if params == most else predict_by_first_stages(model, va, params["n_estimators"])
            rows.append({"family": family, "candidate": index, "parameters": dict(params), **_metrics_row(scored, "probability_home", eps)})
        return rows

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = [row for rows in pool.map(evaluate, fits.items()) for row in rows]
        result.tuning = sorted(rows, key=lambda row: (FAMILIES.index(row["family"]), row["candidate"]))
        for row in result.tuning:
            best = result.best.get(row["family"])
            if best is None or (row["brier"], row["log_loss"]) < (best["brier"], best["log_loss"]):
                result.best[row["family"]] = row
        ranked = sorted(
            (result.best[f] for f in FAMILIES if f in result.best),
            key=lambda r: (r["brier"], r["log_loss"], FAMILIES.index(r["family"])),
        )
        result.selected_family = ranked[0]["family"] if ranked else None
    finally:
        tr.unpersist()
        va.unpersist()
        stats.unpersist()
    return result


def tuning_frame(spark: SparkSession, selection: Selection) -> DataFrame:
    """Tuning results as a DataFrame, one row per candidate, with the chosen ones flagged."""
    rows = [
        (
            r["family"],
            int(r["candidate"]),
            str(sorted(r["parameters"].items())),
            int(r["n"]),
            r["accuracy"],
            r["brier"],
            r["log_loss"],
            selection.best.get(r["family"]) is r,
            selection.selected_family == r["family"] and selection.best.get(r["family"]) is r,
        )
        for r in selection.tuning
    ]
    schema = (
        "family string, candidate int, parameters string, n bigint, accuracy double, brier double, "
        "log_loss double, best_in_family boolean, selected boolean"
    )
    return spark.createDataFrame(rows, schema)


def holdout_scores(
    split_rows: DataFrame,
    selection: Selection,
    features: tuple[str, ...] = MODEL_FEATURES,
) -> tuple[DataFrame, list[dict]]:
    """Refit each family's best candidate on train plus validation; score the test rows.

    Returns the test rows with one ``<family>_probability`` column per family
    and the model summaries.
    """
    fit_rows = split_rows.where(F.col("split") != "test")
    test_rows = split_rows.where(F.col("split") == "test")
    stats = fit_preprocessor(fit_rows, features).persist()
    n_fit = fit_rows.count()
    fit_vec = sized(assemble(standardize_wide(fit_rows, stats, features), features), n_fit).persist()
    test_vec = assemble(standardize_wide(test_rows, stats, features), features).persist()
    fit_vec.count()
    families = [f for f in FAMILIES if selection.best.get(f) is not None]

    def refit(family):
        return fit_family(family, fit_vec, selection.best[family]["parameters"], n_fit)

    with ThreadPoolExecutor(max_workers=max(1, len(families))) as pool:
        models = dict(zip(families, pool.map(refit, families)))
    scored = test_vec
    summaries = []
    for family in families:
        params = selection.best[family]["parameters"]
        summaries.append(model_summary_row(family, models[family], params, features, n_fit))
        scored = predict(models[family], scored, f"{family}_probability")
    out = scored.drop("features", "label")
    return out, summaries
