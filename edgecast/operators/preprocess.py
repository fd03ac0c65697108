"""Feature preprocessing fitted on training rows: median imputation and standardization.

Statistics are SQL aggregates (exact median; mean and population standard
deviation of the imputed values), computed in one pass per stage over the
training rows. MLlib's ``Imputer`` and ``StandardScaler`` are not used: the
former's median is approximate and the latter uses the sample deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecast.config import MODEL_FEATURES
from edgecast.operators.percentiles import exact_percentiles


def fit_preprocessor(train: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """One row per feature: ``median``, ``mean`` and ``scale`` (population std, 1 when 0).

    The mean and deviation are those of the values with nulls replaced by the
    median. The job fails when a feature has no values. Two aggregate passes
    over the training rows; the medians (fitted parameters, one per feature)
    come back to the driver between them.
    """
    spark = train.sparkSession
    halves = exact_percentiles(train, {f"m{i}": (F.col(f), (0.5,)) for i, f in enumerate(features)})
    medians = halves.select(*[F.col(name)[0].alias(name) for name in halves.columns]).first()
    missing = [f for i, f in enumerate(features) if medians[f"m{i}"] is None]
    if missing:
        raise ValueError(f"features have no training values: {', '.join(missing)}")
    imputed = train.select(
        *[F.coalesce(F.col(f).cast("double"), F.lit(float(medians[f"m{i}"]))).alias(f"x{i}") for i, f in enumerate(features)]
    )
    moments = imputed.agg(
        *[F.avg(f"x{i}").alias(f"a{i}") for i in range(len(features))],
        *[F.stddev_pop(f"x{i}").alias(f"s{i}") for i in range(len(features))],
    )
    stack = ", ".join(f"'{f}', {float(medians[f'm{i}'])!r}D, a{i}, s{i}" for i, f in enumerate(features))
    long = moments.selectExpr(f"stack({len(features)}, {stack}) as (feature, median, mean, sd)")
    return long.select(
        "feature",
        F.col("median").cast("double").alias("median"),
        "mean",
        F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
    )


def standardize_long(
    rows: DataFrame, stats: DataFrame, key: str = "game_id", features: tuple[str, ...] = MODEL_FEATURES
) -> DataFrame:
    """One row per (key, feature): ``(coalesce(x, median) - mean) / scale``; fails if not finite.

    The per-feature statistics table is tiny (one row per feature) and is
    joined on the feature name.
    """
    cols = features
    stack = ", ".join(f"'{f}', cast(`{f}` as double)" for f in cols)
    long = rows.selectExpr(key, f"stack({len(cols)}, {stack}) as (feature, x)")
    joined = long.join(stats, "feature", "inner")
    value = (F.coalesce(F.col("x"), F.col("median")) - F.col("mean")) / F.col("scale")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))) & value.isNotNull()
    return joined.select(
        key,
        "feature",
        F.when(finite, value).otherwise(F.raise_error(F.lit("standardized feature is not finite"))).alias("value"),
    )


def standardize_wide(
    rows: DataFrame, stats: DataFrame, features: tuple[str, ...] = MODEL_FEATURES
) -> DataFrame:
    """Replace each feature column of ``rows`` by its standardized value.

    The statistics are a fitted model of one small row per feature; they are
    read once and applied as literals, so the rows are never shuffled and the
    plan holds no subquery. A non-finite result fails the job.
    """
    fitted = {r["feature"]: r for r in stats.collect()}
    lacking = [f for f in features if f not in fitted]
    if lacking:
        raise ValueError(f"no fitted statistics for: {', '.join(lacking)}")
    values = {}
    for f in features:
        st = fitted[f]
        values[f] = (F.coalesce(F.col(f).cast("double"), F.lit(float(st["median"]))) - F.lit(float(st["mean"]))) / F.lit(
            float(st["scale"])
        )
    out = rows.withColumns(values)
    checks = {
        f: F.when(
            F.col(f).isNotNull() & ~F.isnan(F.col(f)) & (F.abs(F.col(f)) != F.lit(float("inf"))), F.col(f)
        ).otherwise(F.raise_error(F.lit(f"standardized {f} is not finite")))
        for f in features
    }
    return out.withColumns(checks)
