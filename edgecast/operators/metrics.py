"""Classification metrics of probability forecasts, per group, with input guards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecast.config import MODEL_LOG_LOSS_EPS
from edgecast.functions.scoring import brier, correct_prediction, log_loss


def classification_metrics(
    rows: DataFrame,
    label: str = "y",
    probability: str = "p",
    group: str | None = "group",
    eps: float = MODEL_LOG_LOSS_EPS,
) -> DataFrame:
    """Per group: ``n``, ``accuracy`` (p >= 0.5 agrees with y), ``brier`` and ``log_loss``.

    The job fails on a label other than 0/1, a probability outside [0, 1] or
    null, or an empty input.
    """
    y, p = F.col(label), F.col(probability)
    bad = F.coalesce(~y.isin(0, 1), F.lit(True)) | F.coalesce(~p.between(0, 1), F.lit(True))
    guarded = rows.withColumn(
        "__ok",
        F.when(bad, F.raise_error(F.lit("metrics need 0/1 labels and probabilities in [0, 1]"))).otherwise(
            F.lit(True)
        ),
    )
    keys = [group] if group else []
    out = guarded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(correct_prediction(p, y).cast("double")).alias("accuracy"),
        F.avg(brier(p, y)).alias("brier"),
        F.avg(log_loss(p, y, eps)).alias("log_loss"),
        F.min("__ok").alias("__ok"),
    )
    if not group:
        out = out.withColumn(
            "__ok",
            F.when(F.col("n") == 0, F.raise_error(F.lit("metrics need at least one row"))).otherwise(F.col("__ok")),
        )
    else:
        # Without any row there is no group to fail in, so the input is also checked as a whole.
        found = rows.limit(1).agg(F.count(F.lit(1)).alias("__found"))
        empty = F.when(F.col("__found") == 0, F.raise_error(F.lit("metrics need at least one row"))).otherwise(F.lit(False))
        blank = [(F.lit(True) if name == "__ok" else F.lit(None)).cast(kind).alias(name) for name, kind in out.dtypes]
        nothing = found.where(empty).select(*blank)
        out = out.unionByName(nothing)
    return out.where(F.col("__ok")).drop("__ok")
