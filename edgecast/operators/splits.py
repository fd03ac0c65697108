"""Chronological train / validation / test split that never divides a date.

Rows are counted per date, a running sum over that small per-date table
gives each date the number of rows before it, and the split label is
joined back by date. Only the per-date table is ordered; no window spans
the whole row set.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgecast.config import TRAIN_FRACTION, VALIDATION_FRACTION

SPLITS = ("train", "validation", "test")


def date_splits(
    rows: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
    date_col: str = "game_date",
) -> DataFrame:
    """Split label per date: ``date_col``, ``split``.

    With ``before`` the rows on earlier dates and ``n`` all rows, a date is
    train if ``before < floor(n * f1)``, validation if ``before < floor(n * (f1 + f2))``,
    else test. Fails for bad fractions, fewer than 3 rows or an empty split.
    """
    if not (0 < train_fraction < 1 and 0 < validation_fraction < 1 and train_fraction + validation_fraction < 1):
        raise ValueError("split fractions must be positive and sum to less than 1")
    per_date = rows.groupBy(date_col).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_before = per_date.withColumn("__before", F.coalesce(F.sum("__n").over(running), F.lit(0))).withColumn(
        "__total", F.sum("__n").over(total)
    )
    n = F.col("__total").cast("double")
    train_end = F.floor(n * F.lit(train_fraction))
    valid_end = F.floor(n * F.lit(train_fraction + validation_fraction))
    label = (
        F.when(F.col("__before") < train_end, F.lit("train"))
        .when(F.col("__before") < valid_end, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    labelled = with_before.withColumn("split", label)
    checks = labelled.agg(
        F.sum("__n").alias("n"),
        F.count_if(F.col("split") == "train").alias("tr"),
        F.count_if(F.col("split") == "validation").alias("va"),
        F.count_if(F.col("split") == "test").alias("te"),
    ).select(
        F.when(F.col("n") < 3, F.raise_error(F.lit("chronological split needs at least 3 rows")))
        .when(
            (F.col("tr") == 0) | (F.col("va") == 0) | (F.col("te") == 0),
            F.raise_error(F.lit("chronological split produced an empty period")),
        )
        .otherwise(F.lit(True))
        .alias("ok")
    )
    return labelled.where(checks.scalar()).select(date_col, "split")


def chronological_split(rows: DataFrame, **kwargs) -> DataFrame:
    """Rows labelled with ``split``; all rows of a date share a label."""
    date_col = kwargs.get("date_col", "game_date")
    return rows.join(date_splits(rows, **kwargs), date_col, "inner")


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Rows, first date and last date per split present."""
    return split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )
