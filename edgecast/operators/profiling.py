"""Data profiles of a table: numeric summaries, value counts, missingness and top errors.

Columns are profiled together: one aggregate pass computes every column's
statistics, then ``stack`` turns the single wide row into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgecast.functions.scoring import finite_or_null
from edgecast.operators.percentiles import exact_percentiles

NUMERIC_PROFILE_COLUMNS = (
    "market_prob",
    "brier",
    "log_loss",
    "absolute_error",
    "minutes_before_tip",
    "pregame_volume",
    "elo_diff",
    "recent_win_pct_5_diff",
)

CATEGORY_PROFILE_COLUMNS = ("probability_bin", "volume_quartile", "correct_prediction", "home_win")


def _stack(names: list[str], exprs: list[str], fields: str) -> str:
    parts = ", ".join(f"'{n}', {e}" for n, e in zip(names, exprs))
    return f"stack({len(names)}, {parts}) as ({fields})"


def numeric_summary(df: DataFrame, columns: tuple[str, ...] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column; NaN counts as null."""
    aggs = []
    for i, c in enumerate(columns):
        x = finite_or_null(F.col(c))
        aggs.append(
            F.struct(
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            ).alias(f"c{i}")
        )
    shares = (0.25, 0.5, 0.75)
    quartiles = exact_percentiles(df, {f"c{i}": (finite_or_null(F.col(c)), shares) for i, c in enumerate(columns)})
    by_column = quartiles.select(F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.col(f"c{i}"))]).alias("q")).scalar()
    wide = df.agg(*aggs)
    long = wide.selectExpr(_stack(list(columns), [f"c{i}" for i in range(len(columns))], "column_name, s"))
    return long.withColumn("q", by_column[F.col("column_name")]).select(
        "column_name",
        F.col("s.count").cast("bigint").alias("count"),
        F.col("s.mean").alias("mean"),
        F.when(F.col("s.count") >= 2, F.col("s.std")).alias("std"),
        F.col("s.min").alias("min"),
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("s.max").alias("max"),
    )


def category_counts(df: DataFrame, columns: tuple[str, ...] = CATEGORY_PROFILE_COLUMNS) -> DataFrame:
    """Frequency of every value (as text, null kept) of each column."""
    exprs = [f"cast(`{c}` as string)" for c in columns]
    long = df.selectExpr(_stack(list(columns), exprs, "column_name, value"))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def missingness(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Null count and percentage (0-100) of every column; NaN counts as null."""
    cols = list(columns or df.columns)
    types = dict(df.dtypes)

    def is_missing(c: str):
        col = F.col(f"`{c}`")
        if types.get(c) in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(c)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    long = wide.selectExpr("__rows", _stack(cols, [f"m{i}" for i in range(len(cols))], "column_name, nulls"))
    return long.select(
        "column_name",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("nulls") * F.lit(100.0), F.col("__rows").cast("double")).alias("pct"),
        F.col("__rows").cast("bigint").alias("rows"),
    )


def largest_errors(analysis: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` games with the largest absolute error; ties by date, tipoff, game id."""
    top = analysis.orderBy(
        F.col("absolute_error").desc_nulls_last(), "game_date", "tipoff_time_utc", "game_id"
    ).limit(k)
    w = Window.orderBy(F.col("absolute_error").desc_nulls_last(), "game_date", "tipoff_time_utc", "game_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "game_id",
        "game_date",
        "ticker",
        "market_prob",
        "home_win",
        "absolute_error",
    )
