"""Exact percentiles of columns of any size.

A sketch of bounded size first brackets each percentile between two values. A
second pass counts the values below and at the bracket's ends and gathers only
those inside it, a few in ten thousand, from which the exact value is picked.
So no task ever holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000  # a sketch is off by at most one in so many ranks
MARGIN = 3 / ACCURACY


def exact_percentiles(df: DataFrame, wanted: dict[str, tuple[Column, tuple[float, ...]]], by: tuple[str, ...] = ()) -> DataFrame:
    """Per group, one array of interpolated percentiles for each name in ``wanted``, as ``percentile`` gives them.

    ``wanted`` maps a name to a column and its shares from 0 to 1. Nulls don't
    count; a column without values gives nulls. Without ``by`` there is one row.
    """
    columns = {name: column.cast("double") for name, (column, _) in wanted.items()}
    ends = {name: [min(max(p + side, 0.0), 1.0) for p in shares for side in (-MARGIN, MARGIN)] for name, (_, shares) in wanted.items()}
    sketches = [F.percentile_approx(columns[name], F.array(*map(F.lit, ends[name])), ACCURACY).alias(name) for name in wanted]
    brackets = df.groupBy(*by).agg(F.struct(*sketches).alias("__brackets"))
    values = df.select(*by, *[column.alias(f"__{name}") for name, column in columns.items()])
    if by:
        keys = [F.col(name).eqNullSafe(F.col(f"__key_{name}")) for name in by]
        values = values.join(brackets.withColumnsRenamed({name: f"__key_{name}" for name in by}), keys)
    else:
        values = values.withColumn("__brackets", brackets.scalar())
    parts = [
        _parts(F.col(f"__{name}"), F.col("__brackets")[name][2 * i], F.col("__brackets")[name][2 * i + 1]).alias(f"{name}_{i}")
        for name, (_, shares) in wanted.items()
        for i in range(len(shares))
    ]
    counted = values.groupBy(*by).agg(*parts)
    return counted.select(*by, *[F.array(*[_picked(F.col(f"{name}_{i}"), p) for i, p in enumerate(shares)]).alias(name) for name, (_, shares) in wanted.items()])


def _parts(x: Column, low: Column, high: Column) -> Column:
    """How many values lie below and at the ends of a bracket, those inside, and the neighbours outside."""
    return F.struct(
        F.count(x).alias("n"),
        F.count_if(x < low).alias("below"),
        F.max(F.when(x < low, x)).alias("previous"),
        F.min(low).alias("low"),
        F.count_if(x == low).alias("at_low"),
        F.array_sort(F.collect_list(F.when((x > low) & (x < high), x))).alias("inside"),
        F.min(high).alias("high"),
        F.count_if((x == high) & (high > low)).alias("at_high"),
        F.min(F.when(x > high, x)).alias("next"),
    )


def _picked(part: Column, share: float) -> Column:
    """The value at a share of the ranks, between two ranks in proportion."""
    place = (part["n"] - 1) * F.lit(float(share))
    lower, upper = F.floor(place), F.ceil(place)
    a, b = _ranked(part, lower), _ranked(part, upper)
    return F.when(part["n"] > 0, F.when(a == b, a).otherwise((upper - place) * a + (place - lower) * b))


def _ranked(part: Column, rank: Column) -> Column:
    """The value of a rank, counted from 0."""
    inside = rank - part["below"] - part["at_low"]
    beyond = inside - F.size(part["inside"])
    return (
        F.when(rank == part["below"] - 1, part["previous"])
        .when((rank >= part["below"]) & (inside < 0), part["low"])
        .when((inside >= 0) & (beyond < 0), F.get(part["inside"], inside.cast("int")))
        .when((beyond >= 0) & (beyond < part["at_high"]), part["high"])
        .when(beyond == part["at_high"], part["next"])
        .otherwise(F.raise_error(F.lit("the sketch missed a percentile")).cast("double"))
    )
