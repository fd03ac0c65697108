"""Canonical team names through a join with an alias table.

The alias table is a fixed lookup (one row per label form), so the joins
below are planned as broadcast joins by Spark's own size estimate; nothing
here collects it to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgecast.functions.text import normalize_label, strip_ws


def general_aliases(aliases: DataFrame) -> DataFrame:
    """Aliases without a ticker code, keyed by normalized label: ``norm``, ``team_name``."""
    return (
        aliases.where(F.col("ticker_code").isNull())
        .select(normalize_label(F.col("alias")).alias("norm"), "team_name")
        .groupBy("norm")
        .agg(F.min("team_name").alias("team_name"))
    )


def coded_aliases(aliases: DataFrame) -> DataFrame:
    """Aliases of cities shared by two teams: ``norm``, ``code``, ``team_name``."""
    return (
        aliases.where(F.col("ticker_code").isNotNull())
        .select(
            normalize_label(F.col("alias")).alias("norm"),
            F.upper(strip_ws(F.col("ticker_code"))).alias("code"),
            "team_name",
        )
        .groupBy("norm", "code")
        .agg(F.min("team_name").alias("team_name"))
    )


def with_canonical(df: DataFrame, label: str, out: str, aliases: DataFrame, matched: str | None = None) -> DataFrame:
    """Add ``out``: the canonical team of column ``label``.

    The trimmed, lower-cased, white-space-collapsed label is looked up among
    the aliases without a ticker code. An unknown label is only trimmed; a
    null label stays null. ``matched`` names an optional flag column.
    """
    key = f"__norm_{out}"
    lookup = general_aliases(aliases).select(F.col("norm").alias(key), F.col("team_name").alias(f"__team_{out}"))
    joined = df.withColumn(key, normalize_label(F.col(label))).join(lookup, key, "left")
    result = joined.withColumn(out, F.coalesce(F.col(f"__team_{out}"), strip_ws(F.col(label))))
    if matched:
        result = result.withColumn(matched, F.col(f"__team_{out}").isNotNull())
    return result.drop(key, f"__team_{out}")


def ticker_code(ticker: Column) -> Column:
    """Upper-cased text after the last '-' of a ticker."""
    return F.upper(F.substring_index(ticker, "-", -1))


def with_market_team(df: DataFrame, label: str, ticker: str, out: str, aliases: DataFrame) -> DataFrame:
    """Add ``out``: the team a contract's Yes side backs.

    A label equal to a shared-city alias is resolved by the ticker's last
    segment; otherwise the general lookup of :func:`with_canonical` applies.
    """
    key, code = f"__norm_{out}", f"__code_{out}"
    coded = coded_aliases(aliases).select(
        F.col("norm").alias(key), F.col("code").alias(code), F.col("team_name").alias(f"__coded_{out}")
    )
    base = df.withColumn(key, normalize_label(F.col(label))).withColumn(code, ticker_code(F.col(ticker)))
    joined = base.join(coded, [key, code], "left").drop(key, code)
    general = with_canonical(joined, label, f"__general_{out}", aliases)
    return general.withColumn(out, F.coalesce(F.col(f"__coded_{out}"), F.col(f"__general_{out}"))).drop(
        f"__coded_{out}", f"__general_{out}"
    )
