"""Model-data cleaning: ordered quality gates, key deduplication and the audit funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgecast.config import MAX_BID_ASK_SPREAD, MODEL_FEATURES, QUOTE_LEAD_MINUTES
from edgecast.functions.scoring import finite_or_null

REQUIRED_COLUMNS = (
    "game_id",
    "ticker",
    "game_date",
    "tipoff_time_utc",
    "home_win",
    "quote_status",
    "market_prob",
    "yes_bid",
    "yes_ask",
    "minutes_before_tip",
    "settlement_agrees",
    "home_back_to_back",
    "away_back_to_back",
    *(feature for feature in MODEL_FEATURES if feature != "back_to_back_diff"),
)

NUMBER_COLUMNS = {"market_prob", "yes_bid", "yes_ask", "minutes_before_tip", *MODEL_FEATURES}

GATES = ("invalid_key_or_label", "invalid_quote", "wide_spread", "bad_timing", "settlement_disagrees")


def enforce_schema(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail, naming them, when required columns are missing; coerce bad values to null.

    Dates and numbers that do not parse become null, as do NaN, infinite
    numbers and fractional labels; a text flag is true
    only for the text 'true' in any case.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"model data lacks required columns: {', '.join(missing)}")
    types = dict(df.dtypes)
    out = df
    for c in required:
        if c not in NUMBER_COLUMNS:
            continue
        number = F.col(c) if types[c] == "double" else F.col(c).cast("string").try_cast("double")
        out = out.withColumn(c, finite_or_null(number))
    for c in ("home_win", "home_back_to_back", "away_back_to_back"):
        if types[c] not in ("int", "bigint"):
            number = F.col(c).cast("string").try_cast("double")
            out = out.withColumn(c, F.when(number == F.floor(number), number.try_cast("int")))
    if types["game_date"] != "date":
        out = out.withColumn("game_date", F.try_to_date(F.col("game_date").cast("string")))
    if types["settlement_agrees"] != "boolean":
        out = out.withColumn("settlement_agrees", F.coalesce(F.lower(F.trim(F.col("settlement_agrees").cast("string"))) == "true", F.lit(False)))
    return out


def reject_reason(
    max_spread: float = MAX_BID_ASK_SPREAD, min_lead_minutes: float = QUOTE_LEAD_MINUTES
) -> F.Column:
    """The first failed gate of a row, or null when every gate passes.

    A null comparison fails its gate.
    """
    if not 0 <= max_spread <= 1:
        raise ValueError(f"the spread limit must lie in [0, 1], not {max_spread}")
    bid, ask, p = F.col("yes_bid"), F.col("yes_ask"), F.col("market_prob")

    def ok(cond):
        return F.coalesce(cond, F.lit(False))

    key_ok = ok(F.col("game_id").isNotNull() & F.col("ticker").isNotNull() & F.col("home_win").isin(0, 1))
    quote_ok = ok(
        bid.isNotNull() & ask.isNotNull() & (bid >= 0) & (bid <= ask) & (ask <= 1) & p.between(0, 1)
    )
    spread_ok = ok((ask - bid) <= F.lit(float(max_spread)))
    timing_ok = ok(F.col("minutes_before_tip") >= F.lit(float(min_lead_minutes)))
    settle_ok = ok(F.col("settlement_agrees") == F.lit(True))
    return (
        F.when(~key_ok, F.lit(GATES[0]))
        .when(~quote_ok, F.lit(GATES[1]))
        .when(~spread_ok, F.lit(GATES[2]))
        .when(~timing_ok, F.lit(GATES[3]))
        .when(~settle_ok, F.lit(GATES[4]))
    )


_ORDER = ("game_date", "tipoff_time_utc", "game_id", "ticker")


def _order_cols(df: DataFrame):
    return [F.col(c).asc_nulls_last() for c in _ORDER if c in df.columns]


def gated(df: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(all rows with ``reject_reason``, passing rows, rows kept after deduplication).

    Deduplication keeps the first passing row per game in chronological
    order, then the first survivor per ticker.
    """
    tagged = df.withColumn("reject_reason", reject_reason(**kwargs))
    passing = tagged.where(F.col("reject_reason").isNull())
    order = _order_cols(df)
    first_game = passing.withColumn("__rg", F.row_number().over(Window.partitionBy("game_id").orderBy(*order)))
    survivors = first_game.where(F.col("__rg") == 1)
    kept = survivors.withColumn("__rt", F.row_number().over(Window.partitionBy("ticker").orderBy(*order))).where(
        F.col("__rt") == 1
    )
    return tagged, passing, kept.drop("__rg", "__rt")


def clean_model_rows(df: DataFrame, **kwargs) -> DataFrame:
    """Rows passing the five gates in order, then the first row per game, then per ticker.

    Adds ``back_to_back_diff`` (home minus away back-to-back flag) when both flags exist.
    """
    _, _, kept = gated(df, **kwargs)
    if "home_back_to_back" in kept.columns and "away_back_to_back" in kept.columns:
        kept = kept.withColumn(
            "back_to_back_diff", (F.col("home_back_to_back") - F.col("away_back_to_back")).cast("double")
        )
    return kept.drop("reject_reason")


def cleaning_audit(df: DataFrame, **kwargs) -> DataFrame:
    """Funnel counts: input, one count per gate, repeated keys, rows removed and output.

    ``duplicate_rows`` counts passing rows whose game or ticker repeats among
    passing rows; ``duplicates_removed`` counts passing rows not kept, so the
    counts add up to the input.
    """
    tagged, passing, kept = gated(df, **kwargs)
    gate_counts = tagged.agg(
        F.count(F.lit(1)).alias("input_rows"),
        *[F.count_if(F.col("reject_reason") == g).alias(g) for g in GATES],
        F.count_if(F.col("reject_reason").isNull()).alias("__passing"),
    )
    dup = passing.withColumn("__g", F.count(F.lit(1)).over(Window.partitionBy("game_id"))).withColumn(
        "__t", F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    )
    dup_count = dup.agg(F.count_if((F.col("__g") > 1) | (F.col("__t") > 1)).alias("d")).select("d").scalar()
    out_count = kept.agg(F.count(F.lit(1)).alias("o")).select("o").scalar()
    return gate_counts.select(
        F.col("input_rows").cast("bigint"),
        *[F.col(g).cast("bigint") for g in GATES],
        dup_count.cast("bigint").alias("duplicate_rows"),
        (F.col("__passing") - out_count).cast("bigint").alias("duplicates_removed"),
        out_count.cast("bigint").alias("output_rows"),
    )
