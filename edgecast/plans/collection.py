"""Collection job: stored raw extracts to matched, quoted, reconciled games.

:class:`Collection` wires the operators together lazily. Each property is
a DataFrame built once per instance, so a job that needs several of them
shares one logical plan per table and Spark can reuse the exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import DEFAULT_SALT_BUCKETS, QUOTE_LEAD_MINUTES, QUOTE_LOOKBACK_HOURS, materialize
from edgecast.operators.candles import candle_ingest
from edgecast.operators.contracts import contract_ingest, event_participants
from edgecast.operators.matching import match_contracts, settlement_columns, time_band_candidates, unique_on
from edgecast.operators.quotes import QUOTE_COLUMNS, append_to_log, pregame_quotes, resume_quotes
from edgecast.operators.schedule import SCHEDULE_COLUMNS, schedule_ingest, with_game_ids, with_schedule_row
from edgecast.sources import quote_log as log_source
from edgecast.sources import tables
from edgecast.sources.candle_feed import candle_fields as feed_fields
from edgecast.sources.files import written

MATCHED_COLUMNS = (
    "game_id",
    "league",
    "game_date",
    "tipoff_time_utc",
    "away_team",
    "home_team",
    "away_score",
    "home_score",
    "home_win",
    "point_diff",
    "schedule_row",
    "ticker",
    "event_ticker",
    "market_event_date",
    "game_time_utc",
    "settlement_value",
    "market_home_win",
    "settlement_agrees",
    "quote_status",
    "market_prob",
    "yes_bid",
    "yes_ask",
    "minutes_before_tip",
    "pregame_volume",
)


def attach_quotes(links: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join of matched games to quotes on ticker; fails if either side repeats a ticker."""
    left = unique_on(links, ["ticker"], "matched games")
    right = unique_on(quotes, ["ticker"], "quotes")
    return settlement_columns(left.join(right, "ticker", "left"))


class Collection:
    """Lazily built tables of one collection run over a folder of stored extracts."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        *,
        lead_minutes: float = QUOTE_LEAD_MINUTES,
        lookback_hours: float = QUOTE_LOOKBACK_HOURS,
        salt_buckets: int = DEFAULT_SALT_BUCKETS,
        pages: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.base = base
        self.lead_minutes = lead_minutes
        self.lookback_hours = lookback_hours
        self.salt_buckets = salt_buckets
        self._pages = pages

    # Raw inputs -------------------------------------------------------------
    @cached_property
    def aliases(self) -> DataFrame:
        return tables.team_aliases(self.spark, self.base)

    @cached_property
    def schedule_pages(self) -> DataFrame:
        return self._pages if self._pages is not None else tables.schedule_html(self.spark, self.base)

    @cached_property
    def market_pages(self) -> DataFrame:
        return tables.market_pages(self.spark, self.base)

    @cached_property
    def candle_feed(self) -> DataFrame:
        return tables.candle_feed(self.spark, self.base)

    # Clean tables -------------------------------------------------------------
    @cached_property
    def schedule(self) -> DataFrame:
        """Clean schedule rows (``SCHEDULE_COLUMNS``), materialized: one row per game."""
        return materialize(schedule_ingest(self.schedule_pages, self.aliases).select(*SCHEDULE_COLUMNS))

    @cached_property
    def games(self) -> DataFrame:
        """Schedule rows with ``game_id`` and ``schedule_row`` (cheap to derive from the stored schedule)."""
        return with_schedule_row(with_game_ids(self.schedule))

    @cached_property
    def contracts(self) -> DataFrame:
        """One contract per ticker (materialized)."""
        return materialize(contract_ingest(self.market_pages, self.aliases))

    @cached_property
    def events(self) -> DataFrame:
        return event_participants(self.contracts)

    @cached_property
    def candles(self) -> DataFrame:
        """Typed candles, newest fetch per contract minute (the whole feed)."""
        return candle_ingest(self.candle_feed)

    @cached_property
    def typed_feed(self) -> DataFrame:
        """Typed feed rows, repeats kept; quotes deduplicate them inside their windows."""
        return feed_fields(self.candle_feed)

    # Matching and quotes ------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        return time_band_candidates(self.games, self.contracts)

    @cached_property
    def links(self) -> DataFrame:
        """One matched (game, contract) pair per ticker, quote columns not yet attached (materialized)."""
        return materialize(match_contracts(time_band_candidates(self.games, self.contracts, one_per_time=True)))

    @cached_property
    def targets(self) -> DataFrame:
        return self.links.select("ticker", "tipoff_time_utc")

    @cached_property
    def quotes(self) -> DataFrame:
        """Pregame quotes of the matched tickers (``QUOTE_COLUMNS``), one row per ticker."""
        return pregame_quotes(
            self.typed_feed,
            self.targets,
            self.lead_minutes,
            self.lookback_hours,
            self.salt_buckets,
            deduplicate=True,
        ).select(*QUOTE_COLUMNS)

    def matched_with(self, quotes: DataFrame) -> DataFrame:
        """Matched games joined to the given quotes, all columns kept."""
        return attach_quotes(self.links, quotes)

    @cached_property
    def matched_full(self) -> DataFrame:
        return materialize(self.matched_with(self.quotes))

    @cached_property
    def matched(self) -> DataFrame:
        """The matched-games table (``MATCHED_COLUMNS``)."""
        return self.matched_full.select(*MATCHED_COLUMNS)


def coverage_audit(collection: Collection, run_time) -> DataFrame:
    """One row of counts of a collection run, stamped with ``run_time``."""
    matched = collection.matched.agg(
        F.count(F.lit(1)).alias("matched_games"),
        F.count_if(F.col("quote_status") == "available").alias("available_quotes"),
        F.count_if(F.col("quote_status") == "missing").alias("missing_quotes"),
    )
    games = collection.schedule.agg(F.count(F.lit(1)).alias("games"))
    contracts = collection.contracts.agg(F.count(F.lit(1)).alias("contracts"))
    return (
        games.withColumn("contracts", contracts.scalar())
        .withColumn("__m", matched.select(F.struct("*")).scalar())
        .select(
            F.col("games").cast("bigint"),
            F.col("contracts").cast("bigint"),
            F.col("__m.matched_games").cast("bigint").alias("matched_games"),
            F.col("__m.available_quotes").cast("bigint").alias("available_quotes"),
            F.col("__m.missing_quotes").cast("bigint").alias("missing_quotes"),
            F.lit(run_time).cast("timestamp").alias("run_time"),
        )
    )


# Jobs over a folder of stored extracts ------------------------------------------


def pregame_quotes_job(spark: SparkSession, base: str) -> DataFrame:
    """The last usable pregame quote of every matched home contract."""
    return Collection(spark, base).quotes


def log_pending_quotes(job: Collection, log_path: str, slice_days: int = 7) -> DataFrame:
    """Quote the matched tickers that the log lacks, slice by slice; all quotes, with ``from_log`` for those it had before.

    A slice holds the games of some days. Its quotes are in the log before the
    next slice begins, so a run that stops loses one slice at most. Only the
    candles of its days are searched.
    """
    spark = job.spark
    before = spark.read.parquet(log_path)
    last = before.agg(F.max("line_no")).first()[0]
    first_new = next_line = 0 if last is None else last + 1
    number = F.floor(F.unix_seconds("tipoff_time_utc") / (86400 * slice_days)).alias("slice")
    pending = materialize(job.targets.join(log_source.quote_log_scan(before), "ticker", "left_anti").withColumn("slice", number))
    for row in pending.select("slice").distinct().orderBy("slice").collect():
        targets = pending.where(F.col("slice") == row["slice"]).drop("slice")
        quotes = pregame_quotes(job.typed_feed, targets, job.lead_minutes, job.lookback_hours, job.salt_buckets, deduplicate=True)
        append_to_log(quotes, log_path, next_line)
        next_line = spark.read.parquet(log_path).agg(F.max("line_no")).first()[0] + 1
    scanned = log_source.quote_log_scan(spark.read.parquet(log_path))
    known = scanned.join(job.targets.select("ticker"), "ticker", "left_semi")
    return known.select(*QUOTE_COLUMNS, (F.col("line_no") < first_new).alias("from_log"))


def quote_collection_resume_job(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """Quotes of the matched tickers: logged ones as logged, the rest computed.

    With ``log_path``, the log is the table in that folder, and the computed
    quotes are appended to it, so the next run computes only what is new.
    """
    job = Collection(spark, base)
    if log_path:
        return log_pending_quotes(job, log_path)
    log = tables.quote_log(spark, base)
    return resume_quotes(
        log_source.quote_log_scan(log),
        job.typed_feed,
        job.targets,
        job.lead_minutes,
        job.lookback_hours,
        job.salt_buckets,
        deduplicate=True,
    )


def matched_games_job(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """Schedule games linked to their home contracts, with quote and settlement check; written to ``output_path`` if given."""
    return written(Collection(spark, base).matched, output_path)


def coverage_audit_job(spark: SparkSession, base: str, run_time=None, output_path: str | None = None) -> DataFrame:
    """Counts of one collection run; ``run_time`` defaults to the current time.

    With ``output_path``, the row is added to the audit table there, and all its rows are returned.
    """
    stamp = run_time if run_time is not None else F.current_timestamp()
    return written(coverage_audit(Collection(spark, base), stamp), output_path, "append")


def time_band_candidates_job(spark: SparkSession, base: str) -> DataFrame:
    """Every game and contract pair that could match."""
    return Collection(spark, base).candidates.select("league", "game_id", "source_url", "ticker", "gap_seconds")


def settlement_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    """Each matched contract's rounded settlement against the final score."""
    return Collection(spark, base).matched.select(
        "ticker", "game_id", "settlement_value", "home_win", "market_home_win", "settlement_agrees"
    )


def unmatched_games_job(spark: SparkSession, base: str) -> DataFrame:
    """Schedule games without a contract: no candidate at all, or lost their best one."""
    job = Collection(spark, base)
    key = ["league", "schedule_row"]
    missing = job.games.join(job.links.select(*key), key, "left_anti")
    had = job.candidates.select(*key).distinct().withColumn("__had", F.lit(True))
    return missing.join(had, key, "left").select(
        "league",
        "game_id",
        "source_url",
        F.when(F.col("__had"), F.lit("lost_contract")).otherwise(F.lit("no_candidate")).alias("reason"),
    )
