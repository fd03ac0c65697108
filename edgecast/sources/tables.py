"""Readers of the stored raw tables.

Each table lives as Parquet at ``<base>/<name>.parquet``. Readers return
lazy DataFrames; later projections and filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEAM_ALIASES = "team_aliases"
SCHEDULE_HTML = "schedule_html"
MARKET_PAGES = "market_pages"
CANDLE_FEED = "candle_feed"
QUOTE_LOG = "quote_log"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(base, name))


def team_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Alias lookup: ``alias``, ``ticker_code`` (null unless a shared city), ``team_name``."""
    return read_table(spark, base, TEAM_ALIASES).select("alias", "ticker_code", "team_name")


def _spread(pages: DataFrame) -> DataFrame:
    """Pages dealt over the tasks by ``page_id``: few files hold them, and parsing them is the work, not reading them."""
    return pages.repartition("page_id")


def schedule_html(spark: SparkSession, base: str) -> DataFrame:
    """Stored schedule pages: ``page_id``, ``league``, ``source_url``, ``fetched_at``, ``html``."""
    return _spread(read_table(spark, base, SCHEDULE_HTML))


def market_pages(spark: SparkSession, base: str) -> DataFrame:
    """Stored contract listing responses: ``page_id``, ``api_source``, ``request_url``, ``fetched_at``, ``body``."""
    return _spread(read_table(spark, base, MARKET_PAGES))


def candle_feed(spark: SparkSession, base: str) -> DataFrame:
    """Raw one-minute candles as fetched, with map-typed price blocks."""
    return read_table(spark, base, CANDLE_FEED)


def quote_log(spark: SparkSession, base: str) -> DataFrame:
    """JSON-lines log of an earlier quote run: ``line_no``, ``logged_at``, ``line``."""
    return read_table(spark, base, QUOTE_LOG)
