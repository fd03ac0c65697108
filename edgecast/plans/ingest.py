"""Ingest jobs over a folder of stored raw tables.

Each function takes a session and the folder holding the raw tables
(``schedule_html``, ``market_pages``, ``candle_feed``, ``quote_log``,
``team_aliases``, one Parquet each) and returns a lazy DataFrame. They are
the entry points a scheduler runs; the operators they compose live in
:mod:`edgecast.operators` and :mod:`edgecast.sources`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import TAKER_FEE_RATE
from edgecast.functions.scoring import taker_fee
from edgecast.functions.text import normalize_label
from edgecast.operators import candles as candle_ops
from edgecast.operators.candles import PRICED_CANDLES_SQL
from edgecast.operators.schedule import SCHEDULE_INGEST_SQL
from edgecast.operators import contracts as contract_ops
from edgecast.operators import schedule as schedule_ops
from edgecast.operators.teams import ticker_code, with_canonical, with_market_team
from edgecast.sources import quote_log as log_source
from edgecast.sources.files import written
from edgecast.sources import tables
from edgecast.sources.candle_feed import candle_fields as feed_fields
from edgecast.sources.market_pages import CONTRACT_FIELDS, CONTRACT_PAGES_FLATTEN_SQL, invalid_pages
from edgecast.sources.market_pages import contract_pages_flatten as flatten_pages
from edgecast.sources.page_tables import page_tables as table_grids
from edgecast.sources.schedule_pages import SCHEDULE_TABLE_ROWS_SQL
from edgecast.sources.schedule_pages import schedule_table_rows as table_rows


def schedule_table_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw cells of every body row of each page's schedule table."""
    return table_rows(tables.schedule_html(spark, base)).select(
        "page_id", "source_url", "row_pos", "date_text", "start_et", "visitor", "pts", "home", "pts_1"
    )


def page_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every table of every stored schedule page as a grid of cells."""
    return table_grids(tables.schedule_html(spark, base))


def schedule_ingest(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """One clean row per completed game, UTC tipoff and canonical names; written to ``output_path`` if given."""
    pages = tables.schedule_html(spark, base)
    games = schedule_ops.schedule_ingest(pages, tables.team_aliases(spark, base))
    return written(games.select(*schedule_ops.SCHEDULE_COLUMNS), output_path)


def schedule_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Clean games of only the newest stored copy of every schedule address."""
    pages = tables.schedule_html(spark, base)
    return schedule_ops.schedule_refresh(pages, tables.team_aliases(spark, base)).select(
        *schedule_ops.SCHEDULE_COLUMNS
    )


def tipoff_utc(spark: SparkSession, base: str) -> DataFrame:
    """UTC tipoff of every body row whose date parses."""
    rows = table_rows(tables.schedule_html(spark, base))
    timed = schedule_ops.tipoff_utc(rows)
    return timed.where(F.col("game_date").isNotNull()).select(
        "page_id", "row_pos", "game_date", "start_et", "tipoff_time_utc"
    )


def game_ids(spark: SparkSession, base: str) -> DataFrame:
    """Stable game identifier of every clean schedule row."""
    games = schedule_ops.with_game_ids(schedule_ingest(spark, base))
    return games.select("league", "game_date", "away_team", "home_team", "source_url", "game_id")


def contract_pages_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Raw contract rows of every valid listing page, tagged with their source."""
    return flatten_pages(tables.market_pages(spark, base)).select(
        "page_id", "pos", "api_source", *CONTRACT_FIELDS
    )


def contract_ingest(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """One settled in-season contract per ticker; written to ``output_path`` if given."""
    contracts = contract_ops.contract_ingest(tables.market_pages(spark, base), tables.team_aliases(spark, base))
    return written(contracts, output_path)


def contract_times(spark: SparkSession, base: str) -> DataFrame:
    """Game time, local game date and open time of every raw contract row."""
    rows = contract_ops.contract_times(flatten_pages(tables.market_pages(spark, base)))
    return rows.select("page_id", "pos", "raw_time", "game_time_utc", "game_date", F.col("open_time_utc").alias("open_time"))


def event_participants(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct teams per contract event."""
    return contract_ops.event_participants(contract_ingest(spark, base))


def canonical_team_names(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct team label of schedules and contracts with its canonical name."""
    rows = table_rows(tables.schedule_html(spark, base))
    body = rows.where(F.coalesce(F.col("date_text") != "Date", F.lit(True)))
    schedule_labels = body.select(F.col("visitor").alias("label")).unionByName(body.select(F.col("home").alias("label")))
    contract_labels = flatten_pages(tables.market_pages(spark, base)).select(F.col("yes_sub_title").alias("label"))
    labels = schedule_labels.unionByName(contract_labels).where(F.col("label").isNotNull()).distinct()
    named = with_canonical(labels, "label", "canonical", tables.team_aliases(spark, base), matched="matched")
    return named.select("label", normalize_label(F.col("label")).alias("norm"), "canonical", "matched")


def disambiguated_market_teams(spark: SparkSession, base: str) -> DataFrame:
    """Each contract's team label resolved, shared cities by the ticker's last segment."""
    rows = flatten_pages(tables.market_pages(spark, base)).where(F.col("ticker").isNotNull())
    pairs = rows.select("ticker", "yes_sub_title").distinct()
    named = with_market_team(pairs, "yes_sub_title", "ticker", "yes_team", tables.team_aliases(spark, base))
    return named.select("ticker", "yes_sub_title", ticker_code(F.col("ticker")).alias("code"), "yes_team")


def candle_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed bid, ask, trade and volume of every raw feed row."""
    return feed_fields(tables.candle_feed(spark, base))


def candle_ingest(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """One typed candle per contract and minute, newest fetch kept; written to ``output_path`` if given."""
    candles = candle_ops.candle_ingest(tables.candle_feed(spark, base))
    return written(candles.select(*candle_ops.CANDLE_COLUMNS), output_path)


def priced_candles(spark: SparkSession, base: str) -> DataFrame:
    """Usability and price of every typed candle."""
    return candle_ops.priced(candle_ingest(spark, base)).select(
        "ticker", "end_period_ts", "usable", "market_prob", "price_source", "bid_ask_spread"
    )


def taker_fees(spark: SparkSession, base: str, contracts: float = 1, rate: float | None = None) -> DataFrame:
    """Taker fee of one contract at each priced candle's probability."""
    priced = priced_candles(spark, base)
    fee = taker_fee(F.col("market_prob"), contracts, TAKER_FEE_RATE if rate is None else rate)
    return priced.select("ticker", "end_period_ts", F.col("market_prob").alias("price"), fee.alias("fee"))


def quote_log_scan(spark: SparkSession, base: str) -> DataFrame:
    """The last valid logged quote per ticker."""
    return log_source.quote_log_scan(tables.quote_log(spark, base))


def quote_log_skipped(spark: SparkSession, base: str) -> DataFrame:
    """Counts of blank and unparseable quote-log lines the scan skipped."""
    return log_source.skipped_lines(tables.quote_log(spark, base))


def page_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Stored listing pages and quote-log lines that cannot be parsed."""
    pages = invalid_pages(tables.market_pages(spark, base)).select(
        F.lit("market_pages").alias("source"), F.col("page_id").cast("bigint").alias("id"), "reason"
    )
    lines = log_source.invalid_lines(tables.quote_log(spark, base)).select(
        F.lit("quote_log").alias("source"), F.col("line_no").cast("bigint").alias("id"), "reason"
    )
    return pages.unionByName(lines)


__all__ = [
    "canonical_team_names",
    "candle_fields",
    "candle_ingest",
    "contract_ingest",
    "contract_pages_flatten",
    "contract_times",
    "disambiguated_market_teams",
    "event_participants",
    "game_ids",
    "page_quarantine",
    "page_tables",
    "priced_candles",
    "quote_log_scan",
    "quote_log_skipped",
    "schedule_ingest",
    "schedule_refresh",
    "schedule_table_rows",
    "taker_fees",
    "tipoff_utc",
]


# Reference SQL (DuckDB dialect) of page_quarantine over the raw tables ``market_pages`` and ``quote_log``.
PAGE_QUARANTINE_SQL = """
SELECT 'market_pages' AS source, CAST(page_id AS BIGINT) AS id,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'missing_field' END AS reason
FROM market_pages
WHERE NOT json_valid(body) OR json_type(body, '$.markets') IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT 'quote_log', CAST(line_no AS BIGINT),
       CASE WHEN NOT json_valid(line) THEN 'invalid_json' ELSE 'missing_field' END
FROM quote_log
WHERE trim(line) <> ''
  AND (NOT json_valid(line) OR json_type(line) <> 'OBJECT' OR json_extract_string(line, '$.ticker') IS NULL)
"""

# Reference SQL (DuckDB dialect) of taker_fees over the raw table ``candle_feed``: one contract at rate 0.07.
TAKER_FEES_SQL = f"""
SELECT ticker, end_period_ts, market_prob AS price,
       CAST(ceil(0.07::DOUBLE * 1.0::DOUBLE * market_prob * (1.0::DOUBLE - market_prob) * 100.0::DOUBLE
                 - 1e-12::DOUBLE) AS DOUBLE) / 100.0::DOUBLE AS fee
FROM ({PRICED_CANDLES_SQL})
"""

# Reference SQL (DuckDB dialect) of game_ids over the raw tables ``schedule_html`` and ``team_aliases``.
GAME_IDS_SQL = f"""
SELECT league, game_date, away_team, home_team, source_url,
       strftime(game_date, '%Y-%m-%d') || '_' || replace(away_team, ' ', '_') || '_at_' || replace(home_team, ' ', '_')
         AS game_id
FROM ({SCHEDULE_INGEST_SQL})
"""

# Reference SQL (DuckDB dialect) of contract_times over the raw table ``market_pages``.
CONTRACT_TIMES_SQL = f"""
WITH rows AS ({CONTRACT_PAGES_FLATTEN_SQL}),
timed AS (
  SELECT page_id, pos,
         coalesce(nullif(occurrence_datetime, ''), nullif(expected_expiration_time, '')) AS raw_time, open_time AS open_text
  FROM rows
)
SELECT page_id, pos, raw_time, TRY_CAST(trim(raw_time) AS TIMESTAMPTZ) AS game_time_utc,
       CAST(timezone('America/New_York', TRY_CAST(trim(raw_time) AS TIMESTAMPTZ)) AS DATE) AS game_date,
       TRY_CAST(trim(open_text) AS TIMESTAMPTZ) AS open_time
FROM timed
"""

# Reference SQL (DuckDB dialect) of canonical_team_names over ``schedule_html``, ``market_pages`` and ``team_aliases``.
CANONICAL_TEAM_NAMES_SQL = rf"""
WITH rows AS ({SCHEDULE_TABLE_ROWS_SQL}),
body AS (SELECT * FROM rows WHERE coalesce(date_text <> 'Date', true)),
labels AS (
  SELECT DISTINCT label FROM (
    SELECT visitor AS label FROM body UNION ALL SELECT home FROM body
    UNION ALL SELECT yes_sub_title FROM ({CONTRACT_PAGES_FLATTEN_SQL})
  ) WHERE label IS NOT NULL
),
general AS (
  SELECT lower(regexp_replace(regexp_replace(alias, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '[\s\p{{Z}}]+', ' ', 'g')) AS norm,
         min(team_name) AS team_name
  FROM team_aliases WHERE ticker_code IS NULL GROUP BY 1
),
normed AS (
  SELECT label,
         lower(regexp_replace(regexp_replace(label, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '[\s\p{{Z}}]+', ' ', 'g')) AS norm
  FROM labels
)
SELECT n.label, n.norm,
       coalesce(g.team_name, regexp_replace(n.label, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')) AS canonical,
       g.team_name IS NOT NULL AS matched
FROM normed n LEFT JOIN general g USING (norm)
"""

# Reference SQL (DuckDB dialect) of disambiguated_market_teams over ``market_pages`` and ``team_aliases``.
DISAMBIGUATED_MARKET_TEAMS_SQL = rf"""
WITH pairs AS (
  SELECT DISTINCT ticker, yes_sub_title FROM ({CONTRACT_PAGES_FLATTEN_SQL}) WHERE ticker IS NOT NULL
),
keyed AS (
  SELECT ticker, yes_sub_title, upper(regexp_extract(ticker, '([^-]*)$', 1)) AS code,
         lower(regexp_replace(regexp_replace(yes_sub_title, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '[\s\p{{Z}}]+', ' ', 'g')) AS norm
  FROM pairs
),
general AS (
  SELECT lower(regexp_replace(regexp_replace(alias, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '[\s\p{{Z}}]+', ' ', 'g')) AS norm,
         min(team_name) AS team_name
  FROM team_aliases WHERE ticker_code IS NULL GROUP BY 1
),
coded AS (
  SELECT lower(regexp_replace(regexp_replace(alias, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '[\s\p{{Z}}]+', ' ', 'g')) AS norm,
         upper(trim(ticker_code)) AS code, min(team_name) AS team_name
  FROM team_aliases WHERE ticker_code IS NOT NULL GROUP BY 1, 2
)
SELECT k.ticker, k.yes_sub_title, k.code,
       coalesce(c.team_name, g.team_name, regexp_replace(k.yes_sub_title, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')) AS yes_team
FROM keyed k LEFT JOIN coded c ON c.norm = k.norm AND c.code = k.code LEFT JOIN general g ON g.norm = k.norm
"""

# Reference SQL (DuckDB dialect) of schedule_refresh: schedule_ingest over the newest page per address.
SCHEDULE_REFRESH_SQL = f"""
WITH latest_pages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM schedule_html
  ) WHERE rn = 1
)
SELECT * FROM ({SCHEDULE_INGEST_SQL.replace("FROM schedule_html", "FROM latest_pages")})
"""
