"""Contract preparation: raw listing rows to one settled in-season contract per ticker."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import LOCAL_ZONE, SEASON_END, SEASON_START
from edgecast.functions.scoring import to_double
from edgecast.functions.times import local_date, parse_iso_instant
from edgecast.operators.teams import with_market_team
from edgecast.sources.market_pages import contract_pages_flatten
from edgecast.sources.snapshots import Change, SnapshotStore, TableLayout

CONTRACT_COLUMNS = (
    "ticker",
    "event_ticker",
    "yes_team",
    "game_time_utc",
    "game_date",
    "open_time",
    "result",
    "settlement_value",
    "total_volume",
    "api_source",
)

# Preference among listing sources when a ticker appears in both at the same time.
SOURCE_RANK = {"live": 1, "historical": 0}


def _non_empty(col):
    return F.when(col.isNotNull() & (col != ""), col)


def contract_times(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``raw_time``, ``game_time_utc``, ``game_date`` and ``open_time_utc`` to raw contract rows.

    ``raw_time`` is the first non-empty of occurrence and expected expiration;
    it is parsed afterwards, so an unparseable first value gives null.
    """
    raw = F.coalesce(_non_empty(F.col("occurrence_datetime")), _non_empty(F.col("expected_expiration_time")))
    return (
        rows.withColumn("raw_time", raw)
        .withColumn("game_time_utc", parse_iso_instant(F.col("raw_time")))
        .withColumn("game_date", local_date(F.col("game_time_utc"), zone))
        .withColumn("open_time_utc", parse_iso_instant(F.col("open_time")))
    )


def prepare_contracts(
    rows: DataFrame,
    aliases: DataFrame,
    season_start: _dt.datetime = SEASON_START,
    season_end: _dt.datetime = SEASON_END,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Settled in-season contracts with canonical team, game time and settlement (repeats kept).

    Keeps rows whose game time lies in [season_start, season_end) and whose
    result is exactly 'yes' or 'no'. Settlement falls back to the result when
    null or empty; volume defaults to 0.
    """
    timed = contract_times(rows, zone)
    start_us = int(season_start.timestamp() * 1_000_000)
    end_us = int(season_end.timestamp() * 1_000_000)
    game_us = F.unix_micros(F.col("game_time_utc"))
    kept = timed.where((game_us >= start_us) & (game_us < end_us) & F.col("result").isin("yes", "no"))
    named = with_market_team(kept, "yes_sub_title", "ticker", "yes_team", aliases)
    settlement = F.coalesce(
        to_double(_non_empty(F.col("settlement_value_dollars"))),
        F.when(F.col("result") == "yes", F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    extra = [c for c in ("page_id", "pos", "fetched_at") if c in rows.columns]
    return named.select(
        "ticker",
        "event_ticker",
        "yes_team",
        "game_time_utc",
        "game_date",
        F.col("open_time_utc").alias("open_time"),
        "result",
        settlement.alias("settlement_value"),
        F.coalesce(to_double(F.col("volume_fp")), F.lit(0.0)).alias("total_volume"),
        "api_source",
        *extra,
    )


def _source_rank():
    rank = F.lit(-1)
    for name, value in SOURCE_RANK.items():
        rank = F.when(F.col("api_source") == name, F.lit(value)).otherwise(rank)
    return rank


PROVENANCE_COLUMNS = ("fetched_at", "page_id", "pos")


def latest_per_ticker(contracts: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """One row per ticker: latest game time, then live over historical, then newest page.

    One aggregate keyed by ticker, so it combines on the map side before the
    shuffle. ``keep_provenance`` keeps the page columns of the survivor, which
    a stored table needs for later merges.
    """
    provenance = [c for c in PROVENANCE_COLUMNS if c in contracts.columns]
    order_cols = [F.col("game_time_utc"), _source_rank().alias("source_rank"), *[F.col(c) for c in provenance]]
    out_cols = [*CONTRACT_COLUMNS, *(provenance if keep_provenance else [])]
    row = F.struct(*[F.col(c) for c in out_cols])
    best = contracts.groupBy("ticker").agg(F.max_by(row, F.struct(*order_cols)).alias("c"))
    return best.select(*[F.col("c").getField(c).alias(c) for c in out_cols])


def contract_ingest(pages: DataFrame, aliases: DataFrame, **kwargs) -> DataFrame:
    """Stored listing pages to one settled in-season contract per ticker."""
    return latest_per_ticker(prepare_contracts(contract_pages_flatten(pages), aliases, **kwargs))


def event_participants(contracts: DataFrame) -> DataFrame:
    """Per event: sorted distinct non-null teams and their number."""
    return contracts.groupBy("event_ticker").agg(
        F.array_sort(F.collect_set("yes_team")).alias("teams")
    ).withColumn("n_teams", F.size("teams").cast("int"))


CONTRACT_STORE = TableLayout(
    "contracts",
    "ticker string, event_ticker string, yes_team string, game_time_utc timestamp, game_date date, open_time timestamp, result string, "
    "settlement_value double, total_volume double, api_source string, fetched_at timestamp, page_id bigint, pos int, contract_bucket int",
    ("contract_bucket",),
)
STORE_BUCKETS = 16


def _best_listings(contracts: DataFrame) -> DataFrame:
    """The best row per ticker with the page it came from, and the ticker's bucket."""
    best = latest_per_ticker(contracts, keep_provenance=True)
    return best.withColumn("contract_bucket", F.pmod(F.xxhash64("ticker"), F.lit(STORE_BUCKETS)).cast("int"))


def write_contracts(store: SnapshotStore, new_pages: DataFrame, aliases: DataFrame) -> list[Change]:
    """Store the contracts of new listing pages without publishing them yet."""
    return store.write(CONTRACT_STORE, _best_listings(prepare_contracts(contract_pages_flatten(new_pages), aliases)))


def compact_contracts(
    store: SnapshotStore, least_parts: int = 2, partitions: set[str] | None = None, pending: Iterable[Change] = ()
) -> list[Change]:
    """Rewrite ticker buckets of several parts with the best row per ticker only."""
    return store.compact(CONTRACT_STORE, _best_listings, least_parts, partitions, pending)


def upsert_contracts(spark: SparkSession, store_path: str, new_pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Merge newly stored listing pages into the contract store at ``store_path``; returns the merged contracts.

    Only the ticker buckets that the pages touch are rewritten, each with the
    best row per ticker. The result equals :func:`contract_ingest` over every
    page seen so far, whatever the order of the batches and their repeats.
    """
    store = SnapshotStore(spark, store_path)
    added = write_contracts(store, new_pages, aliases)
    store.publish(added)
    if changes := compact_contracts(store, partitions={change.partition for change in added}):
        store.publish(changes)
    return latest_per_ticker(store.read(CONTRACT_STORE))


# Reference SQL (DuckDB dialect) of contract_ingest over the raw tables ``market_pages`` and ``team_aliases``.
CONTRACT_INGEST_SQL = """
WITH valid AS (
  SELECT page_id, api_source, fetched_at, body FROM market_pages
  WHERE json_valid(body) AND json_type(body, '$.markets') = 'ARRAY'
),
raw AS (
  SELECT page_id, api_source, fetched_at, pos, json_extract(body, '$.markets[' || pos || ']') AS m
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.markets') AS BIGINT))) AS pos FROM valid)
),
rows AS (
  SELECT page_id, api_source, fetched_at, pos,
         json_extract_string(m, '$.ticker') AS ticker,
         json_extract_string(m, '$.event_ticker') AS event_ticker,
         json_extract_string(m, '$.yes_sub_title') AS label,
         coalesce(nullif(json_extract_string(m, '$.occurrence_datetime'), ''),
                  nullif(json_extract_string(m, '$.expected_expiration_time'), '')) AS raw_time,
         json_extract_string(m, '$.open_time') AS open_text,
         json_extract_string(m, '$.result') AS result,
         json_extract_string(m, '$.settlement_value_dollars') AS settlement_text,
         json_extract_string(m, '$.volume_fp') AS volume_text
  FROM raw
),
timed AS (
  SELECT *, TRY_CAST(trim(raw_time) AS TIMESTAMPTZ) AS game_time_utc FROM rows
),
kept AS (
  SELECT * FROM timed
  WHERE game_time_utc >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND game_time_utc < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND result IN ('yes', 'no')
),
general AS (
  SELECT lower(regexp_replace(regexp_replace(alias, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '[\\s\\p{Z}]+', ' ', 'g')) AS norm,
         min(team_name) AS team_name
  FROM team_aliases WHERE ticker_code IS NULL GROUP BY 1
),
coded AS (
  SELECT lower(regexp_replace(regexp_replace(alias, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '[\\s\\p{Z}]+', ' ', 'g')) AS norm,
         upper(trim(ticker_code)) AS code, min(team_name) AS team_name
  FROM team_aliases WHERE ticker_code IS NOT NULL GROUP BY 1, 2
),
named AS (
  SELECT k.*,
         coalesce(c.team_name, g.team_name, regexp_replace(k.label, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS yes_team
  FROM kept k
  LEFT JOIN coded c
    ON c.norm = lower(regexp_replace(regexp_replace(k.label, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '[\\s\\p{Z}]+', ' ', 'g'))
   AND c.code = upper(regexp_extract(k.ticker, '([^-]*)$', 1))
  LEFT JOIN general g
    ON g.norm = lower(regexp_replace(regexp_replace(k.label, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '[\\s\\p{Z}]+', ' ', 'g'))
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker
    ORDER BY game_time_utc DESC,
             CASE api_source WHEN 'live' THEN 1 WHEN 'historical' THEN 0 ELSE -1 END DESC,
             fetched_at DESC, page_id DESC, pos DESC
  ) AS rn
  FROM named
)
SELECT ticker, event_ticker, yes_team, game_time_utc,
       CAST(timezone('America/New_York', game_time_utc) AS DATE) AS game_date,
       TRY_CAST(trim(open_text) AS TIMESTAMPTZ) AS open_time,
       result,
       coalesce(CASE WHEN isfinite(TRY_CAST(nullif(settlement_text, '') AS DOUBLE)) THEN TRY_CAST(nullif(settlement_text, '') AS DOUBLE) END,
                CASE WHEN result = 'yes' THEN 1.0 ELSE 0.0 END) AS settlement_value,
       coalesce(CASE WHEN isfinite(TRY_CAST(volume_text AS DOUBLE)) THEN TRY_CAST(volume_text AS DOUBLE) END, 0.0) AS total_volume,
       api_source
FROM ranked WHERE rn = 1
"""

# Reference SQL (DuckDB dialect) of event_participants over the same raw tables.
EVENT_PARTICIPANTS_SQL = f"""
SELECT event_ticker,
       coalesce(list_sort(list_distinct(list(yes_team) FILTER (WHERE yes_team IS NOT NULL))), []::VARCHAR[]) AS teams,
       CAST(len(coalesce(list_distinct(list(yes_team) FILTER (WHERE yes_team IS NOT NULL)), []::VARCHAR[])) AS INTEGER) AS n_teams
FROM ({CONTRACT_INGEST_SQL})
GROUP BY event_ticker
"""
