"""Flattening of stored contract listing responses.

Each response body is JSON ``{"markets": [...], "cursor": "..."}``. Bodies
are parsed with ``from_json`` into an array of string maps, so every field
keeps its stored text; invalid bodies yield no rows and are listed by
:func:`invalid_pages` for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTRACT_FIELDS = (
    "ticker",
    "event_ticker",
    "yes_sub_title",
    "occurrence_datetime",
    "expected_expiration_time",
    "open_time",
    "result",
    "settlement_value_dollars",
    "volume_fp",
)

_BODY_SCHEMA = "markets ARRAY<MAP<STRING,STRING>>"


def contract_pages_flatten(pages: DataFrame, fields: tuple[str, ...] = CONTRACT_FIELDS) -> DataFrame:
    """One row per element of ``markets`` in every valid body; ``pos`` is its position.

    Fields are text exactly as stored; absent fields and JSON null give null.
    ``api_source`` and ``page_id`` come from the page (``fetched_at`` too, when present).
    """
    extra = [c for c in ("fetched_at",) if c in pages.columns]
    parsed = pages.select(
        "page_id",
        "api_source",
        *extra,
        F.from_json(F.col("body"), _BODY_SCHEMA).getField("markets").alias("markets"),
    )
    exploded = parsed.select("page_id", "api_source", *extra, F.posexplode("markets").alias("pos", "m"))
    return exploded.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        "api_source",
        *[F.try_element_at(F.col("m"), F.lit(f)).alias(f) for f in fields],
        *extra,
    )


def invalid_pages(pages: DataFrame) -> DataFrame:
    """Bodies that cannot be flattened: ``page_id`` and ``reason``.

    ``invalid_json`` when the body does not parse, ``missing_field`` when it
    parses but holds no ``markets`` array.
    """
    markets = F.from_json(F.col("body"), _BODY_SCHEMA).getField("markets")
    reason = F.when(F.try_parse_json(F.col("body")).isNull(), F.lit("invalid_json")).when(
        markets.isNull(), F.lit("missing_field")
    )
    return pages.select("page_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB dialect) of contract_pages_flatten over the raw table ``market_pages``.
CONTRACT_PAGES_FLATTEN_SQL = """
WITH valid AS (
  SELECT page_id, api_source, body FROM market_pages
  WHERE json_valid(body) AND json_type(body, '$.markets') = 'ARRAY'
),
elements AS (
  SELECT page_id, api_source, pos, json_extract(body, '$.markets[' || pos || ']') AS m
  FROM (SELECT page_id, api_source, body, unnest(range(CAST(json_array_length(body, '$.markets') AS BIGINT))) AS pos FROM valid)
)
SELECT page_id, CAST(pos AS INTEGER) AS pos, api_source,
       json_extract_string(m, '$.ticker') AS ticker,
       json_extract_string(m, '$.event_ticker') AS event_ticker,
       json_extract_string(m, '$.yes_sub_title') AS yes_sub_title,
       json_extract_string(m, '$.occurrence_datetime') AS occurrence_datetime,
       json_extract_string(m, '$.expected_expiration_time') AS expected_expiration_time,
       json_extract_string(m, '$.open_time') AS open_time,
       json_extract_string(m, '$.result') AS result,
       json_extract_string(m, '$.settlement_value_dollars') AS settlement_value_dollars,
       json_extract_string(m, '$.volume_fp') AS volume_fp
FROM elements
"""
