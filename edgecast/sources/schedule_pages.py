"""The schedule table of stored HTML pages, one row per listed game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecast.sources.page_tables import table_rows

SCHEDULE_TABLE_ID = "schedule"
CELL_COLUMNS = ("date_text", "start_et", "visitor", "pts", "home", "pts_1")


def schedule_table_rows(pages: DataFrame) -> DataFrame:
    """One row per ``tr`` in the body of each page's schedule table, cells as raw text.

    Header rows repeated inside the body are kept. ``row_pos`` is the 0-based
    position of the row in the body. Cell text has tags removed and entities
    decoded, white space kept; a missing cell gives null.
    """
    carried = _extra(pages)
    rows = table_rows(pages.select("page_id", "source_url", "html", *carried), SCHEDULE_TABLE_ID).where("body_pos is not null")
    return rows.select(
        "page_id",
        "source_url",
        F.col("body_pos").alias("row_pos"),
        *[F.get("cells", F.lit(i))["cell_text"].alias(name) for i, name in enumerate(CELL_COLUMNS)],
        *carried,
    )


def _extra(pages: DataFrame) -> list[str]:
    """Page columns carried beside the cells when present (league and fetch time)."""
    return [c for c in ("league", "fetched_at") if c in pages.columns]


# Reference SQL (DuckDB dialect) of schedule_table_rows over the raw table ``schedule_html``.
SCHEDULE_TABLE_ROWS_SQL = r"""
WITH tables AS (
  SELECT page_id, source_url,
         regexp_replace(
           regexp_extract(html, '(?is)<table\b[^>]*?\bid\s*=\s*["'']?schedule["'']?(?:[\s/][^>]*)?>(.*?)</table>', 1),
           '(?is)<thead\b.*?</thead>', '', 'g') AS body
  FROM schedule_html
),
rows AS (
  SELECT page_id, source_url, regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs FROM tables
),
numbered AS (
  SELECT page_id, source_url, pos, trs[pos + 1] AS tr
  FROM (SELECT *, unnest(range(CAST(len(trs) AS BIGINT))) AS pos FROM rows)
),
cells AS (
  SELECT page_id, source_url, pos,
         list_transform(
           regexp_extract_all(tr, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
           lambda c: replace(replace(replace(replace(replace(regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                 '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&')
         ) AS c
  FROM numbered
)
SELECT page_id, source_url, CAST(pos AS INTEGER) AS row_pos,
       c[1] AS date_text, c[2] AS start_et, c[3] AS visitor, c[4] AS pts, c[5] AS home, c[6] AS pts_1
FROM cells
"""
