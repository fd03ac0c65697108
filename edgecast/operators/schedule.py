"""Schedule cleaning: raw table cells to one clean row per completed game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgecast.config import LOCAL_ZONE
from edgecast.functions.scoring import to_double
from edgecast.functions.text import strip_ws
from edgecast.functions.times import local_wall_to_instant, parse_clock_time, parse_schedule_date
from edgecast.operators.teams import with_canonical
from edgecast.sources.schedule_pages import SCHEDULE_TABLE_ROWS_SQL, schedule_table_rows

SCHEDULE_COLUMNS = (
    "league",
    "game_date",
    "tipoff_time_utc",
    "away_team",
    "home_team",
    "away_score",
    "home_score",
    "home_win",
    "point_diff",
    "source_url",
)

# What tells one game from another, whatever page lists it.
GAME_KEY = ("league", "game_date", "away_team", "home_team")


def tipoff_utc(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``game_date`` and ``tipoff_time_utc`` to schedule table rows.

    The date comes from text like 'Tue, Oct 21, 2025'; the start text like
    '7:30p' is New York wall time. Ambiguous local times give null and
    nonexistent ones move to the end of the daylight-saving gap.
    """
    game_date = parse_schedule_date(F.col("date_text"))
    return rows.withColumn("game_date", game_date).withColumn(
        "tipoff_time_utc", local_wall_to_instant(parse_clock_time(F.col("game_date"), F.col("start_et")), zone)
    )


def game_id(game_date: Column, away: Column, home: Column) -> Column:
    """'YYYY-MM-DD_Away_Team_at_Home_Team'; null when any part is null."""
    return F.concat(
        F.date_format(game_date, "yyyy-MM-dd"),
        F.lit("_"),
        F.replace(away, F.lit(" "), F.lit("_")),
        F.lit("_at_"),
        F.replace(home, F.lit(" "), F.lit("_")),
    )


def listed_games(rows: DataFrame, aliases: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Schedule table rows with a date, tipoff and both teams, played or not.

    Drops repeated header rows; a score that is not a number is null.
    """
    body = rows.where(F.coalesce(F.col("date_text") != "Date", F.lit(True)))
    # An empty team cell is a missing team, not a team named ''.
    for cell in ("visitor", "home"):
        body = body.withColumn(cell, F.when(strip_ws(F.col(cell)) != "", F.col(cell)))
    timed = tipoff_utc(body, zone)
    named = with_canonical(with_canonical(timed, "visitor", "away_team", aliases), "home", "home_team", aliases)
    scored = named.withColumn("away_score", to_double(F.col("pts"))).withColumn(
        "home_score", to_double(F.col("pts_1"))
    )
    if "league" not in rows.columns:
        scored = scored.withColumn("league", F.lit(None).cast("string"))
    return scored.dropna(subset=["game_date", "tipoff_time_utc", "away_team", "home_team"])


def clean_schedule(rows: DataFrame, aliases: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Completed games from schedule table rows.

    Keeps listed games with two numeric scores; derives ``home_win`` (a tie is
    0) and ``point_diff``; then keeps distinct whole rows, so one game on two
    pages stays twice.
    """
    complete = listed_games(rows, aliases, zone).dropna(subset=["away_score", "home_score"])
    games = complete.select(
        "league",
        "game_date",
        "tipoff_time_utc",
        "away_team",
        "home_team",
        "away_score",
        "home_score",
        F.when(F.col("home_score") > F.col("away_score"), 1).otherwise(0).alias("home_win"),
        (F.col("home_score") - F.col("away_score")).alias("point_diff"),
        "source_url",
    )
    return games.distinct()


def upcoming_games(rows: DataFrame, aliases: DataFrame, finished: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Listed games without a final score that are not among the ``finished`` ones.

    One row per game, with the columns of the clean schedule and null result.
    Of repeated listings the one on the latest fetched page counts, then the
    one on the page with the higher id, then the lower one on the page.
    """
    open_games = listed_games(rows, aliases, zone).where(F.col("away_score").isNull() | F.col("home_score").isNull())
    latest = F.struct("fetched_at", "page_id", "row_pos")
    one_each = open_games.groupBy(*GAME_KEY).agg(
        F.max_by("tipoff_time_utc", latest).alias("tipoff_time_utc"), F.max_by("source_url", latest).alias("source_url")
    )
    results = {"away_score": "double", "home_score": "double", "home_win": "int", "point_diff": "double"}
    return (
        one_each.join(finished.select(*GAME_KEY), list(GAME_KEY), "left_anti")
        .withColumns({name: F.lit(None).cast(kind) for name, kind in results.items()})
        .select(*SCHEDULE_COLUMNS)
    )


def schedule_ingest(pages: DataFrame, aliases: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Stored schedule pages to clean games (table extraction, then cleaning)."""
    return clean_schedule(schedule_table_rows(pages), aliases, zone)


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per ``source_url`` the most recently fetched page; ties go to the higher ``page_id``."""
    best = pages.groupBy("source_url").agg(
        F.max_by(F.col("page_id"), F.struct("fetched_at", "page_id")).alias("page_id")
    )
    return pages.join(best, ["source_url", "page_id"], "left_semi")


def schedule_refresh(pages: DataFrame, aliases: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Clean games of the newest copy of every stored schedule address only."""
    return schedule_ingest(latest_pages(pages), aliases, zone)


def with_game_ids(schedule: DataFrame) -> DataFrame:
    """Add ``game_id`` to clean schedule rows."""
    return schedule.withColumn("game_id", game_id(F.col("game_date"), F.col("away_team"), F.col("home_team")))


# Total chronological order of schedule rows within a league: the study's
# (date, tipoff, game id) order, then the remaining columns so that ties
# between copies of one game never depend on input order.
GAME_ORDER = ("game_date", "tipoff_time_utc", "game_id", "source_url", "away_score", "home_score")


def with_schedule_row(games: DataFrame, partition: str = "league") -> DataFrame:
    """Add ``schedule_row``: 0-based position of each game in its league's chronological order.

    The position is computed without a window over a whole league: rows are
    ranked within (league, date) and offset by the number of games on the
    league's earlier dates, taken from a small per-date count table.
    """
    per_date = games.groupBy(partition, "game_date").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_date.withColumn(
        "__before",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy(partition).orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__n")
    within = Window.partitionBy(partition, "game_date").orderBy(*GAME_ORDER[1:])
    ranked = games.withColumn("__rank", F.row_number().over(within))
    return (
        ranked.join(offsets, [partition, "game_date"], "left")
        .withColumn("schedule_row", (F.col("__before") + F.col("__rank") - 1).cast("bigint"))
        .drop("__before", "__rank")
    )


# Reference SQL (DuckDB dialect) of tipoff_utc over the raw table ``schedule_html``. A wall time whose
# neighbouring hours map back onto it is ambiguous (null); one that does not survive the round trip lies in
# the spring gap and moves to the end of it.
TIPOFF_UTC_SQL = rf"""
WITH rows AS ({SCHEDULE_TABLE_ROWS_SQL}),
d AS (
  SELECT page_id, row_pos, start_et,
         TRY_CAST(try_strptime(regexp_replace(regexp_replace(date_text, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'),
                                              '^[A-Za-z]+,\s*', ''), '%b %-d, %Y') AS DATE) AS game_date,
         lower(regexp_replace(start_et, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')) AS s
  FROM rows
),
w AS (
  SELECT *,
         CASE WHEN regexp_matches(s, '^[0-9]{{1,2}}:[0-9]{{2}}[ap]m?$')
               AND CAST(regexp_extract(s, '^([0-9]{{1,2}})', 1) AS INT) BETWEEN 1 AND 12
               AND CAST(regexp_extract(s, ':([0-9]{{2}})', 1) AS INT) BETWEEN 0 AND 59
              THEN CAST(game_date AS TIMESTAMP)
                   + to_hours(CAST(CAST(regexp_extract(s, '^([0-9]{{1,2}})', 1) AS INT) % 12
                                   + CASE WHEN regexp_extract(s, '([ap])', 1) = 'p' THEN 12 ELSE 0 END AS BIGINT))
                   + to_minutes(CAST(regexp_extract(s, ':([0-9]{{2}})', 1) AS BIGINT)) END AS wall
  FROM d WHERE game_date IS NOT NULL
),
u AS (SELECT *, timezone('America/New_York', wall) AS utc FROM w)
SELECT page_id, row_pos, game_date, start_et,
       CASE WHEN wall IS NULL THEN NULL
            WHEN timezone('America/New_York', utc + INTERVAL 1 HOUR) = wall
              OR timezone('America/New_York', utc - INTERVAL 1 HOUR) = wall THEN NULL
            WHEN timezone('America/New_York', utc) <> wall THEN timezone('America/New_York', date_trunc('hour', wall))
            ELSE utc END AS tipoff_time_utc
FROM u
"""


# Reference SQL (DuckDB dialect) of schedule_ingest over the raw tables ``schedule_html`` and ``team_aliases``.
SCHEDULE_INGEST_SQL = rf"""
WITH rows AS ({SCHEDULE_TABLE_ROWS_SQL}),
times AS ({TIPOFF_UTC_SQL}),
pages AS (SELECT page_id, league FROM schedule_html),
general AS (
  SELECT lower(regexp_replace(regexp_replace(alias, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '[\s\p{{Z}}]+', ' ', 'g')) AS norm,
         min(team_name) AS team_name
  FROM team_aliases WHERE ticker_code IS NULL GROUP BY 1
),
body AS (
  SELECT r.source_url, p.league, t.game_date, t.tipoff_time_utc, r.pts, r.pts_1,
         nullif(regexp_replace(r.visitor, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '') AS v,
         nullif(regexp_replace(r.home, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '') AS h
  FROM rows r JOIN pages p USING (page_id) LEFT JOIN times t USING (page_id, row_pos)
  WHERE coalesce(r.date_text <> 'Date', true)
),
named AS (
  SELECT b.*, coalesce(ga.team_name, b.v) AS away_team, coalesce(gh.team_name, b.h) AS home_team,
         CASE WHEN isfinite(TRY_CAST(b.pts AS DOUBLE)) THEN TRY_CAST(b.pts AS DOUBLE) END AS away_score,
         CASE WHEN isfinite(TRY_CAST(b.pts_1 AS DOUBLE)) THEN TRY_CAST(b.pts_1 AS DOUBLE) END AS home_score
  FROM body b
  LEFT JOIN general ga ON ga.norm = lower(regexp_replace(b.v, '[\s\p{{Z}}]+', ' ', 'g'))
  LEFT JOIN general gh ON gh.norm = lower(regexp_replace(b.h, '[\s\p{{Z}}]+', ' ', 'g'))
)
SELECT DISTINCT league, game_date, tipoff_time_utc, away_team, home_team, away_score, home_score,
       CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS home_win, home_score - away_score AS point_diff, source_url
FROM named
WHERE game_date IS NOT NULL AND tipoff_time_utc IS NOT NULL AND away_team IS NOT NULL AND home_team IS NOT NULL
  AND away_score IS NOT NULL AND home_score IS NOT NULL
"""
