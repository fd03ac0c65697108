"""Three games from raw pages to the analysis table, worked out by hand; pages, listings and candles are made up for these tests."""

import datetime as dt
import json

import pytest

from edgecast.operators.analysis import attach_features
from edgecast.operators.splits import split_summary
from edgecast.plans import collection, ingest, market
from edgecast.streaming.candles import FEED_SCHEMA

GAMES = [("Tue, Jan 6, 2026", "7:00p", "Beta", 90, "Alpha", 100), ("Thu, Jan 8, 2026", "7:30p", "Gamma", 110, "Beta", 105), ("Sat, Jan 10, 2026", "8:00p", "Alpha", 99, "Gamma", 101)]
FIRST, SECOND = "XQ0001GAME-26JAN06BETALP", "XQ0001GAME-26JAN08GAMBET"


def utc(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


def listing(event, code, team, time, result, settlement):
    return {"ticker": f"{event}-{code}", "event_ticker": event, "yes_sub_title": team, "occurrence_datetime": time, "result": result,
            "settlement_value_dollars": settlement, "volume_fp": "10"}


def candle(minute, bid, ask, volume):
    end = int(utc(6, 23, minute).replace(tzinfo=dt.timezone.utc).timestamp())
    return (f"{FIRST}-ALP", end, {"close_dollars": bid}, {"close_dollars": ask}, None, volume, None, utc(7, 12), 0)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    rows = "".join("<tr>" + "".join(f"<td>{cell}" for cell in game) for game in GAMES)
    page = (1, "L0001", "u", utc(20, 0), f"<table id=schedule><thead><tr><th>Date</thead><tbody>{rows}</table>")
    contracts = [
        listing(FIRST, "ALP", "alpha ", "2026-01-07T00:00:00Z", "yes", "1.0000"),
        listing(FIRST, "BET", "Beta", "2026-01-07T00:00:00Z", "no", "0.0000"),
        listing(SECOND, "BET", "Beta", "2026-01-09T01:30:00Z", "yes", None),
        listing(SECOND, "GAM", "Gamma", "2026-01-09T01:30:00Z", "no", None),
        listing("open", "BET", "Beta", "2026-01-20T00:00:00Z", "", None),
    ]
    tables = {
        "schedule_html": ([page], "page_id long, league string, source_url string, fetched_at timestamp, html string"),
        "market_pages": ([(1, "live", "r", utc(20, 0), json.dumps({"markets": contracts}))], "page_id long, api_source string, request_url string, fetched_at timestamp, body string"),
        "candle_feed": ([candle(30, "0.50", "0.60", "4"), candle(40, "0.60", "0.64", "5"), candle(50, "0.90", "0.92", "6")], FEED_SCHEMA),
        "team_aliases": ([("Alpha", None, "Alpha Ants"), ("Beta", None, "Beta Bees"), ("Gamma", None, "Gamma Gulls")], "alias string, ticker_code string, team_name string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_contracts_and_events(spark, base):
    found = {r["ticker"]: (r["yes_team"], r["settlement_value"], r["total_volume"]) for r in ingest.contract_ingest(spark, base).collect()}
    assert found == {
        f"{FIRST}-ALP": ("Alpha Ants", 1.0, 10.0), f"{FIRST}-BET": ("Beta Bees", 0.0, 10.0),
        f"{SECOND}-BET": ("Beta Bees", 1.0, 10.0), f"{SECOND}-GAM": ("Gamma Gulls", 0.0, 10.0),
    }
    events = {tuple(r)[0]: tuple(r)[1:] for r in ingest.event_participants(spark, base).collect()}
    assert events == {FIRST: (["Alpha Ants", "Beta Bees"], 2), SECOND: (["Beta Bees", "Gamma Gulls"], 2)}


def test_matches_quotes_and_counts(spark, base):
    rows = {r["home_team"]: r for r in collection.matched_games_job(spark, base).collect()}
    assert set(rows) == {"Alpha Ants", "Beta Bees"}
    first, second = rows["Alpha Ants"], rows["Beta Bees"]
    assert (first["quote_status"], first["minutes_before_tip"], first["pregame_volume"], first["settlement_agrees"]) == ("available", 20.0, 9.0, True)
    assert first["market_prob"] == pytest.approx(0.62) and first["game_id"] == "2026-01-06_Beta_Bees_at_Alpha_Ants"
    assert (second["quote_status"], second["market_home_win"], second["home_win"], second["settlement_agrees"]) == ("missing", 1, 0, False)
    assert [(r["game_id"][:10], r["reason"]) for r in collection.unmatched_games_job(spark, base).collect()] == [("2026-01-10", "no_candidate")]
    audit = collection.coverage_audit_job(spark, base).first()
    assert tuple(audit)[:5] == (3, 4, 2, 1, 1)


def test_analysis_keeps_the_one_eligible_game(spark, base):
    (row,) = market.analysis_table_job(spark, base).collect()
    assert (row["ticker"], row["probability_bin"], row["correct_prediction"], row["volume_quartile"]) == (f"{FIRST}-ALP", 6, 1, "Insufficient variation")
    assert (row["brier"], row["absolute_error"]) == (pytest.approx(0.1444), pytest.approx(0.38)) and row["elo_diff"] == 0


def test_joins_fail_on_repeated_keys(spark, base):
    job = market.MarketAnalysis(spark, base)
    with pytest.raises(Exception, match="repeats"):
        collection.attach_quotes(job.links, job.quotes.unionByName(job.quotes)).collect()
    with pytest.raises(Exception, match="repeats"):
        attach_features(job.matched_full, job.features.unionByName(job.features)).collect()


def test_split_summary(spark):
    days = [("train", 1), ("train", 3), ("test", 9), ("validation", 5)]
    rows = spark.createDataFrame([(split, dt.date(2026, 1, day)) for split, day in days], "split string, game_date date")
    found = {row["split"]: tuple(value for value in row if value != row["split"]) for row in split_summary(rows).collect()}
    assert found["train"] == (2, dt.date(2026, 1, 1), dt.date(2026, 1, 3)) and found["test"][0] == 1
