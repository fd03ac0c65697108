"""Column expressions: names, times, candle fields, bins and fees."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edgecast.functions.scoring import probability_bin, taker_fee
from edgecast.functions.times import local_wall_to_instant, parse_clock_time, parse_schedule_date
from edgecast.operators.contracts import contract_times
from edgecast.operators.teams import with_canonical, with_market_team
from edgecast.sources.candle_feed import block_value, candle_volume

# A made-up alias table: two teams sharing the city "Portvale", one other team.
ALIASES = [
    ("Portvale Mariners", None, "Portvale Mariners"),
    ("Portvale M", None, "Portvale Mariners"),
    ("Portvale Knights", None, "Portvale Knights"),
    ("Portvale", "PVM", "Portvale Mariners"),
    ("Portvale", "PVK", "Portvale Knights"),
    ("Zennor", None, "Zennor Pumas"),
    ("Zennor Pumas", None, "Zennor Pumas"),
]


def aliases(spark):
    return spark.createDataFrame(ALIASES, "alias string, ticker_code string, team_name string")


def test_canonical_names_ignore_case_and_spacing(spark):
    labels = spark.createDataFrame(
        [("  zennor  ",), ("ZENNOR PUMAS",), ("portvale   m",), ("Unknown Team  ",), (None,)], "label string"
    )
    out = with_canonical(labels, "label", "team", aliases(spark), matched="matched").collect()
    got = {r["label"]: (r["team"], r["matched"]) for r in out}
    assert got["  zennor  "] == ("Zennor Pumas", True)
    assert got["ZENNOR PUMAS"] == ("Zennor Pumas", True)
    assert got["portvale   m"] == ("Portvale Mariners", True)
    assert got["Unknown Team  "] == ("Unknown Team", False)
    assert got[None][0] is None


def test_shared_city_resolved_by_ticker_code(spark):
    rows = spark.createDataFrame(
        [("X-25OCT22-PVK", "Portvale"), ("X-25OCT22-PVM", " portvale "), ("X-25OCT22-ZEN", "Zennor"), ("X-1-QQQ", "Portvale")],
        "ticker string, label string",
    )
    out = {r["ticker"]: r["team"] for r in with_market_team(rows, "label", "ticker", "team", aliases(spark)).collect()}
    assert out["X-25OCT22-PVK"] == "Portvale Knights"
    assert out["X-25OCT22-PVM"] == "Portvale Mariners"
    assert out["X-25OCT22-ZEN"] == "Zennor Pumas"
    assert out["X-1-QQQ"] == "Portvale"


@pytest.mark.parametrize(
    "date_text, start, expected",
    [
        ("Tue, Oct 21, 2025", "7:30p", dt.datetime(2025, 10, 21, 23, 30)),
        ("Sun, Nov 2, 2025", "1:30a", None),
        ("Sun, Mar 8, 2026", "2:30a", dt.datetime(2026, 3, 8, 7, 0)),
        ("Sun, Mar 8, 2026", "3:30a", dt.datetime(2026, 3, 8, 7, 30)),
        ("Sat, Jan 3, 2026", "12:00p", dt.datetime(2026, 1, 3, 17, 0)),
        ("Sat, Jan 3, 2026", "", None),
        ("Sat, Jan 3, 2026", "noon", None),
    ],
)
def test_new_york_start_to_utc(spark, date_text, start, expected):
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = spark.createDataFrame([(date_text, start)], "d string, s string")
            wall = parse_clock_time(parse_schedule_date(F.col("d")), F.col("s"))
            row = df.select(F.unix_seconds(local_wall_to_instant(wall)).alias("t")).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        want = int(expected.replace(tzinfo=dt.timezone.utc).timestamp()) if expected else None
        assert row["t"] == want, zone


def test_wall_time_expression_stays_small(spark):
    """Every mention of the wall time repeats its whole expression for each row."""
    assert str(local_wall_to_instant(F.col("wall"))).count("wall") <= 8


def test_contract_time_takes_first_non_empty_then_parses(spark):
    rows = spark.createDataFrame(
        [("not a time", "2026-01-05T03:00:00Z", None), ("", "2026-01-05T03:00:00Z", None), (None, None, None)],
        "occurrence_datetime string, expected_expiration_time string, open_time string",
    )
    out = contract_times(rows).select("raw_time", "game_time_utc", "game_date").collect()
    assert out[0]["game_time_utc"] is None
    assert out[1]["game_time_utc"] == dt.datetime(2026, 1, 5, 3, 0)
    assert out[1]["game_date"] == dt.date(2026, 1, 4)
    assert out[2]["raw_time"] is None


def test_candle_block_fallback_is_by_key_presence(spark):
    df = spark.createDataFrame(
        [({"close_dollars": None, "close": "0.45"}, "1.5", "9"), ({"close": "0.45"}, None, "7"), (None, "n/a", None), ({}, None, None)],
        "b map<string,string>, vfp string, v string",
    )
    out = df.select(block_value(F.col("b")).alias("x"), candle_volume(F.col("vfp"), F.col("v")).alias("vol")).collect()
    assert [r["x"] for r in out] == [None, 0.45, None, None]
    assert [r["vol"] for r in out] == [1.5, 7.0, 0.0, 0.0]


def test_probability_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.5,), (1.0,), (0.30000000000000004,), (0.3,)], "p double")
    got = [r["b"] for r in df.select(probability_bin(F.col("p")).alias("b")).collect()]
    assert got == [0, 0, 4, 9, 2, 2]


def test_taker_fee_rounds_up_to_the_cent(spark):
    df = spark.createDataFrame([(0.5, 1.0), (0.0, 1.0), (0.5, 100.0)], "p double, n double")
    got = [r["f"] for r in df.select(taker_fee(F.col("p"), F.col("n")).alias("f")).collect()]
    assert got == [0.02, 0.0, 1.75]


def test_taker_fee_rejects_price_outside_unit_interval(spark):
    df = spark.createDataFrame([(1.2,)], "p double")
    with pytest.raises(Exception):
        df.select(taker_fee(F.col("p"))).collect()


def test_candle_pages_flatten_keeps_key_presence(spark):
    from edgecast.sources.candle_feed import candle_fields, candle_pages_flatten

    body = (
        '{"candlesticks": [{"end_period_ts": 1700000060, "yes_bid": {"close_dollars": null, "close": "0.45"},'
        ' "yes_ask": {"close": "0.47"}, "price": {"close_dollars": "0.46"}, "volume_fp": "12.00"},'
        ' {"end_period_ts": 1700000120, "yes_bid": null, "volume": "3"}]}'
    )
    responses = spark.createDataFrame(
        [("K", None, body), ("EMPTY", None, '{"candlesticks": null}'), ("NONE", None, "{}")],
        "ticker string, fetched_at timestamp, body string",
    )
    out = candle_fields(candle_pages_flatten(responses)).orderBy("end_period_ts").collect()
    assert [(r["seq"], r["yes_bid"], r["yes_ask"], r["last_trade"], r["volume"]) for r in out] == [
        (0, None, 0.47, 0.46, 12.0),
        (1, None, None, None, 3.0),
    ]


def test_html_text_decodes_references_once(spark):
    from edgecast.functions.text import html_text

    cases = [
        ("<a href='/t/X'>Zennor&nbsp;Pumas</a>", "Zennor\u00a0Pumas"),
        ("Caf&#233; &#xE9;t&eacute;", "Café été"),
        ("A &amp; B", "A & B"),
        ("&amp;lt;", "&lt;"),
        ("&#38;lt;", "&lt;"),
        ("x &unknown; y & z", "x &unknown; y & z"),
        ("", ""),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r["t"] for r in df.select(html_text(F.col("s")).alias("t")).collect()]
    assert got == [want for _, want in cases]
