"""Physical plans: no nested-loop joins in matching and quoting, no Python outside the Elo fold,
and time filters that reach the candle scan."""

from pyspark.sql import functions as F

from edgecast.operators.candles import candle_ingest
from edgecast.operators.contracts import contract_ingest
from edgecast.operators.features import feature_table
from edgecast.operators.matching import time_band_candidates
from edgecast.operators.quotes import pregame_quotes
from edgecast.operators.schedule import schedule_ingest, with_game_ids, with_schedule_row
from edgecast.sources import tables
from edgecast.sources.candle_feed import candle_fields

NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def games(spark, folder):
    pages, aliases = tables.schedule_html(spark, folder), tables.team_aliases(spark, folder)
    return with_schedule_row(with_game_ids(schedule_ingest(pages, aliases)))


def test_matching_is_an_equi_join(spark, small_dir):
    contracts = contract_ingest(tables.market_pages(spark, small_dir), tables.team_aliases(spark, small_dir))
    plan = physical(time_band_candidates(games(spark, small_dir), contracts))
    assert not any(op in plan for op in NESTED)
    assert not any(op in plan for op in PYTHON)


def test_quotes_are_an_equi_join_with_pushed_time_filter(spark, small_dir):
    feed = tables.candle_feed(spark, small_dir)
    targets = candle_ingest(feed).groupBy("ticker").agg(F.max("candle_ts").alias("tipoff_time_utc"))
    quotes = pregame_quotes(candle_fields(feed), targets, deduplicate=True)
    plan = physical(quotes)
    assert not any(op in plan for op in NESTED)
    assert not any(op in plan for op in PYTHON)
    scan = quotes._jdf.queryExecution().executedPlan().toString()
    assert "end_period_ts" in scan and "GreaterThanOrEqual(end_period_ts" in scan


def test_only_the_elo_fold_runs_python(spark, small_dir):
    plan = physical(feature_table(games(spark, small_dir)))
    assert "MapInPandas" in plan
    assert not any(op in plan for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"))
    assert not any(op in plan for op in NESTED)
