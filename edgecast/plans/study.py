"""The whole study in one run: every stage's table, the simulated positions and both reports, stored together.

Each run writes a new folder below the study's folder and, once complete, adds
it to the list of runs there. Readers take the latest complete run, so a rerun
replaces the tables for them while a run that was cut off changes nothing.
Folders of earlier runs stay until their owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import shared_root
from edgecast.operators.candles import CANDLE_COLUMNS
from edgecast.operators.features import FEATURE_COLUMNS
from edgecast.plans.market import market_report
from edgecast.plans.model import ModelBacktest
from edgecast.sources.files import write_report, written


def study_run(spark: SparkSession, base: str, output_path: str | None = None, **options) -> DataFrame:
    """Run every stage, store its table and return the row count of each stored table.

    Writes below ``output_path``, by default the folder ``study`` in the session's shared folder.
    ``options`` are those of :class:`ModelBacktest`, such as smaller ``grids``.
    """
    root = output_path or f"{shared_root(spark)}/study"
    folder = f"{root}/{uuid.uuid4().hex}"
    job = ModelBacktest(spark, base, **options)
    # Later stages read the stored quotes, so the candles are searched once.
    job.quotes = written(job.quotes, f"{folder}/quotes")
    stages = {
        "schedule": job.schedule,
        "contracts": job.contracts,
        "candles": job.candles.select(*CANDLE_COLUMNS),
        "matched_games": job.matched,
        "features": job.features.select(*FEATURE_COLUMNS),
        "analysis": job.analysis,
        "model_ready": job.model_ready,
    }
    stored = {"quotes": job.quotes} | {name: written(table, f"{folder}/{name}") for name, table in stages.items()}
    written(job.trades, f"{folder}/positions")
    write_report(market_report(job), f"{folder}/market_report")
    write_report(job.report(), f"{folder}/model_report")
    counts = [(name, table.count()) for name, table in stored.items()]
    listed = spark.createDataFrame(counts, "table_name string, rows bigint")
    run = listed.select(F.lit(folder).alias("folder"), F.current_timestamp().alias("finished_at"), "*")
    run.coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return listed


def study_table(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """A table (or ``positions``) of the latest complete run below ``output_path``."""
    runs = spark.read.parquet(f"{output_path}/runs")
    latest = runs.agg(F.max_by("folder", "finished_at")).first()[0]
    return spark.read.parquet(f"{latest}/{name}")
