"""Default parameters of the study, and session helpers.

Every operator takes these as keyword arguments; the values here are the
defaults of a single basketball season studied against an exchange.
"""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import SparkSession

# Wall-clock zone of the schedule pages and of the contracts' local game date.
LOCAL_ZONE = "America/New_York"

# Contracts whose game time falls in [SEASON_START, SEASON_END) UTC are kept.
SEASON_START = _dt.datetime(2025, 10, 1, tzinfo=_dt.timezone.utc)
SEASON_END = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)

# A contract may be linked to a game whose tipoff is at most this far away.
MATCH_TOLERANCE_SECONDS = 8 * 3600

# The pregame quote is the last usable candle in [tipoff - LOOKBACK, tipoff - LEAD].
QUOTE_LEAD_MINUTES = 15
QUOTE_LOOKBACK_HOURS = 24

# Rolling form windows, in games.
FORM_WINDOWS = (5, 10)

# Elo parameters: start rating, update factor, home advantage and scale.
ELO_START = 1500.0
ELO_K = 20.0
ELO_HOME_ADVANTAGE = 100.0
ELO_SCALE = 400.0

# Log-loss clipping: the market analysis and the model evaluation use different ones.
ANALYSIS_LOG_LOSS_EPS = 1e-6
MODEL_LOG_LOSS_EPS = 1e-12

# Model-data gates.
MAX_BID_ASK_SPREAD = 0.25

# Chronological split fractions.
TRAIN_FRACTION = 0.60
VALIDATION_FRACTION = 0.20

# Backtest defaults: edge thresholds and the exchange's taker fee rate.
EDGE_THRESHOLDS = (0.05, 0.10, 0.15)
TAKER_FEE_RATE = 0.07

# Model features, home minus away.
MODEL_FEATURES = (
    "recent_win_pct_5_diff",
    "recent_win_pct_10_diff",
    "recent_point_diff_5_diff",
    "recent_point_diff_10_diff",
    "rest_diff",
    "elo_diff",
    "back_to_back_diff",
)

# Candidate grids of the three classifier families.
L2_PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0)
FOREST_GRID = tuple(
    {"n_estimators": n, "max_depth": d, "min_samples_leaf": leaf}
    for d, leaf in ((3, 10), (5, 8))
    for n in (50, 100)
)
BOOSTING_GRID = tuple(
    {"n_estimators": n, "max_depth": d, "learning_rate": rate, "min_samples_leaf": 10}
    for d, rate in ((1, 0.05), (2, 0.05), (2, 0.10))
    for n in (50, 100)
)
RANDOM_SEED = 163

# Salt buckets of one contract's candles. Partial aggregation and adaptive joins
# already spread a hot contract, and a salt multiplies the targets to broadcast.
DEFAULT_SALT_BUCKETS = 1


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The folder for tables between jobs, which the Spark driver and all executors must share.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it gets a
    temporary folder, made on first use.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="edgecast-shared-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df):
    """Compute ``df`` once and cut its lineage for the jobs that reuse it.

    With a checkpoint folder set on the session (the cluster's shared
    ``spark.checkpoint.dir``), the rows are checkpointed there, so a lost
    executor never forces a recomputation from the raw inputs. They are not
    persisted first: a persisted table keeps all shuffle partitions, however
    small, and each of them writes a file for every partition of the next shuffle.
    Without a checkpoint folder they stay persisted in memory and on disk.
    """
    return df.checkpoint(eager=True) if checkpoint_dir(df.sparkSession) else df.persist()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at ``path`` on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
