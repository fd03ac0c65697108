"""Files that the Spark driver and all executors share, and arrays mapped from them."""

from __future__ import annotations

import mmap
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.config import shared_root

BROADCAST_ROWS = 100_000  # stored tables of numbers and short keys up to this size are broadcast


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder below the session's shared folder."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder and read them back, which cuts their lineage."""
    path = shared_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unused_name(rows: DataFrame, name: str) -> str:
    """A column name that the rows lack: this one, or the same with underscores behind it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a stored table of few rows; a larger one is joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def open_output(uri: str):
    """Open a binary file for writing, its folder created if need be."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path)


def mapped_array(uri: str, dtype: str) -> np.ndarray:
    """Map a flat file of numbers into memory; a remote one is first fetched to a nameless temporary file."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        source = open(path, "rb")
    else:
        source = tempfile.TemporaryFile()
        with store.open_input_stream(path) as remote:
            while block := remote.read(1 << 24):
                source.write(block)
        source.flush()
    with source:
        if source.seek(0, 2) == 0:
            return np.empty(0, dtype)
        return np.frombuffer(mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ), dtype)
