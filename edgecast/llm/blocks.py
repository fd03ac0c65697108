"""Documents in blocks, and packed messages between blocks.

A block is a set of documents of bounded text size that one task holds at a
time. Blocks ask questions about many values at once (words, window hashes):
the values are dealt over buckets by hash, a bucket hears every block that
mentions one of its values, and its answers return to the block. Each message
is one row with packed arrays, so the shuffle moves bytes and not rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20  # text in a block, about; one document may be longer


def block_count(docs: DataFrame, text_col: str = "text") -> int:
    """How many blocks the texts fill."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return total // BLOCK_BYTES + 1


def row_ranges(sizes: list[int], most: int) -> list[tuple[int, int]]:
    """Cut rows into ranges that each hold about ``most`` bytes; one row may be larger."""
    part = np.cumsum([0, *sizes[:-1]]) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(edges, edges[1:]) if a < b]


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, sorted by significance so that they compress, and compressed."""
    import zstandard

    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpacked(data: bytes, dtype: str) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def shares(bucket_of: np.ndarray) -> list[tuple[int, slice]]:
    """The buckets that values fall into, given in ascending order, each with its slice of them.

    Buckets without a value are left out, so a block never sends more messages than it has values.
    """
    found, starts = np.unique(bucket_of, return_index=True)
    stops = [*starts[1:].tolist(), len(bucket_of)]
    return [(bucket, slice(a, b)) for bucket, a, b in zip(found.tolist(), starts.tolist(), stops)]


def split_by_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit hash; sorted hashes give sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
