"""Passages that repeat earlier text, found by the hashes of their word windows.

The corpus, in document order, is cut into reference blocks. Each block has an
index: the hashes of all its windows of ``WINDOW`` words. Each window of a
document is given the first reference block that has it earlier, its own up to
that point included, and neighbouring windows with the same block are one
factor. Indexes meet in buckets by hash, so every block is looked up in every
earlier one without comparing blocks pairwise. A window that spans the boundary of two factors is
looked up like any other, so nothing between factors is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.llm.blocks import block_count, packed, shares, split_by_bucket, unpacked
from edgecast.sources.tables import read_table

WINDOW = 20
FACTORS = "array<struct<first:int,last:int,block:int>>"


def _in_order(docs: DataFrame, blocks: int, id_col: str) -> DataFrame:
    """Add ``block``: ranges of the key, of about equal row counts, in ascending order."""
    steps = [i / blocks for i in range(1, blocks)]
    cuts = sorted(set(docs.approxQuantile(id_col, steps, 0.1 / blocks))) if steps else []
    if not cuts:
        return docs.withColumn("block", F.lit(0))
    key = F.coalesce(F.col(id_col).cast("double"), F.lit(float("inf")))
    ranges = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_key", outputCol="_range")
    return ranges.transform(docs.withColumn("_key", key)).withColumn("block", F.col("_range").cast("int"))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two neighbouring runs of words from their own hashes."""
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` word hashes by joining runs of doubling length."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    done, length, result, power = 0, size, None, words
    while length:
        if length & 1:
            part = power[done : done + count]
            result = part if result is None else _joined(result, part)
            done += 1 << (size.bit_length() - length.bit_length())
        length >>= 1
        if length:
            half = 1 << (size.bit_length() - length.bit_length() - 1)
            power = _joined(power[:-half], power[half:])
    return result


def _block_windows(texts: list[bytes], size: int) -> tuple[np.ndarray, list[int]]:
    """Hashes of all windows of a block's documents in order, and how many each document has."""
    import xxhash

    hashes = []
    for text in texts:
        words = text.split()
        hashes.append(window_hashes(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), size))
    return np.concatenate(hashes), [len(h) for h in hashes]


def _documents(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """A block in document order; rows with the same key are ordered by their text."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")]) if table.num_rows > 1 else table
    return table, [text or b"" for text in table["text"].to_pylist()]


def parse_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_removed``, ``factors`` and ``kept``.

    Words are what ASCII white space separates. A word is removed if a window
    over it also starts earlier: in a document with a smaller key, or further up
    in the same one. ``factors`` are the removed stretches as (first word, last
    word, reference block), counted from 0; neighbours may overlap. ``kept`` is
    the rest, joined by single spaces. A null text has no words. The key is a
    whole number; a null key counts as larger than any other. Windows are compared by 64-bit hash.
    """
    blocks = block_count(docs, text_col)
    rows = _in_order(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")), blocks, "id")
    rows = rows.select("block", "id", "text").repartition(blocks, "block")

    def index(table: pa.Table) -> pa.Table:
        hashes = np.unique(_block_windows(_documents(table)[1], window)[0])
        sent = shares(split_by_bucket(hashes, blocks))
        return pa.table(
            {
                "bucket": pa.array([bucket for bucket, _ in sent], pa.int32()),
                "block": pa.array([table["block"][0].as_py()] * len(sent), pa.int32()),
                "data": pa.array([packed(np.diff(hashes[part], prepend=np.uint64(0))) for _, part in sent], pa.binary()),
            }
        )

    def look_up(table: pa.Table) -> pa.Table:
        """For each hash of each block: 0, or 1 + the first earlier block that has it."""
        table = table.sort_by("block")
        parts = [np.cumsum(unpacked(x.as_py(), "<u8"), dtype=np.uint64) for x in table["data"]]
        numbers = table["block"].to_numpy()
        owner = np.repeat(numbers, [len(p) for p in parts])
        _, first, group = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        source = owner[first][group]
        answer = np.where(source < owner, source + 1, 0).astype(np.uint32)
        ends = np.cumsum([len(p) for p in parts])
        data = [packed(answer[end - len(p) : end]) for p, end in zip(parts, ends)]
        return pa.table({"bucket": table["bucket"], "block": table["block"], "data": pa.array(data, pa.binary())})

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = table["block"][0].as_py()
        table, texts = _documents(table)
        hashes, counts = _block_windows(texts, window)
        found = answers.sort_by("bucket")["data"] if answers.num_rows else []
        earlier = np.concatenate([np.empty(0, np.uint32), *(unpacked(x.as_py(), "<u4") for x in found)])
        _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        del hashes
        source = earlier[group].astype(np.int64)
        source[(source == 0) & (first[group] != np.arange(len(group)))] = own + 1
        del first, group
        n_words, n_removed, factors, kept = [], [], [], []
        end = 0
        for text, count in zip(texts, counts):
            found, end = source[end : end + count], end + count
            words = text.split()
            spans, removed = [], 0
            if found.any():
                starts = np.flatnonzero(np.diff(found, prepend=0))
                stops = np.append(starts[1:], count)
                spans = [(a, b + window - 2, int(found[a]) - 1) for a, b in zip(starts.tolist(), stops.tolist()) if found[a]]
                keep, at = [], 0
                for a, b, _ in spans:
                    keep += words[at:a]
                    at = max(at, b + 1)
                keep += words[at:]
                removed, words = len(words) - len(keep), keep
            n_words.append(len(words) + removed)
            n_removed.append(removed)
            factors.append([{"first": a, "last": b, "block": block} for a, b, block in spans])
            kept.append(b" ".join(words))
        span = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("block", pa.int32())])
        return pa.table(
            {
                "id": table["id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "factors": pa.array(factors, pa.list_(span)),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    message = "bucket int, block int, data binary"
    answers = rows.groupBy("block").applyInArrow(index, message).groupBy("bucket").applyInArrow(look_up, message)
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        parse, f"id bigint, n_words bigint, n_removed bigint, factors {FACTORS}, kept string"
    )


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how many words repeat earlier passages, and a digest of the rest."""
    parsed = parse_repeats(read_table(spark, base, "documents"))
    return parsed.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
