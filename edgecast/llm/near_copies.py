"""Near copies by SimHash, compared exactly in tiles.

Fingerprints that differ in at most ``radius`` bits agree in at least one of
``radius + 1`` bands of bits. Distinct fingerprints are gathered by band value
into tiles, a crowded value into several tiles by population count. Tiles of
one value are compared in full with exclusive-or and bit counts, except pairs
whose population counts are further apart than the radius, which can't match.
A comparison returns links that connect what it found, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.llm.components import connected_components
from edgecast.llm.exact_dedup import with_locator
from edgecast.llm.storage import stored, unused_name
from edgecast.llm.workers import releasing
from edgecast.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE = 1024
SHINGLES_AT_ONCE = 100_000


def simhash(text: bytes, shingle: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """A bit is set if most shingle hashes have it; text without words gives 0."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        part = spans[at : at + SHINGLES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in part), "<u8", len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, text_col: str = "text") -> DataFrame:
    """Replace the text by its ``fingerprint``; A-Z are lower-cased, a null text counts as empty."""
    others = [c for c in docs.columns if c not in (text_col, "fingerprint")]
    text = unused_name(docs, "_text")

    def hashed(batches):
        for batch in batches:
            values = [simhash(value.as_py() or b"", shingle) for value in batch[text]]
            yield batch.drop_columns([text]).append_column("fingerprint", pa.array(values, pa.int64()))

    rows = docs.select(*others, F.col(text_col).cast("binary").alias(text))
    columns = [f"`{name}` {kind}" for name, kind in rows.dtypes if name != text]
    return rows.mapInArrow(releasing(hashed), ", ".join([*columns, "fingerprint bigint"]))


def _tile_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Link each fingerprint to the first one of its group, groups being what near ones connect."""
    near, bits = np.empty((len(values), len(values)), bool), values.view(np.uint64)
    for at in range(0, len(values), 256):
        near[at : at + 256] = np.bitwise_count(bits[at : at + 256, None] ^ bits) <= radius
    waiting = near.sum(axis=1) > 1
    links = []
    while waiting.any():
        root = int(waiting.argmax())
        front = np.array([root])
        waiting[root] = False
        while len(front):
            front = np.flatnonzero(near[front].any(axis=0) & waiting)
            waiting[front] = False
            links += [(int(values[i]), int(values[root])) for i in front]
    return links


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = F.array(
        *[
            F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
        ]
    )
    places = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.inline(bands))
    level = places.groupBy("band", "value", "ones").agg(F.count("*").alias("n"))
    crowd = level.groupBy("band", "value").agg(F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("ones", "n"))).alias("by_ones"))
    crowd = crowd.where(F.col("all") > 1)
    # A value with few fingerprints is one tile; a crowded one has tiles for each population count.
    parts = F.ceil(F.col("by_ones")[F.col("ones")] / TILE).cast("int")
    tile = F.when(F.col("all") > TILE, F.struct("ones", F.pmod(F.xxhash64("fingerprint"), parts).cast("int").alias("part")))
    tiles = places.join(crowd, ["band", "value"]).groupBy("band", "value", tile.alias("tile")).agg(
        F.collect_list("fingerprint").alias("members"), F.min("ones").alias("low"), F.max("ones").alias("high")
    )
    tiles = stored(tiles, "fingerprint-tiles")
    large = tiles.where("tile is not null")
    other = large.select("band", "value", F.col("tile").alias("tile_b"), F.col("members").alias("more"), F.col("low").alias("low_b"))
    pairs = large.join(other, ["band", "value"]).where((F.col("tile") < F.col("tile_b")) & (F.col("low_b") - F.col("high") <= radius))
    work = tiles.select("members").unionByName(pairs.select(F.concat("members", "more").alias("members")))

    def compared(batches):
        for batch in batches:
            links = []
            for members in batch["members"]:
                links += _tile_links(members.values.to_numpy(), radius)
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return work.mapInArrow(releasing(compared), "a bigint, b bigint")


def group_near_copies(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``root`` to rows with ``fingerprint``: the smallest fingerprint reachable over links of ``radius`` bits."""
    roots = connected_components(near_links(rows.select("fingerprint").distinct(), radius))
    linked = rows.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return linked.withColumn("root", F.coalesce("root", "fingerprint"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest key, with its own columns.

    Texts without words, null ones included, are copies of each other, and of rows repeated in full one stays. An
    empty table stays empty.
    """
    at = unused_name(docs, "_at")
    located = with_locator(docs, at)
    rows = fingerprints(located.select(F.struct(F.col(id_col).alias("id"), F.col(at).alias("at")).alias("doc"), F.col(text_col).alias("text")))
    first = group_near_copies(stored(rows, "fingerprints")).groupBy("root").agg(F.min("doc").alias("doc"))
    return located.join(first.select(F.col("doc.at").alias(at)), at, "left_semi").select(*docs.columns)


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its fingerprint and the smallest document of its group of near copies."""
    rows = stored(fingerprints(read_table(spark, base, "documents").select("doc_id", "text")), "fingerprints")
    grouped = stored(group_near_copies(rows), "near-copies")
    first = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.join(first, "root").select("doc_id", digits.alias("fingerprint"), "component_id")
