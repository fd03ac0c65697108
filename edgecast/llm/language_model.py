"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Training counts are gathered in buckets by hash: each batch of documents sends
its distinct words and word pairs with their counts, packed. Pairs go to the
bucket of their first word, except those of very frequent first words, which
are spread over all buckets. What belongs to single words (continuations and
histories) then meets in buckets by word. The model is a folder of sorted hash
arrays with their values; scoring workers map those files into memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.llm.blocks import BLOCK_BYTES, block_count, packed, split_by_bucket, unpacked
from edgecast.llm.storage import mapped_array, open_output, shared_folder, stored, unused_name
from edgecast.sources.tables import read_table

END = np.uint64(1)  # the hash that stands for the end of a text, and, as a history, for its start
HELD_OUT = 2
FOLDS = 7


def _token_batches(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, list[pa.RecordBatch]]]:
    """Batches of about one block: word hashes of all texts, each text closed by ``END``, and the lengths."""
    import xxhash

    for batch in batches:
        hashes, first, size = [], 0, 0
        for row, text in enumerate(batch[text_col]):
            words = (text.as_py() or b"").lower().split()
            hashed = np.empty(len(words) + 1, np.uint64)
            hashed[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            hashed[-1] = END
            hashes.append(hashed)
            size += text.as_py().__len__() if text.is_valid else 0
            if size >= BLOCK_BYTES or row + 1 == batch.num_rows:
                yield batch.slice(first, row + 1 - first), np.concatenate(hashes), np.array([len(h) for h in hashes])
                hashes, first, size = [], row + 1, 0


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of word hashes."""
    mixed = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _send(bucket_of: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with the packed values that belong to it."""
    order = np.argsort(bucket_of, kind="stable")
    cuts = np.searchsorted(bucket_of[order], np.arange(buckets + 1))
    rows = {"bucket": pa.array(range(buckets), pa.int32())}
    for name, values in columns.items():
        values = values[order]
        rows[name] = pa.array([packed(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
    return pa.RecordBatch.from_arrays(list(rows.values()), names=list(rows))


def _received(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    return np.concatenate([unpacked(x.as_py(), dtype) for x in table[name]])


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys and the sums of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], *(np.add.reduceat(v[order].astype(np.int64), first) if len(keys) else v.astype(np.int64) for v in values)


def _save(folder: str, kind: str, bucket: int, arrays: dict[str, np.ndarray]) -> None:
    for name, values in arrays.items():
        with open_output(f"{folder}/{kind}-{bucket:06d}.{name}") as out:
            out.write(np.ascontiguousarray(values).tobytes())


def _discounts(n: list[int]) -> list[float]:
    """Amounts taken from counts of 1, 2 and 3 or more, from the numbers of counts 1 to 4; half of one where too few are known."""
    if min(n) <= 0:
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) for k in (1, 2, 3)]


def _ones_to_fours(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def train(docs: DataFrame, folder: str, text_col: str = "text") -> dict:
    """Count all texts and write the model's arrays into ``folder``; returns the model's totals and discounts.

    Words are what ASCII white space separates, with A-Z lower-cased; the end of
    a text is a word too. A null text counts as empty. Without any rows the
    model knows nothing and gives every word the same share.
    """
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    buckets = block_count(texts)

    def words(batches):
        for _, tokens, _ in _token_batches(batches, "text"):
            keys, counts = np.unique(tokens, return_counts=True)
            yield _send(split_by_bucket(keys, buckets), buckets, keys=keys, counts=counts.astype(np.uint32))

    def merge_words(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        keys, counts = _summed(_received(table, "keys", "<u8"), _received(table, "counts", "<u4"))
        _save(folder, "words", bucket, {"keys": keys, "counts": counts})
        top = np.argsort(-counts)[:20]
        return pa.table({"tokens": [int(counts.sum())], "distinct": [len(keys)], "top": [keys[top].view(np.int64)], "top_counts": [counts[top]]})

    sums = "tokens bigint, distinct bigint, top array<bigint>, top_counts array<bigint>"
    counted = texts.mapInArrow(words, "bucket int, keys binary, counts binary").groupBy("bucket").applyInArrow(merge_words, sums)
    counted = stored(counted, "word-totals")
    total = counted.agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    tokens_seen, vocabulary = total["tokens"] or 0, total["distinct"] or 0
    # First words with over a quarter of a bucket's fair share are spread; there are at most four a bucket on average.
    often = counted.select(F.explode(F.arrays_zip("top", "top_counts")).alias("w")).where(F.col("w.top_counts") * 4 * buckets > tokens_seen)
    hot = np.array([row["top"] for row in often.select("w.top").collect()], np.int64).view(np.uint64)

    def pairs(batches):
        for _, tokens, _ in _token_batches(batches, "text"):
            known, places = np.unique(tokens, return_inverse=True)
            before = np.concatenate([np.searchsorted(known, [END]), places[:-1]])
            coded, counts = np.unique(before.astype(np.uint64) << np.uint64(32) | places.astype(np.uint64), return_counts=True)
            before, word = known[coded >> np.uint64(32)], known[coded & np.uint64(0xFFFFFFFF)]
            spread = np.where(np.isin(before, hot), word, before)
            yield _send(split_by_bucket(spread, buckets), buckets, before=before, word=word, counts=np.minimum(counts, 2**32 - 1).astype(np.uint32))

    def merge_pairs(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        before, word = _received(table, "before", "<u8"), _received(table, "word", "<u8")
        keys = pair_keys(before, word)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        counts = np.add.reduceat(_received(table, "counts", "<u4")[order].astype(np.int64), first)
        _save(folder, "pairs", bucket, {"keys": keys[first], "counts": np.minimum(counts, 2**32 - 1).astype(np.uint32)})
        before, word = before[order[first]], word[order[first]]
        continued, times = np.unique(word, return_counts=True)
        histories, *kinds = _summed(before, counts == 1, counts == 2, counts >= 3)
        blank = np.zeros(len(histories), np.uint32), np.zeros(len(continued), np.uint32)
        columns = {"after": np.concatenate([times.astype(np.uint32), blank[0]])}
        columns |= {f"kind{k}": np.concatenate([blank[1], kind.astype(np.uint32)]) for k, kind in enumerate(kinds)}
        both = np.concatenate([continued, histories])
        sent = _send(split_by_bucket(both, buckets), buckets, keys=both, **columns)
        return pa.Table.from_batches([sent]).append_column("pairs", pa.array([_ones_to_fours(counts)] + [None] * (buckets - 1), pa.list_(pa.int64())))

    layout = "bucket int, keys binary, after binary, kind0 binary, kind1 binary, kind2 binary, pairs array<bigint>"
    paired = texts.mapInArrow(pairs, "bucket int, before binary, word binary, counts binary")
    paired = stored(paired.groupBy("bucket").applyInArrow(merge_pairs, layout), "word-statistics")

    def merge_statistics(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        names = ("after", "kind0", "kind1", "kind2")
        keys, *values = _summed(_received(table, "keys", "<u8"), *(_received(table, name, "<u4") for name in names))
        _save(folder, "contexts", bucket, {"keys": keys} | {n: v.astype(np.uint32) for n, v in zip(names, values)})
        return pa.table({"types": [int(values[0].sum())], "ones": [_ones_to_fours(values[0])], "continued": [int((values[0] > 0).sum())], "levels": [[int((values[0] == 1).sum()), int((values[0] == 2).sum()), int((values[0] > 2).sum())]]})

    ends = stored(paired.drop("pairs").groupBy("bucket").applyInArrow(merge_statistics, "types bigint, ones array<bigint>, continued bigint, levels array<bigint>"), "model-totals")
    fours = lambda name: [F.coalesce(F.sum(F.col(name)[k]), F.lit(0)) for k in range(4)]
    row = ends.agg(F.coalesce(F.sum("types"), F.lit(0)), *fours("ones"), *[F.coalesce(F.sum(F.col("levels")[k]), F.lit(0)) for k in range(3)]).first()
    return {
        "folder": folder,
        "buckets": buckets if tokens_seen else 0,
        "tokens": tokens_seen,
        "vocabulary": vocabulary,
        "hot": hot,
        "types": row[0],
        "levels": list(row[5:8]),
        "word_discounts": _discounts(list(row[1:5])),
        "pair_discounts": _discounts(list(paired.where("pairs is not null").agg(*fours("pairs")).first())),
    }


class Scorer:
    """Looks up words and pairs in a model's mapped arrays."""

    def __init__(self, model: dict):
        self.model = model
        self.files: dict[str, np.ndarray] = {}

    def _find(self, kind: str, keys: np.ndarray, bucket_of: np.ndarray, names: dict[str, str]) -> list[np.ndarray]:
        """The values stored for each key, 0 where the model lacks it."""
        results = [np.zeros(len(keys), np.int64) for _ in names]
        order = np.lexsort((keys, bucket_of))
        cuts = np.searchsorted(bucket_of[order], np.arange(self.model["buckets"] + 1))
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            stem = f"{self.model['folder']}/{kind}-{bucket:06d}"
            if a == b:
                continue
            known = self._file(f"{stem}.keys", "<u8")
            asked = order[a:b]
            at = np.minimum(np.searchsorted(known, keys[asked]), len(known) - 1)
            found = known[at] == keys[asked]
            for result, (name, dtype) in zip(results, names.items()):
                result[asked[found]] = self._file(f"{stem}.{name}", dtype)[at[found]]
        return results

    def _file(self, uri: str, dtype: str) -> np.ndarray:
        if uri not in self.files:
            self.files[uri] = mapped_array(uri, dtype)
        return self.files[uri]

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        """How often each token occurs in the training texts."""
        keys, places = np.unique(tokens, return_inverse=True)
        return self._find("words", keys, split_by_bucket(keys, self.model["buckets"]), {"counts": "<i8"})[0][places]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """The probability of each token after the one before it."""
        model, buckets = self.model, self.model["buckets"]
        flat = 1 / (model["vocabulary"] + 1)
        if not buckets:
            return np.full(len(tokens), flat)
        known, places = np.unique(tokens, return_inverse=True)
        start = np.searchsorted(known, END)
        names = dict.fromkeys(("after", "kind0", "kind1", "kind2"), "<u4")
        after, *kinds = self._find("contexts", known, split_by_bucket(known, buckets), names)
        history = self._find("words", known, split_by_bucket(known, buckets), {"counts": "<i8"})[0]
        taken = np.array([0.0, *model["word_discounts"]])
        spare = float(np.dot(model["levels"], taken[1:])) / model["types"]
        single = (after - taken[np.minimum(after, 3)]) / model["types"] + spare * flat

        before = np.concatenate([[start], places[:-1]])
        coded, back = np.unique(before.astype(np.uint64) << np.uint64(32) | places.astype(np.uint64), return_inverse=True)
        a, b = (coded >> np.uint64(32)).astype(np.int64), (coded & np.uint64(0xFFFFFFFF)).astype(np.int64)
        spread = np.where(np.isin(known[a], model["hot"]), known[b], known[a])
        counts = self._find("pairs", pair_keys(known[a], known[b]), split_by_bucket(spread, buckets), {"counts": "<u4"})[0]
        taken = np.array([0.0, *model["pair_discounts"]])
        left = sum(d * kind for d, kind in zip(taken[1:], kinds))
        seen = np.maximum(history, 1)
        weight = np.where(history > 0, left / seen, 1.0)
        return ((counts - taken[np.minimum(counts, 3)]) / seen[a] + weight[a] * single[b])[back]


def score(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """Add the log10 probability of every whole text, ``score``, and what it rests on.

    ``n_tokens`` counts the end of the text, ``n_known`` the tokens seen in
    training, and ``base_score`` is the log10 probability under single-word
    counts with one added to each. Perplexity is ``10 ** (-score / n_tokens)``.
    """
    added = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    text = unused_name(docs, "_text")
    others = [c for c in docs.columns if c != text_col and c not in added]
    rows = docs.select(*others, F.col(text_col).cast("binary").alias(text))

    def scored(batches):
        scorer = Scorer(model)
        for batch, tokens, lengths in _token_batches(batches, text):
            counts = scorer.word_counts(tokens) if model["buckets"] else np.zeros(len(tokens), np.int64)
            starts = np.cumsum(lengths) - lengths
            base = np.log10((counts + 1) / (model["tokens"] + model["vocabulary"] + 1))
            values = [lengths, np.add.reduceat((counts > 0).astype(np.int64), starts), np.add.reduceat(base, starts)]
            values.append(np.add.reduceat(np.log10(scorer.probabilities(tokens)), starts))
            batch = batch.drop_columns([text])
            for name, column in zip(added, values):
                batch = batch.append_column(name, pa.array(column))
            yield batch

    columns = [f"`{name}` {kind}" for name, kind in rows.dtypes if name != text]
    return rows.mapInArrow(scored, ", ".join([*columns, *(f"{name} {kind}" for name, kind in added.items())]))


def fold(key: Column) -> Column:
    """Which of seven folds a document is in, from the checksum of its key."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(FOLDS))


def held_out_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a model trained on six of seven folds."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", F.coalesce(fold(F.col("doc_id")) == HELD_OUT, F.lit(False)).alias("held_out"))
    model = train(docs.where("not held_out"), shared_folder(spark, "language-model"))
    return score(docs, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")
