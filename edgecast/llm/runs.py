"""Stretches of text that repeat one word sequence at least four times in a row, and texts without the repeats.

The words are compressed by a grammar: again and again, the most frequent pairs
of neighbouring symbols become new symbols, until few pairs repeat, and then
neighbours are joined until each text is one symbol. Every run lies across the
seam of the smallest symbol that holds all of it. So runs are looked for at
the seam of each symbol once, and then carried to all places where the symbol
occurs. Pieces of a run that end with their symbol lie inside the whole run,
which a larger symbol gives, and are merged into it.

Stretches are compared by hashes of all prefixes. Every run found is then
checked word by word, and should hashes ever have agreed by chance, the search
starts again with others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecast.llm.blocks import row_ranges

LEAST_REPEATS = 4
LEAST_WORDS = 6
WORTH_PAIRING = 0.02  # pairs are replaced while they take up this share of all symbols
BYTES_AT_ONCE = 1 << 20  # text that shares a grammar, about; one document may be longer
PLACES_AT_ONCE = 1 << 20
PRIMES = (2_147_483_647, 2_147_483_629)


class _Prefixes:
    """Hashes of all prefixes of a word sequence, by which two stretches of it are compared."""

    def __init__(self, words: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        self.tables = []
        for prime in map(np.uint64, PRIMES):
            powers = np.ones(1, np.uint64)
            step = np.uint64(rng.integers(2, int(prime)))
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * step % prime])
                step = step * step % prime
            values = rng.integers(1, int(prime), int(words.max(initial=0)) + 1, np.uint64)
            sums = np.cumsum(values[words] * powers[: len(words)] % prime, dtype=np.uint64) % prime
            self.tables.append((np.append(np.uint64(0), sums), powers, prime))

    def repeat(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether each word from start to end equals the one a period later."""
        same = np.ones(len(start), bool)
        for sums, powers, prime in self.tables:
            here = (sums[end] + prime - sums[start]) * powers[period]
            same &= here % prime == (sums[end + period] + prime - sums[start + period]) % prime
        return same


def _spread(counts: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Elements start to end of groups laid end to end: the group, and the number from 1 in it."""
    ends = np.cumsum(counts)
    at = np.arange(start, end)
    group = np.searchsorted(ends, at, "right")
    return group, at - (ends - counts)[group] + 1


def _across(words: np.ndarray, hashes: _Prefixes, start: np.ndarray, seam: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across the seams of symbols, as far as they reach inside: symbol, start, end and period."""
    found = []
    longest = np.where(end - start >= LEAST_WORDS, (end - start) // LEAST_REPEATS, 0)
    # A run of four periods has two of them on one side of the seam.
    for side, room in ((-2, seam - start), (0, end - seam)):
        counts = np.minimum(longest, room // 2)
        for at in range(0, total := int(counts.sum()), PLACES_AT_ONCE):
            symbol, period = _spread(counts, at, min(at + PLACES_AT_ONCE, total))
            first = seam[symbol] + side * period
            likely = words[first] == words[first + period]
            symbol, period, first = symbol[likely], period[likely], first[likely]
            likely = words[first + period - 1] == words[first + 2 * period - 1]
            symbol, period, first = symbol[likely], period[likely], first[likely]
            same = hashes.repeat(first, first + period, period)
            symbol, period, first = symbol[same], period[same], first[same]
            if len(symbol):
                found.append((symbol, *_extended(hashes, first, first + period, period, start[symbol], end[symbol]), period))
    if not found:
        return (np.empty(0, np.int64),) * 4
    symbol, first, last, period = map(np.concatenate, zip(*found))
    long = last - first >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    symbol, first, last, period = symbol[long], first[long], last[long], period[long]
    # Multiples of a period give the same stretch; the smallest counts.
    order = np.lexsort((period, last, first, symbol))
    symbol, first, last, period = symbol[order], first[order], last[order], period[order]
    new = np.ones(len(symbol), bool)
    new[1:] = (symbol[1:] != symbol[:-1]) | (first[1:] != first[:-1]) | (last[1:] != last[:-1])
    return symbol[new], first[new], last[new], period[new]


def _extended(hashes: _Prefixes, first: np.ndarray, last: np.ndarray, period: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Extend stretches whose words recur a period later to both sides, within bounds."""
    step = 1 << int((end - start).max()).bit_length()
    while step := step >> 1:
        back = first - step >= start
        back[back] = hashes.repeat(first[back] - step, first[back], period[back])
        first = first - step * back
        on = last + step + period <= end
        on[on] = hashes.repeat(last[on], last[on] + step, period[on])
        last = last + step * on
    return first, last + period


def _frequent_pairs(symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places of repeated pairs that are more frequent than the pairs they overlap with."""
    pairs = symbols[:-1] << 32 | symbols[1:]
    _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    rank = np.where((counts[which] > 1) & ~last[:-1], rank[which], -1)
    # One word over and over gives the same pair at each place; every other one is taken.
    starts = np.flatnonzero(np.diff(rank, prepend=-2))
    level = np.concatenate([[-1], rank[starts], [-1]])
    peak = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
    sizes = np.diff(starts, append=len(rank))
    return np.flatnonzero(np.repeat(peak, sizes) & ((np.arange(len(rank)) - np.repeat(starts, sizes)) % 2 == 0))


def find_runs(words: np.ndarray, lengths: np.ndarray, seed: int = 1) -> np.ndarray:
    """All runs in texts that lie end to end as word numbers: rows of start, end and period, by start and period."""
    hashes, found = _Prefixes(words, seed), []
    symbols, starts, names = words.astype(np.int64), np.arange(len(words)), int(words.max(initial=0)) + 1
    ends = starts + 1
    last = np.zeros(len(words), bool)
    last[np.cumsum(lengths)[lengths > 0] - 1] = True
    pairing = True
    while not last.all():
        if pairing:
            chosen = _frequent_pairs(symbols, last)
            pairing = 2 * len(chosen) >= WORTH_PAIRING * len(symbols)
        if not pairing:
            number = np.arange(len(symbols)) - np.repeat(*_text_starts(last))
            chosen = np.flatnonzero((number % 2 == 0) & ~last)
        _, model, which = np.unique(symbols[chosen] << 32 | symbols[chosen + 1], return_index=True, return_inverse=True)
        symbol, first, end, period = _across(words, hashes, starts[chosen][model], starts[chosen + 1][model], ends[chosen + 1][model])
        if len(symbol):
            places = np.argsort(which, kind="stable")
            uses = np.bincount(which)
            run, nth = _spread(uses[symbol], 0, int(uses[symbol].sum()))
            place = places[(np.cumsum(uses) - uses)[symbol[run]] + nth - 1]
            shift = starts[chosen][place] - starts[chosen][model][symbol[run]]
            found.append(np.stack([first[run] + shift, end[run] + shift, period[run]], axis=1))
        symbols[chosen], ends[chosen], last[chosen] = names + which, ends[chosen + 1], last[chosen + 1]
        names += len(model)
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        symbols, starts, ends, last = symbols[kept], starts[kept], ends[kept], last[kept]
    runs = _merged(np.concatenate(found)) if found else np.empty((0, 3), np.int64)
    return runs if _checked(words, runs) else find_runs(words, lengths, seed + 1)


def _text_starts(last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(last) + 1
    starts = np.append(0, ends[:-1])
    return starts, ends - starts


def _merged(runs: np.ndarray) -> np.ndarray:
    """Drop pieces that lie inside a run of the same period."""
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    level = np.cumsum(np.diff(runs[:, 2], prepend=0) > 0) * (runs[:, 1].max() + 1)  # later periods count as further on
    reach = np.maximum.accumulate(runs[:, 1] + level)
    inside = np.append(False, (runs[:, 1] + level)[1:] <= reach[:-1])
    runs = runs[~inside]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _checked(words: np.ndarray, runs: np.ndarray) -> bool:
    """Whether all words of the runs recur a period later."""
    sizes = runs[:, 1] - runs[:, 0] - runs[:, 2]
    for at in range(0, total := int(sizes.sum()), PLACES_AT_ONCE):
        run, nth = _spread(sizes, at, min(at + PLACES_AT_ONCE, total))
        place = runs[run, 0] + nth - 1
        if (words[place] != words[place + runs[run, 2]]).any():
            return False
    return True


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every whole text: ``id``, ``runs`` (start, length, period) and ``collapsed``.

    A run is a longest stretch of at least six words that repeats its first
    ``period`` words, the fewest possible, four times or more. ``collapsed``
    holds the words that are left when each run keeps its first period only,
    joined by spaces. Words are what white space separates, and are numbered
    from 0.

    A null or empty text has no words. Each row gives one row, repeated ones
    included, an empty table gives none, and other columns play no part.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapsed(batches):
        for batch in batches:
            for start, end in row_ranges(pc.binary_length(batch["text"]).to_pylist(), BYTES_AT_ONCE):
                part = batch.slice(start, end - start)
                texts = [text.split() for text in part["text"].to_pylist()]
                lengths = np.array([len(words) for words in texts])
                flat = [word for words in texts for word in words]
                numbers = {word: i for i, word in enumerate(dict.fromkeys(flat))}
                runs = find_runs(np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat)), lengths)
                starts = np.cumsum(lengths) - lengths
                text = np.searchsorted(starts + lengths, runs[:, 0], "right")
                edges = np.searchsorted(text, np.arange(len(texts) + 1))
                dropped = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(flat) + 1) - np.bincount(runs[:, 1], minlength=len(flat) + 1)
                kept = np.cumsum(dropped)[:-1] == 0
                fields = [runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
                found = pa.ListArray.from_arrays(
                    pa.array(edges, pa.int32()), pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], fields=list(run_type))
                )
                left = [
                    b" ".join(words if a == b else [word for word, stays in zip(words, kept[at : at + len(words)].tolist()) if stays])
                    for words, at, a, b in zip(texts, starts.tolist(), edges.tolist(), edges[1:].tolist())
                ]
                yield pa.RecordBatch.from_arrays([part["id"], found, pa.array(left, pa.binary())], names=["id", "runs", "collapsed"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(collapsed, f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most often, and digests of all runs and of the text without repeats.

    Of runs that repeat equally often, the first one counts, then the one of the smaller period.
    """

    def more_repeats(a: F.Column, b: F.Column) -> F.Column:
        order = b["length"] * a["period"] - a["length"] * b["period"]
        for rest in (a["start"] - b["start"], a["period"] - b["period"]):
            order = F.when(order != 0, order).otherwise(rest)
        return F.signum(order).cast("int")

    found = collapse_runs(docs).withColumn("most", F.get(F.array_sort("runs", more_repeats), F.lit(0)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
