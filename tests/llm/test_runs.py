"""Runs against a search of every start and period; texts are made up for these tests."""

import hashlib
import random
import time
from fractions import Fraction

import numpy as np

from edgecast.llm import runs


def plain_runs(words):
    """Every longest stretch with its smallest period, six words and four periods at least."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_texts():
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "x " + "a " * 999, "a b " * 3, "a b " * 4, "a a b " * 40 + "a a", "a  b\ta\nb " * 9 + "é"]
    for _ in range(150):
        words, parts = rng.choice((["a"], ["a", "b"], ["a", "b", "c", "d"], [f"w{i}" for i in range(50)])), []
        for _ in range(rng.randint(1, 12)):
            parts += rng.choices(words, k=rng.randint(1, 6)) * rng.choice((1, 1, 2, 4, 5, 9))
        texts.append(" ".join(parts))
    return texts + texts[:20]


def test_runs_equal_a_plain_search(spark):
    texts = made_texts()
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, runs string, id int")
    rows = {row["doc_id"]: tuple(row)[1:] for row in runs.run_summary(table.repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        found = plain_runs(words)
        kept = [True] * len(words)
        for start, length, period in found:
            kept[start + period : start + length] = [False] * (length - period)
        most = min(found, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in found)
        left = " ".join(word for word, stays in zip(words, kept) if stays)
        want = (len(found), *(most or (None,) * 3), 1000 * most[1] // most[2] if most else None)
        assert rows[i] == (*want, *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, left))), text


def test_equal_hashes_are_found_out(monkeypatch):
    monkeypatch.setattr(runs, "PRIMES", (101, 103))
    rng = np.random.default_rng(2)
    words = rng.integers(0, 3, 400)
    found = runs.find_runs(words, np.array([400]))
    assert [(a, b - a, q) for a, b, q in found.tolist()] == plain_runs(words.tolist())


def test_one_word_a_million_times():
    started = time.monotonic()
    found = runs.find_runs(np.zeros(1_000_000, np.int64), np.array([1_000_000]))
    assert found.tolist() == [[0, 1_000_000, 1]]
    assert time.monotonic() - started < 60


def test_no_rows(spark):
    assert runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).collect() == []
