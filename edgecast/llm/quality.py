"""Which documents are fit for training: a text classifier, moderated by where a document comes from.

The classifier is fitted on labelled documents, one set of weights for junk and
one for toxic text. Its evidence is averaged over each site and each section of
a site; a site of few documents is shrunk toward the whole corpus and a section
toward its site (empirical Bayes). A document is judged by its own evidence,
shifted by how much worse or better its section is than the corpus.
"""

from __future__ import annotations

import zlib
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.llm.exact_dedup import with_locator
from edgecast.llm.storage import broadcast_if_small, stored, unused_name
from edgecast.llm.workers import releasing
from edgecast.sources.tables import read_table

TRAINING_ROWS = 10_000  # labelled documents used at most, about; chosen by a hash of their key
FEATURES = 1 << 20
WORDS_KEPT = 200_000
PRIOR_DOCUMENTS = 100  # weight of the parent's rate, in documents
KINDS = ("junk", "toxic")
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def word_features(word: str) -> tuple[int, ...]:
    """Hashed traits of one word: itself, its first letters, the marks around it, and capitals throughout."""
    core = word.strip(MARKS)
    plain = core.lower()
    traits = [f"w{plain}", f"p{plain[:4]}"] if core else []
    marks = word[len(word.rstrip(MARKS)) :] if core else word
    if len(marks) > 1 or not core:
        traits.append(f"m{marks[-3:]}")
    if len(core) > 3 and core.isupper():
        traits.append("capitals")
    return tuple(zlib.crc32(trait.encode()) % FEATURES for trait in traits)


class _Reader:
    """Features present in a text: those of its words, and how many tenths of them repeat the word before.

    It remembers the words it has met, up to a limit.
    """

    def __init__(self):
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        every = (text or "").split()
        words = set(every)
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = word_features(word)
        found = set(chain.from_iterable(map(self.known.__getitem__, words)))
        if stutter := 10 * sum(map(eq, every, every[1:])) // max(1, len(every)):
            found.update(zlib.crc32(f"stutter{tenth}".encode()) % FEATURES for tenth in range(1, stutter + 1))
        return np.fromiter(found, np.int64)


def fit_weights(features: list[np.ndarray], labels: np.ndarray, rounds: int = 300, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on present features, over those clearly more frequent in bad texts.

    Traits of good text are left out: short texts have few, which is nothing
    against them. Both kinds weigh the same, so one clear trait can suffice.
    """
    bad = labels.astype(bool)
    if not bad.any() or bad.all():
        return np.zeros(FEATURES, np.float32), (-10.0 if not bad.any() else 10.0)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate(features)
    among_bad = np.bincount(columns[bad[rows]], minlength=FEATURES)
    among_all = np.bincount(columns, minlength=FEATURES)
    expected = among_all * bad.mean()
    lean = (among_bad - expected) / np.sqrt(expected * (1 - bad.mean()) + 1)
    chosen = np.flatnonzero((lean > 4) & (among_all >= 5))
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))
    used = place[columns] >= 0
    rows, columns = rows[used], place[columns[used]]
    weights, offset = np.zeros(len(chosen)), 0.0
    balance = np.where(bad, 0.5 / bad.sum(), 0.5 / (~bad).sum())
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, rounds + 1):
        scores = offset + np.bincount(rows, weights[columns], minlength=len(bad))
        error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - bad) * balance
        slope = np.append(np.bincount(columns, error[rows], minlength=len(chosen)) + ridge / len(bad) * weights, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, offset = weights - change[:-1], offset - change[-1]
    result = np.zeros(FEATURES, np.float32)
    result[chosen] = weights
    return result, offset


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> dict:
    """Fit both sets of weights on about ``rows`` labelled documents; ``labels`` has ``quality`` and ``toxic``, 1 for yes.

    Labels of unknown documents and null labels are left out. Without any, every document passes.
    """
    usable = labels.where("quality is not null and toxic is not null").select(id_col, "quality", "toxic").dropDuplicates([id_col])
    share = min(1.0, rows / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * share))

    def read(batches):
        reader = _Reader()
        for batch in batches:
            found = pa.array([reader(text.as_py()) for text in batch["text"]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["quality"], batch["toxic"], found], names=["quality", "toxic", "features"])

    labelled = docs.select(id_col, text_col).join(F.broadcast(sample), id_col).select(F.col("quality").cast("int"), F.col("toxic").cast("int"), F.col(text_col).alias("text"))
    table = labelled.mapInArrow(releasing(read), "quality int, toxic int, features array<bigint>").toArrow()
    if not table.num_rows:
        return {kind: (np.zeros(FEATURES, np.float32), -10.0) for kind in KINDS}
    features = [found.values.to_numpy() for found in table["features"]]
    return {
        "junk": fit_weights(features, table["quality"].to_numpy() == 0),
        "toxic": fit_weights(features, table["toxic"].to_numpy() == 1),
    }


def _evidence(docs: DataFrame, model: dict) -> DataFrame:
    """Replace ``text`` by the log odds of junk and toxic text."""
    sparse = {kind: (np.flatnonzero(weights), weights[np.flatnonzero(weights)], offset) for kind, (weights, offset) in model.items()}

    def judge(batches):
        weights = {kind: np.zeros(FEATURES) for kind in KINDS}
        for kind, (places, values, _) in sparse.items():
            weights[kind][places] = values
        reader = _Reader()
        for batch in batches:
            found = [reader(text.as_py()) for text in batch["text"]]
            batch = batch.drop_columns(["text"])
            for kind in KINDS:
                batch = batch.append_column(kind, pa.array([sparse[kind][2] + float(weights[kind][f].sum()) for f in found], pa.float64()))
            yield batch

    columns = [f"`{name}` {kind}" for name, kind in docs.dtypes if name != "text"]
    return docs.mapInArrow(releasing(judge), ", ".join([*columns, *(f"{kind} double" for kind in KINDS)]))


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def judge_documents(
    docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", section_col: str = "lang"
) -> DataFrame:
    """One row per document: ``id``, ``at``, the chances ``junk`` and ``toxic``, and ``rejected`` if either is over a half.

    Null sites and sections count as one each. A null text counts as empty and
    is judged by the absence of any feature.
    """
    place = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((site_col, "site"), (section_col, "section"))]
    at = unused_name(docs, "_at")
    rows = with_locator(docs, at).select(F.col(id_col).alias("id"), F.col(at).alias("at"), *place, F.col(text_col).alias("text"))
    rows = stored(_evidence(rows, model), "quality-evidence")
    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), *[F.sum(_chance(F.col(kind))).alias(kind) for kind in KINDS])
    sections = stored(sections, "quality-sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), *[F.sum(kind).alias(f"site_{kind}") for kind in KINDS])
    total = sections.agg(F.sum("n").alias("n"), *[F.sum(kind).alias(kind) for kind in KINDS]).first()
    joined, shifts = sections.join(sites, "site"), []
    for kind in KINDS:
        overall = ((total[kind] or 0) + 1) / ((total["n"] or 0) + 2)
        site = (F.col(f"site_{kind}") + PRIOR_DOCUMENTS * overall) / (F.col("site_n") + PRIOR_DOCUMENTS)
        section = (F.col(kind) + PRIOR_DOCUMENTS * site) / (F.col("n") + PRIOR_DOCUMENTS)
        shifts.append((F.log(section / (1 - section)) - float(np.log(overall / (1 - overall)))).alias(f"{kind}_shift"))
    moved = rows.join(broadcast_if_small(stored(joined.select("site", "section", *shifts), "quality-shifts")), ["site", "section"])
    chances = [_chance(F.col(kind) + F.col(f"{kind}_shift")).alias(kind) for kind in KINDS]
    return moved.select("id", "at", *chances).withColumn("rejected", F.greatest(*KINDS) > 0.5)


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Each row is judged by itself, repeated ones included; null and empty texts are judged alike. An empty table stays empty.
    """
    at = unused_name(docs, "_at")
    located = with_locator(docs, at)
    judged = judge_documents(located.drop(at), fit(docs, labels))
    return located.join(judged.where("not rejected").select(F.col("at").alias(at)), at, "left_semi").select(*docs.columns)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the chances that it is junk or toxic, and whether it is rejected."""
    docs = read_table(spark, base, "documents")
    judged = judge_documents(docs, fit(docs, read_table(spark, base, "labels")))
    return judged.select(F.col("id").alias("doc_id"), "junk", "toxic", "rejected")
