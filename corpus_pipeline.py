"""From raw documents to token ids: drop unfit and repeated documents and benchmark text, then encode the rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from edgecast.llm import byte_pairs, decontamination, exact_dedup, near_copies, quality
from edgecast.llm.storage import stored
from edgecast.sources.tables import read_table


def keep_fit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labels, takes for junk or toxic."""
    return quality.without_rejected(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark text."""
    return decontamination.without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts as byte pairs."""
    encoded = byte_pairs.encode_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    return encoded.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_fit),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("benchmark text", keep_clean),
    ("byte pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents; each result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
