"""Exact duplicates, kept track of by a stream whose state never expires.

Every document arrives as a SHA-256 digest, its identifier and a content
locator (file and row). A streaming aggregation keyed by digest keeps, on disk,
how often a text was seen and which copy is to stay: the one with the largest
identifier, then the largest locator. The state outlives the run, so later
documents are compared with all earlier ones. Copies are finally compared byte
for byte with the document that stays and, through its locator, with the one
that stayed before.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.llm.storage import shared_folder, stored, unused_name
from edgecast.sources.tables import read_table

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COPIES_PER_TASK = 1_000  # copies of one text compared in one place, about


def with_locator(docs: DataFrame, name: str = "_at") -> DataFrame:
    """Add column ``name`` (file, row), which tells even repeated rows apart; rows from elsewhere than files are written first."""

    def located(rows: DataFrame) -> DataFrame:
        source = rows.metadataColumn("_metadata")
        return rows.withColumn(name, F.struct(source["file_path"].alias("file"), source["row_index"].alias("row")))

    try:
        return located(docs)
    except AnalysisException:
        return located(stored(docs, "documents"))


def absorb(arrivals: DataFrame, store: str) -> None:
    """Add arrivals (``digest``, ``id``, ``at``) to the keyed state in folder ``store``; run again with more to go on."""
    arrivals.write.mode("append").parquet(f"{store}/arrivals")
    session = arrivals.sparkSession.newSession()  # keeps these settings from the caller's session
    session.conf.set("spark.sql.shuffle.partitions", arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    seen = session.readStream.schema(arrivals.schema).parquet(f"{store}/arrivals")
    state = seen.groupBy("digest").agg(F.max(F.struct("id", "at")).alias("stays"), F.count("*").alias("copies"))
    stream = state.writeStream.format("noop").outputMode("update").option("checkpointLocation", f"{store}/state")
    stream.trigger(availableNow=True).start().awaitTermination()


def known_texts(spark: SparkSession, store: str) -> DataFrame:
    """The state: ``digest``, ``stays`` (id and at of the copy that stays) and ``copies``."""
    state = spark.read.format("statestore").load(f"{store}/state")
    stays, copies = state.schema["value"].dataType.names
    return state.select("key.digest", F.col(f"value.`{stays}`").alias("stays"), F.col(f"value.`{copies}`").alias("copies"))


def _earlier_texts(rows: DataFrame, store: str, text_col: str) -> DataFrame | None:
    """``digest`` and ``earlier``, the text that stayed before, of the rows' texts that came in earlier calls; None without any."""
    spark = rows.sparkSession
    try:
        arrivals = spark.read.parquet(f"{store}/arrivals")
    except AnalysisException:
        return None
    stayed = arrivals.join(rows.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.max(F.struct("id", "at")).alias("stayed"))
    stayed = stored(stayed.select("digest", F.col("stayed.at").alias("_at")), "earlier-copies")
    files = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(row["file"])) for row in stayed.select("_at.file").distinct().collect()]
    if not files:
        return None
    earlier = spark.read.parquet(*files)
    at = unused_name(earlier, "_at")
    texts = with_locator(earlier, at).select(F.col(at).alias("_at"), F.coalesce(F.col(text_col), F.lit("")).alias("earlier"))
    return texts.join(stayed, "_at").select("digest", "earlier")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", store: str | None = None) -> DataFrame:
    """One row per document: ``id``, ``at``, ``keep_id``, ``copies``, ``kept`` and ``digest``.

    Texts are equal when their bytes are; null counts as empty. A null
    identifier is smaller than any other. Exactly one row of each text is kept,
    also where whole rows repeat. Should two different texts ever share a
    digest, the job fails rather than drop one. With a ``store`` that goes on,
    the files of earlier documents must still be there, with the same text column.
    """
    spark = docs.sparkSession
    goes_on = store is not None
    store = store or shared_folder(spark, "exact-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    at = unused_name(docs, "_at")
    rows = with_locator(docs, at).select(F.col(id_col).alias("id"), F.col(at).alias("at"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    earlier = _earlier_texts(rows, store, text_col) if goes_on else None
    absorb(rows.select("digest", "id", "at"), store)

    # Only texts seen more than once travel on, spread so that no task meets all copies of one.
    spread = F.ceil(F.col("copies") / COPIES_PER_TASK).cast("int")
    known = rows.join(known_texts(spark, store), "digest").withColumn("text", F.when(F.col("copies") > 1, F.col("text")))
    known = known.withColumn("kept", F.col("at") == F.col("stays.at"))
    parts = F.explode(F.sequence(F.lit(0), spread - 1)).alias("part")
    originals = known.where("kept and copies > 1").select("digest", parts, F.col("text").alias("original"))
    copies = known.withColumn("part", F.pmod(F.xxhash64("at"), spread).cast("int")).join(originals, ["digest", "part"], "left")
    differs = F.col("original") != F.col("text")
    if earlier is not None:
        copies = copies.join(earlier.join(known_texts(spark, store), "digest").select("digest", parts, "earlier"), ["digest", "part"], "left")
        differs |= F.col("earlier") != F.col("text")
    same = F.when(differs, F.raise_error(F.lit("two texts share a digest")).cast("boolean")).otherwise(F.col("kept"))
    return copies.select("id", "at", F.col("stays.id").alias("keep_id"), "copies", same.alias("kept"), "digest")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each text, the one with the largest key, with its own columns.

    Null and empty texts are one text, and of rows repeated in full one stays. An empty table stays empty.
    """
    at = unused_name(docs, "_at")
    located = with_locator(docs, at)
    kept = find_copies(located.drop(at), id_col, text_col).where("kept").select(F.col("at").alias(at))
    return located.join(kept, at, "left_semi").select(*docs.columns)


def duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many there are."""
    found = find_copies(read_table(spark, base, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept", F.col("digest").alias("text_sha256")
    )
