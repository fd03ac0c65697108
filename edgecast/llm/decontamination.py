"""Benchmark text inside training documents, found by shared word windows.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. A window is ``WINDOW`` consecutive words of a benchmark item; an
item with fewer words is one window. The hashes of all windows form the small
side of a hash join with the windows of every document, and each match is then
checked word by word in the document it came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.llm.storage import stored, unused_name
from edgecast.sources.tables import read_table

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_WINDOWS = 1_000_000  # 16 bytes each; a larger benchmark is joined by a shuffle
SHARE = 20  # contaminated: at least one word in this many is hit


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _window_hashes(words: Column, size: int) -> Column:
    """One hash per window start. Full lower-casing may join more words than A-Z alone, never fewer; the check decides."""

    def of(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(1), F.size(hashes) - size + 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, size)))

    # The array of one binds the word hashes, which would else be computed anew for every window.
    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(F.lower(w)))), of)[0]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows per item: ``item_id``, ``size`` (words), ``phrase`` (joined by spaces) and ``hash``.

    Items without words, null texts included, have none.
    """
    words = benchmark.select(F.col(id_col).alias("item_id"), _words(F.translate(text_col, UPPER, LOWER)).alias("words")).where(F.size("words") > 0)
    sized = words.withColumn("size", F.least(F.size("words"), F.lit(window)))
    starts = sized.select("item_id", "size", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
    phrase = F.slice("words", F.col("start"), F.col("size"))
    return starts.select(
        "item_id", "size", F.array_join(phrase, " ").alias("phrase"), F.xxhash64(F.transform(phrase, lambda w: F.xxhash64(F.lower(w)))).alias("hash")
    ).distinct()


def mark_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", name: str = "overlap"
) -> DataFrame:
    """Add a struct ``name`` to every document, extra columns untouched.

    Its fields: ``n_words``; ``n_hit``, words inside any benchmark window;
    ``items``, the benchmark items found; ``spans``, the hit word ranges as
    (first, last), counted from 1; and ``contaminated``, true when at least one
    word in twenty is hit. A null or empty text has no words and no hits.
    Documents with the same key are told apart by their text.
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    keys = windows.groupBy("size", "hash").agg(F.lit(1).alias("known")).drop("known")
    keys = F.broadcast(keys) if windows.count() <= BROADCAST_WINDOWS else keys
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())  # WINDOW values at most

    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    words = docs.select(key.alias("_key"), _words(F.col(text_col)).alias("_words"))
    found = None
    for size in sizes:
        scanned = words.select("_key", F.posexplode(_window_hashes(F.col("_words"), size)).alias("_start", "hash"))
        matched = scanned.join(keys.where(F.col("size") == size), "hash").select("_key", "hash", "size", (F.col("_start") + 1).alias("_start"))
        found = matched if found is None else found.unionByName(matched)
    result = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("_key"))  # own columns apart from any here
    if found is None:
        result = result.withColumn("_found", F.lit(None).cast("array<struct<start:int,size:int,item:string,phrase:string>>"))
    else:
        hits = found.distinct().join(F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows, ["size", "hash"])
        gathered = hits.groupBy("_key").agg(
            F.collect_list(F.struct(F.col("_start").alias("start"), "size", F.col("item_id").cast("string").alias("item"), "phrase")).alias("_found")
        )
        result = result.join(gathered, "_key", "left")

    words = _words(F.col("doc")[text_col])
    split = result.withColumn("_words", words)
    true_hit = lambda hit: F.translate(F.array_join(F.slice("_words", hit["start"], hit["size"]), " "), UPPER, LOWER) == hit["phrase"]
    checked = split.withColumn("_hits", F.coalesce(F.filter("_found", true_hit), F.array().cast("array<struct<start:int,size:int,item:string,phrase:string>>")))
    ranges = F.array_sort(F.array_distinct(F.transform("_hits", lambda h: F.struct(h["start"].alias("first"), (h["start"] + h["size"] - 1).alias("last")))))
    empty = F.array().cast("array<struct<first:int,last:int>>")

    def merge(done: Column, new: Column) -> Column:
        """Join a range to the last one if they touch; ranges come in order of their first word."""
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], new["last"]).alias("last"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] + 1 >= new["first"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(new))
        )

    spans = checked.withColumn("_spans", F.aggregate(ranges, empty, merge))
    n_hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    n_words = F.size("_words").cast("long")
    overlap = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("_hits", lambda h: h["item"]))).alias("items"),
        F.col("_spans").alias("spans"),
        ((n_hit > 0) & (SHARE * n_hit >= n_words)).alias("contaminated"),
    )
    return spans.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != name], overlap.alias(name))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns.

    Null and empty texts hold nothing and stay, as do repeated clean rows. An empty table stays empty.
    """
    overlap = unused_name(docs, "overlap")
    return mark_benchmark_text(docs, benchmark, name=overlap).where(~F.col(f"{overlap}.contaminated")).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how much of it repeats benchmark text and which items it holds."""
    marked = mark_benchmark_text(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return marked.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )
