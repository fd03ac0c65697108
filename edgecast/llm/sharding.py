"""Shards that all have the corpus's mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked there. A row
of rank r among n gets the fraction (2r - 1) / 2n, so sorting all rows by
fraction interleaves the sources in proportion. Cutting that order into equal
runs gives shards whose row counts differ by one at most, each with the mixture.

Ranks come from counts per slice of the hash range plus a rank inside the
slice, so neither a large source nor the whole order is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgecast.llm.storage import broadcast_if_small, stored
from edgecast.sources.tables import read_table

SHARDS = 40
SEED = 17
ROWS_PER_SLICE = 10_000  # rows that one task ranks together, about

def interleave_shards(
    docs: DataFrame, shards: int, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    Null sources form a source of their own. Repeated keys are told apart by
    their text; rows equal in both take neighbouring places in either order.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.count()
    slices = max(1, total // ROWS_PER_SLICE)
    order = F.xxhash64(F.lit(seed), id_col, text_col)

    keyed = docs.select(
        F.struct(*kept).alias("_row"), F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"), order.alias("_order")
    ).withColumn("_slice", F.floor(F.shiftrightunsigned("_order", 1) * F.lit(slices / 2**63)))
    within = Window.partitionBy("_source", "_slice").orderBy("_order")
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("_source", "_slice").agg(F.count("*").alias("_n"))
    bases = stored(
        counts.select(
            "_source",
            "_slice",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_n").over(Window.partitionBy("_source")).alias("_all"),
        ),
        "shard-bases",
    )

    def ranked(rows: DataFrame) -> DataFrame:
        """Add twice the rank less one, and the band of the fraction, in whole numbers."""
        odd = 2 * (F.col("_before") + F.row_number().over(within)) - 1
        return (
            rows.join(broadcast_if_small(bases), ["_source", "_slice"])
            .withColumn("_odd", odd)
            .withColumn("_band", F.expr(f"_odd * {slices} div (2 * _all)"))
        )

    bands = ranked(keyed.select("_source", "_slice", "_order")).groupBy("_band").agg(F.count("*").alias("_n"))
    starts = stored(
        bands.select(
            "_band",
            F.coalesce(F.sum("_n").over(Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_first"),
        ),
        "shard-bands",
    )
    in_band = Window.partitionBy("_band").orderBy(F.col("_odd") / F.col("_all"), "_source", "_odd")
    return (
        ranked(keyed)
        .join(broadcast_if_small(starts), "_band")
        .withColumn("_place", F.col("_first") + F.row_number().over(in_band) - 1)
        .withColumn("shard", F.expr(f"int(_place * {shards} div {max(total, 1)})"))
        .withColumn("slot", F.expr(f"_place - (shard * bigint({total}) + {shards - 1}) div {shards}"))
        .select("_row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_listing(spark: SparkSession, base: str) -> DataFrame:
    """Spread all documents over forty shards of equal row count and mixture; list each one's place, size and checksum."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return interleave_shards(read_table(spark, base, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(data) + 16).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
