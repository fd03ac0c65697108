"""Token ids of whole documents as flat binary files with 64-bit document offsets.

A corpus is written as numbered parts in ascending document order. Each part
has three flat little-endian files: ``.ids`` (unsigned 16-bit, or 32-bit for a
vocabulary beyond 65,536), ``.ends`` (signed 64-bit: ids up to the end of each
document of the part) and ``.docs`` (signed 64-bit document keys). The table
``parts`` beside them names the files and gives each part's base, the number of
ids in all parts before it, from a prefix sum over one row per part.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgecast.llm.storage import mapped_array, open_output, shared_folder
from edgecast.sources.tables import read_table

WORDS_KEPT = 1_000_000  # encoded words that a worker remembers, about 200 bytes each
IDS_PER_BATCH = 2_000_000
NULL_KEY = -(2**63)
PARTS = "part int, file string, width int, documents long, ids long"
END_OF_TEXT = 2


class WordCodes(dict):
    """The ids of words as bytes, encoded when first asked for; of too many words, those not used lately are forgotten."""

    def __init__(self, tokenizer, code: str, most: int):
        super().__init__()
        self.tokenizer, self.code, self.most, self.older = tokenizer, code, most, {}

    def __missing__(self, word: bytes) -> bytes:
        if 2 * len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = array(self.code, self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_codes(spec: str, end_id: int) -> WordCodes:
    """The words that this Python worker has encoded so far; they outlast a task, so the next ones find them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True
    return WordCodes(tokenizer, "H" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "I", WORDS_KEPT)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write the parts into ``folder``; returns the parts table.

    Documents are ordered by key, then by content, so repeated keys have a
    fixed order. A null text counts as empty and gives only the end id; a null
    key sorts first. Special-token strings inside a text are ordinary text. A
    repeated task writes new files, and the table names those of the task that
    counted. Texts are cut at ASCII white space, which this kind of vocabulary
    never joins over, and a worker encodes a word once for all its tasks, unless
    it has met ``WORDS_KEPT`` others since.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        spec = source.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(spec, end_id)
        width = array(codes.code).itemsize
        end = end_id.to_bytes(width, "little")
        part = TaskContext.get().partitionId()
        file = f"{folder}/{part:06d}-{uuid.uuid4().hex}"
        ends, keys = array("q"), array("q")
        total = 0
        with open_output(f"{file}.ids") as out:
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = b"".join(map(codes.__getitem__, (text.as_py() or b"").split())) + end
                    out.write(ids)
                    total += len(ids) // width
                    ends.append(total)
                    keys.append(NULL_KEY if key is None else key)
        for suffix, values in (("ends", ends), ("docs", keys)):
            with open_output(f"{file}.{suffix}") as out:
                out.write(values.tobytes())
        row = {"part": [part], "file": [file], "width": [width], "documents": [len(keys)], "ids": [total]}
        yield pa.RecordBatch.from_pydict(
            row, pa.schema([("part", pa.int32()), ("file", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("ids", pa.int64())])
        )

    rows = docs.select(
        F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("binary").alias("text"), F.xxhash64(text_col).alias("tie")
    )
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    ordered.mapInArrow(encode, PARTS).write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written = docs.sparkSession.read.schema(PARTS).parquet(f"{folder}/written")
    written.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned 32-bit little-endian integers whatever the stored
    width. Files are mapped, so a worker holds one slice of a part at a time.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids = mapped_array(f"{part['file']}.ids", f"<u{part['width']}")
            ends = mapped_array(f"{part['file']}.ends", "<i8")
            keys = mapped_array(f"{part['file']}.docs", "<i8")
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            first = 0
            while first < len(keys):
                last = max(first + 1, int(np.searchsorted(ends, starts[first] + IDS_PER_BATCH, "right")))
                span = slice(first, last)
                data = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[span], ends[span])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[span], mask=keys[span] == NULL_KEY),
                        pa.array(starts[span] + part["base"]),
                        pa.array(ends[span] - starts[span]),
                        pa.array(data, pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )
                first = last

    parts = spark.read.parquet(f"{folder}/parts")
    spread = parts.repartitionByRange(max(1, parts.count()), "part").select("file", "width", "base")
    return spread.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files, then list each one's place, length and checksum from the files."""
    folder = shared_folder(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, base, "documents"), folder, tokenizer_file, END_OF_TEXT)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
