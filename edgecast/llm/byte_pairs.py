"""Byte-pair encoding and decoding of a corpus, each distinct word encoded once.

A pre-token, here a word, is one match of the vocabulary's split pattern. Every
block of documents sends its distinct words to buckets by hash. A bucket
encodes each word once for the whole corpus and returns its ids to all blocks
that asked, where they are put back at the word's positions. Decoding looks the
ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.llm.blocks import BLOCK_BYTES, block_count, packed, shares, split_by_bucket, unpacked
from edgecast.llm.workers import releasing
from edgecast.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, from a file of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def token_table(rank_file: str) -> dict[int, bytes]:
    """The bytes of every token id."""
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def _decoded(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _pack_words(words: list[bytes]) -> tuple[bytes, bytes]:
    return packed(np.fromiter(map(len, words), np.uint32, len(words))), packed(np.frombuffer(b"".join(words), np.uint8))


def _unpack_words(lengths: bytes, data: bytes) -> list[bytes]:
    text, ends = unpacked(data, "u1").tobytes(), np.cumsum(unpacked(lengths, "<u4"), dtype=np.int64).tolist()
    return [text[start:end] for start, end in zip([0, *ends], ends)]


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The runs of ``values`` at ``places``, one after another."""
    taken = lengths[places]
    ends = np.cumsum(taken)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[places] - ends + taken, taken)]


def encode_corpus(
    docs: DataFrame,
    rank_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Encode every whole text: ``id``, ``n_tokens`` and ``ids`` (unsigned 32-bit little-endian integers).

    A null text counts as empty and has no ids. Each row gives one row, repeated
    keys and rows included. No special tokens are recognised. With ``decode``
    the ids are decoded again at once, in the same workers, and ``data`` holds
    the bytes, as :func:`decode_corpus` would add them later.
    """
    ranks = read_ranks(rank_file)
    tokens = token_table(rank_file) if decode else {}
    buckets = block_count(docs, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches):
        """Documents in blocks: distinct words once, by hash, and each document as places in that list."""
        import regex
        import xxhash

        split = regex.compile(pattern)

        def block(kind: pa.DataType) -> pa.RecordBatch:
            found = [word.encode() for word in index]
            order = np.argsort(_hashes(found), kind="stable")
            lengths, words = _pack_words([found[i] for i in order])
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            flat = packed(place[np.concatenate(places)])
            number = xxhash.xxh3_64_intdigest(flat + words) >> 1  # the same when a lost task runs again
            columns = {
                "block": pa.array([number], pa.int64()),
                "keys": pa.array([keys], pa.list_(kind)),
                "counts": pa.array([[len(p) for p in places]], pa.list_(pa.int32())),
                "places": pa.array([flat], pa.binary()),
                "lengths": pa.array([lengths], pa.binary()),
                "data": pa.array([words], pa.binary()),
            }
            return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        def empty() -> tuple[defaultdict, list, list, int]:
            numbered: defaultdict[str, int] = defaultdict()
            numbered.default_factory = numbered.__len__
            return numbered, [], [], 0

        index, keys, places, size = empty()
        for batch in batches:
            kind = batch.schema.field("id").type
            for key, text in zip(batch["id"], batch["text"]):
                text = text.as_py() or ""
                places.append(np.fromiter(map(index.__getitem__, split.findall(text)), np.uint32))
                keys.append(key.as_py())
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield block(kind)
                    index, keys, places, size = empty()
        if keys:
            yield block(kind)

    def ask(table: pa.Table) -> pa.Table:
        words = _unpack_words(table["lengths"][0].as_py(), table["data"][0].as_py())
        dealt = shares(split_by_bucket(_hashes(words), buckets))
        sent = [_pack_words(words[part]) for _, part in dealt]
        return pa.table(
            {
                "bucket": pa.array([bucket for bucket, _ in dealt], pa.int32()),
                "block": pa.array([table["block"][0].as_py()] * len(dealt), pa.int64()),
                "lengths": pa.array([lengths for lengths, _ in sent], pa.binary()),
                "data": pa.array([data for _, data in sent], pa.binary()),
            }
        )

    def encode(table: pa.Table) -> pa.Table:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, bytes] = {}  # ids as 32-bit integers, a fraction of the size of a list
        answers = []
        for lengths, data in zip(table["lengths"], table["data"]):
            words = _unpack_words(lengths.as_py(), data.as_py())
            known.update((word, array("I", encoding.encode_ordinary(word.decode())).tobytes()) for word in words if word not in known)
            ids = [known[word] for word in words]
            counts = np.fromiter(map(len, ids), np.uint32, len(ids)) // np.uint32(4)
            answers.append((packed(counts), packed(np.frombuffer(b"".join(ids), np.uint32))))
        lengths, data = zip(*answers)
        return pa.table({"bucket": table["bucket"], "block": table["block"], "lengths": pa.array(lengths, pa.binary()), "data": pa.array(data, pa.binary())})

    def assemble(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket").to_pylist() if answers.num_rows else []
        none = np.empty(0, np.uint32)
        lengths = np.concatenate([none, *(unpacked(x["lengths"], "<u4") for x in answers)]).astype(np.int64)
        ids = np.concatenate([none, *(unpacked(x["data"], "<u4") for x in answers)])
        starts = np.cumsum(lengths) - lengths
        keys, coded = [], []
        for block in range(table.num_rows):  # equal blocks share their number
            places, end = unpacked(table["places"][block].as_py(), "<u4"), 0
            for count in table["counts"][block].as_py():
                coded.append(_gather(ids, starts, lengths, places[end : end + count]).tobytes())
                end += count
            keys.append(table["keys"][block].values)
        out = {"id": pa.concat_arrays(keys), "n_tokens": pa.array([len(x) // 4 for x in coded], pa.int64()), "ids": pa.array(coded, pa.binary())}
        if decode:
            out["data"] = pa.array((_decoded(ids, tokens) for ids in coded), pa.binary())
        return pa.table(out)

    message = "bucket int, block bigint, lengths binary, data binary"
    layout = f"block bigint, keys array<{id_type}>, counts array<int>, places binary, lengths binary, data binary"
    blocks = rows.mapInArrow(releasing(cut), layout).repartition(buckets, "block")
    answers = blocks.groupBy("block").applyInArrow(releasing(ask), message).groupBy("bucket").applyInArrow(releasing(encode), message)
    result = f"id {id_type}, n_tokens bigint, ids binary" + (", data binary" if decode else "")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(releasing(assemble), result)


def decode_corpus(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``data``, the bytes that the ids stand for, to rows with ``ids``."""
    tokens = token_table(rank_file)

    def decode(batches):
        for batch in batches:
            yield batch.append_column("data", pa.array((_decoded(ids.as_py(), tokens) for ids in batch["ids"]), pa.binary()))

    columns = [f"`{name}` {kind}" for name, kind in encoded.dtypes]
    return encoded.mapInArrow(decode, ", ".join([*columns, "data binary"]))


def round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents and decode them again; list token counts and digests of ids and decoded bytes."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    decoded = encode_corpus(read_table(spark, base, "documents"), rank_file, decode=True)
    return decoded.select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256")
    )
