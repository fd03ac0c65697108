"""SentencePiece encoding that knows which bytes of the source each piece came from, and decoding.

A model's compiled character map is a trie of byte strings and their
replacements. Normalisation takes the longest entry at each place, or else one
character, and keeps for every byte of the result its place in the source.
Pieces of the normalised text are projected back through these places.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecast.llm.blocks import row_ranges
from edgecast.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE, SPACE_MARK = b" ", "▁".encode()
BYTES_AT_ONCE = 1 << 20  # source text that is encoded together, about
USER_DEFINED, BYTE = 4, 6  # kinds of pieces


class CharacterMap:
    """A compiled character map: the size of its trie, the trie as 32-bit units, and the replacements, each ended by a zero byte.

    A unit of the trie holds its label in the lowest byte and, from bit 10 on,
    the distance to its children; bit 8 tells that an entry ends there.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4 if size else 0).tolist()
        self.replacements = compiled[4 + size :]
        root = self._children(0) if size else 0
        self.first_bytes = bytes(label for label in range(1, 256) if size and self._child(root, label) is not None)

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10) << (8 if unit >> 9 & 1 else 0)

    def _child(self, children: int, label: int) -> int | None:
        node = children ^ label
        return node if self.units[node] & 0x800000FF == label else None

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """The end of the longest entry that starts at a place, and its replacement."""
        children, found = self._children(0), None
        for end in range(at, len(data)):
            node = self._child(children, data[end])
            if node is None:
                break
            children = self._children(node)
            if self.units[node] >> 8 & 1:
                found = end + 1, self.units[children] & 0x7FFFFFFF
        return found and (found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])])


class Normalizer:
    """What a model does to a text before it cuts it into pieces."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.add_prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.candidates = re.compile(b"[" + re.escape(self.map.first_bytes) + b"]") if self.map.first_bytes else None

    def _mapped(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """Replace the longest entries; also the place in the source of each byte, and of the end."""
        out, places, done, at = [], [], 0, 0
        while found := self.candidates and self.candidates.search(data, at):
            start = found.start()
            entry = self.map.longest(data, start)
            at = entry[0] if entry else start + 1
            while at < len(data) and data[at] & 0xC0 == 0x80:  # the rest of the character
                at += 1
            if entry:
                out += [data[done:start], entry[1]]
                places += [np.arange(done, start), np.full(len(entry[1]), start)]
                done = at
        return b"".join([*out, data[done:]]), np.concatenate([*places, np.arange(done, len(data) + 1)])

    def normalize(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes with marks for spaces, and the place in the source of each of them and of the end."""
        text, places = self._mapped(data)
        if self.squeeze:
            letters = np.frombuffer(text, np.uint8)
            kept = letters != SPACE[0]
            kept[1:] |= kept[:-1]  # of several spaces the first stays, but none at the start
            text, places = letters[kept].tobytes(), np.append(places[:-1][kept], places[-1])
        if self.add_prefix and text:
            text, places = SPACE + text, np.concatenate([places[:1], places])
        width = np.where(np.frombuffer(text + b".", np.uint8) == SPACE[0], len(SPACE_MARK), 1)
        text, places = text.replace(SPACE, SPACE_MARK), np.repeat(places, width)
        while self.squeeze and text.endswith(SPACE_MARK):
            text = text[: -len(SPACE_MARK)]
        return text, places[: len(text) + 1]


def _plain_model(model: bytes) -> tuple[bytes, Normalizer, np.ndarray]:
    """The model without its normalisation, which it gets done, and the length of every piece in bytes."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    kinds = {piece.type for piece in proto.pieces}
    if USER_DEFINED in kinds or not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("the model must fall back on bytes, put spaces first and have no pieces defined by users")
    normalizer = Normalizer(proto.normalizer_spec)
    lengths = np.array([1 if piece.type == BYTE else len(piece.piece.encode()) for piece in proto.pieces])
    spec = proto.normalizer_spec
    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return proto.SerializeToString(), normalizer, lengths


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text as the model's own library would, with begin and end ids, and decode the ids again.

    Columns: ``id``, ``n_tokens``, ``ids``, ``starts``, ``ends`` and
    ``decoded``. The bytes from ``starts[i]`` to ``ends[i]`` of the source text
    are what token ``i`` stands for; they are none for begin, end and an added
    space. The three lists are unsigned 32-bit little-endian integers.

    A null text counts as empty and has only the begin and end ids. Malformed
    bytes count as U+FFFD. Each row gives one row, repeated ones included, an
    empty table gives none, and other columns play no part.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    text = F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit(""))).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))

    def encoded(batches):
        from sentencepiece import SentencePieceProcessor

        plain, normalizer, lengths = _plain_model(model)
        cutter, library = SentencePieceProcessor(model_proto=plain), SentencePieceProcessor(model_proto=model)
        first, last = library.bos_id(), library.eos_id()
        for batch in batches:
            for start, end in row_ranges(pc.binary_length(batch["text"]).to_pylist(), BYTES_AT_ONCE):
                part = batch.slice(start, end - start)
                texts, places = zip(*map(normalizer.normalize, part["text"].to_pylist()))
                ids, starts, ends = [], [], []
                for found, place in zip(cutter.encode([x.decode() for x in texts], num_threads=1), places):
                    edges = place[np.cumsum([0, *lengths[found]])] if found else place[:1]
                    ids.append([first, *found, last])
                    starts.append(np.concatenate([edges[:1], edges[:-1], edges[-1:]]).astype("<u4").tobytes())
                    ends.append(np.concatenate([edges[:1], edges[1:], edges[-1:]]).astype("<u4").tobytes())
                columns = {
                    "id": part["id"],
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids": pa.array((np.array(x, "<u4").tobytes() for x in ids), pa.binary()),
                    "starts": pa.array(starts, pa.binary()),
                    "ends": pa.array(ends, pa.binary()),
                    "decoded": pa.array(library.decode(ids, num_threads=1), pa.string()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {id_type}, n_tokens bigint, ids binary, starts binary, ends binary, decoded string")


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents and decode them again; list token counts and digests of ids and decoded texts."""
    encoded = encode_texts(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded.select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
