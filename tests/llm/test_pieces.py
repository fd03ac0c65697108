"""Piece encoding against the library itself, with and without a character map."""

import os
import random

import numpy as np
import pytest

from edgecast.llm import pieces

TEXTS = [
    "Hello  world\n x", None, "", " ", "   ", "▁", " ▁ a▁b", "ｱﾞ① ﬁne　é é", "日本語 텍스트", "\U0001f9ff‍ tab\there", "</s><s> <0x0A>", "a\0b",
    "trailing  ", "  leading", "①" * 50, "한국어 각 ㎏ ½",
]


def library_and_model(name):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, pieces.MODEL_FILE), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if name:
        spec = sentencepiece.SentencePieceNormalizer(rule_name=name).serialized_normalizer_spec()
        proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec.FromString(spec))
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = True
        proto.normalizer_spec.escape_whitespaces = True
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), proto


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_encoding_equals_the_library_and_spans_cover_the_source(spark, tmp_path, rules):
    library, proto = library_and_model(rules)
    path = tmp_path / "made.model"
    path.write_bytes(proto.SerializeToString())
    rng = random.Random(4)
    marks = ["a", "the ", " ", "▁", "é", "①", "ﬁ", "́", "日", "ｶﾞ", "\n", "<s>", "zebra"]
    texts = TEXTS + ["".join(rng.choices(marks, k=rng.randint(1, 40))) for _ in range(200)] + ["".join(rng.choices(marks, k=30_000))]
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    rows = {row["id"]: row for row in pieces.encode_texts(table, str(path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        source = (text or "").encode()
        ids, starts, ends = (np.frombuffer(rows[i][name], "<u4").tolist() for name in ("ids", "starts", "ends"))
        assert (ids, rows[i]["n_tokens"], rows[i]["decoded"]) == (want, len(want), library.decode(want))
        assert len(starts) == len(ends) == len(want) and ends[:-1] == starts[1:] or rules
        if not rules:
            assert b"".join(source[a:b] for a, b in zip(starts, ends)) == source
        if text and not rules:
            for a, b, token in zip(starts, ends, ids):
                if not library.is_byte(token) and not library.is_control(token):
                    assert source[a:b].decode().replace(" ", "▁") in (library.id_to_piece(token), library.id_to_piece(token)[1:])


def test_spans_of_replaced_characters():
    _, proto = library_and_model("nmt_nfkc")
    text, places = pieces.Normalizer(proto.normalizer_spec).normalize("  ①  ﬁne".encode())
    assert text.decode() == "▁1▁fine"
    assert places.tolist() == [2, 2, 2, 2, 5, 5, 5, 7, 7, 10, 11, 12]


def test_no_rows(spark):
    library_and_model(None)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_texts(empty, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)).collect() == []
