"""Tests that encoding, offsets and decoding match the sentencepiece library."""

import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from boardcast.llm import pieces, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    read_sample_rows,
    make_documents_df,
)

CHARACTERS = [*"aeAb  ▁\t\n\x00\x07\xa0​　́̈ﬁＡ½㌀ｶﾞ가ᅡᄀ¨🚀𒀱", "the", "ＸＹ"]


def build_model_bytes(
    rule=None, prefix=True, squeeze=False, byte_fallback=True, reserved=None
):
    """Serialize the public tokenizer model with optional normalizer and vocabulary overrides."""
    model_bytes = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    normalizer_spec = model.normalizer_spec
    if rule:
        serialized_spec = SentencePieceNormalizer(
            rule_name=rule
        ).serialized_normalizer_spec()
        normalizer_spec.precompiled_charsmap = (
            type(normalizer_spec).FromString(serialized_spec).precompiled_charsmap
        )
    normalizer_spec.add_dummy_prefix, normalizer_spec.remove_extra_whitespaces = (
        prefix,
        squeeze,
    )
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    if reserved:
        model.pieces.add(piece=reserved, type=model.SentencePiece.USER_DEFINED)
    return model.SerializeToString()


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"prefix": False},
        {"rule": "nfkc"},
        {"rule": "nmt_nfkc", "squeeze": True},
        {"rule": "nmt_nfkc_cf", "squeeze": True, "prefix": False, "reserved": "ＸＹ"},
        {"rule": "nmt_nfkc", "byte_fallback": False},
    ],
    ids=str,
)
def test_ids_offsets_and_decoding_match_sentencepiece(changes):
    model = build_model_bytes(**changes)
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_proto=model)
    tokenizer = pieces.Tokenizer(model)
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(CHARACTERS, k=n % 14)) for n in range(3000)
    ]
    ids, offsets = (
        column.to_pylist()
        for column in tokenizer.encode(pa.array(texts), add_end=False)
    )
    for text, token_ids, token_offsets in zip(texts, ids, offsets):
        expected = reference.encode_as_proto(text).pieces
        assert token_ids == [piece.id for piece in expected], text
        assert list(pairwise(token_offsets)) == [
            (piece.begin, piece.end) for piece in expected
        ], text

    edge_case_ids = [
        0,
        1,
        2,
        35,
        198,
        172,
        229,
        133,
        *map(reference.piece_to_id, ["▁", "▁▁", "▁the", "a"]),
    ]
    ids += [rng.choices(edge_case_ids, k=1 + n % 5) for n in range(3000)]
    decoded = tokenizer.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    for token_ids, text in zip(ids, decoded):
        assert text == reference.decode(token_ids or [2]), token_ids


def test_edge_case_rows_round_trip(spark):
    model = pieces.load_model(
        spark, f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    encoded_df = pieces.encode(
        make_documents_df(spark, make_edge_case_rows(), clashing=True), model
    )
    rows = pieces.decode(encoded_df, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        text = row.text or ""
        assert row.decoded == text.replace("▁", " ") and row.ids[-1] == 2
        assert (
            row.offsets[-2:] == [len(text.encode())] * 2
            and len(row.offsets) == len(row.ids) + 1
        )
    assert pieces.encode(make_documents_df(spark, []), model).collect() == []


def test_decode_handles_null_and_out_of_vocabulary_ids(spark):
    ids_df = spark.createDataFrame([(None,), ([None, 10**6],)], "ids array<int>")
    decoded_df = pieces.decode(ids_df, queries.load_default_tokenizer(spark))
    assert [row.decoded for row in decoded_df.collect()] == ["", " ⁇  ⁇ "]


def test_round_trip_query_matches_sentencepiece_on_sample_documents(spark, small):
    reference = SentencePieceProcessor(model_proto=build_model_bytes())
    expected = []
    for row in read_sample_rows(small):
        ids = reference.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, ids)), reference.decode(ids)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert sorted(queries.sentencepiece_round_trip(spark, small).collect()) == sorted(
        expected
    )
