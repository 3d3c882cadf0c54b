"""Tokenizer tests that compare token IDs against the reference SentencePiece library."""

from __future__ import annotations

import os
import random
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablewright.llm import jobs, trie_viterbi
from tablewright.llm.sentence_pieces import (
    DEFAULT_MODEL,
    Tokenizer,
    with_decoded_text,
    with_token_ids,
)
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import create_df

TEXTS = st.lists(
    st.text(" ▁\n\taeinrst=é梦🙂", max_size=40) | st.text(max_size=20), max_size=12
)


@pytest.fixture(scope="module")
def bpe() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


def small_unigram_model() -> bytes:
    """Build a synthetic unigram model with no byte pieces and a normalizer that collapses whitespace."""
    model, rng = ModelProto(), random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("aeinrst", k=rng.randint(1, 3)))
        for _ in range(400)
    }
    for piece in sorted(pieces - {"t"} | {"▁"}):
        model.pieces.add(piece=piece, score=-rng.randint(64, 640) / 64)
    return model.SerializeToString()


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def both(request) -> tuple[Tokenizer, SentencePieceProcessor]:
    model = (
        request.getfixturevalue("bpe")
        if request.param == "bpe"
        else small_unigram_model()
    )
    return Tokenizer(model), SentencePieceProcessor(model_proto=model)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference(both, texts):
    tokenizer, reference = both
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_sample_documents_round_trip(spark, sample_data, bpe):
    data_dir = sample_data / "sf0.001"
    reference = SentencePieceProcessor(model_proto=bpe)
    tokenized_df = jobs.tokenize_documents(spark, str(data_dir)).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    assert all(
        row.round_trip and row.token_ids == reference.encode(row.text)
        for row in tokenized_df.collect()
    )


def test_tokenizes_edge_case_rows(spark, bpe):
    texts = [
        None,
        "",
        " ",
        " " * 70 + "x",
        "twice",
        "twice",
        "ab" * 30_000,
        "long text " * 100_000,
    ]
    docs_df = create_df(
        spark, [(None, text) for text in texts], DOCUMENT_SCHEMA
    ).withColumn("token_ids", F.lit("mine"))
    rows = with_decoded_text(with_token_ids(docs_df)).collect()
    reference = SentencePieceProcessor(model_proto=bpe)
    assert len(rows) == len(texts)
    assert all(
        row.token_ids == reference.encode(row.text or "")
        and row.decoded == (row.text or "")
        for row in rows
    )
    assert with_decoded_text(with_token_ids(docs_df.limit(0))).collect() == []


def test_encodes_long_texts_without_spaces(both):
    tokenizer, reference = both
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=5_000))
        for alphabet in ("的一是不了人我在。", "aeinrst,.\n=019")
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(max_examples=150, deadline=None, database=None)
@given(
    runs=st.lists(
        st.tuples(st.text(" -=aenstéʬ梦", min_size=1, max_size=3), st.integers(1, 40)),
        max_size=5,
    )
)
@pytest.mark.parametrize("section", [1, 7, 33])
def test_section_boundaries_do_not_affect_long_word_encoding(both, section, runs):
    tokenizer, reference = both
    text = "".join(pattern * count for pattern, count in runs)
    with patch.object(trie_viterbi, "_CHARACTERS_PER_SECTION", section):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [
            reference.encode(text)
        ]


def test_encodes_million_character_runs_without_split_points(bpe):
    texts = [
        "a" * 1_000_001,
        "x" + "-" * 1_000_000,
        "".join(random.Random(0).choices("aeinrst", k=1_000_000)),
    ]
    assert Tokenizer(bpe).encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=bpe
    ).encode(texts)


def test_decodes_special_and_invalid_token_ids(bpe):
    bos_id = 1
    eos_id = 2
    invalid_byte_id = 3 + 0xFF
    word_id = SentencePieceProcessor(model_proto=bpe).piece_to_id("▁the")
    token_ids = pa.array(
        [
            None,
            [],
            [bos_id, word_id, word_id, eos_id],
            [invalid_byte_id],
            [word_id, None, -1, 10**6],
        ],
        pa.list_(pa.int32()),
    )
    assert Tokenizer(bpe).decode(token_ids).to_pylist() == [
        "",
        "",
        "the the",
        "�",
        "the" + " ⁇ " * 3,
    ]
