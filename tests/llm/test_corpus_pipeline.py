from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.sentence_pieces import with_decoded_text
from tests.llm.corpora import replace_words, generate_text
from tests.support import collect_counter, create_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SCHEMA = "doc_id bigint, text string, lang string, source string"
CLEAN_ROWS = [
    (n, generate_text(n, 100, language), language, "big" if n else None)
    for n, language in enumerate(["aa", "bb"] * 10)
]


def test_each_stage_produces_expected_output(spark, tmp_path):
    no_language_rows = [
        (30, None, "aa", "big"),
        (31, "", None, None),
        (32, "1234 5678", "bb", "big"),
    ]
    duplicates = [
        CLEAN_ROWS[1],
        (40, CLEAN_ROWS[2][1].replace(" ", "", 1), None, "big"),
    ]
    near_duplicates = [
        (50, replace_words(CLEAN_ROWS[3][1], [7], "x"), "bb", None),
        (None, replace_words(CLEAN_ROWS[4][1], [9], "x"), "aa", "big"),
    ]
    docs = create_df(
        spark, CLEAN_ROWS + no_language_rows + duplicates + near_duplicates, SCHEMA
    )
    docs = docs.withColumns(
        dict.fromkeys(["score", "kept", "_key", "copies", "token_ids"], F.lit("mine"))
    )

    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        outputs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(output.columns == docs.columns for output in outputs[:-1])

    language_filtered, exact_deduped, near_deduped, mixed = (
        collect_counter(output, "doc_id", "text") for output in outputs[1:-1]
    )
    assert language_filtered == Counter(
        row[:2] for row in CLEAN_ROWS + duplicates + near_duplicates
    )
    assert exact_deduped == Counter(row[:2] for row in CLEAN_ROWS + near_duplicates)
    assert near_deduped == Counter(row[:2] for row in CLEAN_ROWS)
    assert (mixed[CLEAN_ROWS[0][:2]], mixed.total(), len(mixed)) == (3, 20, 18)
    assert collect_counter(with_decoded_text(outputs[-1]), "doc_id", "decoded") == mixed


def test_handles_empty_corpus(spark, tmp_path):
    create_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens.columns, tokens.collect()) == (
        ["doc_id", "lang", "source", "token_ids", "n_tokens"],
        [],
    )
