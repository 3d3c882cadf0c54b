from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, language_id
from tests.llm.corpora import DOCUMENT_SCHEMA, SYLLABLES, generate_text
from tests.support import collect_counter, create_df, collect_dict

EXAMPLES = [
    (generate_text(seed, 30, language), language)
    for language in SYLLABLES
    for seed in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "dd"), ("12 34", "dd"), (generate_text(0, 9), None)]
    return language_id.train(
        create_df(
            spark,
            EXAMPLES + EXAMPLES[:1] * 500 + invalid_examples,
            "text string, lang string",
        )
    )


def test_held_out_documents_are_identified_and_accepted(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    predictions = jobs.identify_languages(spark, str(data_dir)).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    held_out = predictions.where("held_out AND n_chars > 100").toPandas()
    assert len(held_out) > 250
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert held_out.rejected.mean() <= 0.01


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        f"{generate_text(1, 2_000, 'aa')} {generate_text(2, 100_000, 'cc')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 🙂"),
        (4, generate_text(99, 8, "bb").upper()),
        (5, mixed_language_text),
    ]
    rows += [(None, generate_text(98, 8))]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["_language", "score"], F.lit("mine"))
    )
    high_confidence = pytest.approx(1, abs=0.05)
    assert model.languages == ("aa", "bb", "cc")
    assert collect_dict(
        language_id.with_language(docs, model),
        "doc_id",
        "lang_pred",
        "score",
        "rejected",
    ) == {
        **dict.fromkeys([1, 2, 3], ("und", 0, True)),
        4: ("bb", high_confidence, False),
        5: ("cc", high_confidence, False),
        None: ("aa", high_confidence, False),
    }
    accepted_df = language_id.drop_rejected(docs.union(docs), model)
    assert accepted_df.columns == docs.columns
    assert collect_counter(accepted_df, "doc_id", "score") == Counter(
        {(4, "mine"): 2, (5, "mine"): 2, (None, "mine"): 2}
    )


def test_unknown_script_is_assigned_known_language_but_rejected(model):
    (prediction,) = model.predict(
        pa.array(["αυτή η πρόταση γράφτηκε μόνο για τη δοκιμή"])
    ).to_pylist()
    assert prediction["lang_pred"] in model.languages
    assert prediction["rejected"]


def test_predictions_are_independent_of_batching(model):
    texts = ["ka", generate_text(3, 20_000, "bb"), "", "ж", generate_text(4, 5)]
    unbatched_logits = np.concatenate([model.logits([text])[0] for text in texts])
    assert model.logits(texts)[0] == pytest.approx(unbatched_logits, abs=1e-2)


def test_indistinguishable_languages_get_low_confidence_and_are_rejected():
    ambiguous_examples = [
        (generate_text(seed, 30), "ab"[seed % 2]) for seed in range(400)
    ]
    model = language_id.fit(
        ambiguous_examples
        + [(generate_text(seed, 30, "cc"), "c") for seed in range(200)]
    )
    predictions = model.predict(
        pa.array([generate_text(seed, 30) for seed in range(1_000, 1_100)])
    )
    assert predictions.field("score").to_numpy().mean() < 0.65
    assert sum(predictions.field("rejected").to_pylist()) > 90
    assert not model.predict(pa.array([generate_text(1_000, 30, "cc")]))[0][
        "rejected"
    ].as_py()


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [], "text string, lang string")
    untrained_model = language_id.train(empty_df)
    assert language_id.with_language(empty_df, untrained_model).collect() == []
    assert untrained_model.predict(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "und", "score": 0, "rejected": True}
    ]
