"""Language identification with averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). The character
n-grams of each word are hashed into an embedding table, and the mean embedding of the whole text is
classified. The model is trained by stochastic gradient descent on a bounded sample. Part of the sample
is held out to calibrate the scores into probabilities and to choose the rejection threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import lengths_to_offsets, iter_text_chunks
from tablewright.llm.columns import get_unused_column_name
from tablewright.llm.execution import repartition_if_small, prepare_workers

UNDETERMINED = "und"

_NGRAM_SIZES = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Unicode has no letters beyond its first four planes.
_LETTER_CODE_POINT_LIMIT = 0x40000
_CHUNK_SIZE = 1 << 16
_CALIBRATION_SPLIT_DIVISOR = 5
_MIN_THRESHOLD = 0.5
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training. Inference always uses the full text.

    Attributes:
        examples_per_language: Caps the sample at this many distinct texts times the number of languages.
            Sampling is hash-based and stratified, so rare languages get as many examples as common ones.
        example_chars: Length of the passage extracted from each sampled text, at a hash-derived offset.
        max_languages: Maximum number of distinct labels. More raise an error, as they cannot be languages.
        precision: Target precision on accepted texts, used to choose the rejection threshold.
    """

    examples_per_language: int = 600
    example_chars: int = 1_000
    max_languages: int = 500
    hash_bits: int = 17
    dimensions: int = 16
    epochs: int = 4
    least_updates: int = 4_000
    learning_rate: float = 0.25
    precision: float = 0.97
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Its size is bounded by ``TrainingConfig``, so it is safe to broadcast."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = _MIN_THRESHOLD

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """The lookup table and output weights used for inference.

        The model is linear, so with few languages it is cheaper to average logits than embeddings.
        """
        if len(self.languages) < len(self.output):
            return self.embeddings @ self.output, np.eye(len(self.languages))
        return self.embeddings, self.output

    def logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated logits per language, and a mask of the texts that contain a letter."""
        table, output_weights = self._factors
        # The separator is long enough that no n-gram spans two texts.
        separator = " " * max(_NGRAM_SIZES)
        letters = _encode_letters(f" {separator.join(texts)}{separator}{separator}")
        offsets = lengths_to_offsets([len(text) + len(separator) for text in texts])
        sums = np.zeros((len(texts), table.shape[1]))
        counts = np.zeros(len(texts))
        for start in range(0, offsets[-1], _CHUNK_SIZE):
            stop = min(start + _CHUNK_SIZE, offsets[-1])
            buckets = _hash_ngrams(
                letters[start : stop + len(separator) - 1], len(table)
            )
            vectors = sum(table.take(row, axis=0) for row in buckets)
            subword_counts = sum((row > 0).view(np.uint8) for row in buckets)
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, stop)
            chunk_offsets = np.maximum(offsets[first:last] - start, 0)
            sums[first:last] += np.add.reduceat(vectors, chunk_offsets)
            counts[first:last] += np.add.reduceat(
                subword_counts, chunk_offsets, dtype=np.int32
            )
        return sums / np.maximum(counts, 1)[:, None] @ output_weights, counts > 0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, its calibrated probability ``score`` and the ``rejected`` flag for each text."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            logits, has_letter = self.logits([text or "" for text in texts.to_pylist()])
            label_ids[has_letter] = logits.argmax(axis=1)[has_letter]
            scores[has_letter] = _softmax(logits / self.temperature).max(axis=1)[
                has_letter
            ]
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, scores, scores <= self.threshold], fields=list(_PREDICTION_TYPE)
        )


def train(
    labelled_docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a classifier on a sample of the labelled rows whose text contains at least one letter.

    The sample is deduplicated and depends only on the texts and labels. If no rows qualify, the model
    has no languages and predicts ``und`` for every text.
    """
    df = labelled_docs.select(text_column, F.col(label_column).cast("string")).toDF(
        "text", "label"
    )
    df = df.filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    label_counts = dict(
        df.groupBy("label")
        .agg(F.count_distinct(F.xxhash64("text")))
        .take(config.max_languages + 1)
    )
    if len(label_counts) > config.max_languages:
        raise ValueError(f"{label_column} has more than {config.max_languages} values")
    if not label_counts:
        return fit([], config)

    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "text"), 1)
    label_size = F.map_from_arrays(
        F.lit(list(label_counts)), F.lit(list(label_counts.values()))
    )[F.col("label")]
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - config.example_chars, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    # Approximate the rank of each text's hash within its language.
    candidates = df.withColumn("rank", text_hash / 2.0**63 * label_size)
    candidates = candidates.filter(F.col("rank") < config.examples_per_language)
    passages = candidates.select(
        "rank",
        "label",
        F.substring("text", start, config.example_chars).alias("passage"),
    )
    sample = (
        passages.distinct()
        .orderBy("rank", "label")
        .take(config.examples_per_language * len(label_counts))
    )
    return fit([(row.passage, row.label) for row in sample], config)


def fit(
    examples: Sequence[tuple[str, str]], config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train and calibrate a model on in-memory (text, language) examples."""
    languages = tuple(sorted({language for _, language in examples}))
    train_set, calibration_set = [], []
    for label_id, language in enumerate(languages):
        for position, text in enumerate(
            (text for text, label in examples if label == language), 1
        ):
            (
                train_set if position % _CALIBRATION_SPLIT_DIVISOR else calibration_set
            ).append((text, label_id))
    rng = np.random.default_rng(config.seed)
    model = LanguageModel(languages, *_fit_sgd(train_set, len(languages), config, rng))
    return _calibrate_model(model, calibration_set, config.precision, rng)


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` columns. Only small inputs are shuffled.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Any other text
    gets the most likely trained language, with ties broken alphabetically, and is rejected unless its
    score exceeds the model's threshold. Long texts are not truncated, duplicate rows get the same
    prediction, and empty input returns no rows.
    """
    temp_column = get_unused_column_name(docs, "_language")
    predictions = _with_prediction(docs, model, text_column, temp_column)
    return predictions.withColumns(
        {field.name: F.col(temp_column)[field.name] for field in _PREDICTION_TYPE}
    ).drop(temp_column)


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``with_language`` does not reject, with all columns unchanged."""
    temp_column = get_unused_column_name(docs, "_language")
    return (
        _with_prediction(docs, model, text_column, temp_column)
        .filter(~F.col(temp_column)["rejected"])
        .drop(temp_column)
    )


def _with_prediction(
    docs: DataFrame, model: LanguageModel, text_column: str, output_column: str
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(chunk)
                for chunk in iter_text_chunks(texts, 16 * _CHUNK_SIZE)
            ]
        )

    return repartition_if_small(docs).withColumn(
        output_column, predict(F.make_valid_utf8(text_column))
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to their lowercase code points and everything else to 0."""
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ],
        np.uint32,
    )


def _encode_letters(text: str) -> np.ndarray:
    return _build_letter_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def _hash_ngrams(letters: np.ndarray, table_size: int) -> list[np.ndarray]:
    """For each n-gram size, return the hash bucket of the subword starting at each position, or 0 if none.

    A subword is a run of letters, optionally including a word boundary on either side.
    """
    num_positions = len(letters) - max(_NGRAM_SIZES) + 1
    is_letter = letters > 0
    hashes = letters[:num_positions] + np.uint32(1)
    interior_is_letters = np.ones(num_positions, bool)
    buckets = []
    for size in range(2, max(_NGRAM_SIZES) + 1):
        hashes = hashes * _HASH_MULTIPLIER
        hashes = (hashes ^ (hashes >> 15)) + letters[
            size - 1 : size - 1 + num_positions
        ]
        is_subword = (
            interior_is_letters
            if size > 2
            else is_letter[:num_positions] | is_letter[1 : 1 + num_positions]
        )
        if size in _NGRAM_SIZES:
            bucket = (hashes * _HASH_MULTIPLIER) >> (33 - table_size.bit_length())
            buckets.append(np.maximum(bucket, 1) * is_subword)
        interior_is_letters = (
            interior_is_letters & is_letter[size - 1 : size - 1 + num_positions]
        )
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_slice(length: int, rng: np.random.Generator) -> slice:
    """Return a random slice of log-uniform length, so that the model sees both short and long texts."""
    size = min(length, int(8 * max(length / 8, 1) ** rng.random()))
    start = int(rng.random() * (length - size + 1))
    return slice(start, start + size)


def _fit_sgd(
    examples: Sequence[tuple[str, int]],
    num_languages: int,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the embeddings and output weights. Unseen subwords keep a zero embedding."""
    embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, num_languages)
    ).astype(np.float32)
    hashed_examples = []
    for text, label_id in examples:
        buckets = np.column_stack(
            _hash_ngrams(
                _encode_letters(f" {text}{' ' * max(_NGRAM_SIZES)}"), len(embeddings)
            )
        ).ravel()
        if buckets.any():
            hashed_examples.append((buckets[buckets > 0], label_id))
    num_steps = (
        max(config.epochs * len(hashed_examples), config.least_updates)
        if hashed_examples
        else 0
    )
    for step in range(num_steps):
        if step % len(hashed_examples) == 0:
            rng.shuffle(hashed_examples)
        buckets, label_id = hashed_examples[step % len(hashed_examples)]
        indices, counts = np.unique(
            buckets[_sample_slice(len(buckets), rng)], return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        mean_embedding = frequencies @ embeddings[indices]
        error = _softmax(mean_embedding @ output_weights)
        error[label_id] -= 1
        error *= config.learning_rate * (1 - step / num_steps)
        # Normalize each update by the squared norm of its layer's input, so long and short texts have equal weight.
        embeddings[indices] -= np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(
            mean_embedding / (1 + mean_embedding @ mean_embedding), error
        )
    return embeddings, output_weights


def _calibrate_model(
    model: LanguageModel,
    examples: Sequence[tuple[str, int]],
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Choose the temperature that minimizes log loss, then the lowest threshold that achieves ``precision``."""
    if not examples:
        return model
    examples = [
        *examples,
        *(
            (text[_sample_slice(len(text), rng)], label_id)
            for text, label_id in examples
        ),
    ]
    logits, has_letter = model.logits([text for text, _ in examples])
    logits, labels = (
        logits[has_letter],
        np.array([label_id for _, label_id in examples])[has_letter],
    )

    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    temperature = float(min(np.geomspace(0.5, 16, 51), key=log_loss))
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores)
    meets_precision = np.cumsum(
        logits.argmax(axis=1)[order] == labels[order]
    ) >= precision * np.arange(1, len(order) + 1)
    rejected_idx = order[np.flatnonzero(meets_precision).max(initial=-1) + 1 :]
    return replace(
        model,
        temperature=temperature,
        threshold=float(scores[rejected_idx].max(initial=_MIN_THRESHOLD)),
    )
