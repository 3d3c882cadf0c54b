"""SentencePiece encoding and decoding of full texts.

Each batch is pre-tokenized into words, each including its leading spaces. Words are also split at
boundaries that no piece can span, such as at most punctuation and in scripts without spaces. The words are
deduplicated and segmented by the search in ``trie_viterbi``, and their ids are reassembled in text order.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablewright import files
from tablewright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    iter_text_chunks,
)
from tablewright.llm.columns import get_unused_column_name
from tablewright.llm.execution import repartition_if_small, prepare_workers
from tablewright.llm.trie_viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

_PieceType = ModelProto.SentencePiece
_WORD_BOUNDARY_MARKER = "▁"
# Bytes that can start a UTF-8 character.
_UTF8_LEAD_BYTES = [*range(0x80), *range(0xC0, 0x100)]
_ENCODE_BATCH_BYTES = 6 << 20
_TRIE_BYTES = 2 << 20
_DECODE_BATCH_ROWS = 512
_EMPTY_ID_LISTS = pa.array([], pa.list_(pa.int32()))


def with_token_ids(
    docs: DataFrame,
    model_path: str | None = None,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text, without a shuffle and without BOS or EOS tokens.

    Null and empty texts produce an empty list. Out-of-vocabulary characters fall back to byte pieces, or to
    the unknown piece if the model has none. Score ties go to the path with the longer last piece.
    Duplicate rows get the same ids, and empty input returns no rows.

    Args:
        model_path: Path to a unigram or BPE model on any file system that Spark can read. Defaults to
            ``piece_bpe_32k.model`` in the local directory set by ``TOKENIZER_DIR``.
    """
    model = _broadcast_model(docs, model_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_tokenizer(model.value).encode, _split_batches(batches))

    return repartition_if_small(docs).withColumn(
        output_column, encode(F.make_valid_utf8(text_column))
    )


def with_decoded_text(
    df: DataFrame,
    model_path: str | None = None,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each token id list. Null and empty lists decode to an empty string.

    This inverts ``with_token_ids`` for any text that the model's normalizer leaves unchanged, except that
    SentencePiece treats its word boundary marker, U+2581, as a space. Invalid UTF-8 bytes become U+FFFD,
    control pieces are dropped, and null or out-of-vocabulary ids decode as the unknown piece.
    """
    model = _broadcast_model(df, model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_tokenizer(model.value).decode(ids)

    return df.withColumn(output_column, decode(ids_column))


def with_round_trip(
    docs: DataFrame, model_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass, as ``with_token_ids`` and ``with_decoded_text`` would.

    Chaining those two functions would make Spark encode every text twice.
    """
    model = _broadcast_model(docs, model_path)
    result_column = get_unused_column_name(docs, "_round_trip")

    @F.arrow_udf("token_ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _get_tokenizer(model.value)
        for ids in map(tokenizer.encode, _split_batches(batches)):
            yield pa.StructArray.from_arrays(
                [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
            )

    result_df = repartition_if_small(docs).withColumn(
        result_column, encode_and_decode(F.make_valid_utf8(text_column))
    )
    return result_df.withColumns(
        {field: F.col(result_column)[field] for field in ("token_ids", "decoded")}
    ).drop(result_column)


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split large batches into chunks, since token ids use more memory than the input text."""
    for texts in batches:
        yield from iter_text_chunks(texts, _ENCODE_BATCH_BYTES)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation indefinitely.
        pa.default_memory_pool().release_unused()


def _broadcast_model(df: DataFrame, path: str | None) -> Broadcast[bytes]:
    spark = df.sparkSession
    prepare_workers(spark)
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return spark.sparkContext.broadcast(files.read_bytes(spark, path))


@lru_cache(maxsize=2)
def _get_tokenizer(model: bytes) -> Tokenizer:
    return Tokenizer(model)


def _build_safe_split_table(pieces: Iterable[str], has_byte_pieces: bool) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that can be split without changing any text's token ids."""
    is_safe_split = np.zeros((256, 256), bool)
    # Without byte fallback, a run of unknown characters is one piece, and only a space is guaranteed to end it.
    is_safe_split[:, _UTF8_LEAD_BYTES if has_byte_pieces else ord(" ")] = True
    for piece in pieces:
        for pair in pairwise(piece.encode()):
            is_safe_split[pair] = False
    return is_safe_split


class Tokenizer:
    """Encodes and decodes batches of texts with one serialized SentencePiece model."""

    def __init__(self, serialized_model: bytes):
        model = ModelProto.FromString(serialized_model)
        trainer_spec = model.trainer_spec
        self._normalizer = model.normalizer_spec
        self._texts = [
            piece.piece.replace(_WORD_BOUNDARY_MARKER, " ") for piece in model.pieces
        ]
        piece_types = [piece.type for piece in model.pieces]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(self._texts)
            if piece_types[piece_id] == _PieceType.NORMAL
        }
        if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if {_PieceType.USER_DEFINED, _PieceType.UNUSED} & set(piece_types) or any(
            " " in text.lstrip(" ") for text in vocab
        ):
            raise ValueError(
                "models with user-defined or unused pieces, or pieces across words, are not supported"
            )

        scores = [piece.score for piece in model.pieces]
        self._segmenter = Segmenter(
            vocab, scores, follows_merges=trainer_spec.model_type == TrainerSpec.BPE
        )
        self._unknown = piece_types.index(_PieceType.UNKNOWN)
        self._byte_ids = {
            int(self._texts[i][1:-1], 16): i
            for i, piece_type in enumerate(piece_types)
            if piece_type == _PieceType.BYTE
        }
        self._parts_words = _build_safe_split_table(
            vocab, has_byte_pieces=bool(self._byte_ids)
        )
        has_normalization_rules = (
            self._normalizer.precompiled_charsmap
            or self._normalizer.remove_extra_whitespaces
        )
        self._rules = (
            SentencePieceProcessor(model_proto=serialized_model)
            if has_normalization_rules
            else None
        )

        surfaces = [
            text.encode() if piece_type == _PieceType.NORMAL else b""
            for text, piece_type in zip(self._texts, piece_types)
        ]
        surfaces[self._unknown] = trainer_spec.unk_surface.encode()
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._controls = {
            piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _PieceType.CONTROL
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        buffer, text_offsets = to_byte_buffer(self._normalize(pc.fill_null(texts, "")))
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[1:-1] = self._parts_words[buffer[:-1], buffer[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(buffer, word_offsets).dictionary_encode()

        order = pc.sort_indices(words.dictionary).to_numpy()
        word_chunks = iter_text_chunks(words.dictionary.take(order), _TRIE_BYTES)
        encoded = pa.concat_arrays(
            [_EMPTY_ID_LISTS, *map(self._encode_words, word_chunks)]
        )
        ids_per_word = encoded.take(np.argsort(order)[words.indices.to_numpy()])
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(first_word_indices), ids_per_word.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        chunks = (
            id_lists[start : start + _DECODE_BATCH_ROWS]
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS)
        )
        return pa.concat_arrays(
            [pa.array([], pa.string()), *map(self._decode_lists, chunks)]
        )

    def _decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._texts)), ids, self._unknown)
        buffer, piece_offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise(
            lengths_to_offsets(
                pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
            )
        ):
            byte_start = piece_offsets[start] + self._leading_marks(ids[start:end])
            texts.append(
                str(buffer[byte_start : piece_offsets[end]].data, "utf-8", "replace")
            )
        return pa.array(texts, pa.string())

    def _encode_words(self, sorted_words: pa.Array) -> pa.ListArray:
        """Encode each word. Out-of-vocabulary characters use byte fallback if available, else one unknown id per run."""
        pieces, offsets = self._segmenter.segment(sorted_words)
        oov_indices = np.flatnonzero(pieces < 0)
        if self._byte_ids:
            fallback_ids = [
                [self._byte_ids[byte] for byte in chr(~code).encode()]
                for code in pieces[oov_indices].tolist()
            ]
        else:
            starts_oov_run = (pieces[oov_indices - 1] >= 0) | np.isin(
                oov_indices, offsets
            )
            fallback_ids = [
                [self._unknown] if is_start else []
                for is_start in starts_oov_run.tolist()
            ]
        id_counts = np.ones(len(pieces), np.int64)
        id_counts[oov_indices] = list(map(len, fallback_ids))
        ids = np.repeat(pieces, id_counts).astype(np.int32)
        ids[ids < 0] = list(chain.from_iterable(fallback_ids))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(id_counts)[offsets].astype(np.int32), ids
        )

    def _leading_marks(self, ids: np.ndarray) -> int:
        """Count the leading word boundary markers to strip from the decoded text."""
        collapses_whitespace = self._normalizer.remove_extra_whitespaces
        num_markers = 0
        if collapses_whitespace or self._normalizer.add_dummy_prefix:
            for text in (
                self._texts[piece_id]
                for piece_id in ids
                if piece_id not in self._controls
            ):
                num_markers += text.startswith(" ")
                if text != " " or not collapses_whitespace:
                    break
        return num_markers

    def _normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization and replace word boundary markers with spaces."""
        if self._rules:
            texts = pa.array(
                [self._rules.normalize(text) for text in texts.to_pylist()], pa.string()
            )
        elif self._normalizer.add_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _WORD_BOUNDARY_MARKER, " ")
