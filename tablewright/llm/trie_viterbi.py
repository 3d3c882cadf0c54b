"""Batched Viterbi segmentation that shares forward scores between words with a common prefix.

Sorting the words puts their trie in depth-first order. A node's forward score depends only on its
ancestors, so it is computed once for all words with that prefix. The traversal is split into segments
that advance in lockstep, so each step is a single vectorized operation.

A unigram model selects the path with the highest total score. A BPE model selects the result of its merges,
which is the only path on which every adjacent pair of pieces is reproduced when encoded in isolation
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The same search finds that path
when all other transitions are disallowed, so both model types produce the same ids as SentencePiece.
Since BPE only constrains adjacent pairs, very long words are searched in sections and repaired at the boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    is_run_start,
    iter_text_chunks,
)

_CHARACTERS_PER_SEGMENT = 768
_CHARACTERS_PER_SECTION = 2_048
_SECTION_BATCH_BYTES = 1 << 19
_NUM_CODE_POINTS = 0x110000
_UNKNOWN_PENALTY = 10.0
# Use a prime size so that id pairs hash evenly across the cache.
_PAIR_CACHE_SIZE = 2_097_143


class WordTrie:
    """A trie of sorted, distinct, non-empty words. Node 0 is the root, and the rest are in depth-first order.

    Attributes:
        characters: The code point on each node's incoming edge.
        steps: Each node's zero-based position within its traversal segment.
        leaves: The terminal node of each word.
    """

    def __init__(self, sorted_words: pa.Array):
        code_points = np.frombuffer(
            to_byte_buffer(sorted_words)[0].tobytes().decode().encode("utf-32-le"),
            np.int32,
        )
        lengths = pc.utf8_length(sorted_words.cast(pa.string())).to_numpy()
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(len(code_points))
        word_starts = np.repeat(offsets[:-1], lengths)

        # Each word branches from the previous word at their first mismatch. Each segment starts at the root.
        prev_lengths = np.roll(lengths, 1)
        is_segment_start = is_run_start(offsets[:-1] // _CHARACTERS_PER_SEGMENT)
        prev_lengths[is_segment_start] = 0
        prev_lengths = np.repeat(prev_lengths, lengths)
        is_mismatch = (positions - word_starts >= prev_lengths) | (
            code_points != code_points[positions - prev_lengths]
        )
        node_positions = np.flatnonzero(
            np.maximum.accumulate(positions * is_mismatch) >= word_starts
        )

        self.characters = np.append(0, code_points[node_positions])
        self.leaves = np.searchsorted(node_positions, offsets[1:])
        segment_starts = np.searchsorted(node_positions, offsets[:-1][is_segment_start])
        segment_sizes = np.diff(segment_starts, append=len(node_positions))
        self.steps = np.append(
            0, np.arange(len(node_positions)) - np.repeat(segment_starts, segment_sizes)
        )
        # A node's parent is the nearest preceding node one level up.
        num_nodes = len(node_positions) + 1
        depth_keys = np.sort(
            np.append(0, node_positions - word_starts[node_positions] + 1) * num_nodes
            + np.arange(num_nodes)
        )
        self.parents = np.zeros(num_nodes, np.int64)
        self.parents[depth_keys[1:] % num_nodes] = (
            depth_keys[np.searchsorted(depth_keys, depth_keys[1:] - num_nodes) - 1]
            % num_nodes
        )


class Segmenter:
    """Segments words into pieces from the vocabulary ``ids``, given a score for each id."""

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], follows_merges: bool
    ):
        self._texts = {piece_id: text for text, piece_id in ids.items()}
        self._priorities = {text: -scores[piece_id] for text, piece_id in ids.items()}
        # The last score is for out-of-vocabulary characters.
        self._scores = np.append(
            scores, -max(self._priorities.values()) - _UNKNOWN_PENALTY
        )
        self._follows_merges = follows_merges
        self._judged_pairs = np.full(_PAIR_CACHE_SIZE if follows_merges else 0, -1)
        self._stays_apart = lru_cache(1 << 16)(self._survives_merges)
        self._seam_path = lru_cache(1 << 9)(lambda text: self._paths([text])[text])

        # Build a separate trie of the reversed pieces. Edge n leads to node n + 1.
        edges: dict[int, int] = {}
        piece_by_node = {}
        for text, piece_id in ids.items():
            if not follows_merges or self._merged(text) == [text]:
                node = 0
                for character in reversed(text):
                    node = edges.setdefault(
                        node * _NUM_CODE_POINTS + ord(character), len(edges) + 1
                    )
                piece_by_node[node] = piece_id
        self._endings = pd.Index(list(edges))
        self._piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )

    def segment(self, sorted_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids and word offsets. An out-of-vocabulary code point c is encoded as ``~c``."""
        words = sorted_words.cast(pa.string())
        section_size = _CHARACTERS_PER_SECTION
        if (
            not self._follows_merges
            or pc.max(pc.utf8_length(words)).as_py() <= section_size
        ):
            return self._search(WordTrie(words))
        sections = [
            [
                word[start : start + section_size]
                for start in range(0, len(word), section_size)
            ]
            for word in words.to_pylist()
        ]
        section_paths = self._paths(chain.from_iterable(sections))
        word_paths = [
            self._join([section_paths[section] for section in word_sections])
            for word_sections in sections
        ]
        return np.fromiter(
            chain.from_iterable(word_paths), np.int64
        ), lengths_to_offsets([len(path) for path in word_paths])

    def _paths(self, words: Iterable[str]) -> dict[str, list[int]]:
        paths = {}
        for chunk in iter_text_chunks(
            pa.array(sorted(set(words))), _SECTION_BATCH_BYTES
        ):
            pieces, offsets = self._search(WordTrie(chunk))
            paths.update(
                zip(
                    chunk.to_pylist(),
                    (pieces[start:stop].tolist() for start, stop in pairwise(offsets)),
                )
            )
        return paths

    def _join(self, section_paths: Sequence[list[int]]) -> list[int]:
        """Combine the paths of a word's sections into a single path.

        A growing window around each boundary is re-segmented until its first and last pieces are unchanged.
        Every adjacent pair then occurs on some valid BPE path, so the combined path is also valid.
        """
        word_path = list(section_paths[0])
        for path in section_paths[1:]:
            radius = 4
            while True:
                left, right = word_path[-radius:], path[:radius]
                boundary_path = self._seam_path(
                    "".join(
                        self._texts.get(piece) or chr(~piece) for piece in left + right
                    )
                )
                if (radius >= len(word_path) or boundary_path[0] == left[0]) and (
                    radius >= len(path) or boundary_path[-1] == right[-1]
                ):
                    break
                radius *= 4
            word_path[-radius:] = boundary_path + path[radius:]
        return word_path

    def _search(self, trie: WordTrie) -> tuple[np.ndarray, np.ndarray]:
        sources, targets, pieces = self._lattice(trie)
        edge_scores = self._scores[np.maximum(pieces, -1)]
        forward_scores = np.append(0, np.full(len(trie.parents) - 1, -np.inf))
        # For the best path to each node, track its last piece, the node before that piece, and its piece count.
        last_pieces = np.full(len(forward_scores), -1)
        backpointers, path_lengths = np.zeros((2, len(forward_scores)), np.int64)
        for start, stop in pairwise(
            lengths_to_offsets(np.bincount(trie.steps[targets])).tolist()
        ):
            edges = np.arange(start, stop)
            if self._follows_merges:
                edges = edges[
                    self._may_follow(
                        last_pieces[sources[start:stop]], pieces[start:stop]
                    )
                ]
            step_targets = targets[edges]
            path_scores = forward_scores[sources[edges]] + edge_scores[edges]
            np.maximum.at(forward_scores, step_targets, path_scores)
            # Longer pieces come later, so they win ties.
            best_edges = edges[path_scores == forward_scores[step_targets]]
            step_targets = targets[best_edges]
            step_sources = sources[best_edges]
            (
                last_pieces[step_targets],
                backpointers[step_targets],
                path_lengths[step_targets],
            ) = (pieces[best_edges], step_sources, path_lengths[step_sources] + 1)

        offsets = lengths_to_offsets(path_lengths[trie.leaves])
        path = np.empty(offsets[-1], np.int64)
        nodes = trie.leaves
        positions = offsets[1:] - 1
        while len(nodes):
            path[positions], nodes = last_pieces[nodes], backpointers[nodes]
            nodes, positions = nodes[nodes > 0], positions[nodes > 0] - 1
        return path, offsets

    def _lattice(self, trie: WordTrie) -> tuple[np.ndarray, ...]:
        """Return the source node, target node and piece id of every lattice edge, in traversal order."""
        targets = cursors = np.arange(1, len(trie.parents))
        suffix_nodes = np.zeros(len(targets), np.int64)
        edges_by_length = []
        while len(targets):
            suffix_nodes = (
                self._endings.get_indexer(
                    suffix_nodes * _NUM_CODE_POINTS + trie.characters[cursors]
                )
                + 1
            )
            cursors = trie.parents[cursors]
            pieces = self._piece_at[suffix_nodes]
            if edges_by_length:
                full_matches = np.flatnonzero(pieces >= 0)
                edges_by_length.append(
                    (cursors[full_matches], targets[full_matches], pieces[full_matches])
                )
            else:
                edges_by_length.append(
                    (
                        cursors,
                        targets,
                        np.where(pieces >= 0, pieces, ~trie.characters[targets]),
                    )
                )
            active = np.flatnonzero((suffix_nodes > 0) & (cursors > 0))
            targets = targets[active]
            cursors = cursors[active]
            suffix_nodes = suffix_nodes[active]
        sources, targets, pieces = map(
            np.concatenate, zip(*edges_by_length, strict=True)
        )
        order = np.argsort(
            trie.steps.astype(np.min_scalar_type(trie.steps.max()))[targets],
            kind="stable",
        )
        return sources[order], targets[order], pieces[order]

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent under BPE.

        Pairs are cached in a fixed-size table, with the result in each entry's lowest bit.
        """
        pair_keys = (left * len(self._scores) + right + 1) * (
            (left >= 0) & (right >= 0)
        )
        cache_entries = self._judged_pairs[pair_keys % _PAIR_CACHE_SIZE]
        if len(misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
            cache_entries[misses] = [
                2 * key + (not key or self._stays_apart(key - 1))
                for key in pair_keys[misses].tolist()
            ]
            self._judged_pairs[pair_keys[misses] % _PAIR_CACHE_SIZE] = cache_entries[
                misses
            ]
        return cache_entries & 1 == 1

    def _survives_merges(self, packed_pair: int) -> bool:
        texts = [
            self._texts[piece_id] for piece_id in divmod(packed_pair, len(self._scores))
        ]
        return self._merged("".join(texts)) == texts

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges, highest score first and leftmost on ties, until no adjacent pair forms a piece."""
        symbols = list(text)
        while len(symbols) > 1:
            priorities = [
                self._priorities.get(first + second, np.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_priority := min(priorities)) == np.inf:
                break
            merge_index = priorities.index(best_priority)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols
