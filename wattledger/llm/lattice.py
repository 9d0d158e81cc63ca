"""A lattice of all segmentations of words into the pieces of a subword vocabulary."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wattledger.llm.common.arrays import get_bytes_and_offsets, offsets_to_row_indices

# The end-of-text token. Its piece is the empty byte string and comes first in every model.
END_TOKEN_ID = 0
# Prior probability of the end token.
_END_PROBABILITY = 0.001


@dataclass(frozen=True)
class UnigramModel:
    """A model that samples byte strings independently until ``END_TOKEN_ID``. Every word begins with a space."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> UnigramModel:
        """Normalize piece weights. Missing single bytes get the minimum weight, so any word can be segmented."""
        weights = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
            | weights
        )
        probabilities = np.array(list(weights.values())) / sum(weights.values())
        return cls(
            (b"", *weights),
            np.log([_END_PROBABILITY, *(probabilities * (1 - _END_PROBABILITY))]),
        )

    @classmethod
    def from_sentencepiece(cls, model_path: Path | str) -> UnigramModel:
        """Load pieces and scores from a SentencePiece model, merging pieces with identical bytes.

        A unigram vocabulary's scores are log probabilities. A BPE vocabulary's scores are negative ranks, which are
        converted to weights using Zipf's law.
        """
        vocabulary = SentencePieceProcessor(model_file=str(model_path))
        special_checks = (
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_unused,
            vocabulary.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(vocabulary))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(vocabulary.get_score(regular_ids))
        are_ranks = np.array_equal(scores, scores.round())
        raw_weights = (
            1 / (10 + np.minimum(-scores, len(vocabulary)))
            if are_ranks
            else np.exp(scores)
        )
        weights = defaultdict(float)
        for piece, weight in zip(vocabulary.id_to_piece(regular_ids), raw_weights):
            weights[piece.replace("▁", " ").encode()] += weight
        return cls.from_weights(dict(weights))


@dataclass(frozen=True)
class Trie:
    """A prefix tree of pieces. Node ``i + 1`` is the child of ``parents[i]`` via ``last_bytes[i]``; the root is 0."""

    parents: np.ndarray
    last_bytes: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: tuple[bytes, ...]) -> Trie:
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        piece_at = np.full(len(nodes), -1, np.int32)
        piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        parents = np.array([nodes[prefix[:-1]] for prefix in prefixes[1:]], np.int32)
        return cls(
            parents,
            np.array([prefix[-1] for prefix in prefixes[1:]], np.uint8),
            piece_at,
        )

    def find(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece ID of every match in ``data``. A match at ``i`` ends by ``limits[i]``."""
        children = np.zeros(
            (len(self.piece_at), 256), np.min_scalar_type(len(self.piece_at))
        )
        children[self.parents, self.last_bytes] = np.arange(1, len(self.piece_at))
        starts = ends = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), children.dtype)
        matches = []
        while len(starts):
            nodes = children[nodes, data[ends]]
            ends = ends + 1
            piece_ids = self.piece_at[nodes]
            is_match = piece_ids > END_TOKEN_ID
            matches.append((starts[is_match], ends[is_match], piece_ids[is_match]))
            can_extend = (nodes > 0) & (ends < limits[starts])
            starts = starts[can_extend]
            ends = ends[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(part) for part in zip(*matches)]


class Lattice:
    """The segmentation lattice of one or more words.

    Every path passes through any position that no piece spans, so words are split there into independent chunks whose
    probabilities multiply. Processing is vectorized across chunks: first all arcs from byte 0, then from byte 1, and so
    on. Even for a long text without spaces, the number of steps is just the byte length of its longest chunk.
    """

    def __init__(
        self, words: pa.Array, trie: Trie, log_probabilities: np.ndarray
    ) -> None:
        data, offsets = get_bytes_and_offsets(pc.binary_replace_slice(words, 0, 0, " "))
        starts, ends, piece_ids = trie.find(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        boundaries = _find_unspanned_positions(starts, ends, len(data))
        self._words, offsets = (
            np.searchsorted(offsets, boundaries[:-1], "right") - 1,
            boundaries,
        )
        chunk_indices = offsets_to_row_indices(offsets).astype(np.int32)
        depths = starts - offsets[chunk_indices[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._steps = np.searchsorted(depths[order], np.arange(depths.max() + 2))
        self._stretches = chunk_indices[starts[order]]
        self._pieces = piece_ids[order]
        # A chunk of n bytes has n + 1 nodes, so node IDs are offset by the chunk index.
        self._sources, self._targets = (
            starts[order] + self._stretches,
            ends[order] + self._stretches,
        )
        self._first, self._last = (
            bounds + np.arange(len(self._words))
            for bounds in (offsets[:-1], offsets[1:])
        )
        self._weights = log_probabilities[self._pieces]

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all its segmentations."""
        return np.bincount(self._words, self._forward()[self._last])

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._forward()
        steps = ((start, end) for end, start in pairwise(self._steps[::-1]))
        backward = self._sweep(self._last, self._targets, self._sources, steps)
        arc_log_probabilities = (
            forward[self._sources] + self._weights + backward[self._targets]
        )
        posteriors = np.exp(
            arc_log_probabilities - forward[self._last][self._stretches]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words][self._stretches]
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(
            self._first, self._sources, self._targets, pairwise(self._steps)
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Iterable[tuple[int, int]],
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its chunk's start node."""
        log_totals = np.full(self._last[-1] + 1, -np.inf)
        log_totals[start_nodes] = 0
        for start, end in steps:
            np.logaddexp.at(
                log_totals,
                targets[start:end],
                log_totals[sources[start:end]] + self._weights[start:end],
            )
        return log_totals


def _find_unspanned_positions(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions from 0 to ``length`` that are not strictly inside any match."""
    max_ends = np.zeros(length + 1, ends.dtype)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.flatnonzero(np.maximum.accumulate(max_ends) <= np.arange(length + 1))
