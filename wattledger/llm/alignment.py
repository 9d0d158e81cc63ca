"""Use banded alignment to find sequences within a given edit distance of each other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from wattledger.llm.order_minhash import OrderMinHash, label_occurrences

# Scattered edits rarely produce a span this long without five consecutive unchanged words.
MIN_UNSHARED_PASSAGE_WORDS = 12

_NARROW_BAND = 16
_ELEMENTS_PER_PRODUCT = 2**14


def max_allowed_edits(length: int | np.ndarray, similarity: float) -> int | np.ndarray:
    """Return the maximum edit distance that meets ``similarity``, given the ``length`` of the longer sequence."""
    return np.floor(length * (1 - similarity) + 1e-9).astype(int)


def count_unshared_words(is_unshared: np.ndarray, shingle_words: int) -> int:
    """Count the words in spans of at least ``MIN_UNSHARED_PASSAGE_WORDS`` that overlap no shared shingle."""
    padding = shingle_words - 1
    bounds = np.flatnonzero(
        np.diff(
            np.pad(is_unshared, padding, constant_values=True),
            prepend=False,
            append=False,
        )
    )
    lengths = bounds[1::2] - bounds[::2] - padding
    return int(lengths[lengths >= MIN_UNSHARED_PASSAGE_WORDS].sum())


def link_similar_classes(
    texts: Sequence[np.ndarray],
    classes: np.ndarray,
    similarity: float,
    sketch: OrderMinHash,
) -> Iterator[tuple[int, int]]:
    """Yield edges connecting classes with similar texts. The result is a spanning forest, not all similar pairs.

    Texts are word sequences. A pair is aligned only if it is not yet connected and has enough words in common.
    """

    def is_similar(first: np.ndarray, second: np.ndarray, max_edits: int) -> bool:
        shingles = sketch.shingles(first), sketch.shingles(second)
        return all(
            count_unshared_words(
                ~np.isin(text_shingles, other_shingles), sketch.shingle_words
            )
            <= max_allowed_edits(len(text), similarity)
            for text, text_shingles, other_shingles in zip(
                (first, second), shingles, shingles[::-1]
            )
        ) and is_within_edit_distance(first, second, max_edits)

    classes = classes.copy()
    lengths = np.array([len(text) for text in texts])
    max_lengths = np.maximum.outer(lengths, lengths)
    edit_limits = max_allowed_edits(max_lengths, similarity)
    is_candidate = np.triu(
        max_lengths - _count_shared_elements(texts) <= edit_limits, 1
    )
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (classes != classes[i])):
            min_class, max_class = sorted((int(classes[i]), int(classes[j])))
            if min_class != max_class and is_similar(
                texts[i], texts[j], int(edit_limits[i, j])
            ):
                classes[classes == max_class] = min_class
                yield max_class, min_class


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Any alignment within the limit is sufficient, so the main diagonal and a narrow band are tried before the full
    band that contains every such alignment.
    """
    shorter, longer = sorted((first, second), key=len)
    slack = max_edits - (len(longer) - len(shorter))
    if slack < 0:
        return False
    if np.count_nonzero(longer[: len(shorter)] != shorter) <= slack:
        return True
    margins = sorted({min(_NARROW_BAND, slack // 2), slack // 2})
    return any(
        _aligns_in_band(longer.tolist(), shorter.tolist(), margin, max_edits)
        for margin in margins
    )


def _aligns_in_band(
    rows: list[int], columns: list[int], margin: int, max_edits: int
) -> bool:
    """Check for an alignment within ``max_edits`` in the band between the corner diagonals, widened by ``margin``.

    Implements the diagonal-band algorithm from Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau
    edit distances" (2003). Each bit represents one diagonal, and the vectors encode positive and negative vertical
    deltas. The cost is tracked along the diagonal that ends in the last cell, where it is non-decreasing.
    """
    cost = len(rows) - len(columns)
    lower_width = cost + margin
    target_bit = 1 << (cost + margin)
    band_mask = (1 << (lower_width + margin + 1)) - 1
    vert_pos = band_mask >> margin << margin
    vert_neg = 0
    # Map each symbol to a base row and a bitmask of its occurrences relative to that row.
    match_masks: dict[int, tuple[int, int]] = {}
    for column in range(-lower_width, len(columns)):
        top = column - margin
        bottom = column + lower_width
        if bottom < len(rows):
            base, bits = match_masks.get(rows[bottom], (bottom, 0))
            if base < top:
                base, bits = top, bits >> (top - base)
            match_masks[rows[bottom]] = base, bits | 1 << (bottom - base)
        if column < 0:
            continue
        base, bits = match_masks.get(columns[column], (top, 0))
        matches = bits << (base - top) if base >= top else bits >> (top - base)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & target_bit and (cost := cost + 1) > max_edits:
            return False
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_zero >> 1 | horiz_pos))
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _count_shared_elements(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Count the elements shared by each pair of distinct sequences, an upper bound on matches in any alignment."""
    sequence_ids = np.repeat(
        np.arange(len(sequences)), [len(sequence) for sequence in sequences]
    )
    elements = np.concatenate([label_occurrences(sequence) for sequence in sequences])
    order = np.argsort(elements)
    is_duplicate = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    sequence_ids = sequence_ids[order][is_shared]
    element_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    shared_counts = np.zeros((len(sequences), len(sequences)))
    for start in range(0, element_ids.max(initial=-1) + 1, _ELEMENTS_PER_PRODUCT):
        low, high = np.searchsorted(element_ids, [start, start + _ELEMENTS_PER_PRODUCT])
        incidence = np.zeros(
            (len(sequences), element_ids[high - 1] - start + 1), np.float32
        )
        incidence[sequence_ids[low:high], element_ids[low:high] - start] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts
