"""Split texts into passages and encode each passage as a feature vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wattledger.llm.common.arrays import (
    HASH_BASE,
    get_bytes_and_offsets,
    hash_words,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)

PASSAGE_WORDS = 64
# One class for control bytes, one per visible ASCII character, and one per group of eight non-ASCII byte values.
_BYTE_CLASSES = np.concatenate(
    [np.zeros(33, int), np.arange(1, 95), [0], 95 + np.arange(128) // 8]
).astype(np.uint8)
_NUM_BYTE_CLASSES = int(_BYTE_CLASSES.max()) + 1
_NUM_WORD_LENGTH_BINS = 20
_NUM_WORD_BUCKETS = 64
NUM_FEATURES = _NUM_BYTE_CLASSES + _NUM_WORD_LENGTH_BINS + _NUM_WORD_BUCKETS + 5


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``NUM_FEATURES`` features per passage, and the offsets of each text's passages.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. A text with no words yields one empty
    passage. The features are the passage's byte, word length and word hash distributions, three repetition metrics,
    and the passage and text lengths.
    """
    words, word_offsets = split_words(texts.fill_null(""))
    words_per_text = np.diff(word_offsets)
    passages_per_text = np.maximum(1, -(-words_per_text // PASSAGE_WORDS))
    passage_offsets = lengths_to_offsets(passages_per_text)
    text_ids = offsets_to_row_indices(word_offsets)
    word_positions = np.arange(len(words)) - word_offsets[text_ids]
    passage_ids = (
        passage_offsets[text_ids]
        + word_positions * passages_per_text[text_ids] // words_per_text[text_ids]
    )
    num_passages = passage_offsets[-1]

    word_bytes, byte_offsets = get_bytes_and_offsets(words)
    word_lengths = np.diff(byte_offsets)
    hashes = hash_words(words)
    is_same_passage = passage_ids[1:] == passage_ids[:-1]
    is_same_text = text_ids[2:] == text_ids[:-2]
    trigrams = (hashes[:-2] * HASH_BASE + hashes[1:-1]) * HASH_BASE + hashes[2:]
    repeat_passage_ids = [
        passage_ids[1:][is_same_passage & (hashes[1:] == hashes[:-1])],
        _find_passages_with_repeats(hashes, passage_ids, passage_ids),
        _find_passages_with_repeats(
            trigrams[is_same_text],
            text_ids[2:][is_same_text],
            passage_ids[2:][is_same_text],
        ),
    ]
    words_per_passage = np.bincount(passage_ids, minlength=num_passages)
    features = [
        _compute_sqrt_frequencies(
            np.repeat(passage_ids, word_lengths),
            _BYTE_CLASSES[word_bytes],
            num_passages,
            _NUM_BYTE_CLASSES,
        ),
        _compute_sqrt_frequencies(
            passage_ids,
            np.minimum(word_lengths, _NUM_WORD_LENGTH_BINS) - 1,
            num_passages,
            _NUM_WORD_LENGTH_BINS,
        ),
        _compute_sqrt_frequencies(
            passage_ids,
            (hashes % _NUM_WORD_BUCKETS).astype(int),
            num_passages,
            _NUM_WORD_BUCKETS,
        ),
        *(
            np.bincount(ids, minlength=num_passages) / np.maximum(words_per_passage, 1)
            for ids in repeat_passage_ids
        ),
        np.log1p(words_per_passage) / 10,
        np.log1p(np.repeat(words_per_text, passages_per_text)) / 10,
    ]
    return np.column_stack(features).astype(np.float32), passage_offsets


def _compute_sqrt_frequencies(
    passage_ids: np.ndarray, values: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    """Return the square root of each value's relative frequency per passage, which stabilizes the variance."""
    counts = np.bincount(
        passage_ids * num_bins + values, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _find_passages_with_repeats(
    hashes: np.ndarray, scopes: np.ndarray, passage_ids: np.ndarray
) -> np.ndarray:
    """Return the passage id of each hash already seen in its scope. Ids are packed into the sort key's low 24 bits."""
    sorted_keys = np.sort(
        mix64(hashes + scopes.astype(np.uint64)) >> 24 << 24
        | passage_ids.astype(np.uint64)
    )
    return (
        sorted_keys[1:][sorted_keys[1:] >> 24 == sorted_keys[:-1] >> 24] & (2**24 - 1)
    ).astype(int)
