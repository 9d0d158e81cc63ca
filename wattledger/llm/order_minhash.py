"""Order MinHash sketches, whose collision probability increases as the edit distance between texts decreases.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019), using
word shingles as the k-mers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.common.arrays import HASH_BASE, hash_words, mix64, split_words

_WORD_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Matches one character from a script written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


def hash_word_sequences(texts: pa.Array) -> list[np.ndarray]:
    """Lowercase each text, tokenize it on ASCII punctuation and whitespace, and return its word hashes.

    In scripts written without spaces, each character is treated as a word.
    """
    words, offsets = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
        ),
        _WORD_SEPARATORS,
    )
    return np.split(hash_words(words), offsets[1:-1])


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles unique by rehashing each repeat with its occurrence index."""
    sorted_shingles = np.sort(shingles)
    if not (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        return shingles
    occurrence_indices = np.empty(len(shingles), np.uint64)
    occurrence_indices[np.argsort(shingles, kind="stable")] = np.arange(
        len(sorted_shingles)
    ) - np.searchsorted(sorted_shingles, sorted_shingles)
    return np.where(
        occurrence_indices == 0, shingles, mix64(shingles + occurrence_indices)
    )


@dataclass(frozen=True)
class OrderMinHash:
    """LSH scheme where each table selects the ``picks`` smallest labelled shingles under its own hash, in text order.

    With the defaults, one edited word changes five shingles, so scattered edits are the worst case. Long texts that
    differ in a random 10% of their words collide in at least one table with probability 99.95%. This drops to 97% when
    15% of words differ and 79% when 20% differ. If the 20% are contiguous, a collision is almost certain.
    """

    shingle_words: int = 5
    picks: int = 2
    tables: int = 40

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Hash each window of ``shingle_words`` words, using 32 bits per word. A shorter text forms one shingle."""
        word_hashes = word_hashes.astype(np.uint32).astype(np.uint64)
        num_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = word_hashes[:num_shingles]
        for shift in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes * HASH_BASE + word_hashes[shift : shift + num_shingles]
        return mix64(hashes)

    def buckets(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Return each shingle sequence's bucket in every table. Sequences must be non-empty."""
        seeds = mix64(np.arange(1, self.tables + 1, dtype=np.uint64))
        permutations = (seeds.astype(np.uint32) | 1)[:, None]
        table_indices = np.arange(self.tables)
        selected = np.empty((len(sequences), self.picks, self.tables), np.uint64)
        positions = np.empty((self.picks, self.tables), np.intp)
        for i, labelled_shingles in enumerate(map(label_occurrences, sequences)):
            ranks = permutations * labelled_shingles.astype(np.uint32)
            for pick in positions:
                ranks[table_indices, ranks.argmin(axis=1, out=pick)] = 2**32 - 1
            selected[i] = labelled_shingles[np.sort(positions, axis=0)]
        buckets = seeds
        for pick in range(self.picks):
            buckets = mix64(buckets + selected[:, pick])
        return buckets.view(np.int64)
