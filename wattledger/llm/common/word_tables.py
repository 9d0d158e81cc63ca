"""Helpers for joining every word in a corpus to a table of its distinct words.

Word frequencies are heavily skewed. A shuffle join would move the whole corpus and send all occurrences of a frequent
word to a single task. Instead, the most frequent words are broadcast for a map-side join, and only the remaining
occurrences are shuffled. That remainder is small and has no hot keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns, aggregate_by

MAX_FREQUENT_WORDS = 500_000
# Each lookup scans all frequent words, so batch several megabytes of text to amortize the cost.
LOOKUP_BYTES = 8 * 2**20
_SLOT_BYTES = 32
# A hash table of this many words fits in the CPU cache.
FIRST_PASS_WORDS = 8_000


def collect_frequent_words(words_df: DataFrame, limit: int) -> dict[str, pa.Array]:
    """Collect the rows of a materialized word table with the most ``occurrences`` per slot, as Arrow columns.

    The result uses at most ``limit`` slots. A typical word takes one slot; a long one, such as a URL, takes several.
    """
    slots = f"greatest(ceil(octet_length(word) / {_SLOT_BYTES}), 1)"
    # Eight levels per doubling keep the histogram under about 700 rows for a corpus of any size.
    binned_df = with_columns(words_df, level=f"floor(8 * log2(occurrences / {slots}))")
    predicate, remaining_slots = "false", limit
    for level, level_slots in sorted(
        aggregate_by(binned_df, ["level"], slots=f"sum({slots})").collect(),
        reverse=True,
    ):
        if (remaining_slots := remaining_slots - level_slots) >= 0:
            predicate = f"level >= {level}"
    table = (
        binned_df.filter(predicate)
        .drop("level")
        .toArrow()
        .sort_by([("occurrences", "descending")])
    )
    return {
        name: table[name].combine_chunks()
        for name in table.column_names
        if name != "occurrences"
    }


def lookup_word_indices(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    """Return each word's index in the array of distinct frequent words, or -1 if it is absent.

    A first pass over the top few frequent words matches most of a text. That leaves far fewer unmatched words than
    frequent words, so the second pass builds its hash table from the unmatched words and probes with the frequent ones.
    """
    words = words.cast(frequent_words.type)
    indices = _find_indices(words, frequent_words[:FIRST_PASS_WORDS]).copy()
    is_unmatched = indices < 0
    unmatched_words = words.filter(is_unmatched).dictionary_encode()
    probe_indices = _find_indices(frequent_words, unmatched_words.dictionary)
    second_pass_indices = np.full(len(unmatched_words.dictionary), -1, indices.dtype)
    second_pass_indices[probe_indices[probe_indices >= 0]] = np.flatnonzero(
        probe_indices >= 0
    )
    indices[is_unmatched] = second_pass_indices[unmatched_words.indices.to_numpy()]
    return indices


def _find_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
