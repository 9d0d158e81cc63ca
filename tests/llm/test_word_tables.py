"""Tests for frequent-word lookups against a Python dict reference."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import table
from wattledger.llm.common.word_tables import (
    FIRST_PASS_WORDS,
    collect_frequent_words,
    lookup_word_indices,
)


def test_long_frequent_word_is_included_within_broadcast_limit(spark):
    url = "https://example.test/" + "x" * 70
    rows = [(url, 9_000), ("the", 500), ("of", 300), ("rare", 2), ("y" * 5_000, 40)]
    word_counts_df = table(spark, rows, "word string, occurrences bigint")
    assert collect_frequent_words(word_counts_df, limit=5)["word"].to_pylist() == [
        url,
        "the",
        "of",
    ]


@pytest.mark.parametrize("n_frequent", [0, 1, FIRST_PASS_WORDS, 2 * FIRST_PASS_WORDS])
@pytest.mark.parametrize("n_words", [0, 1, 50_000])
def test_word_indices_match_dict_lookup(n_frequent, n_words):
    vocabulary = [f"wörd{i}" for i in range(3 * FIRST_PASS_WORDS)]
    frequent_words = vocabulary[:n_frequent]
    words = Random(0).choices(vocabulary, k=n_words)
    index_by_word = {word: index for index, word in enumerate(frequent_words)}
    actual = lookup_word_indices(
        pa.array(words, pa.large_string()), pa.array(frequent_words, pa.string())
    )
    assert actual.tolist() == [index_by_word.get(word, -1) for word in words]
