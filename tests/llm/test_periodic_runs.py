"""Tests for periodic run detection against a brute-force scan of every period. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from wattledger.llm.periodic_runs import find_periodic_runs

Run = tuple[int, int, int]


def find_runs_brute_force(
    words: Sequence[str], min_length: int = 12
) -> tuple[list[Run], str]:
    """Return the runs as (start, length, period) tuples, along with the collapsed text."""
    token_ids = np.unique(np.array(words, object), return_inverse=True)[1].astype(
        np.int32
    )
    runs = []
    for period in range(1, len(words) // 2 + 1):
        is_equal = token_ids[period:] == token_ids[:-period]
        if np.count_nonzero(is_equal) < period:
            continue
        for start, end in (
            np.flatnonzero(np.diff(is_equal, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            if end + period - start >= max(min_length, 2 * period):
                span = words[start : end + period]
                if not any(
                    span[shorter_period:] == span[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, len(span), period))
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )
    return sorted(runs, key=lambda run: (run[0], run[2])), collapsed


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def collect_periodic_runs(spark, documents, **options) -> list[tuple]:
    rows = find_periodic_runs(
        create_documents_df(spark, documents), **options
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.collapsed)
        for row in rows
    )


def assert_equals_brute_force(spark, documents, **options) -> None:
    tokenized = [(doc_id, split_on_whitespace(text)) for doc_id, text in documents]
    expected = [
        (doc_id, len(words), *find_runs_brute_force(words, **options))
        for doc_id, words in tokenized
    ]
    assert collect_periodic_runs(spark, documents, **options) == sort_rows(expected)


def generate_nested_repeats(rng: Random, depth: int) -> list[str]:
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 4))
    pattern = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (pattern * 4)[: rng.randint(len(pattern), 4 * len(pattern))]


def test_runs_match_hand_computed_examples(spark):
    texts = [
        "ha " * 11,
        "so " + "ha " * 12 + "end",
        "a b c d e f g a b c d e f",
        "x a b c d e f\ta b c d e f\na Ha",
    ]
    assert collect_periodic_runs(spark, enumerate(texts)) == [
        (0, 11, [], texts[0].strip()),
        (1, 14, [(1, 12, 1)], "so ha end"),
        (2, 13, [], texts[2]),
        (3, 15, [(1, 13, 6)], "x a b c d e f Ha"),
    ]


@pytest.mark.parametrize("min_length", [2, 7, 12])
def test_overlapping_and_nested_runs_match_brute_force(spark, min_length):
    rng, fibonacci = Random(min_length), ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    sequences = [
        fibonacci[-1],
        ["ab"[i.bit_count() % 2] for i in range(1024)],
        *(("ab" * n_repeats + "a") * 2 for n_repeats in range(1, 60, 3)),
        *(generate_nested_repeats(rng, 4)[:800] for _ in range(60)),
        *(rng.choices("ab", k=150) for _ in range(30)),
        *product("ab", repeat=8),
    ]
    assert_equals_brute_force(
        spark, list(enumerate(map(" ".join, sequences))), min_length=min_length
    )


def test_detects_single_tandem_repeat_at_every_period_and_offset(spark):
    cases = [
        (period, offset)
        for period in range(6, 200)
        for offset in (0, 1, period // 2, period - 1)
    ]
    texts = [
        [f"x{i}" for i in range(offset)] + list(map(str, range(period))) * 2
        for period, offset in cases
    ]
    runs_by_id = {
        doc_id: runs
        for doc_id, _, runs, _ in collect_periodic_runs(
            spark, enumerate(map(" ".join, texts))
        )
    }
    assert runs_by_id == {
        doc_id: [(offset, 2 * period, period)]
        for doc_id, (period, offset) in enumerate(cases)
    }


@pytest.mark.parametrize("min_length", [3, 11, 12])
def test_sparse_binary_sequences_match_brute_force(spark, min_length):
    rng = Random(min_length)
    texts = [
        " ".join(rng.choices("01", [zero_weight, 1], k=600))
        for zero_weight in range(4, 24)
    ]
    assert_equals_brute_force(
        spark, list(enumerate([*texts, ("0 " * 11 + "1 ") * 40])), min_length=min_length
    )


def test_handles_edge_case_rows_and_adjacent_duplicates(spark):
    line = generate_text(Random(1), 9) + " é\n"
    assert_equals_brute_force(
        spark, [*make_edge_case_documents(line * 3), *[(7, line)] * 9]
    )
    assert collect_periodic_runs(spark, []) == []


def test_very_long_runs_are_not_truncated(spark):
    n_repeats = 200_000
    assert collect_periodic_runs(
        spark,
        [
            (1, "a " * n_repeats + "b " + "a " * n_repeats),
            (2, "x y z " * n_repeats + "x"),
        ],
    ) == [
        (
            1,
            2 * n_repeats + 1,
            [(0, n_repeats, 1), (n_repeats + 1, n_repeats, 1)],
            "a b a",
        ),
        (2, 3 * n_repeats + 1, [(0, 3 * n_repeats + 1, 3)], "x y z"),
    ]
