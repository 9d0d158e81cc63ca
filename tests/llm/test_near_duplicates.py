"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    words,
)
from tests.tables import rows_of
from wattledger.llm import near_duplicates
from wattledger.llm.alignment import count_unshared_words, is_within_edit_distance
from wattledger.llm.common import workspace
from wattledger.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from wattledger.llm.order_minhash import OrderMinHash, label_occurrences
from wattledger.llm.queries import near_duplicate_classes


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, start=1):
        prev_row, row = row, [i]
        for right_token, diagonal, up in zip(right, prev_row, prev_row[1:]):
            row.append(min(diagonal + (left_token != right_token), up + 1, row[-1] + 1))
    return row[-1]


def is_similar(left: list[str], right: list[str]) -> bool:
    max_length = max(len(left), len(right))
    return (
        5 * (Counter(left) & Counter(right)).total()
        >= 4 * max_length
        >= 20 * edit_distance(left, right)
    )


def exceeds_unshared_word_limit(tokens: list[str], other_tokens: list[str]) -> bool:
    shingles = set(zip(*(other_tokens[shift:] for shift in range(5))))
    mask = ["x"] * len(tokens)
    for start in range(len(tokens) - 4):
        if tuple(tokens[start : start + 5]) in shingles:
            mask[start : start + 5] = "....."
    return 5 * sum(map(len, re.findall("x{12,}", "".join(mask)))) > len(tokens)


def cluster_brute_force(texts: list[str]) -> list[tuple[int, int]]:
    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(
        enumerate(re.findall(r"\w+", text.lower()) for text in texts), 2
    ):
        min_id, max_id = sorted((class_ids[i], class_ids[j]))
        if (
            min_id == max_id
            or exceeds_unshared_word_limit(left, right)
            or exceeds_unshared_word_limit(right, left)
        ):
            continue
        if is_similar(left, right):
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return sort_rows(enumerate(class_ids))


def apply_random_edits(rng: Random, tokens: list[str], n_edits: int) -> list[str]:
    tokens = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Build a dense cluster, a chain of edits, texts sharing only a passage, and a text with its halves swapped."""
    rng = Random(11)
    original = words(rng, 70)
    shared_passage = words(rng, 50)
    chain = [words(rng, 60)]
    texts = [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(40)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts += chain + [
        shared_passage + words(rng, rng.randint(8, 25)) for _ in range(25)
    ]
    texts += [original[35:] + original[:35], *(words(rng, 40) for _ in range(10))]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=40)] * 2)
def test_banded_alignment_is_exact_at_threshold(left, right):
    distance = edit_distance(left, right)
    assert is_within_edit_distance(np.array(left), np.array(right), distance)
    assert not is_within_edit_distance(np.array(left), np.array(right), distance - 1)


def test_banded_alignment_handles_large_shift():
    tokens = np.arange(1100)
    assert is_within_edit_distance(
        tokens[:1000], tokens[100:], 200
    ) and not is_within_edit_distance(tokens[:1000], tokens[100:], 199)


def test_order_minhash_is_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(tables=400)
    shingles = np.random.default_rng(0).integers(2**63, size=300).astype(np.uint64)
    original, identical, backwards, doubled = minhash.buckets(
        [shingles, shingles.copy(), shingles[::-1], np.tile(shingles, 2)]
    )
    assert (original == identical).all() and not (original == backwards).any()
    assert (original == doubled).mean() == pytest.approx(0.5**minhash.picks, abs=0.06)
    assert len(set(label_occurrences(np.tile(shingles, 3)))) == 900


def test_clusters_match_brute_force(spark, corpus):
    expected = cluster_brute_force(corpus)
    assert (
        rows_of(find_near_duplicates(create_documents_df(spark, enumerate(corpus))))
        == expected
    )
    assert 20 < len({class_id for _, class_id in expected}) < 70


def test_splitting_buckets_and_links_preserves_clusters(spark, monkeypatch, corpus):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 500)
    clusters_df = find_near_duplicates(
        create_documents_df(spark, enumerate(corpus)), MatchingConfig(block_texts=1)
    )
    assert rows_of(clusters_df) == cluster_brute_force(corpus)


def test_recall_with_up_to_20_percent_of_words_edited(spark):
    rng = Random(15)
    originals = [words(rng, rng.randint(30, 200)) for _ in range(300)]
    copies = [
        apply_random_edits(rng, text, round(len(text) * rng.uniform(0, 0.4)))
        for text in originals
    ]
    class_ids = dict(
        find_near_duplicates(
            create_documents_df(spark, enumerate(map(" ".join, originals + copies)))
        ).collect()
    )
    similar_ids = {
        doc_id
        for doc_id, pair in enumerate(zip(originals, copies))
        if is_similar(*pair)
    }
    matched_ids = {doc_id for doc_id in range(300) if class_ids[300 + doc_id] == doc_id}
    assert (
        matched_ids <= similar_ids
        and len(matched_ids) >= 0.9 * len(similar_ids)
        and 200 < len(similar_ids) < 280
    )
    assert len(set(class_ids.values())) == 600 - len(matched_ids)


def test_query_approximates_brute_force_on_sample_documents(spark, sample_dir):
    tokens_by_id = {
        doc_id: re.findall(r"[^\W_]+", (text or "").lower())
        for doc_id, text in load_sample_documents(sample_dir)
    }
    class_ids = dict(near_duplicate_classes(spark, sample_dir).collect())
    pairs = [
        (left, right)
        for left, right in combinations(tokens_by_id, 2)
        if tokens_by_id[left] and tokens_by_id[right]
    ]
    candidate_pairs = [
        (left, right)
        for left, right in pairs
        if 0.8 <= len(tokens_by_id[left]) / len(tokens_by_id[right]) <= 1.25
    ]
    similar_pairs = [
        (left, right)
        for left, right in candidate_pairs
        if is_similar(tokens_by_id[left], tokens_by_id[right])
    ]
    assert (
        sum(class_ids[left] == class_ids[right] for left, right in similar_pairs)
        >= 0.9 * len(similar_pairs)
        > 0
    )
    assert {doc_id for doc_id in tokens_by_id if class_ids[doc_id] != doc_id} <= {
        doc_id for pair in similar_pairs for doc_id in pair
    }


def test_handles_evenly_spaced_edits_and_cjk_text(spark):
    rng = Random(16)
    tokens = words(rng, 1_000)
    cjk_chars = [chr(rng.randint(0x4E00, 0x4FFF)) for _ in range(2_000)]
    edited = [
        word if position % 10 else "changed" for position, word in enumerate(tokens)
    ]
    texts = [
        *map(" ".join, (tokens, edited)),
        *map("".join, (cjk_chars, cjk_chars[:900] + cjk_chars[901:], cjk_chars[::-1])),
    ]
    clusters_df = find_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert rows_of(clusters_df) == [(0, 0), (1, 0), (2, 2), (3, 2), (4, 4)]


def test_count_unshared_words_ignores_short_spans():
    def count_unshared(*run_lengths: int) -> int:
        return count_unshared_words(
            np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths),
            shingle_words=5,
        )

    assert (
        count_unshared(9),
        count_unshared(9, 15, 9),
        count_unshared(9, 16, 9),
        count_unshared(9, 12),
        count_unshared(0, 20),
    ) == (0, 0, 12, 12, 24)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    text = generate_text(Random(12), 80)
    rows = make_edge_case_documents(text)
    rows += [
        (1, "Two words"),
        (2, "two, WORDS!"),
        (3, "?"),
        (None, "nameless"),
        (910, f"an opening {rows[3][1]}"),
    ]
    documents_df = create_documents_df(spark, rows)
    expected_class_ids = [
        900,
        900,
        902,
        903,
        904,
        900,
        905,
        905,
        905,
        905,
        905,
        1,
        1,
        3,
        None,
        903,
    ]
    assert rows_of(find_near_duplicates(documents_df)) == sort_rows(
        zip((doc_id for doc_id, _ in rows), expected_class_ids)
    )

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df.select("doc_id", "text")) == sort_rows(
        rows[i] for i in (0, 2, 3, 4, 7, 10, 11, 13, 14)
    )


def test_heavily_duplicated_rows_form_one_cluster(spark):
    text = generate_text(Random(14), 40)
    documents_df = create_documents_df(
        spark, [(1, text), (2, f"{text} more")]
    ).selectExpr("*", "explode(sequence(1, 20000))")
    assert rows_of(find_near_duplicates(documents_df).groupBy("class_id").count()) == [
        (1, 40_000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
