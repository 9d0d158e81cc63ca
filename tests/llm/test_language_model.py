"""Test lattice likelihoods against brute-force enumeration of all segmentations."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, create_duckdb_connection
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from wattledger.llm import language_model, queries, sql
from wattledger.llm.language_model import score_documents
from wattledger.llm.lattice import END_TOKEN_ID, Lattice, Trie, UnigramModel

MODEL = UnigramModel.from_weights(
    {b" ": 5, b"a": 9, b"b": 7, b" a": 4, b"ab": 3, b"aba": 2, "é".encode(): 1}
)


def segmentations(word_bytes: bytes) -> Iterator[list[int]]:
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(MODEL.pieces):
        if piece and word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word_bytes[len(piece) :])
            )


def probability(pieces: list[int]) -> float:
    return math.exp(MODEL.log_probabilities[pieces].sum())


def test_expected_counts_weight_all_segmentations_by_probability():
    word_counts = {"abab": 3, "é": 1, "zaba": 2}
    expected = np.zeros(len(MODEL.pieces))
    for word, count in word_counts.items():
        word_segmentations = list(segmentations(f" {word}".encode()))
        for pieces in word_segmentations:
            np.add.at(
                expected,
                pieces,
                count * probability(pieces) / sum(map(probability, word_segmentations)),
            )
    lattice = Lattice(
        pa.array(list(word_counts)), Trie.of(MODEL.pieces), MODEL.log_probabilities
    )
    assert lattice.expected_counts(np.array([*word_counts.values()])) == pytest.approx(
        np.trim_zeros(expected, "b")
    )


@pytest.mark.parametrize("letters", ["aabé漢", "ab", "a"])
def test_long_text_without_spaces_matches_reference_forward_algorithm(letters):
    words = ["ab", "".join(Random(4).choices(letters, k=3_000)), "ab" * 400, "é"]
    piece_log_probs = dict(zip(MODEL.pieces[1:], MODEL.log_probabilities[1:]))
    expected = []
    for word_bytes in (f" {word}".encode() for word in words):
        forward_scores = [0.0]
        for end in range(1, len(word_bytes) + 1):
            arcs = [
                (start, word_bytes[start:end]) for start in range(max(end - 3, 0), end)
            ]
            forward_scores.append(
                np.logaddexp.reduce(
                    [
                        forward_scores[start] + piece_log_probs.get(piece, -np.inf)
                        for start, piece in arcs
                    ]
                )
            )
        expected.append(forward_scores[-1])

    lattice = Lattice(pa.array(words), Trie.of(MODEL.pieces), MODEL.log_probabilities)
    assert lattice.log_likelihoods() == pytest.approx(expected, rel=1e-10)
    total_bytes = sum(
        piece_count * len(piece)
        for piece_count, piece in zip(
            lattice.expected_counts(np.arange(4)), MODEL.pieces
        )
    )
    assert total_bytes == pytest.approx(
        sum(count * len(f" {word}".encode()) for count, word in enumerate(words))
    )


@pytest.mark.parametrize("max_frequent_words", [0, 8])
def test_scores_marginalize_over_all_word_segmentations(spark, max_frequent_words):
    rng = Random(2)
    rows = [
        (doc_id, "".join(rng.choices("aaAbéÉ \n", k=rng.randint(1, 25))))
        for doc_id in range(30)
    ]
    rows += [
        (None, "ab abba"),
        (None, None),
        (40, ""),
        *[(41, "baba rare")] * 3,
        (41, "b"),
    ]
    documents_df = create_documents_df(spark, rows)
    scores_df = score_documents(
        documents_df,
        MODEL,
        "doc_id % 3 = 0",
        passes=0,
        max_frequent_words=max_frequent_words,
    )

    texts = [
        (doc_id, doc_id is not None and doc_id % 3 == 0, (text or "").encode().lower())
        for doc_id, text in rows
    ]
    train_counts = Counter(
        token
        for _, held_out, text in texts
        if not held_out
        for token in [*text.split(), None]
    )
    expected = []
    for doc_id, held_out, text in texts:
        tokens = [*text.split(), None]
        base_score = sum(
            math.log10(
                (train_counts[token] + 0.5)
                / (train_counts.total() + 0.5 * (len(train_counts) + 1))
            )
            for token in tokens
        )
        token_probs = [
            probability([END_TOKEN_ID]),
            *(
                sum(map(probability, segmentations(b" " + word)))
                for word in text.split()
            ),
        ]
        in_vocab_count = sum(token in train_counts for token in tokens)
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                in_vocab_count,
                train_counts.total(),
                base_score,
                sum(map(math.log10, token_probs)),
            )
        )
    actual = sorted(map(tuple, scores_df.collect()), key=repr)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=repr)]


def test_adapted_scores_match_reference_expectation_maximization(spark):
    rng = Random(3)
    prior = np.exp(MODEL.log_probabilities)
    texts = [
        rng.choices(["abab", "bb", "aba", "éa"], [1, 9, 2, 1], k=rng.randint(1, 900))
        for _ in range(12)
    ]
    train_texts, piece_probs = texts[:8], prior
    segmentations_by_word = {
        word: list(segmentations(f" {word}".encode()))
        for text in texts
        for word in set(text)
    }
    for _ in range(2):
        piece_counts = language_model._PRIOR_PIECES * prior
        piece_counts[END_TOKEN_ID] += len(train_texts)
        for word, count in Counter(
            word for text in train_texts for word in text
        ).items():
            likelihoods = [
                piece_probs[pieces].prod() for pieces in segmentations_by_word[word]
            ]
            for pieces, likelihood in zip(segmentations_by_word[word], likelihoods):
                np.add.at(piece_counts, pieces, count * likelihood / sum(likelihoods))
        piece_probs = piece_counts / piece_counts.sum()

    word_scores = {
        word: math.log10(
            sum(piece_probs[pieces].prod() for pieces in segmentations_by_word[word])
        )
        for word in segmentations_by_word
    }
    actual = score_documents(
        create_documents_df(spark, enumerate(map(" ".join, texts))),
        MODEL,
        "doc_id >= 8",
    ).collect()
    expected = [
        math.log10(piece_probs[END_TOKEN_ID]) + sum(map(word_scores.get, text))
        for text in texts
    ]
    assert [row.score for row in sorted(actual)] == pytest.approx(expected)


def test_training_improves_similar_text_scores_and_excludes_held_out_documents(spark):
    rows = [
        (1, "bb bbb " * 5000),
        (2, "bbbb"),
        (4, "zzzz"),
        (6, "zzzz " * 5000),
        *make_edge_case_documents("ab"),
    ]
    held_out_condition = "doc_id % 2 = 0"
    before, after = (
        {
            row.doc_id: row.score
            for row in score_documents(
                create_documents_df(spark, rows), MODEL, held_out_condition, passes
            ).collect()
        }
        for passes in (0, 1)
    )
    assert after[2] > before[2] and after[4] < before[4]
    assert all(-math.inf < score < 0 for score in after.values())


def test_empty_input_returns_empty_result(spark):
    assert score_documents(create_documents_df(spark, []), MODEL).isEmpty()


def test_base_score_matches_reference_sql(spark, sample_dir):
    scores_df = queries.document_likelihood(spark, sample_dir)
    connection = create_duckdb_connection(sample_dir)
    connection.register("folds", scores_df.select("doc_id", "held_out").toArrow())
    assert (
        assert_matches_sql(
            scores_df.drop("score"), connection, sql.load_sql("word_unigram_scores")
        )
        > 0
    )
