"""Test collocations and the phrase graph against brute-force n-gram counts. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.comparison import assert_matches_sql, create_duckdb_connection
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from wattledger.llm import collocations, phrase_flow, phrase_graph, queries, sql
from wattledger.llm.collocations import cohesion_score, find_collocations
from wattledger.llm.common.workspace import Workspace
from wattledger.llm.phrase_graph import PhraseGraph

TextRow = tuple[str | None, str | None]

LICENCE = " ".join(f"clause{i}" for i in range(23))


def create_texts_df(spark, rows: list[TextRow]):
    return with_conflicting_columns(
        table(spark, rows, "lang string, text string").repartition(3)
    )


def count_ngrams_reference(rows: list[TextRow], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", clause)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    return counts


def find_collocations_brute_force(
    rows: list[TextRow],
    max_words: int,
    min_count: int,
    subsumption_percent: int,
    top_k: int,
) -> list[tuple]:
    results = []
    for lang, counts in count_ngrams_reference(rows, max_words).items():
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            parent_phrase[start:end]
            for parent_phrase, count in candidates.items()
            for start in range(len(parent_phrase))
            for end in range(start, len(parent_phrase) + (start > 0))
            if 100 * count >= subsumption_percent * counts[parent_phrase[start:end]]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            count, splits = counts[phrase], [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            weakest_split = min(
                (10**6 * count**2 // (left * right), split, left, right)
                for split, left, right in splits
            )
            scored.append((" ".join(phrase), count, *weakest_split))
        scored.sort(key=lambda row: (-row[2], -row[1], row[0].encode()))
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        results += [
            (lang, rank, *row, total_words)
            for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return sort_rows(results)


@pytest.fixture(scope="module")
def rows() -> list[TextRow]:
    rng = Random(5)
    terms = [
        *"the the the of a B É é ～ 😀 x y".split(" "),
        "New York",
        "ad hoc",
        "new york city",
        "quid pro quo",
    ]
    separators = [*" " * 12, "\t", "  ", *".,;:!?\n\v\f\r"]

    def generate_random_text() -> str:
        return "".join(
            rng.choice(terms) + rng.choice(separators) for _ in range(rng.randrange(60))
        )

    texts = [
        (rng.choice(["en", "en", "de", "und", None, ""]), generate_random_text())
        for _ in range(400)
    ]
    texts += (
        [("en", f"{LICENCE}. ha ha ha ha ha")] * 11
        + [("tie", "～ a, 😀 b, z c")] * 12
        + [("rare", "once only")]
    )
    return (
        texts
        + [("fr", text) for _, text in make_edge_case_documents("le même texte")]
        + [("blank", " . ")]
    )


@pytest.mark.parametrize(
    "options", [(3, 10, 50, 2_000), (2, 1, 50, 7), (4, 3, 100, 150)]
)
def test_collocations_match_brute_force(spark, rows, options, monkeypatch):
    monkeypatch.setattr(collocations, "_FAN_IN", 3)
    monkeypatch.setattr(phrase_flow, "_BUFFER_BYTES", 1_000)
    assert sort_rows(
        find_collocations(create_texts_df(spark, rows), *options).collect()
    ) == find_collocations_brute_force(rows, *options)


def test_compacted_graph_reconstructs_passages_and_preserves_counts(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(phrase_graph, "SEGMENT_EDGES", 10)
    with Workspace(spark) as workspace:
        graph = PhraseGraph.build(
            create_texts_df(spark, rows), workspace, edge_words=3, min_count=10
        )
        licence_df = graph.paths.filter("path = 'clause0 clause1 clause2'").select(
            "segment", "text", "count"
        )
        words = LICENCE.split()
        assert sort_rows(licence_df.collect()) == [
            (n, " ".join(words[10 * n : 10 * n + 12]), 11) for n in range(3)
        ]
        assert sort_rows(
            graph.edges().union(graph.unary_nodes()).union(graph.others).collect()
        ) == sort_rows(
            (lang, " ".join(phrase), len(phrase), count)
            for lang, counts in count_ngrams_reference(rows, 3).items()
            for phrase, count in counts.items()
            if count >= 10
        )


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**13 - 1, 10**13, 10**13 - 2),
        (10**13, 10**13, 10**13 + 1),
        (3 * 10**9, 7 * 10**9, 9 * 10**12),
    ]
    scores = (
        table(spark, cases, "a bigint, l bigint, r bigint")
        .selectExpr(cohesion_score("a", "l", "r"))
        .collect()
    )
    assert [row[0] for row in scores] == [
        10**6 * count**2 // (left * right) for count, left, right in cases
    ]


def test_empty_input_returns_no_collocations(spark):
    assert find_collocations(create_texts_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.phrase_collocations(spark, sample_dir)
    assert (
        assert_matches_sql(
            result_df,
            create_duckdb_connection(sample_dir),
            sql.load_sql("phrase_collocations"),
        )
        > 0
    )
