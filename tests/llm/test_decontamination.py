"""Test benchmark contamination detection against a brute-force scan of every position."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from tests.comparison import assert_matches_sql, create_duckdb_connection
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.tables import rows_of
from wattledger.llm import queries, sql
from wattledger.llm.common import workspace
from wattledger.llm.decontamination import drop_contaminated, find_contamination
from wattledger.llm.positional_index import PositionalIndex

PASSAGE = "One two, THREE four; five six seven eight nine ten eleven Élan"


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id bigint, text string"))


def find_contamination_brute_force(
    documents, items, window: int, slop: int
) -> list[tuple]:
    term_counts = Counter(term for _, text in documents for term in extract_terms(text))
    windows = [
        (item_id, words[start : start + window])
        for item_id, text in items
        if (words := extract_terms(text))
        for start in range(max(len(words) - window + 1, 1))
    ]
    results = []
    for doc_id, text in documents:
        words, matched_positions, exact_ids, near_ids = (
            extract_terms(text),
            set(),
            set(),
            set(),
        )
        word_by_pos = dict(enumerate(words))
        for item_id, phrase in windows:
            anchor = min(
                range(len(phrase)), key=lambda offset: term_counts[phrase[offset]]
            )
            for start in (
                pos - anchor for pos, word in enumerate(words) if word == phrase[anchor]
            ):
                term_positions = list(enumerate(phrase, start))
                if all(word_by_pos.get(pos) == term for pos, term in term_positions):
                    matched_positions.update(pos for pos, _ in term_positions)
                    exact_ids.add(item_id)
                shifts = range(-slop, slop + 1)
                candidate_positions = [
                    [
                        pos + shift
                        for shift in shifts
                        if word_by_pos.get(pos + shift) == term
                    ]
                    for pos, term in term_positions
                ]
                if any(
                    len(set(alignment)) == len(phrase)
                    for alignment in product(*candidate_positions)
                ):
                    near_ids.add(item_id)
        item_id_lists = [
            sorted(map(str, ids - {None})) for ids in (exact_ids, near_ids - exact_ids)
        ]
        results.append((doc_id, len(words), sorted(matched_positions), *item_id_lists))
    return sort_rows(results)


@pytest.mark.parametrize(("slop", "max_broadcast_bytes"), [(0, 2**24), (2, 0)])
def test_contamination_matches_brute_force(
    spark, monkeypatch, slop, max_broadcast_bytes
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = Random(slop)

    def generate_random_text(length: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "A", "b", "c", "é", "É", "d-e"], [9, 3, 6, 4, 2, 1, 1], k=length
            )
        )

    documents = [
        (doc_id, generate_random_text(rng.randint(1, 60))) for doc_id in range(60)
    ]
    documents += [
        (100, "a " * 500),
        *make_edge_case_documents(f"before {PASSAGE.upper()} after"),
    ]
    items = [
        (item_id, generate_random_text(length))
        for item_id, length in enumerate([2, 3, 4, 5, 6, 7, 9, 9, 12], start=5)
    ]
    items += [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, "a a a a a a"),
        (3, None),
        (4, "?!"),
        (None, "another"),
        (0, "a absent"),
    ]
    result_df = find_contamination(
        create_documents_df(spark, documents),
        create_benchmark_df(spark, items),
        window=5,
        slop=slop,
    )
    expected = find_contamination_brute_force(documents, items, 5, slop)
    assert rows_of(result_df) == expected
    assert any(row[3] for row in expected) and any(row[4] for row in expected) == (
        slop > 0
    )


def test_drops_only_documents_matching_a_full_window(spark):
    nine_words = " ".join(PASSAGE.split()[:9])
    documents_df = create_documents_df(
        spark, [(1, PASSAGE), (1, nine_words), (None, PASSAGE), (None, None), (2, "")]
    )
    clean_df = drop_contaminated(
        documents_df, create_benchmark_df(spark, [(1, PASSAGE)])
    )
    assert clean_df.columns == documents_df.columns
    assert rows_of(clean_df.select("doc_id", "text")) == sort_rows(
        [(1, nine_words), (None, None), (2, "")]
    )


def test_full_positional_index_returns_phrase_positions(spark):
    documents_df = create_documents_df(
        spark,
        [(1, "the cat sat; the cat sat"), (2, "the old cat sat"), (3, "sat the dog")],
    )
    phrases_df = table(
        spark,
        [(7, ["the", "cat", "sat"]), (8, ["dog"])],
        "phrase_id bigint, terms array<string>",
    )
    with workspace.Workspace(spark) as index_workspace:
        matches_df = PositionalIndex.build(documents_df, index_workspace).search(
            phrases_df, index_workspace, slop=1
        )
        actual = rows_of(
            matches_df.select("phrase_id", "doc_id", "start", "displacement")
        )
    assert actual == [(7, 1, 0, 0), (7, 1, 3, 0), (7, 2, 1, 1), (8, 3, 2, 0)]


def test_one_word_cannot_match_multiple_phrase_terms(spark):
    documents_df = create_documents_df(
        spark, enumerate(["no", "no no", "no, oh no no", "no no no"])
    )
    result_df = find_contamination(
        documents_df, create_benchmark_df(spark, [(7, "no no no")]), slop=2
    )
    assert rows_of(result_df.select("doc_id", "item_ids", "near_item_ids")) == [
        (0, [], []),
        (1, [], []),
        (2, [], ["7"]),
        (3, ["7"], []),
    ]


def test_empty_tables(spark):
    assert rows_of(
        find_contamination(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        )
    ) == [(1, 2, [], [], [])]
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, PASSAGE)])
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir).drop("n_near_items")
    assert_matches_sql(
        result_df,
        create_duckdb_connection(sample_dir),
        sql.load_sql("exact_contamination"),
    )
    assert not result_df.filter("contaminated").isEmpty()
