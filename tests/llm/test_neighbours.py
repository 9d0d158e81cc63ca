"""Tests for multi-probe LSH nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from wattledger.llm.neighbours import (
    SearchConfig,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from wattledger.llm.queries import embedding_neighbours
from wattledger.llm.stable_hashing import HashFamily


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id bigint, embedding array<float>")
    )


def find_neighbours_brute_force(matrix: np.ndarray, k: int) -> list[tuple]:
    ranked = []
    for query_id in range(0, len(matrix), 20):
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        ranked += [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(top_k, start=1)
        ]
    return ranked


def test_recall_scores_and_tie_breaking_on_unnormalized_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 24))[rng.integers(30, size=1500)] + 0.5 * rng.normal(
        size=(1500, 24)
    )
    matrix = (matrix * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    matrix[::3] = 2 * matrix[0]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    config = SearchConfig(rows_per_task=200, sample_queries=40)

    exact_df = exact_neighbours(vectors_df, queries_df, config)
    assert sorted(
        map(tuple, exact_df.drop("score", "candidates").collect())
    ) == find_neighbours_brute_force(matrix, 20)

    approx_df = nearest_neighbours(vectors_df, queries_df, config)
    assert recall(approx_df, exact_df) >= 0.9
    rows = sorted(approx_df.collect())
    assert [row[:2] for row in rows] == list(product(range(0, 1500, 20), range(1, 21)))
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    dot_products = [
        matrix[row.query_id].astype(float) @ matrix[row.vec_id] for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(dot_products, rel=1e-12)
    assert {row.candidates for row in exact_df.collect()} == {1499}
    assert (
        all(20 <= row.candidates <= 1499 for row in rows)
        and np.mean([row.candidates for row in rows]) < 1400
    )


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    family = HashFamily(hashes=5, width=0.7, probes=40)
    point = np.random.default_rng(1).normal(size=(1, 6))
    (base_bucket,), (offsets,), steps = family._locate(point, 0)

    def probe_cost(shifts: tuple[int, ...]) -> float:
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[shift] ** 2
            for shift, offset in zip(shifts, offsets)
        )

    best_shifts = sorted(product((-1, 0, 1), repeat=5), key=probe_cost)[:40]
    assert (
        family.probe_sequences(point)[0, 0].tolist()
        == (np.array(best_shifts) @ steps + base_bucket).tolist()
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [3, 5]),
        (2, [3]),
        (3, [-4, 0, 1]),
    ]
    invalid_rows = [
        (20, None),
        (40, []),
        (60, [0, 0]),
        (4, [9, None]),
        (5, [9, math.nan]),
        (6, [math.inf]),
        (None, [9]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    neighbours_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"))
    assert sorted(neighbours_df.drop("candidates").collect()) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -4.0),
    ]


def test_oversized_vectors_are_scored_in_full_without_padding_others(spark):
    tail = [0.0] * 300_000 + [2.0]
    rows = [
        (0, [0, 0, *tail]),
        (1, [1, 0, *tail]),
        *((vec_id, [1, vec_id / 4096]) for vec_id in range(2, 4_000)),
    ]
    vectors_df = create_vectors_df(spark, rows)
    neighbours_df = exact_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (0, 2048)"), SearchConfig(k=2)
    ).drop("candidates")
    short_query_neighbours = [
        (2048, rank, vec_id, 1 + vec_id / 8192)
        for rank, vec_id in ((1, 3_999), (2, 3_998))
    ]
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 4.0),
        (0, 2, 2, 0.0),
        *short_query_neighbours,
    ]


def test_query_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    assert embeddings["vec_id"].to_pylist() == list(range(len(embeddings)))
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id in find_neighbours_brute_force(
            np.array(embeddings["embedding"].to_pylist()), 20
        )
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in embedding_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(empty_df, empty_df).isEmpty()
    )
