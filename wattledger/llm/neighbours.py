"""Approximate nearest neighbour search by inner product, using multiprobe LSH and exact reranking.

Vectors are partitioned evenly into blocks without replication. Each task builds all hash tables for one block and
streams the queries through them. Candidates are deduplicated across tables before scoring, so no pair is scored twice,
and skewed buckets are spread across all tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import with_columns, aggregate_by
from wattledger.llm.common.arrays import (
    offsets_to_row_indices,
    ranges,
    iter_slices,
    flatten_lists,
)
from wattledger.llm.common.workspace import Workspace, persist_result
from wattledger.llm.stable_hashing import HashFamily, project_to_unit_sphere

_MAX_HASHES = 32
# Each query expands to hundreds of probes, so keep query batches small.
_QUERY_BYTES = 2**17


@dataclass(frozen=True)
class SearchConfig:
    """Nearest neighbour search settings. Each query checks ``probes`` buckets in each of the ``tables``.

    The hash functions are tuned to reach ``target_recall`` on a sample of ``sample_queries`` queries.
    ``rows_per_task`` limits memory use and does not affect the result.
    """

    k: int = 20
    tables: int = 8
    probes: int = 64
    target_recall: float = 0.95
    sample_queries: int = 200
    rows_per_task: int = 100_000


def nearest_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``, ``vec_id``,
    the exact ``score`` and the number of ``candidates`` scored for the query. Ties are broken by the smaller id.
    Queries whose probes return fewer than ``k`` vectors fall back to brute-force search.

    Rows are skipped if the id is null or the vector is null, zero or has a null or non-finite component. Shorter
    vectors are zero-padded. Vectors over twice the mean size are truncated for hashing but scored in full. Rows that
    share an id are deduplicated, keeping the highest score.
    """
    with Workspace(vectors_df.sparkSession) as workspace:
        index = _VectorIndex(
            workspace.keep(_filter_valid_vectors(vectors_df)),
            workspace.keep(_filter_valid_vectors(queries_df)),
            config,
            workspace,
        )
        results_df = workspace.keep(index.rank(index.queries, index.fit()))
        complete_ids_df = results_df.filter(f"rank = {config.k}").selectExpr(
            "query_id AS id"
        )
        fallback_queries_df = workspace.keep(
            index.queries.join(complete_ids_df, "id", "left_anti")
        )
        if not fallback_queries_df.isEmpty():
            results_df = results_df.join(
                complete_ids_df.toDF("query_id"), "query_id", "left_semi"
            )
            results_df = results_df.union(index.rank(fallback_queries_df, HashFamily()))
        return persist_result(results_df)


def exact_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Compute the exact result that ``nearest_neighbours`` approximates, using blockwise brute-force search."""
    with Workspace(vectors_df.sparkSession) as workspace:
        index = _VectorIndex(
            workspace.keep(_filter_valid_vectors(vectors_df)),
            workspace.keep(_filter_valid_vectors(queries_df)),
            config,
            workspace,
        )
        return persist_result(index.rank(index.queries, HashFamily()))


def recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact_df`` is empty."""
    hits_df = results_df.selectExpr("query_id", "vec_id", "1D AS hit")
    return (
        exact_df.join(hits_df, ["query_id", "vec_id"], "left")
        .selectExpr("nvl(avg(nvl(hit, 0)), 1)")
        .first()[0]
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(vector, part -> nvl(abs(part) < double('inf'), false))"
    vectors_df = df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    return vectors_df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, part -> part != 0)"
    ).distinct()


class _VectorIndex:
    """Materialized vectors and queries (``id``, ``vector``), with the global statistics needed for hashing."""

    def __init__(
        self,
        vectors_df: DataFrame,
        queries_df: DataFrame,
        config: SearchConfig,
        workspace: Workspace,
    ) -> None:
        self.vectors = vectors_df
        self.queries = queries_df
        self._search = config
        self._workspace = workspace
        norm_expr = (
            "sqrt(aggregate(vector, 0D, (total, part) -> total + double(part) * part))"
        )
        combined_df = with_columns(vectors_df, length=norm_expr).unionByName(
            queries_df, allowMissingColumns=True
        )
        self._count, self._radius, mean_size = combined_df.selectExpr(
            "count(length)", "max(length)", "avg(size(vector))"
        ).first()
        # All rows are padded to this dimension, so exclude oversized outliers when choosing it.
        inliers_df = combined_df.filter(f"size(vector) <= {2 * (mean_size or 0)}")
        self._dimensions = inliers_df.selectExpr("nvl(max(size(vector)), 1)").first()[0]

    def fit(self) -> HashFamily:
        """Return the family with the most hashes (smallest buckets) that meets the target recall on a sample."""
        config = self._search
        sample_df = self._workspace.keep(
            self.queries.orderBy(F.xxhash64("id", "vector")).limit(
                config.sample_queries
            )
        )
        ground_truth_df = self.rank(sample_df, HashFamily()).join(
            sample_df.toDF("query_id", "query"), "query_id"
        )
        pairs = self.vectors.join(F.broadcast(ground_truth_df), F.expr("id = vec_id"))
        pairs = aggregate_by(pairs, ["query", "id"], vector="max(vector)")
        pairs = aggregate_by(
            pairs, ["query"], neighbours="collect_list(vector)"
        ).toArrow()
        if not len(pairs):
            return HashFamily()

        neighbours, offsets = flatten_lists(pairs["neighbours"].combine_chunks())
        neighbours, query_indices = project_to_unit_sphere(
            _to_matrix(neighbours, self._dimensions), self._radius
        ), offsets_to_row_indices(offsets)
        queries = project_to_unit_sphere(
            _to_matrix(pairs["query"].combine_chunks(), self._dimensions)
        )
        bucket_width = 3 * max(
            float(
                np.quantile(
                    np.linalg.norm(neighbours - queries[query_indices], axis=1), 0.9
                )
            ),
            0.01,
        )

        def is_below_target_recall(num_hashes: int) -> bool:
            family = HashFamily(config.tables, num_hashes, bucket_width, config.probes)
            collisions = (
                family.probe_sequences(queries)[query_indices]
                == family.buckets(neighbours)[:, :, None]
            )
            return collisions.any(axis=(1, 2)).mean() < config.target_recall

        num_hashes = bisect_left(
            range(1, _MAX_HASHES + 1), True, key=is_below_target_recall
        )
        return HashFamily(config.tables, num_hashes, bucket_width, config.probes)

    def rank(self, queries_df: DataFrame, family: HashFamily) -> DataFrame:
        """Return the top ``k`` vectors from each query's probed buckets, along with the candidate count."""
        k = self._search.k
        dimensions = self._dimensions
        radius = self._radius
        parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(self._count / self._search.rows_per_task), parallelism
        )

        def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vector_batches, block = [], None
            for batch in batches:
                if len(vector_batch := batch.filter(pc.invert(batch["is_query"]))):
                    vector_batches.append(vector_batch)
                for query_batch in (
                    iter_slices(batch.filter(batch["is_query"]), _QUERY_BYTES)
                    if vector_batches
                    else ()
                ):
                    block = block or _VectorBlock(
                        pa.concat_batches(vector_batches), family, dimensions, radius
                    )
                    yield block.best(query_batch, k)

        vectors_df = with_columns(
            self.vectors,
            block=f"int(pmod(xxhash64(id, vector), {num_blocks}))",
            is_query="false",
        )
        replicated_queries_df = with_columns(
            queries_df, block=f"explode(sequence(0, {num_blocks - 1}))", is_query="true"
        )
        partitioned_df = (
            vectors_df.unionByName(replicated_queries_df)
            .repartitionById(num_blocks, "block")
            .sortWithinPartitions("is_query")
        )
        candidates_df = partitioned_df.mapInArrow(
            rerank, "query_id bigint, vec_id bigint, score double, scored bigint"
        )
        candidates_df = candidates_df.repartition("query_id")
        merged_df = aggregate_by(
            candidates_df,
            ["query_id", "vec_id"],
            score="max(score)",
            scored="sum(scored)",
        )
        ranked_df = with_columns(
            merged_df,
            rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
            candidates="sum(scored) OVER (PARTITION BY query_id)",
        )
        return ranked_df.filter(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", "score", "candidates"
        )


class _VectorBlock:
    """In-memory index of one task's vectors, with the entries of all hash tables sorted by bucket."""

    def __init__(
        self, rows: pa.RecordBatch, family: HashFamily, dimensions: int, radius: float
    ) -> None:
        self._family = family
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], dimensions)
        self._tails = _tails(rows["vector"], dimensions)
        buckets = family.buckets(project_to_unit_sphere(self._vectors, radius)).ravel()
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._rows = order // family.tables
        self._most_repeats = np.unique(self._ids, return_counts=True)[1].max()

    def best(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` ids in this block, with exact scores.

        ``scored`` holds the candidate count on each query's first row and 0 on the rest.
        """
        dimensions = self._vectors.shape[1]
        query_ids = queries["id"].to_numpy()
        results = []
        query_vectors = _to_matrix(queries["vector"], dimensions)
        tails = _tails(queries["vector"], dimensions)
        probed_buckets = self._family.probe_sequences(
            project_to_unit_sphere(query_vectors)
        ).reshape(len(queries), -1)
        starts, ends = (
            np.searchsorted(self._buckets, probed_buckets, side)
            for side in ("left", "right")
        )
        # This many rows are guaranteed to contain k distinct ids.
        row_limit = k * self._most_repeats
        for i, query_id in enumerate(query_ids):
            is_candidate = np.zeros(len(self._ids), bool)
            is_candidate[self._rows[ranges(starts[i], ends[i] - starts[i])]] = True
            rows = np.flatnonzero(is_candidate)
            rows = rows[self._ids[rows] != query_id]
            ids = self._ids[rows]
            scores = self._scores(rows, query_vectors[i], tails.get(i))
            if len(rows) > row_limit:
                is_top_score = scores >= np.partition(scores, -row_limit)[-row_limit]
                ids = ids[is_top_score]
                scores = scores[is_top_score]
            order = np.lexsort((ids, -scores))[:row_limit]
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
            results.append(
                (
                    np.full(len(order), query_id),
                    ids[order],
                    scores[order],
                    (order == order[:1]) * len(rows),
                )
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))),
            ["query_id", "vec_id", "score", "scored"],
        )

    def _scores(
        self, rows: np.ndarray, query: np.ndarray, query_tail: np.ndarray | None
    ) -> np.ndarray:
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        for row, tail in self._tails.items() if query_tail is not None else ():
            scores[rows == row] += (
                tail[: len(query_tail)] * query_tail[: len(tail)]
            ).sum()
        return scores


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``dimensions``."""
    values, offsets = flatten_lists(vectors)
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values.to_numpy()[
        ranges(offsets[:-1], lengths)
    ]
    return matrix


def _tails(vectors: pa.ListArray, dimensions: int) -> dict[int, np.ndarray]:
    """Return the components beyond ``dimensions`` for each oversized vector, keyed by row index."""
    oversized_rows = np.flatnonzero(np.diff(vectors.offsets.to_numpy()) > dimensions)
    return {
        row: vectors[row].values.to_numpy()[dimensions:].astype(float)
        for row in oversized_rows.tolist()
    }
