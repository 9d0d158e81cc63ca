"""Cluster and deduplicate exact and near-duplicate documents.

Two texts are linked by an edge if their word shingles share an Order MinHash bucket and their word-level edit
similarity, 1 - distance / longer length, meets the threshold. A span of 12 or more words not covered by any shingle of
the other text counts as unshared, even if individual words match. In both texts, the fraction of unshared words must
fit within the edit budget allowed by the threshold. A duplicate class is a connected component of this graph.

No step enumerates all pairs in a bucket:

1. Collapse texts with identical word sequences into one node.
2. Shuffle each node once, in bounded blocks, to its anchor: the node that is the minimum of most of its buckets. A task
   builds a spanning forest for each block. This resolves almost all near-duplicate groups, regardless of size.
3. In oversized buckets that still contain multiple clusters, prune texts with too many words shared with no other
   cluster. This pruning is exact and removes texts that only have a passage in common.
4. Compare the remaining nodes outside a bucket's largest cluster with every block of the bucket, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import with_columns, aggregate_by
from wattledger.llm.alignment import (
    max_allowed_edits,
    count_unshared_words,
    link_similar_classes,
)
from wattledger.llm.common.arrays import (
    to_column_dict,
    map_slices,
    mix64,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from wattledger.llm.common.rows import (
    ROW_KEY,
    ROW_KEY_DDL,
    semi_join_on_key,
    with_row_key,
    anti_join_on_key,
)
from wattledger.llm.common.workspace import (
    Workspace,
    broadcast_if_small,
    persist_result,
)
from wattledger.llm.order_minhash import OrderMinHash, hash_word_sequences
from wattledger.operators.components import connected_components
from wattledger.operators.partitioning import get_task_count

# The row with the smallest id represents its class. Null ids sort last, so they are chosen only if all ids are null.
_REPRESENTATIVE_SORT_KEY = "struct(doc_id IS NULL AS is_anonymous, id_key, text_key)"
# A node's anchor is the most frequent minimum node of its buckets. It anchors itself only if it is the minimum of all.
_CANDIDATE_ORDER = "first = node, -votes, first"
_LINKS_PER_TASK = 250_000
_MAX_PRIVATE_HOLDERS = 64
# Sentinel cluster and node id for a shared shingle. Real node ids are never negative.
_NO_OWNER = -1


@dataclass(frozen=True)
class MatchingConfig:
    """Near-duplicate matching settings. Block sizes only limit the work per task and do not affect the result."""

    similarity: float = 0.8
    sketch: OrderMinHash = OrderMinHash()
    block_texts: int = 128
    block_words: int = 500_000

    def blocks(self, condition: str = "true") -> str:
        """Return a SQL aggregate for the number of blocks needed for a bucket's texts matching ``condition``."""
        blocks_by_length = f"sum(IF({condition}, length, 0)) / {self.block_words}"
        return f"int(least(ceil(greatest(count_if({condition}) / {self.block_texts}, {blocks_by_length})), count_if({condition})))"


def find_near_duplicates(
    documents_df: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its duplicate class.

    Case, ASCII punctuation and whitespace are ignored. Texts with no words, including null and empty texts, match only
    identical texts. Texts shorter than a shingle match only texts with the same words. Rows with a null id are
    clustered normally, and ``class_id`` is null if every id in the class is null. Rows that share an id are matched
    independently on their own text.
    """
    class_id_expr = "IF(leader.is_anonymous, NULL, leader.id_key) AS class_id"
    return _assign_duplicate_classes(documents_df, config).selectExpr(
        "doc_id", class_id_expr
    )


def drop_near_duplicates(
    documents_df: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each duplicate class, preserving all columns."""
    key_stats_df = aggregate_by(
        _assign_duplicate_classes(documents_df, config),
        ROW_KEY,
        copies="count(*)",
        leads=f"any(leader = {_REPRESENTATIVE_SORT_KEY})",
    )
    duplicates_df = persist_result(key_stats_df.filter("copies > 1 OR NOT leads"))
    unique_df = anti_join_on_key(documents_df, duplicates_df)
    repeated_representatives_df = duplicates_df.filter("leads")
    if repeated_representatives_df.isEmpty():
        return unique_df
    return unique_df.union(
        semi_join_on_key(documents_df, repeated_representatives_df).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_duplicate_classes(
    documents_df: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return each row's ``doc_id``, row key and ``leader``, the sort key of its class representative."""
    texts_df = with_row_key(documents_df)
    with Workspace(documents_df.sparkSession) as workspace:
        sketches_df = workspace.keep(_compute_sketches(texts_df, config.sketch))
        nodes_df = aggregate_by(
            sketches_df,
            ["fingerprint"],
            first=f"min(struct({_REPRESENTATIVE_SORT_KEY} AS senior, length, buckets))",
        )
        # Materialize the nodes so their generated ids stay stable.
        nodes_df = workspace.keep(
            nodes_df.selectExpr(
                "monotonically_increasing_id() AS node", "fingerprint", "first.*"
            )
        )
        members_df = workspace.keep(_find_shared_buckets(nodes_df, config, workspace))

        votes_df = aggregate_by(
            members_df, ["node", "length", "first"], votes="sum(tables)"
        )
        anchors_df = aggregate_by(
            votes_df,
            ["node", "length"],
            favourite=f"min(struct({_CANDIDATE_ORDER})).first",
        )
        anchors_df = workspace.keep(
            anchors_df.join(nodes_df.select("node", "senior.*"), "node")
        )
        words_df = workspace.keep(
            _words(
                texts_df.join(
                    broadcast_if_small(anchors_df.select("node", *ROW_KEY)), ROW_KEY
                )
            )
        )
        components_df = _find_connected_components(
            _link_tiles(
                _build_anchor_tiles(anchors_df, config, workspace), words_df, config
            ),
            workspace,
        )

        unresolved_df = _filter_multi_cluster_buckets(
            _with_cluster(members_df.drop("first", "tables"), components_df), workspace
        )
        if not unresolved_df.isEmpty():
            tile_assignments_df = _build_cross_cluster_tiles(
                _prune_by_shingle_overlap(unresolved_df, words_df, config, workspace),
                config,
                workspace,
            )
            components_df = _find_connected_components(
                components_df.union(_link_tiles(tile_assignments_df, words_df, config)),
                workspace,
            )

        clustered_df = _with_cluster(
            nodes_df.select("node", "fingerprint", "senior"), components_df
        )
        representatives_df = aggregate_by(
            clustered_df, ["cluster"], leader="min(senior)", size="count(*)"
        ).filter("size > 1")
        assigned_df = sketches_df.join(
            clustered_df.join(workspace.lookup(representatives_df), "cluster", "left"),
            "fingerprint",
        )
        return persist_result(
            assigned_df.selectExpr("doc_id", *ROW_KEY, "nvl(leader, senior) AS leader")
        )


def _compute_sketches(texts_df: DataFrame, sketch: OrderMinHash) -> DataFrame:
    """Compute each row's 128-bit word ``fingerprint``, ``length`` in words and LSH ``buckets``."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sequences = hash_word_sequences(batch["text"])
        shingles = [sketch.shingles(words) for words in sequences]
        lengths = np.array([len(words) for words in sequences])
        contents = (
            words if len(words) else text.as_py().encode()
            for words, text in zip(sequences, batch["text"])
        )
        buckets = sketch.buckets([sequence for sequence in shingles if len(sequence)])
        return {
            **to_column_dict(batch),
            "fingerprint": [
                blake2b(content, digest_size=16).digest() for content in contents
            ],
            "length": lengths,
            "buckets": to_list_array(
                buckets.ravel(), lengths_to_offsets((lengths > 0) * sketch.tables)
            ),
        }

    schema = f"doc_id bigint, {ROW_KEY_DDL}, fingerprint binary, length int, buckets array<bigint>"
    return map_slices(texts_df, sketch_batch, schema)


def _find_shared_buckets(
    nodes_df: DataFrame, config: MatchingConfig, workspace: Workspace
) -> DataFrame:
    """Return the members of buckets with multiple nodes, with each bucket's minimum node id as ``first``.

    Buckets with identical members are deduplicated, and ``tables`` counts how many were merged.
    """
    members_df = nodes_df.selectExpr("node", "length", "explode(buckets) AS bucket")
    signature_aggs = {
        "size": "count(*)",
        "first": "min(node)",
        "digest": "bit_xor(xxhash64(node))",
    }
    buckets_df = aggregate_by(
        members_df, ["bucket"], **signature_aggs, blocks=config.blocks()
    )
    distinct_buckets_df = aggregate_by(
        buckets_df.filter("size > 1"),
        [*signature_aggs, "blocks"],
        bucket="min(bucket)",
        tables="count(*)",
    )
    return members_df.join(
        workspace.lookup(
            distinct_buckets_df.select("bucket", "blocks", "first", "tables")
        ),
        "bucket",
    )


def _words(texts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``node``, with its ``words`` packed as 4-byte hashes."""

    def pack_words(batch: pa.RecordBatch) -> dict:
        packed = [
            words.astype(np.uint32).tobytes()
            for words in hash_word_sequences(batch["text"])
        ]
        return {"node": batch["node"], "words": packed}

    return map_slices(
        texts_df.select("node", "text"), pack_words, "node bigint, words binary"
    ).distinct()


def _build_anchor_tiles(
    anchors_df: DataFrame, config: MatchingConfig, workspace: Workspace
) -> DataFrame:
    """Build tiles that pair each anchor (``favourite``) with every block of the nodes assigned to it."""
    members_df = anchors_df.filter("node != favourite")
    block_counts_df = workspace.keep(
        aggregate_by(members_df, ["favourite"], blocks=config.blocks())
    )
    member_blocks_df = with_columns(
        members_df.join(broadcast_if_small(block_counts_df), "favourite"),
        block="int(pmod(xxhash64(node), blocks))",
    )
    anchor_blocks_df = block_counts_df.selectExpr(
        "favourite AS node", "favourite", "explode(sequence(0, blocks - 1)) AS block"
    )
    assignments_df = member_blocks_df.select(*anchor_blocks_df.columns).union(
        anchor_blocks_df
    )
    return assignments_df.selectExpr(
        "node", "node AS cluster", "array(xxhash64(favourite, block)) AS tiles"
    )


def _link_tiles(
    visits: DataFrame, words: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Shuffle each node in ``visits`` to its ``tiles`` and return edges between similar clusters within each tile."""
    sketch = config.sketch
    similarity = config.similarity

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, clusters, packed_texts = zip(*tile_rows)
            if len(set(clusters)) > 1:
                sequences = [
                    mix64(np.frombuffer(packed, np.uint32).astype(np.uint64))
                    for packed in packed_texts
                ]
                edges.extend(
                    link_similar_classes(
                        sequences, np.array(clusters), similarity, sketch
                    )
                )
            if len(edges) >= 10_000:
                yield pa.record_batch(list(zip(*edges)), ["child", "parent"])
                edges = []
        if edges:
            yield pa.record_batch(list(zip(*edges)), ["child", "parent"])

    exploded_df = visits.join(words, "node").selectExpr(
        "explode(tiles) AS tile", "cluster", "words"
    )
    tiles_df = exploded_df.repartition(
        get_task_count(exploded_df), "tile"
    ).sortWithinPartitions("tile")
    return tiles_df.mapInArrow(find_edges, "child bigint, parent bigint")


def _find_connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each linked node (``child``) to the minimum node id in its connected component."""
    edges_df = workspace.keep(edges_df)
    coalesced_df = edges_df.coalesce(edges_df.count() // _LINKS_PER_TASK + 1)
    return connected_components(with_columns(coalesced_df, group="0L"), workspace)


def _with_cluster(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``cluster``, the minimum node id in each node's current connected component."""
    parents_df = broadcast_if_small(components_df.selectExpr("child AS node", "parent"))
    return with_columns(
        nodes_df.join(parents_df, "node", "left"), cluster="nvl(parent, node)"
    ).drop("parent")


def _filter_multi_cluster_buckets(
    members_df: DataFrame, workspace: Workspace
) -> DataFrame:
    mixed_buckets_df = aggregate_by(
        members_df, ["bucket"], is_mixed="min(cluster) < max(cluster)"
    ).filter("is_mixed")
    return workspace.keep(
        members_df.join(workspace.lookup(mixed_buckets_df), "bucket", "left_semi")
    )


def _prune_by_shingle_overlap(
    members_df: DataFrame,
    words: DataFrame,
    config: MatchingConfig,
    workspace: Workspace,
) -> DataFrame:
    """Drop members of multi-block buckets that cannot match any such member of another cluster.

    A shingle is private if it occurs in only one cluster. A passage made up of private shingles is unshared with every
    text outside that cluster. Shingles are hash-partitioned into bounded groups to find the private ones. If a task
    sees a shingle in multiple clusters or at many positions, it shuffles a single sentinel row instead, so a passage
    common to all texts does not cause skew.
    """
    texts_df = (
        members_df.filter("blocks > 1").select("node", "cluster", "length").distinct()
    )
    sketch = config.sketch
    if (total_words := texts_df.selectExpr("sum(length)").first()[0]) is None:
        return members_df
    num_partitions = total_words // config.block_words + 1
    similarity = config.similarity

    def partition_shingles(batch: pa.RecordBatch) -> dict:
        sequences = [
            sketch.shingles(np.frombuffer(packed, np.uint32))
            for packed in batch["words"].to_pylist()
        ]
        lengths = np.array([len(sequence) for sequence in sequences])
        owners = np.column_stack([batch["cluster"], batch["node"]]).repeat(
            lengths, axis=0
        )
        shingles = np.concatenate(sequences).view(np.int64)
        positions = ranges(np.zeros_like(lengths), lengths)
        postings = _mark_shared_shingles(np.column_stack([shingles, owners, positions]))
        postings = postings[
            np.lexsort((postings[:, 2], postings[:, 0] % num_partitions))
        ]
        partition_ids, starts = np.unique(
            postings[:, 0] % num_partitions, return_index=True
        )
        return {
            "range": partition_ids,
            "holdings": [
                partition.tobytes() for partition in np.split(postings, starts[1:])
            ],
        }

    def collect_private_positions(table: pa.Table) -> pa.Table:
        postings = _mark_shared_shingles(
            np.frombuffer(b"".join(table["holdings"].to_pylist()), np.int64).reshape(
                -1, 4
            )
        )
        postings = postings[postings[:, 2] != _NO_OWNER]
        postings = postings[np.argsort(postings[:, 2])]
        nodes, counts = np.unique(postings[:, 2], return_counts=True)
        return pa.table(
            [
                nodes,
                to_list_array(
                    postings[:, 3].astype(np.int32), lengths_to_offsets(counts)
                ),
            ],
            ["node", "private"],
        )

    def flag_prunable_nodes(batch: pa.RecordBatch) -> dict:
        is_prunable = []
        for length, private_positions in zip(
            batch["length"].to_pylist(), batch["private"]
        ):
            is_private = np.zeros(max(length - sketch.shingle_words + 1, 1), bool)
            is_private[private_positions.values.to_numpy()] = True
            is_prunable.append(
                bool(
                    count_unshared_words(is_private, sketch.shingle_words)
                    > max_allowed_edits(length, similarity)
                )
            )
        return {"loner": batch["node"], "is_foreign": is_prunable}

    postings_df = map_slices(
        texts_df.join(words, "node"),
        partition_shingles,
        "range bigint, holdings binary",
    )
    private_df = postings_df.groupBy("range").applyInArrow(
        collect_private_positions, "node bigint, private array<int>"
    )
    private_df = aggregate_by(
        private_df, ["node"], private="flatten(collect_list(private))"
    ).join(texts_df, "node")
    prunable_df = (
        map_slices(private_df, flag_prunable_nodes, "loner bigint, is_foreign boolean")
        .filter("is_foreign")
        .select("loner")
    )
    return workspace.keep(
        members_df.join(
            workspace.lookup(prunable_df),
            F.expr("node = loner AND blocks > 1"),
            "left_anti",
        )
    )


def _mark_shared_shingles(holdings: np.ndarray) -> np.ndarray:
    """Keep the postings of private shingles and collapse each shared shingle into one sentinel row.

    ``holdings`` contains (shingle, cluster, node, position) postings. Frequent shingles are treated as shared, which
    only retains extra candidates and never loses an edge.
    """
    holdings = holdings[np.argsort(holdings[:, 0])]
    shingles, starts, counts = np.unique(
        holdings[:, 0], return_index=True, return_counts=True
    )
    min_cluster, max_cluster = (
        ufunc.reduceat(holdings[:, 1], starts) for ufunc in (np.minimum, np.maximum)
    )
    is_shared = (min_cluster != max_cluster) | (counts > _MAX_PRIVATE_HOLDERS)
    sentinel_rows = np.column_stack(
        [shingles[is_shared], np.full((is_shared.sum(), 3), _NO_OWNER)]
    )
    return np.vstack([holdings[np.repeat(~is_shared, counts)], sentinel_rows])


def _build_cross_cluster_tiles(
    members_df: DataFrame, config: MatchingConfig, workspace: Workspace
) -> DataFrame:
    """Build tiles that pair each block of a bucket with each block of the nodes outside its largest cluster."""
    cluster_sizes_df = aggregate_by(members_df, ["bucket", "cluster"], size="count(*)")
    largest_clusters_df = aggregate_by(
        cluster_sizes_df, ["bucket"], largest="max(struct(size, cluster)).cluster"
    )
    members_df = with_columns(
        members_df.join(workspace.lookup(largest_clusters_df), "bucket"),
        is_outsider="cluster != largest",
    )
    grids_df = aggregate_by(
        members_df,
        ["bucket"],
        rows=config.blocks("is_outsider"),
        columns=config.blocks(),
    )
    grid_members_df = members_df.join(
        workspace.lookup(grids_df.filter("rows > 0")), "bucket"
    )

    row_expr, column_expr = (
        f"int(pmod(xxhash64(node, bucket), {count_col}))"
        for count_col in ("rows", "columns")
    )
    column_tiles = (
        f"transform(sequence(0, rows - 1), row -> xxhash64(bucket, row, {column_expr}))"
    )
    row_tiles = f"transform(sequence(0, columns - 1), column -> xxhash64(bucket, {row_expr}, column))"
    return grid_members_df.selectExpr(
        "node",
        "cluster",
        f"IF(is_outsider, array_union({column_tiles}, {row_tiles}), {column_tiles}) AS tiles",
    )
