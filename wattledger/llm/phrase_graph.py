"""A compacted de Bruijn graph of the frequent phrases in a corpus.

A node is unary if a single incoming edge and a single outgoing edge each account for all its occurrences. The edges
along a chain of unary nodes have the same weight and form a passage that only occurs in full, such as a licence line.
The chain is stored as that passage. All other nodes are junctions. A chain cannot form a cycle, because every text
fragment has a start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns, aggregate_by, union_all
from wattledger.llm.common.expressions import force_column_evaluation
from wattledger.llm.common.workspace import Workspace
from wattledger.llm.phrase_flow import find_frequent_phrases

# Maximum edges per segment. Longer paths are split to keep row size bounded.
SEGMENT_EDGES = 1_000

_PHRASE_KEY = ["lang", "phrase"]
_PHRASE_COUNT_COLUMNS = [*_PHRASE_KEY, "size", "count"]


@dataclass(frozen=True)
class PhraseGraph:
    """The graph's materialized tables, all keyed by ``lang``.

    Attributes:
        edge_words: The number of words per edge. A node has one fewer.
        paths: Each ``path``, identified by its first edge, as numbered ``segment``s with their ``text`` and ``count``.
        others: The ``phrase``, ``size`` and ``count`` of the junctions and of all shorter phrases.
        totals: The total word ``count``.
    """

    edge_words: int
    paths: DataFrame
    others: DataFrame
    totals: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, workspace: Workspace, edge_words: int, min_count: int
    ) -> PhraseGraph:
        """Build the graph of edges and nodes that occur at least ``min_count`` times, with their exact counts."""
        counts = workspace.keep(find_frequent_phrases(documents, edge_words, min_count))
        edges = counts.filter(f"size = {edge_words}")
        nodes = workspace.keep(
            _with_heaviest_edges(counts.filter(f"size = {edge_words - 1}"), edges)
        )
        links = nodes.filter("is_unary").selectExpr(
            "lang", "leaving AS phrase", "entering AS path", "1L AS step"
        )
        paths = workspace.keep(
            _build_segment_texts(
                edges.join(_resolve_path_roots(links, workspace), _PHRASE_KEY, "left")
            )
        )
        junctions = nodes.filter("NOT is_unary").select(*_PHRASE_COUNT_COLUMNS)
        other_phrases = junctions.union(
            counts.filter(f"size BETWEEN 1 AND {edge_words - 2}")
        )
        return cls(
            edge_words,
            paths,
            other_phrases,
            aggregate_by(counts.filter("size = 0"), ["lang"], count="sum(count)"),
        )

    def edges(self) -> DataFrame:
        """Return ``lang``, ``phrase``, ``size`` and ``count`` for each edge."""
        return self._along_paths(self.edge_words, margin=0)

    def unary_nodes(self) -> DataFrame:
        """Return ``lang``, ``phrase``, ``size`` and ``count`` for each interior node of a path."""
        return self._along_paths(self.edge_words - 1, margin=1)

    def _along_paths(self, size: int, margin: int) -> DataFrame:
        paths = force_column_evaluation(
            with_columns(
                self.paths,
                words="split(text, ' ')",
                first=f"1 + IF(segment = 0, {margin}, 0)",
            )
        )
        last_start_expr = f"size(words) - {self.edge_words - 1}"
        phrases_expr = f"transform(sequence(first, {last_start_expr}), at -> array_join(slice(words, at, {size}), ' '))"
        eligible_paths = paths.filter(f"first <= {last_start_expr}")
        return eligible_paths.selectExpr(
            "lang", f"explode({phrases_expr}) AS phrase", f"{size} AS size", "count"
        )


def _with_heaviest_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's highest-weight ``entering`` and ``leaving`` edges; set ``is_unary`` if both match its count."""
    source_expr = "substring_index(phrase, ' ', size - 1)"
    target_expr = "substring_index(phrase, ' ', 1 - size)"
    edge_expr = "struct(count, phrase)"
    endpoints = edges.selectExpr(
        "lang",
        f"stack(2, {source_expr}, NULL, {edge_expr}, {target_expr}, {edge_expr}, NULL) AS (phrase, into, out)",
    )
    aggregated = aggregate_by(
        nodes.unionByName(endpoints, allowMissingColumns=True),
        _PHRASE_KEY,
        **{name: f"max({name})" for name in ("size", "count", "into", "out")},
    )
    is_unary = "into.count <=> count AND out.count <=> count"
    return aggregated.selectExpr(
        *_PHRASE_COUNT_COLUMNS,
        "into.phrase AS entering",
        "out.phrase AS leaving",
        f"{is_unary} AS is_unary",
    )


def _resolve_path_roots(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Follow predecessor links until ``path`` is the first edge of each path and ``step`` is the distance from it.

    Uses pointer jumping: each iteration doubles the distance a link spans, so a million-edge path takes 20 iterations.
    """
    resolved = [links.filter("false")]
    while not links.isEmpty():
        ancestors = union_all([links, *resolved]).toDF(
            "lang", "path", "origin", "further"
        )
        updated_links = workspace.keep(
            links.join(ancestors, ["lang", "path"], "left").selectExpr(
                *_PHRASE_KEY,
                "nvl(origin, path) AS path",
                "step + nvl(further, 0) AS step",
                "further = step AS goes_on",
            )
        )
        resolved.append(updated_links.filter("goes_on IS NOT TRUE").drop("goes_on"))
        links = updated_links.filter("goes_on").drop("goes_on")
    return union_all(resolved)


def _build_segment_texts(edges: DataFrame) -> DataFrame:
    """Build each segment's text by concatenating its first edge with the last word of each subsequent edge."""
    segmented_edges = with_columns(
        edges, path="nvl(path, phrase)", segment=f"nvl(step, 0) DIV {SEGMENT_EDGES}"
    )
    new_words_expr = (
        f"IF(step % {SEGMENT_EDGES} > 0, substring_index(phrase, ' ', -1), phrase)"
    )
    text_expr = f"array_join(sort_array(collect_list(struct(step, {new_words_expr} AS adds))).adds, ' ')"
    return aggregate_by(
        segmented_edges, ["lang", "path", "segment"], text=text_expr, count="max(count)"
    )
