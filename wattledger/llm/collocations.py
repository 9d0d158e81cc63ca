"""Extract collocations such as names, technical terms and fixed expressions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns, aggregate_by, union_all
from wattledger.llm.common.workspace import Workspace, persist_result
from wattledger.llm.phrase_graph import PhraseGraph
from wattledger.operators.partitioning import salted_join, get_task_count

# Factor by which the number of buckets per language shrinks in each round of top-k selection.
_FAN_IN = 64


def find_collocations(
    documents_df: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    top: int = 2_000,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` with two to ``max_words`` words and at least ``min_count`` occurrences.

    Texts are split into segments at ``.,;:!?`` and line breaks, then into words at spaces and tabs. A-Z is lowercased.
    Every occurrence within a segment counts, including overlaps. Each two-way split of a phrase is scored exactly as
    ``floor(1000000 * count^2 / (left_count * right_count))``. The phrase's ``score`` is the minimum, and ``cut`` is the
    first split position that attains it. A phrase is dropped if a longer frequent phrase accounts for at least
    ``subsumption_percent`` of its occurrences.

    ``rank`` starts at 1, ordered by descending score, descending count, then ``phrase`` in byte order. ``lang_words``
    is the language's total word count. A null language becomes ``und``, null text is treated as empty, and texts are
    never truncated. Duplicate rows are all counted, ids and other columns are ignored, and an empty input produces an
    empty result.
    """
    if max_words < 2 or min_count < 1 or subsumption_percent > 100:
        raise ValueError(
            "a phrase has at least two words and one occurrence, and at most 100 percent of another's"
        )
    with Workspace(documents_df.sparkSession) as workspace:
        graph = PhraseGraph.build(documents_df, workspace, max_words, min_count)
        scored_df = _find_weakest_splits(
            workspace.keep(_drop_subsumed_phrases(graph, subsumption_percent)), graph
        )
        ranked_df = _select_top_phrases(scored_df, top).join(
            graph.totals.withColumnRenamed("count", "lang_words"), "lang"
        )
        return persist_result(
            ranked_df.select("lang", "rank", *scored_df.columns[1:], "lang_words")
        )


def cohesion_score(count: str, left_count: str, right_count: str) -> str:
    """Score one split, using decimals because the products overflow 64 bits at about three million occurrences."""
    joint, left, right = (
        f"CAST({number} AS DECIMAL(19, 0))"
        for number in (count, left_count, right_count)
    )
    return f"({joint} * {joint} * 1000000) DIV ({left} * {right})"


def _drop_subsumed_phrases(graph: PhraseGraph, percent: int) -> DataFrame:
    """Return candidates not subsumed by a longer phrase. Unary nodes are always fully subsumed by their edges.

    The most frequent phrase containing a candidate is only one word longer, so longer ones need not be checked.
    """
    candidates_df = graph.edges().union(graph.others).filter("size > 1")
    subphrases_expr = "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) AS phrase"
    extensions_df = (
        candidates_df.union(graph.unary_nodes())
        .filter("size > 2")
        .selectExpr("lang", subphrases_expr, "count AS around")
    )
    combined_df = candidates_df.unionByName(extensions_df, allowMissingColumns=True)
    counts_df = aggregate_by(
        combined_df,
        ["lang", "phrase"],
        size="max(size)",
        count="max(count)",
        around="max(around)",
    )
    return counts_df.filter(
        f"count IS NOT NULL AND (100 * around >= {percent} * count) IS NOT TRUE"
    ).drop("around")


def _find_weakest_splits(candidates: DataFrame, graph: PhraseGraph) -> DataFrame:
    sides_expr = "stack(2, true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - size))"
    parts_df = with_columns(
        candidates, cut="explode(sequence(1, size - 1))"
    ).selectExpr("*", f"{sides_expr} AS (is_left, part)")
    part_counts_df = union_all([graph.others, graph.unary_nodes()]).selectExpr(
        "lang", "phrase AS part", "count AS part_count"
    )
    # Salt the join: frequent words appear in many phrases and skew the join key.
    splits_df = aggregate_by(
        salted_join(
            parts_df, part_counts_df, ["lang", "part"], salt_by="phrase"
        ).repartition("lang", "phrase"),
        ["lang", "phrase", "count", "cut"],
        left_count="max(IF(is_left, part_count, NULL))",
        right_count="max(IF(is_left, NULL, part_count))",
    )
    min_split_expr = f"min(struct({cohesion_score('count', 'left_count', 'right_count')} AS score, cut, left_count, right_count))"
    return aggregate_by(
        splits_df, ["lang", "phrase", "count"], weakest=min_split_expr
    ).select("lang", "phrase", "count", "weakest.*")


def _select_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Select the top phrases over progressively fewer hash buckets, so no task receives all of a large language."""
    num_buckets = get_task_count(scored)
    while True:
        bucket_clause = (
            f", pmod(xxhash64(phrase), {num_buckets})" if num_buckets > 1 else ""
        )
        rank_expr = f"bigint(row_number() OVER (PARTITION BY lang{bucket_clause} ORDER BY score DESC, count DESC, phrase))"
        scored = with_columns(scored, rank=rank_expr).filter(f"rank <= {top}")
        if num_buckets == 1:
            return scored
        num_buckets = math.ceil(num_buckets / _FAN_IN)
