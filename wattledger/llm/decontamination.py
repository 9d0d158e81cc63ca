"""Detect benchmark contamination in training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns, aggregate_by
from wattledger.llm.common.rows import ROW_KEY, anti_join_on_key
from wattledger.llm.common.workspace import (
    Workspace,
    broadcast_if_small,
    persist_result,
)
from wattledger.llm.positional_index import PositionalIndex, tokenize

WINDOW_WORDS = 10


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Search the documents for each sliding window of ``window`` words in the benchmark items (``item_id``, ``text``).

    A shorter item forms a single window. Returns ``doc_id``, ``n_words`` and three sorted arrays per document row:

    * ``hit_positions``: zero-based positions of the words covered by an exact window match;
    * ``item_ids``: IDs, as strings, of the items with an exact window match;
    * ``near_item_ids``: IDs of other items with a window whose words all occur within ``slop`` of their expected
      positions.

    Null and empty texts have no words. Duplicate documents each get a row, and duplicate items count once. An item
    with a null ID produces hits but is not listed. If the benchmark is empty, all arrays are empty.
    """
    return _find_benchmark_matches(documents, benchmark, window, slop).drop(*ROW_KEY)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    return anti_join_on_key(
        documents,
        _find_benchmark_matches(documents, benchmark, window, slop=0).filter(
            "size(hit_positions) > 0"
        ),
    )


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    with Workspace(documents.sparkSession) as workspace:
        windows_df = _build_benchmark_windows(benchmark, window)
        # Materialize the nondeterministic IDs so that they stay stable across reads.
        phrases_df = workspace.keep(
            with_columns(
                windows_df.select("terms").distinct(),
                phrase_id="monotonically_increasing_id()",
            )
        )
        phrase_items_df = workspace.keep(
            windows_df.join(phrases_df, "terms").select("phrase_id", "item_id")
        )

        index = PositionalIndex.build(
            documents, workspace, phrases_df.selectExpr("explode(terms) AS term")
        )
        matches_df = index.search(phrases_df, workspace, slop).join(
            broadcast_if_small(phrase_items_df), "phrase_id"
        )
        document_matches_df = aggregate_by(
            matches_df,
            ROW_KEY,
            spans="collect_set(struct(start, length)) FILTER (WHERE displacement = 0)",
            exact="collect_set(item_id) FILTER (WHERE displacement = 0)",
            near="collect_set(item_id)",
        )
        positions = "flatten(transform(spans, span -> sequence(span.start, span.start + span.length - 1)))"
        joined_df = index.documents().join(document_matches_df, ROW_KEY, "left")
        return persist_result(
            joined_df.selectExpr(
                "doc_id",
                *ROW_KEY,
                "n_words",
                f"nvl(sort_array(array_distinct({positions})), array()) AS hit_positions",
                "nvl(sort_array(exact), array()) AS item_ids",
                "nvl(sort_array(array_except(near, exact)), array()) AS near_item_ids",
            )
        )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct (``item_id``, ``terms``) pairs for the sliding windows of each benchmark item."""
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{tokenize('text')} AS words"
    ).filter("size(words) > 0")
    starts = f"sequence(1, greatest(size(words) - {window - 1}, 1))"
    windows = (
        f"explode(transform({starts}, start -> slice(words, start, {window}))) AS terms"
    )
    return items_df.selectExpr("item_id", windows).distinct()
