"""Fold assignment and size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import aggregate_by
from wattledger.llm.common.workspace import Workspace

NUM_FOLDS = 5


def in_fold(fold: int) -> str:
    """Return a SQL predicate for whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return f"(crc32(CAST(doc_id AS STRING)) % {NUM_FOLDS} <=> {fold})"


def sample_labelled_documents(
    documents_df: DataFrame,
    labels_df: DataFrame,
    workspace: Workspace,
    max_documents: int,
    max_bytes: int,
) -> DataFrame:
    """Return a materialized, deterministic sample with columns ``draw`` (a hash of the id), ``text`` and ``label``.

    The sample has at most ``max_documents`` ids and ``max_bytes`` of text, and excludes ids that exceed a tenth of that
    byte limit. Rows of ``labels_df`` with a null ``doc_id`` or ``label`` are ignored. The maximum label per id is used,
    and duplicate rows are dropped.
    """
    valid_labels_df = aggregate_by(
        labels_df.dropna(subset=["doc_id", "label"]),
        ["doc_id"],
        label="int(max(int(label)) > 0)",
    )
    sampled_labels_df = (
        valid_labels_df.selectExpr("*", "xxhash64(doc_id) AS draw")
        .orderBy("draw")
        .limit(max_documents)
    )
    texts_df = documents_df.selectExpr("doc_id", "nvl(text, '') AS text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = workspace.keep(texts_df.select("draw", "text", "label").distinct())

    sizes = aggregate_by(
        sample_df, ["draw"], bytes="sum(octet_length(text) + 1)"
    ).filter(f"bytes <= {max_bytes // 10}")
    sizes = sizes.toArrow().sort_by("draw")
    selected_keys = sizes.select(["draw"]).filter(
        sizes["bytes"].to_numpy().cumsum() <= max_bytes
    )
    return sample_df.join(
        F.broadcast(sample_df.sparkSession.createDataFrame(selected_keys)),
        "draw",
        "left_semi",
    )
