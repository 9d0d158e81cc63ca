"""Deterministic join keys for rows whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.common.workspace import broadcast_if_small

ROW_KEY = ["id_key", "text_key"]
ROW_KEY_DDL = "id_key bigint, text_key int"


def with_row_key(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select the id as a bigint, the text with nulls replaced by empty strings, and the ``ROW_KEY`` columns.

    The key is never null and is shared only by rows with the same id and text. It depends only on the row's values,
    so it is stable across scans and task retries.
    """
    key_columns = map(Column.alias, _row_key(df[id_column], df[text_column]), ROW_KEY)
    return df.select(
        df[id_column].cast("bigint"),
        F.nvl(df[text_column], F.lit("")).alias(text_column),
        *key_columns,
    )


def semi_join_on_key(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return documents whose ``ROW_KEY`` is in the materialized ``keys_df``, keeping all columns."""
    return _filter_by_key(documents_df, keys_df, "left_semi")


def anti_join_on_key(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return documents whose ``ROW_KEY`` is not in the materialized ``keys_df``, keeping all columns."""
    return _filter_by_key(documents_df, keys_df, "left_anti")


def _filter_by_key(documents_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys_df = broadcast_if_small(keys_df.select(*ROW_KEY))
    id_key, text_key = _row_key(documents_df["doc_id"], documents_df["text"])
    return documents_df.join(
        keys_df, (id_key == keys_df["id_key"]) & (text_key == keys_df["text_key"]), how
    )


def _row_key(row_id: Column, text: Column) -> tuple[Column, Column]:
    return F.nvl(row_id.cast("bigint"), F.xxhash64(text)), F.hash(row_id.isNull(), text)
