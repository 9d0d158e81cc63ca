"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm.common.training import in_fold

# This fold is held out from classifier training so it can be used to measure accuracy.
CLASSIFIER_TEST_FOLD = 0


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def read_training_labels(spark: SparkSession, location: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column`` (aliased to ``label``) from the ``labels`` table, excluding the test fold."""
    labels = read_table(spark, location, "labels")
    return labels.filter(f"NOT {in_fold(CLASSIFIER_TEST_FOLD)}").selectExpr(
        "doc_id", f"{column} AS label"
    )


def get_tokenizer_path(name: str) -> Path:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)
