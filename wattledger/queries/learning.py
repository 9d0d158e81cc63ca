"""Queries that train a model, save it and evaluate it on held-out projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.learning import categories, screening
from wattledger.operators.portfolio import Portfolio
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import read_table


def lcoe_screening_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a model to predict LCOE from the inputs tab alone, and return predicted and actual values."""
    scratch = ScratchFolder(spark)
    return screening.train(
        Portfolio.load(spark, data_dir),
        model_path or f"{scratch.location}/model",
        scratch,
    )


def suggest_account_category(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a classifier on forecast lines with account codes, and predict a spend category for every line."""
    scratch = ScratchFolder(spark)
    return categories.train(
        read_table(spark, data_dir, "raw_forecast"),
        model_path or f"{scratch.location}/model",
        scratch,
    )
