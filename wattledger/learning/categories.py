"""Suggest a cost category for forecast lines whose account code is missing or unknown."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame

from wattledger.functions.sql import array_literal, with_columns, literal
from wattledger.learning.splits import PROJECT_SPLIT
from wattledger.operators import forecast
from wattledger.sources.scratch import ScratchFolder
from wattledger.technologies import PLANT_KEYS

# Model inputs. The account code is excluded because it would leak the label.
TAG_COLUMNS = ("vendor", "cat", "cost_type", "technology")
FEATURE_COLUMNS = ("budget_item", *TAG_COLUMNS)

_LINE_KEY = (*PLANT_KEYS, "source_row")
_WORD_TOKENS = r"regexp_extract_all(lower(nvl(budget_item, '')), r'[\p{L}\p{N}]+', 0)"
_TAG_TOKENS = ", ".join(
    f"concat('{name}=', lower(trim(nvl({name}, ''))))" for name in TAG_COLUMNS
)
_TOKENS = f"concat({_WORD_TOKENS}, array({_TAG_TOKENS}))"


def fit(lines_df: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on the words and tags of lines labeled with ``known_category``; return ``None`` if empty."""
    # Safe to collect: the chart of accounts has only a few categories.
    categories = lines_df.selectExpr("sort_array(collect_set(known_category))").first()[
        0
    ]
    if not categories:
        return None
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=2**15, binary=True
        ),
        NaiveBayes(),
        IndexToString(
            inputCol="prediction", outputCol="suggested_category", labels=categories
        ),
    ]
    label_expr = (
        f"double(array_position({array_literal(categories)}, known_category) - 1)"
    )
    return Pipeline(stages=stages).fit(
        with_columns(lines_df, tokens=_TOKENS, label=label_expr)
    )


def predict(model: PipelineModel, lines_df: DataFrame) -> DataFrame:
    """Add ``suggested_category`` to lines that have the ``FEATURE_COLUMNS``, any of which may be null."""
    return model.transform(with_columns(lines_df, tokens=_TOKENS)).selectExpr(
        *lines_df.columns, "suggested_category"
    )


def suggest_categories(raw_forecast_df: DataFrame, model_path: str) -> DataFrame:
    """Suggest a category for every line of new forecasts with a saved model."""
    scored_df = predict(PipelineModel.load(model_path), _label_lines(raw_forecast_df))
    return scored_df.select(*_LINE_KEY, "known_category", "suggested_category")


def train(
    raw_forecast_df: DataFrame, model_path: str, scratch: ScratchFolder
) -> DataFrame:
    """Fit on the labeled lines of the training projects, save the model, and return a suggestion for every line."""
    split_expr = f"IF(known_category IS NULL, 'unlabeled', {PROJECT_SPLIT})"
    lines_df = scratch.keep(
        with_columns(_label_lines(raw_forecast_df), data_split=split_expr)
    )
    model = fit(lines_df.filter("data_split = 'train'"))
    if model is None:
        scored_df = with_columns(lines_df, suggested_category="string(NULL)")
    else:
        model.save(model_path)
        scored_df = predict(model, lines_df)
    return scored_df.select(
        *_LINE_KEY, "known_category", "data_split", "suggested_category"
    )


def _label_lines(raw_forecast_df: DataFrame) -> DataFrame:
    lines_df = raw_forecast_df.select(
        "run_id", "source_row", "project_id", "acct_code", *FEATURE_COLUMNS
    ).distinct()
    category_expr = f"nullif(major_category, {literal(forecast.UNCLASSIFIED)})"
    return with_columns(forecast.with_category(lines_df), known_category=category_expr)
