"""Test model accuracy on held-out projects and scoring with a saved model."""

from __future__ import annotations

import math

from tests.messy import generate_messy_runs
from tests.tables import (
    make_forecast_line,
    lineage,
    rows_of,
    small_facility,
    write_runs,
    write_table,
)
from wattledger import Portfolio
from wattledger.learning import categories, screening
from wattledger.queries.learning import lcoe_screening_model, suggest_account_category
from wattledger.sources.tables import read_table

# The split depends on the project's SHA-256 hash, which starts with "c" for "a" and "3" for "b".
TRAINING_PROJECT, HELD_OUT_PROJECT = "a", "b"


def test_screening_beats_median_baseline_and_scores_malformed_runs(
    spark, data_root, tmp_path
):
    model_path = str(tmp_path / "model")
    scored_pdf = lcoe_screening_model(
        spark, str(data_root / "sf0.1"), model_path
    ).toPandas()
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.data_split == split] for split in ("train", "test")
    )
    medians = test_pdf.technology.map(
        train_pdf.groupby("technology").actual_lcoe.median()
    )
    model_error, baseline_error = (
        (pred / test_pdf.actual_lcoe - 1).abs().median()
        for pred in (test_pdf.predicted_lcoe, medians)
    )
    assert len(train_pdf) > 1000 and len(test_pdf) > 200
    assert model_error < 0.4 * baseline_error

    data_dir = write_runs(tmp_path / "new", generate_messy_runs(20, seed=10))
    new_runs = Portfolio({"raw_inputs": read_table(spark, data_dir, "raw_inputs")})
    predictions = [
        row.predicted_lcoe for row in screening.screen(new_runs, model_path).collect()
    ]
    assert len(predictions) > 20 and all(
        0 < prediction < math.inf for prediction in predictions
    )


def test_screening_predicts_null_until_one_training_run_exists(spark, tmp_path):
    data_dir = write_runs(
        tmp_path, [small_facility("unseen", project=HELD_OUT_PROJECT)]
    )
    assert (
        rows_of(
            lcoe_screening_model(spark, data_dir).select("data_split", "predicted_lcoe")
        )
        == [("test", None)] * 3
    )

    write_runs(tmp_path, [small_facility("seen", project=TRAINING_PROJECT)])
    ratios = [
        row.predicted_lcoe / row.actual_lcoe
        for row in lcoe_screening_model(spark, data_dir).collect()
    ]
    assert len(ratios) == 6 and all(0.95 < ratio < 1.05 for ratio in ratios)


def test_category_model_is_accurate_on_held_out_lines_and_matches_saved_model(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    model_path = str(tmp_path / "model")
    scored_df = suggest_account_category(spark, data_dir, model_path)
    test_pdf = scored_df.where("data_split = 'test'").toPandas()
    assert len(test_pdf) > 200
    assert (test_pdf.suggested_category == test_pdf.known_category).mean() > 0.85
    rescored_df = categories.suggest_categories(
        read_table(spark, data_dir, "raw_forecast"), model_path
    )
    assert rows_of(rescored_df) == rows_of(scored_df.drop("data_split"))


def test_suggestions_use_only_training_labels_and_handle_nulls(spark, tmp_path):
    held_out = lineage("x", project=HELD_OUT_PROJECT)
    training = lineage("y", project=TRAINING_PROJECT)
    lines = [
        make_forecast_line(held_out, 1, "1.10", {}, budget_item="Parcel option"),
        make_forecast_line(held_out, 2, None, {}),
    ]
    write_table(tmp_path, "raw_forecast", lines * 2)

    def collect_suggestions() -> list[tuple]:
        return rows_of(
            suggest_account_category(spark, str(tmp_path)).select(
                "data_split", "suggested_category"
            )
        )

    assert collect_suggestions() == [("test", None), ("unlabeled", None)]
    write_table(
        tmp_path,
        "raw_forecast",
        [make_forecast_line(training, 1, "10.10", {}, budget_item="Design study")],
    )
    assert collect_suggestions() == [
        ("test", "Engineering"),
        ("train", "Engineering"),
        ("unlabeled", "Engineering"),
    ]
