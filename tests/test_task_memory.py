"""Per-task memory usage does not grow with table size."""

from __future__ import annotations

import gzip
import re
from datetime import date

import pyarrow.parquet as pq
from tests.tables import Run, rows_of, small_facility, write_runs
from wattledger import Portfolio
from wattledger.operators import history, inputs, partitioning, valuation
from wattledger.operators.workbook import cells
from wattledger.plans import ingest


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filtering_by_pending_sheets_does_not_reshuffle_cells(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sheets_df = session.range(6).selectExpr(
        "id DIV 2 AS workbook_id", "string(id % 2) AS tab"
    )
    pending_df = session.sql(
        "FROM VALUES (0L, '1'), (0L, '1'), (2L, '0') AS waiting(workbook_id, tab) SELECT *"
    )
    filtered_df = ingest._filter_cells_by_sheets(
        partitioning.repartition_by_key(sheets_df, "workbook_id").distinct(), pending_df
    )
    assert not re.search(
        r"hashpartitioning\(workbook_id#\d+L, tab", get_executed_plan(filtered_df)
    )
    assert rows_of(filtered_df) == [(0, "1"), (2, "0")]


def test_cell_deduplication_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "CELLS_PER_TASK", 2)
    cell_exprs = [
        "'Inputs' AS tab",
        "1 AS row_num",
        "1 AS col_num",
        "'text' AS kind",
        "' 5% ' AS cell_text",
    ]
    normalized_df = cells.normalize(
        spark.range(400).selectExpr("id DIV 2 AS workbook_id", *cell_exprs)
    )
    post_shuffle, pre_shuffle = get_executed_plan(normalized_df).split("Exchange ")
    assert re.match(r"hashpartitioning\(workbook_id#\d+L, 200\)", pre_shuffle)
    assert "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle
    assert rows_of(normalized_df.select("trimmed", "value_num")) == [("5%", 5.0)] * 200


def test_input_comparison_shuffles_twice_and_scales_partitions_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "CELLS_PER_TASK", 2)
    runs = [Run("first"), Run("second", day=2)]
    for index, run in enumerate(runs):
        run.inputs(
            "Solar",
            1,
            {f"Input {row}": index if row == 7 else row for row in range(70)},
        )
    changes_df = history.input_changes(
        Portfolio.load(spark, write_runs(tmp_path, runs)).raw["raw_inputs"]
    )
    assert re.findall(
        r", (\d+)\), REPARTITION_BY_NUM", get_executed_plan(changes_df)
    ) == ["140", "70"]
    assert rows_of(
        changes_df.select("run_id", "source_row", "previous_value_raw", "value_raw")
    ) == [("second", 8, "0", "1")]


def test_annual_statement_avoids_aggregation_and_sort_across_plants(spark, tmp_path):
    portfolio = Portfolio.load(spark, write_runs(tmp_path, [small_facility("run")]))
    statement_df = valuation.annual_cost_statement(
        valuation.build_cash_flows(portfolio)
    )
    assert not re.search(
        "Aggregate|Window|Sort", get_executed_plan(statement_df).split("Generate ")[0]
    )
    solar_df = statement_df.filter("technology = 'Solar'").select(
        "calendar_year", "capex_usd"
    )
    assert rows_of(solar_df) == [(2024, 1e7), (2025, 0.0), (2026, 0.0)]


def test_capex_spend_avoids_hash_aggregation_and_sort_across_plants(spark, tmp_path):
    run = Run("run")
    april = date(2024, 4, 1)
    may = date(2024, 5, 1)
    lines = [
        ("Racks", {}),
        (None, {april: 1.0}),
        ("Panels", {april: 2.0, may: -4.0}),
        ("Roads", {may: 4.0}),
    ]
    for label, spend in [*lines, *[(label, {april: 500.0}) for label, _ in lines]]:
        run.capex("Solar", label, 10, spend)
    spend = Portfolio.load(spark, write_runs(tmp_path, [run, run])).capex_spend()
    assert not re.search(r"\bHashAggregate|Window|Sort", get_executed_plan(spend))
    assert rows_of(spend.drop("run_id", "technology")) == [
        (date(2024, 4, 30), 3.0, 1),
        (date(2024, 5, 31), 0.0, 2),
    ]


def test_line_items_avoid_extra_aggregation_and_sort_across_plants(spark):
    sheet_rows = [
        ("Solar", "Year 1 Rate", None, "9", 9.0),
        ("Solar", "Expense", 2.0, "Mowing", None),
        ("Solar", "Year 1 Rate", None, "5", 5.0),
        ("Solar", "Year 1 Rate", 1.0, "3", 3.0),
        ("Solar", "Expense", 3.0, "No details", None),
        ("Solar", "Fixed-term Expense", 2.0, "Washing", None),
        ("Solar", "Year 1 Rate", None, "7", 7.0),
        ("Solar", "Expense", 4.0, "Blank", None),
        ("Solar", "Unit", None, None, None),
        ("Wind", "Expense", 1.0, "No details", None),
    ]
    schema = "source_row long, technology string, input_name string, line_item_num double, value_raw string"
    input_df = spark.createDataFrame(
        [(index, *row) for index, row in enumerate(sheet_rows)] * 2,
        f"{schema}, value_num double",
    )
    raw_df = input_df.selectExpr(
        "*",
        "'run' AS run_id",
        "'Other Expenses' AS section",
        "date(NULL) AS value_date",
    )
    plants_df = Portfolio({"raw_inputs": raw_df}).plants(inputs.OTHER_EXPENSES)
    assert (
        not re.search("Window|Sort", get_executed_plan(plants_df))
        and get_executed_plan(plants_df).count("Aggregate(") == 2
    )
    (solar,) = plants_df.collect()
    assert [
        (item.line_item_num, item.expense_name, item.yr1_rate)
        for item in solar.other_expenses
    ] == [
        (1.0, None, 3.0),
        (2.0, "Mowing", 7.0),
        (2.0, "Washing", 7.0),
        (4.0, "Blank", None),
    ]
