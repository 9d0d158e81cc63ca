"""Streaming jobs match batch results regardless of micro-batch boundaries and recover from interruptions."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.comparison import assert_matches_sql, create_duckdb_connection
from tests.failures import stopped_at
from tests.tables import (
    Record,
    Run,
    make_forecast_line,
    lineage,
    rows_of,
    small_facility,
    write_runs,
    write_table,
)
from wattledger import Warehouse
from wattledger.queries import sql
from wattledger.sources.tables import stream_table
from wattledger.streaming import batches, drain, forecast, lcoe, runs, snapshots


def split_randomly(records: list[Record], num_splits: int) -> list[list[Record]]:
    shuffled = Random(0).sample(records, len(records))
    return [shuffled[start::num_splits] for start in range(num_splits)]


def test_running_stream_aggregates_new_months(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    known_month = date(2024, 4, 30)
    new_month = date(2040, 1, 31)
    write_table(
        raw_dir,
        "raw_forecast",
        [make_forecast_line(lineage("a"), 1, "11.10", {known_month: 5.0})],
    )
    query = forecast.maintain_forecast_rollup(
        stream_table(spark, str(raw_dir), "raw_forecast"), warehouse
    ).start()
    try:
        query.processAllAvailable()
        write_table(
            tmp_path,
            "raw_forecast",
            [
                make_forecast_line(
                    lineage("a"), 2, "11.10", {known_month: 2.0, new_month: 1e6}
                )
            ],
        )
        (late_file,) = tmp_path.glob("raw_forecast.parquet/*")
        (raw_dir / "raw_forecast.parquet" / "late [1].parquet").hardlink_to(late_file)
        query.processAllAvailable()
    finally:
        query.stop()
    result_df = warehouse.read(forecast.RESULT_TABLE)
    assert rows_of(result_df.select("forecast_date", "monthly_spend_usd")) == [
        (known_month, 7.0),
        (new_month, 1e6),
    ]


def test_late_arriving_run_does_not_overwrite_newer_run(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    input_batches = (
        [
            lineage("b", day=5),
            lineage("x", project="ridge"),
            lineage("plan", run_type="budget"),
        ],
        [],
        [
            lineage("z", day=4),
            lineage("a", day=5),
            lineage("b", day=5),
            lineage("y", project="ridge"),
        ],
    )
    for records in input_batches:
        write_table(raw_dir, "raw_inputs", records)
        drain(
            runs.maintain_latest_runs(
                stream_table(spark, str(raw_dir), "raw_inputs"), warehouse
            )
        )
    assert rows_of(
        warehouse.read(runs.RESULT_TABLE).select("project_id", "run_type", "run_label")
    ) == [
        ("mesa", "budget", "label-plan"),
        ("mesa", "current_forecast", "label-b"),
        ("ridge", "current_forecast", "label-y"),
    ]


def test_stream_compacts_small_parts(spark, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    monkeypatch.setattr(batches, "BATCHES_PER_TIDYING", 3)
    for project in "abcd":
        write_table(raw_dir, "raw_inputs", [lineage(f"run-{project}", project)])
    drain(
        runs.maintain_latest_runs(
            stream_table(spark, str(raw_dir), "raw_inputs", 1), warehouse
        )
    )
    result = warehouse.table(runs.RESULT_TABLE)
    assert (
        result.read().count(),
        len(result.version().parts),
        result.version().batch,
    ) == (4, 2, "3")


def test_landed_lines_load_exactly_once_across_batches_and_restarts(
    spark, sample_dir, tmp_path
):
    raw_dir = tmp_path / "raw"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    lines = pq.read_table(Path(sample_dir, "landed_lines.parquet")).to_pylist()
    lines += [
        {"file_path": "junk", "line_num": line_num, "line_text": "x"}
        for line_num in range(101)
    ]
    for batch in split_randomly(
        [*lines, *lines, {"file_path": "blank", "line_num": 1, "line_text": " "}], 3
    ):
        write_table(raw_dir, "landed_lines", batch)

    def run_job() -> None:
        drain(
            snapshots.load_landed_lines(
                stream_table(spark, str(raw_dir), "landed_lines", 1), warehouse
            )
        )

    with stopped_at("raw_opex_bad_lines"):
        run_job()
    run_job()
    counts_df = warehouse.read(snapshots.get_file_counts_table_name("raw_opex"))
    assert_matches_sql(
        counts_df,
        create_duckdb_connection(raw_dir),
        sql.get_sql("stream_snapshot_loads"),
    )
    assert warehouse.read("raw_opex").count() == sum(
        row.good_records for row in counts_df.collect()
    )


def test_late_rows_update_or_delete_results_for_affected_runs_only(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    complete_run, split_run, invalidated_run = facilities = [
        small_facility(name) for name in ("whole", "split", "spoiled")
    ]
    static_dir = write_runs(tmp_path / "static", facilities)
    early_rows = [
        row for row in split_run.tables["raw_inputs"] if row["section"] == "Dates"
    ]
    invalid_update = Run("spoiled")
    for technology in ("Solar", "Gas", "DTC"):
        invalid_update.input(
            technology, 21, "Development Start Date", date(2099, 1, 31)
        )

    def process_batch(records: list[Record]) -> list[tuple]:
        write_table(tmp_path / "arriving", "raw_inputs", records)
        drain(
            lcoe.maintain_lcoe(
                stream_table(spark, str(tmp_path / "arriving"), "raw_inputs"),
                warehouse,
                static_dir,
            )
        )
        facility_df = warehouse.read(lcoe.RESULT_TABLE).filter(
            "technology = 'Facility'"
        )
        return rows_of(facility_df.selectExpr("run_id", "lcoe_usd_per_unit = 202.5255"))

    initial_results = process_batch(
        [
            *complete_run.tables["raw_inputs"],
            *invalidated_run.tables["raw_inputs"],
            *early_rows,
        ]
    )
    assert initial_results == [("split", False), ("spoiled", True), ("whole", True)]
    late_rows = [
        row for row in split_run.tables["raw_inputs"] if row not in early_rows[1:]
    ]
    assert process_batch([*late_rows, *invalid_update.tables["raw_inputs"]]) == [
        ("split", True),
        ("whole", True),
    ]
