"""Test ingestion of sheet exports and landing files into raw tables."""

from __future__ import annotations

import gzip
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.failures import stopped_at
from tests.scans import list_data_files
from tests.tables import rows_of, write_table
from wattledger import Portfolio, Warehouse, facility_lcoe
from wattledger.operators.capex import monthly_spend
from wattledger.operators.quality import MODEL_TABLES
from wattledger.plans.ingest import (
    push_from_source,
    push_workbooks,
    compute_workbook_lcoe,
)
from wattledger.plans.model import append_fact
from wattledger.queries import sql
from wattledger.queries.history import snapshot_fingerprints
from wattledger.sources.schemas import LINEAGE_SCHEMA
from wattledger.sources.sheets import read_sheet_exports
from wattledger.sources.tables import InputTables, stream_table
from wattledger.streaming import drain, load_landed_lines, runs, workbooks


@pytest.fixture(scope="module")
def pushed(spark, sample_dir, tmp_path_factory) -> Warehouse:
    warehouse_dir = tmp_path_factory.mktemp("pushed")
    shutil.copyfile(
        Path(sample_dir, "macrs_schedule.parquet"),
        warehouse_dir / "macrs_schedule.parquet",
    )
    push_workbooks(spark, sample_dir, str(warehouse_dir))
    return Warehouse(spark, str(warehouse_dir))


@pytest.fixture(scope="module")
def direct_results(spark, sample_dir):
    return spark.createDataFrame(
        compute_workbook_lcoe(InputTables(spark, sample_dir)).toArrow()
    )


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    return {
        name: warehouse.table(name).version().number for name in warehouse.table_names()
    }


def test_landed_records_preserve_lineage_nulls_and_periods(pushed):
    files = list(
        Path(pushed.location).glob("landing/opex/*/snapshot_date=2026-07-*/*.json.gz")
    )
    records = [
        json.loads(line)
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    assert len(records) == pushed.read("raw_opex").count() > 0
    assert all(
        set(LINEAGE_SCHEMA) <= set(record) and record["source_table"] == "raw_opex"
        for record in records
    )
    assert any(record["total_value"] is None for record in records)
    assert any(record["periods"] for record in records)


def test_push_writes_each_run_to_one_sorted_file_per_table(pushed):
    for name in MODEL_TABLES:
        run_ids_per_file = [
            pq.ParquetFile(file).read(["run_id"])["run_id"].to_pylist()
            for file in list_data_files(pushed.table(name))
        ]
        assert all(run_ids == sorted(run_ids) for run_ids in run_ids_per_file)
        assert (
            sum(len(set(run_ids)) for run_ids in run_ids_per_file)
            == len(set().union(*run_ids_per_file))
            > 1
        )


def test_push_report_after_failure_counts_previously_loaded_and_new_records(
    spark, sample_dir, pushed, tmp_path
):
    source = InputTables(spark, sample_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    first_id = pushed.read("raw_opex").selectExpr("min(workbook_id)").first()[0]
    initial_source = InputTables(
        spark, sample_dir, pushes=source["pushes"].filter(f"workbook_id = {first_id}")
    )
    with stopped_at("push_report"):
        push_from_source(initial_source, warehouse, ["raw_opex"])
    report_columns = ["workbook_id", "status", "record_count"]
    expected_df = (
        pushed.read("push_report")
        .filter("table_name = 'raw_opex'")
        .select(*report_columns)
    )
    assert rows_of(
        push_from_source(source, warehouse, ["raw_opex"]).select(*report_columns)
    ) == rows_of(expected_df)
    assert rows_of(warehouse.read("raw_opex")) == rows_of(pushed.read("raw_opex"))


def test_snapshot_ids_end_with_content_hash(pushed):
    inputs_df = pushed.read("raw_inputs")
    id_suffixes_df = inputs_df.selectExpr("run_id", "right(snapshot_id, 12)").distinct()
    fingerprints_df = snapshot_fingerprints(pushed.spark, pushed.location)
    assert rows_of(id_suffixes_df) == rows_of(
        fingerprints_df.select("run_id", "content_hash")
    )


def test_push_is_idempotent(spark, sample_dir, pushed):
    initial_count = pushed.read("raw_opex").count()
    initial_versions = get_table_versions(pushed)
    report_df = push_workbooks(spark, sample_dir, pushed.location, ["raw_opex"])
    assert (
        sum(row.record_count for row in report_df.collect())
        == pushed.read("raw_opex").count()
        == initial_count
    )
    assert get_table_versions(pushed) == initial_versions


def test_stream_reads_push_output(spark, pushed, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    drain(
        runs.maintain_latest_runs(
            stream_table(spark, pushed.location, "raw_inputs"), warehouse
        )
    )
    latest_df = (
        pushed.read("raw_inputs")
        .groupBy("project_id", "run_type")
        .agg({"pushed_at": "max"})
    )
    assert rows_of(
        warehouse.read(runs.RESULT_TABLE).select("project_id", "run_type", "pushed_at")
    ) == rows_of(latest_df)


def test_empty_push_creates_empty_streamable_tables(spark, sample_dir, tmp_path):
    raw, results = (
        Warehouse(spark, str(tmp_path / name)) for name in ("raw", "results")
    )
    empty_pushes_df = InputTables(spark, sample_dir)["pushes"].filter("false")
    assert push_from_source(
        InputTables(spark, sample_dir, pushes=empty_pushes_df), raw, ["raw_inputs"]
    ).isEmpty()
    drain(
        workbooks.maintain_workbook_lcoe(
            spark, raw.location, results.location, schedule_location=sample_dir
        )
    )
    assert results.read(workbooks.RESULT_TABLE).isEmpty()


def test_lcoe_is_correct_after_duplicate_run_ids_failures_and_late_tabs(
    spark, sample_dir, tmp_path, direct_results
):
    first_push, *_ = pushes = pq.read_table(
        Path(sample_dir, "pushes.parquet")
    ).to_pylist()
    write_table(
        tmp_path,
        "pushes",
        [{**first_push, "workbook_id": push["workbook_id"]} for push in pushes],
    )
    shutil.copyfile(
        Path(sample_dir, "macrs_schedule.parquet"), tmp_path / "macrs_schedule.parquet"
    )
    source = InputTables(
        spark, sample_dir, pushes=InputTables(spark, str(tmp_path))["pushes"]
    )
    raw = Warehouse(spark, str(tmp_path))
    results = Warehouse(spark, str(tmp_path / "results"))
    *_, partial_id, complete_id = sorted(
        {row.workbook_id for row in direct_results.collect()}
    )

    def publish_lcoe():
        drain(workbooks.maintain_workbook_lcoe(spark, raw.location, results.location))
        return results.read(workbooks.RESULT_TABLE)

    initial_pushes_df = source["pushes"].filter(
        f"workbook_id IN ({partial_id}, {complete_id})"
    )
    initial_cells_df = source["sheet_cells"].filter(
        f"workbook_id = {complete_id} OR tab <> 'CAPEX_Tool'"
    )
    push_from_source(
        InputTables(
            spark, sample_dir, pushes=initial_pushes_df, sheet_cells=initial_cells_df
        ),
        raw,
    )
    with stopped_at("raw_capex"):
        push_from_source(source, raw)
    assert raw.read("raw_inputs").select("workbook_id").distinct().count() == 2
    assert publish_lcoe().select("workbook_id").distinct().count() == 2

    push_from_source(source, raw)
    published_df = publish_lcoe()
    expected_df = direct_results.drop("run_id")
    assert rows_of(published_df.select(*expected_df.columns)) == rows_of(expected_df)
    assert rows_of(
        published_df.filter("published_in_batch = 0").select("workbook_id").distinct()
    ) == [(complete_id,)]
    stored_df = append_fact(
        Portfolio.load(spark, raw.location), results, "lcoe_facility"
    )
    assert rows_of(stored_df.select(*expected_df.columns[1:])) == rows_of(
        expected_df.drop("workbook_id")
    )
    assert raw.read("raw_inputs").select("run_id").distinct().count() == 1


def test_lcoe_from_cells_matches_lcoe_from_raw_tables(spark, pushed, direct_results):
    expected_df = facility_lcoe(Portfolio.load(spark, pushed.location))
    assert (
        rows_of(direct_results.select(*expected_df.columns))
        == rows_of(expected_df)
        != []
    )


def test_lcoe_is_computed_per_workbook_when_run_ids_collide(
    spark, sample_dir, tmp_path, direct_results
):
    first_push, *other_pushes = pq.read_table(
        Path(sample_dir, "pushes.parquet")
    ).to_pylist()
    write_table(
        tmp_path,
        "pushes",
        [
            first_push,
            *(
                {**first_push, "workbook_id": push["workbook_id"]}
                for push in other_pushes
            ),
        ],
    )
    results_df = compute_workbook_lcoe(
        InputTables(
            spark, sample_dir, pushes=InputTables(spark, str(tmp_path))["pushes"]
        )
    )
    assert rows_of(results_df.drop("run_id")) == rows_of(direct_results.drop("run_id"))


def test_sheet_exports_are_parsed_into_typed_cells(spark, tmp_path):
    values = [
        "",
        None,
        " ",
        "12",
        12.5,
        1e21,
        "2027-09-30T00:00:00.000Z",
        "2027-09-30",
        True,
    ]
    (tmp_path / "mesa.jsonl").write_text(
        json.dumps({"workbook_id": 7, "tab": "Inputs", "row_num": 3, "values": values})
    )
    assert rows_of(
        read_sheet_exports(spark, str(tmp_path)).select("col_num", "kind", "cell_text")
    ) == [
        (3, "text", " "),
        (4, "text", "12"),
        (5, "number", "12.5"),
        (6, "number", "1" + "0" * 21),
        (7, "date", "2027-09-30"),
        (8, "text", "2027-09-30"),
        (9, "text", "true"),
    ]


VALID_LINES = (
    '{"source_row": 1, "total_value": 12.50, "pushed_at": "2026-07-02T11:41:40.383Z", "unknown": [1, {"a": 2}]}',
    ' {"source_row": 2, "line_item_num": 3, "pushed_at": "2026-07-02T11:41:40.383"} ',
    '{"source_row": null, "pushed_at": null}',
    "{}",
)

# Synthetic test data, deliberately malformed.
MALFORMED_LINES = (
    '{"source_row": 1',
    '{"source_row": 1} tail',
    "{}{}",
    "{},{}",
    '{}],"records":[{}',
    "{}]}",
    "[{}]",
    "null",
    "7",
    "{'source_row': 1}",
    '{"source_row": 1.5}',
    '{"source_row": "1"}',
    '{"line_item_num": "NaN"}',
    "timed out",
    '{"line_item_num": NaN}',
    '{"pushed_at": 1780000000}',
    '{"pushed_at": "2026"}',
    '{"pushed_at": "2026-13-40T00:00"}',
)
