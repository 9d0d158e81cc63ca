"""Test that large writes avoid sorting or shuffling rows that are already partitioned and ordered."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.scans import list_data_files
from tests.tables import rows_of, small_facility, write_runs
from tests.test_clustering import create_costs_df, has_disjoint_run_ranges, is_sorted
from wattledger import Portfolio, Warehouse
from wattledger.operators.selection import Selection
from wattledger.operators.workbook import lineage
from wattledger.plans import model
from wattledger.sources.clustering import Clustering


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Record the physical plan of each subsequent Parquet write, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def record_and_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_monthly_rows_are_written_in_order_without_sort_after_explode(
    spark, tmp_path, written
):
    raw_dir = write_runs(
        tmp_path / "raw", [small_facility(f"run-{i * 7 % 24:02d}") for i in range(24)]
    )
    warehouse = Warehouse(spark, str(tmp_path / "model"))
    model.build_runs(Portfolio.load(spark, raw_dir), warehouse)
    facts = [
        f"{fact}_monthly"
        for fact in ("timeline", "generation", "opex", "tax_credit", "revenue")
    ]
    for table in map(
        warehouse.table, [*facts, "depreciation_macrs", *model.CALENDAR_TABLES]
    ):
        (plan,) = [
            plan
            for path, plan in written.items()
            if path.startswith(table.loads_folder)
        ]
        assert plan.index("Generate explode(sequence(") < plan.index(
            "Sort ["
        ), table.location
        columns = table.read().columns
        sort_columns = [
            name for name in Clustering.by_run(columns).order if name in columns
        ]
        assert all(
            is_sorted(file, sort_columns) for file in list_data_files(table)
        ), table.location
        assert len(list_data_files(table)) > 1 and has_disjoint_run_ranges(table)


def test_empty_ordered_write_adds_no_part(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("costs", in_order=True)
    df = create_costs_df(spark, "id", 20)
    assert table.read_loads(table.append(df.filter("usd < 0"))).isEmpty()
    assert (
        table.append_any(df.filter("usd < 0")) is None and table.version().parts == []
    )
    last_row_df = df.filter("usd = 19")
    assert (
        rows_of(table.read_loads(table.append_any(last_row_df)))
        == rows_of(table.read())
        == rows_of(last_row_df)
    )
    assert len(list_data_files(table)) == 1


def test_replace_keys_rewrites_large_parts_without_shuffle_or_sort(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr("wattledger.sources.warehouse.MAX_RECUT_ROWS", 1_000)
    df = create_costs_df(spark, "id % 400", 8_000)
    table = Warehouse(spark, str(tmp_path)).table("costs", in_ranges=True)
    table.append(df.repartitionByRange(20, "run_id"))
    updates_df = df.filter("usd < 400 AND usd % 5 = 0")
    table.replace_keys(Selection(updates_df.select("run_id")), updates_df)

    ((path, plan),) = [
        (path, plan) for path, plan in written.items() if "-rest" in path
    ]
    assert "partitioning" not in plan and "Sort [" not in plan
    assert (
        sum(Path(path).parent in file.parents for file in list_data_files(table)) == 20
    )
    assert all(
        is_sorted(file, ["run_id", "technology"]) for file in list_data_files(table)
    )
    assert rows_of(table.read()) == rows_of(df.filter("usd < 400 OR usd % 5 <> 0"))


def test_plants_are_not_recomputed_for_range_partition_sampling(
    spark, tmp_path, written
):
    raw_dir = write_runs(tmp_path / "raw", [small_facility("run")])
    model.build_silver(
        Portfolio.load(spark, raw_dir), Warehouse(spark, str(tmp_path / "model"))
    )
    aggregation_plans = [plan for plan in written.values() if "collect_set" in plan]
    assert aggregation_plans and not any(
        "rangepartitioning" in plan for plan in aggregation_plans
    )


def test_lcoe_is_not_recomputed_for_range_partition_sampling(spark, tmp_path, written):
    portfolio = Portfolio.load(
        spark, write_runs(tmp_path / "raw", [small_facility("run")])
    )
    stored_df = model.append_fact(
        portfolio, Warehouse(spark, str(tmp_path / "model")), "lcoe_facility"
    )
    (lcoe_plan,) = [plan for plan in written.values() if "collect_set" in plan]
    assert "rangepartitioning" not in lcoe_plan
    assert stored_df.filter("technology = 'Facility'").count() == 1


def test_tab_hashes_are_not_recomputed_for_range_partition_sampling(spark):
    records_df = spark.range(6).selectExpr(
        "id % 2 AS workbook_id", "id DIV 2 AS source_row", "'same' AS value"
    )
    runs_df = spark.range(2).selectExpr(
        "id AS workbook_id", "timestamp(0) AS pushed_at", "date(NULL) AS snapshot_date"
    )
    result_df = lineage.stamp_lineage(
        records_df, runs_df, "raw_tab", {"value": "string", "snapshot_id": "string"}
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(snapshot_id" in plan.split("collect_set")[0]
    assert rows_of(result_df.groupBy("snapshot_id").count().select("count")) == [(6,)]


def test_monthly_timestamps_are_written_as_int64_regardless_of_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    config_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(config_key, "INT96")
    portfolio = Portfolio.load(
        session, write_runs(tmp_path / "raw", [small_facility("run")])
    )
    warehouse = Warehouse(session, str(tmp_path / "model"))
    timeline_df = model.build_runs(portfolio, warehouse)["timeline_monthly"]
    (file,) = list_data_files(warehouse.table("timeline_monthly"))
    assert {
        column.physical_type
        for column in pq.ParquetFile(file).schema
        if column.name.endswith("_at")
    } == {"INT64"}
    assert rows_of(timeline_df.select("run_id", "pushed_at").distinct()) == rows_of(
        portfolio.runs("pushed_at")
    )
    assert session.conf.get(config_key) == "INT96"


def test_staged_write_scales_sort_partitions_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wattledger.operators.partitioning.CELLS_PER_TASK", 5)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    table = Warehouse(spark, str(tmp_path)).table("costs", staged=True)
    df = create_costs_df(spark, "id", 5 * num_partitions)
    table.append(df)
    assert [pq.read_metadata(file).num_rows for file in list_data_files(table)] == [
        5
    ] * num_partitions
    table.replace_keys(
        Selection(df.filter("usd < 2").select("run_id")), df.filter("usd = 1")
    )
    assert rows_of(table.read()) == rows_of(df.filter("usd > 0"))
