"""Test the warehouse's incremental processing, refresh and health check jobs."""

from __future__ import annotations

import pytest

from tests.failures import stopped_at
from tests.tables import lineage, rows_of, small_facility, write_runs, write_table
from wattledger import FROM_RATES, Portfolio, Warehouse, cli
from wattledger.plans.concurrency import run_concurrently
from wattledger.plans.health import check_health
from wattledger.plans.model import (
    append_fact,
    fact_tables,
    process_new_runs,
    refresh_latest_runs,
)
from wattledger.plans.views import publish_views
from wattledger.sources.files import HadoopPath
from wattledger.sources.scratch import get_scratch_root


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    def collect_rows(name: str) -> list[tuple]:
        return rows_of(warehouse.read(name).drop("created_at", "processed_at"))

    return run_concurrently(warehouse.spark, warehouse.table_names(), collect_rows)


def collect_run_statuses(result) -> dict[str, str]:
    return {row.run_id: row.status for row in result.runs.collect()}


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> str:
    raw_dir = tmp_path_factory.mktemp("raw")
    for name in ("raw_pro_forma", "raw_sign_off"):
        write_table(raw_dir, name, [])
    return write_runs(
        raw_dir, [small_facility("new", day=9), small_facility("late", day=2)]
    )


@pytest.fixture(scope="module")
def undisturbed(spark, raw, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    process_new_runs(spark, raw, warehouse.location)
    return warehouse


def test_fact_tables_include_lineage_columns(undisturbed):
    for name in fact_tables():
        assert {"run_id", "run_label", "run_type", "pushed_at", "created_at"} <= set(
            undisturbed.read(name).columns
        )
    basis = (
        undisturbed.read("tax_basis")
        .filter("run_id = 'new' AND technology = 'Solar'")
        .first()
    )
    assert (basis.snapshot_id, basis.model_name, basis.run_label) == (
        "snapshot-new",
        "mesa model",
        "label-new",
    )
    assert (basis.itc_rate, basis.depreciable_basis_usd) == (0.3, 8_627_500)


def test_process_new_runs_is_idempotent(spark, raw, undisturbed):
    initial_versions = {
        name: undisturbed.table(name).version() for name in undisturbed.table_names()
    }
    scratch_dirs = HadoopPath(spark, get_scratch_root(spark)).names()
    result = process_new_runs(spark, raw, undisturbed.location)
    assert HadoopPath(spark, get_scratch_root(spark)).names() == scratch_dirs
    assert (
        result.processed,
        result.skipped,
        set(collect_run_statuses(result).values()),
    ) == (0, 2, {"skipped"})
    assert {
        name: undisturbed.table(name).version() for name in undisturbed.table_names()
    } == initial_versions


def test_rejects_mismatched_calculation_method(spark, raw, undisturbed):
    with pytest.raises(ValueError, match="built with the method"):
        append_fact(
            Portfolio.load(spark, raw), undisturbed, "lcoe_facility", FROM_RATES
        )
    with pytest.raises(ValueError, match="built with the method"):
        process_new_runs(spark, raw, undisturbed.location, FROM_RATES)


def test_replaces_partial_output_from_other_jobs_and_failed_attempts(
    spark, tmp_path, undisturbed
):
    raw = tmp_path / "raw"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_runs(raw, [small_facility("new", day=9)])
    assert cli.main(["rebuild", str(raw), warehouse.location, "calendars"]) == 0
    process_new_runs(spark, str(raw), warehouse.location)

    (view,) = publish_views(spark, warehouse.location, "caught_up").values()
    write_runs(raw, [small_facility("late", day=2)])
    with stopped_at("opex_monthly"):
        process_new_runs(spark, str(raw), warehouse.location)
    assert warehouse.read("timeline_monthly").filter("run_id = 'late'").count() > 0
    assert warehouse.read("run_audit").filter("run_id = 'late'").count() == 0

    assert collect_run_statuses(
        process_new_runs(spark, str(raw), warehouse.location)
    ) == {"new": "skipped", "late": "restarted"}
    assert collect_tables(warehouse) == collect_tables(undisturbed)
    assert rows_of(spark.newSession().sql(f"SELECT DISTINCT run_id FROM {view}")) == [
        ("late",),
        ("new",),
    ]


def test_refresh_preserves_fact_history_without_duplicates(spark, tmp_path):
    raw = tmp_path / "raw"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_runs(
        raw, [small_facility("mesa-1"), small_facility("ridge-1", project="ridge")]
    )
    refresh_latest_runs(spark, str(raw), warehouse.location)
    write_runs(raw, [small_facility("mesa-2", day=2)])
    published_df = refresh_latest_runs(spark, str(raw), warehouse.location)

    assert rows_of(published_df.select("project_id", "run_id").distinct()) == [
        ("mesa", "mesa-2"),
        ("ridge", "ridge-1"),
    ]
    assert rows_of(warehouse.read("stg_model_controls").select("run_id")) == [
        ("mesa-2",),
        ("ridge-1",),
    ]
    history_df = spark.sql(
        "SELECT run_id FROM lcoe_facility WHERE technology = 'Facility'"
    )
    assert rows_of(history_df) == [("mesa-1",), ("mesa-2",), ("ridge-1",)]


def test_refresh_rejects_incrementally_maintained_warehouse(spark, raw, undisturbed):
    with pytest.raises(ValueError, match="maintained by process_new_runs"):
        refresh_latest_runs(spark, raw, undisturbed.location)


@pytest.mark.parametrize(("run", "exit_status"), [("label-new", 0), ("no such run", 1)])
def test_health_command_exit_status_reflects_check_results(
    spark, raw, undisturbed, capsys, run, exit_status
):
    assert (
        cli.main(["check-health", undisturbed.location, "--raw", raw, "--run", run])
        == exit_status
    )
    assert (
        "NEEDS ATTENTION: 65 checks passed, 9 failed" if exit_status else "HEALTHY: 74"
    ) in capsys.readouterr().out


def test_invalid_table_does_not_abort_other_health_checks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table("stg_insurance").append(spark.sql("SELECT 1 AS no_run_id_here"))
    warehouse.table("stg_land_lease").append(
        spark.sql("SELECT explode(array('a', NULL)) AS run_id")
    )
    warehouse.table("opex_monthly").append(spark.sql("SELECT 'a' AS run_id"))
    write_table(tmp_path, "raw_opex", [])
    write_table(tmp_path, "raw_inputs", [lineage("a")] * 2)

    report = check_health(spark, str(tmp_path), "a").collect()
    checks = {
        (row.table_name, row.check_name): (row.observed, row.passed) for row in report
    }
    assert checks["stg_insurance", "row count"] == (1, True)
    assert checks["stg_insurance", "null run_id"] == (None, False)
    assert checks["stg_land_lease", "null run_id"] == (1, False)
    assert checks["opex_monthly", "run_id present"] == (1, True)
    assert checks["raw_opex", "row count"] == (0, False)
    assert checks["raw_inputs", "row count"] == (2, True)
    assert checks["dim_year", "row count"] == (None, False)
