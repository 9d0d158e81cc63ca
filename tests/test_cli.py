"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.tables import lineage, rows_of, small_facility, write_runs, write_table
from wattledger import Warehouse, cli


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "lcoe_facility" in capsys.readouterr().out


def test_query_command_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            ["query", sample_dir, "check_tabs", "--output", str(tmp_path / "tabs")]
        )
        == 0
    )
    push_count = spark.read.parquet(f"{sample_dir}/pushes.parquet").count()
    assert spark.read.parquet(str(tmp_path / "tabs")).count() == 10 * push_count


def test_lcoe_command_accepts_method_option(spark, tmp_path):
    raw_dir = write_runs(tmp_path / "raw", [small_facility("example")])
    warehouse_dir = str(tmp_path / "warehouse")
    assert cli.main(["lcoe", raw_dir, warehouse_dir, "--method", "from-rates"]) == 0
    facility = (
        Warehouse(spark, warehouse_dir)
        .read("lcoe_facility")
        .filter("technology = 'Facility'")
        .first()
    )
    assert (facility.lcoe_denominator_unit, facility.run_label) == (
        "kW-mo",
        "label-example",
    )


def test_stream_then_compact_preserves_latest_run(spark, tmp_path, capsys):
    raw_dir = tmp_path / "raw"
    warehouse_dir = str(tmp_path / "warehouse")
    for day in (2, 1):
        write_table(raw_dir, "raw_inputs", [lineage(f"run-{day}", day=day)])
    assert (
        cli.main(
            [
                "stream",
                str(raw_dir),
                warehouse_dir,
                "latest-runs",
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert cli.main(["compact", warehouse_dir]) == 0
    assert "live_latest_runs/_table/loads/load=00000001" in capsys.readouterr().out
    assert rows_of(
        Warehouse(spark, warehouse_dir).read("live_latest_runs").select("run_id")
    ) == [("run-2",)]


def test_load_command_fails_on_rejected_file(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "junk.jsonl").write_text("not json\n" * 101)
    assert (
        cli.main(
            ["load-snapshots", str(tmp_path / "landed"), str(tmp_path / "warehouse")]
        )
        == 1
    )
