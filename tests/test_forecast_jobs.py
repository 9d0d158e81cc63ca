"""Tests for incremental refresh of the forecast and reforecast tables."""

from __future__ import annotations

from datetime import date

from tests.failures import stopped_at
from tests.tables import (
    make_forecast_line,
    lineage,
    rows_of,
    small_facility,
    write_runs,
    write_table,
)
from wattledger import Warehouse
from wattledger.plans.reforecast import refresh_reforecast_tables

APRIL = date(2024, 4, 30)
MAY = date(2024, 5, 31)
FAR_OUT = date(2040, 1, 31)


def test_refresh_preserves_original_forecast_to_model_run_pairing(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    warehouse = Warehouse(spark, str(tmp_path / "output"))
    write_runs(raw_dir, [small_facility("model-1")])
    early_run = lineage("early")
    write_table(
        raw_dir,
        "raw_forecast",
        [
            make_forecast_line(early_run, 1, "15.10", {MAY: 1e7}),
            make_forecast_line(early_run, 2, "14.10", {MAY: 5e5}),
        ],
    )
    with stopped_at("reforecast_lcoe"):
        refresh_reforecast_tables(spark, str(raw_dir), warehouse.location)

    write_runs(raw_dir, [small_facility("model-2", day=5)])
    write_table(
        raw_dir,
        "raw_forecast",
        [make_forecast_line(lineage("later"), 1, "15.10", {MAY: 2e7})],
    )
    refresh_reforecast_tables(spark, str(raw_dir), warehouse.location)
    rows_by_table = {
        name: rows_of(warehouse.read(name)) for name in warehouse.table_names()
    }

    assert len(rows_by_table) == 6
    for name, rows in rows_by_table.items():
        pairs_df = (
            warehouse.read(name).select("forecast_run_id", "lcoe_run_id").distinct()
        )
        assert rows_of(pairs_df) == [("early", "model-1"), ("later", "model-2")], name
        assert len(rows) == len(set(rows)), name

    # Forecast capex equals model capex, so the investment tax credit (ITC) is the same.
    solar = (
        warehouse.read("reforecast_lcoe")
        .filter("forecast_run_id = 'early' AND technology = 'Solar'")
        .first()
    )
    assert (
        solar.total_capex_usd,
        solar.total_itc_usd,
        solar.model_lcoe_usd_per_unit,
    ) == (1e7, 2_603_475, 143.148)

    versions = {name: warehouse.table(name).version() for name in rows_by_table}
    refresh_reforecast_tables(spark, str(raw_dir), warehouse.location)
    assert {
        name: rows_of(warehouse.read(name)) for name in rows_by_table
    } == rows_by_table
    assert {name: warehouse.table(name).version() for name in rows_by_table} == versions
