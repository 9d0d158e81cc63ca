"""Test that incremental loads apply expensive transformations only to the new run's rows."""

from __future__ import annotations

import pytest

from tests.tables import lineage, write_table
from wattledger import Warehouse
from wattledger.operators import capex
from wattledger.operators.workbook import tabs
from wattledger.plans.ingest import push_from_source
from wattledger.plans.model import append_fact
from wattledger.sources.tables import InputTables


@pytest.fixture
def keys_reaching(monkeypatch):
    """Return a function that spies on a transformation, recording the distinct input keys of each call."""

    def install_spy(module, function_name: str, key_column: str) -> list[set]:
        transform = getattr(module, function_name)
        keys_per_call = []

        def spy(df, *args):
            keys_per_call.append(
                {row[key_column] for row in df.select(key_column).distinct().collect()}
            )
            return transform(df, *args)

        monkeypatch.setattr(module, function_name, spy)
        return keys_per_call

    return install_spy


def test_incremental_push_extracts_only_new_workbook(
    spark, sample_dir, tmp_path, keys_reaching
):
    source = InputTables(spark, sample_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    latest_id = (
        source["sheet_cells"]
        .join(source["pushes"], "workbook_id")
        .selectExpr("max(workbook_id)")
        .first()[0]
    )
    push_from_source(
        InputTables(
            spark,
            sample_dir,
            pushes=source["pushes"].filter(f"workbook_id <> {latest_id}"),
        ),
        warehouse,
    )
    initial_report_count = warehouse.read("push_report").count()

    extracted_ids = keys_reaching(tabs, "sheet_rows", "workbook_id")
    push_from_source(source, warehouse)
    # sheet_rows is called once each for the inputs, capex and opex tabs.
    assert extracted_ids == [{latest_id}] * 3
    assert warehouse.read("push_report").count() == initial_report_count + 4 > 4
