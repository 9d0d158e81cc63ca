"""Views reflect the latest warehouse data without readers having to register or refresh them."""

from __future__ import annotations
from pathlib import Path
from uuid import uuid4

import pytest
from tests.scans import collect_scan_metrics
from tests.tables import lineage, rows_of, write_table
from wattledger import Warehouse, facility_lcoe
from wattledger.operators.selection import Selection
from wattledger.plans.model import append_fact
from wattledger.plans.views import STANDARD_VIEWS, publish_views
from wattledger.queries import sql
from wattledger.sources.clustering import Clustering
from wattledger.sources.files import HadoopPath
from wattledger.sources.tables import read_table
from wattledger.sources.views import register_views


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the team's warehouse"))


@pytest.fixture
def database() -> str:
    return f"finance_{uuid4().hex}"


@pytest.fixture
def costs(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS costs(run_id, usd)"
    )


def test_registered_view_reflects_later_appends_and_replacements(
    spark, warehouse, costs
):
    table = warehouse.table("view_costs")
    table.append(costs("('a', 1), ('b', 2)"))
    register_views(warehouse)
    assert spark.sql("SELECT sum(usd) FROM view_costs").first()[0] == 3
    table.append(costs("('c', 4)"))
    table.replace_keys(Selection(costs("('a', 0)").select("run_id")), costs("('a', 8)"))
    assert rows_of(spark.sql("SELECT * FROM view_costs")) == [
        ("a", 8),
        ("b", 2),
        ("c", 4),
    ]


def test_view_skips_replaced_parts_and_uncommitted_writes(
    spark, warehouse, database, costs, monkeypatch
):
    table = warehouse.table("costs")
    reader = spark.newSession()
    table.append(costs("('a', 1), ('b', 1)"))
    publish_views(spark.newSession(), warehouse.location, database, ["costs"])
    table.replace(costs("('a', 2)"))

    def fail_commit(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "publish_text", fail_commit)
        table.append(costs("('never published', 3)"))
    # Corrupt a stale version marker to verify that it is never read.
    Path(table.versions_folder, "version=1", "marker.json").write_text("damaged")
    assert rows_of(reader.table(f"{database}.costs")) == [("a", 2)]
    assert collect_scan_metrics(reader.table(f"{database}.costs")) == {
        "files": 1,
        "rows": 1,
    }
    assert (
        collect_scan_metrics(reader.table(f"{database}.costs").filter("run_id = 'b'"))[
            "rows"
        ]
        == 0
    )


@pytest.mark.parametrize(
    "clustering", [None, Clustering(["run_id"], partition_by="usd")]
)
def test_view_can_start_empty_and_adds_new_columns_on_republish(
    spark, warehouse, database, costs, clustering
):
    table = warehouse.table("costs", clustering)
    reader = spark.newSession()
    table.append(costs("('a', 1)").filter("false"))
    (view,) = publish_views(spark, warehouse.location, database, ["costs"]).values()
    assert (
        reader.table(view).dtypes == table.read().dtypes
        and reader.table(view).isEmpty()
    )

    table.append(costs("('a', 1)"))
    table.append(costs("('b', 2)").selectExpr("'new' AS note", "*"))
    assert rows_of(reader.table(view)) == [("a", 1), ("b", 2)]
    publish_views(spark, warehouse.location, database, ["costs"])
    assert rows_of(reader.table(view)) == [("a", 1, None), ("b", 2, "new")]
    assert table.unused_folders() == []


@pytest.mark.parametrize("starts_empty", [False, True])
def test_view_can_be_republished_after_overwrite_changes_column_type(
    spark, warehouse, database, costs, starts_empty
):
    table = warehouse.table("costs")
    reader = spark.newSession()
    table.append(costs("('a', 1)").filter(f"NOT {starts_empty}"))
    (view,) = publish_views(spark, warehouse.location, database, ["costs"]).values()
    table.replace(costs("('a', 'one')").filter(f"NOT {starts_empty}"))
    publish_views(spark, warehouse.location, database, ["costs"])
    assert reader.table(view).dtypes == [("run_id", "string"), ("usd", "string")]
    assert rows_of(reader.table(view)) == ([] if starts_empty else [("a", "one")])

    # Cover the transition from one-digit to two-digit version numbers.
    for version in range(3, 12):
        table.append(
            costs(f"('run-{version}', 'more')").selectExpr("*", "'new' AS note")
        )
    assert rows_of(reader.table(view)) == rows_of(table.read().drop("note"))
    publish_views(spark, warehouse.location, database, ["costs"])
    assert rows_of(reader.table(view)) == rows_of(table.read())


def test_publish_views_raises_for_empty_warehouse(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        publish_views(spark, warehouse.location)
