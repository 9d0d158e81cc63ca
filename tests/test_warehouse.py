"""Tests for warehouse table appends, overwrites and recovery from interrupted writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.tables import rows_of
from wattledger import Warehouse
from wattledger.operators.selection import Selection
from wattledger.sources.clustering import Clustering
from wattledger.sources.files import HadoopPath
from wattledger.sources.scratch import ScratchFolder, get_scratch_root

BY_AMOUNT = Clustering(["run_id"], partition_by="usd")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def costs(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS costs(run_id, usd)"
    )


def make_run_selection(df) -> Selection:
    return Selection(df.select("run_id"))


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("costs").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.read("costs")


def test_append_allows_new_and_reordered_columns(warehouse, costs):
    table = warehouse.table("costs")
    table.append(costs("('a', 1), ('a', 1)"))
    table.append(costs("('b', 2)").selectExpr("'new' AS note", "usd", "run_id"))
    assert table.read().columns == ["run_id", "usd", "note"]
    assert rows_of(table.read()) == [("a", 1, None), ("a", 1, None), ("b", 2, "new")]


def test_append_rejects_column_type_change(warehouse, costs):
    table = warehouse.table("costs")
    table.append(costs("('a', 1)"))
    with pytest.raises(ValueError, match="usd"):
        table.append(costs("('b', 'two')"))


def test_only_new_runs_are_appended_even_after_a_null_run_id(warehouse, costs):
    table = warehouse.table("costs")
    table.append_new(costs("('a', 1), (NULL, 0)"))
    table.append_new(costs("('a', 9), ('b', 2), ('b', 2)"))
    assert rows_of(table.read()) == [("a", 1), ("b", 2), ("b", 2), (None, 0)]


def test_replace_keys_overwrites_or_deletes_only_selected_runs(warehouse, costs):
    table = warehouse.table("costs")
    table.append(costs("('a', 1), ('b', 1), ('b', 2), ('c', 1)"))
    for _ in range(2):
        table.replace_keys(
            make_run_selection(costs("('b', 0), ('c', 0)")), costs("('b', 5)")
        )
        assert rows_of(table.read()) == [("a", 1), ("b", 5)]
    table.append_new(costs("('c', 7)"))
    assert rows_of(table.read()) == [("a", 1), ("b", 5), ("c", 7)]


def test_interrupted_write_is_not_visible_and_can_be_retried(
    warehouse, costs, monkeypatch
):
    table = warehouse.table("costs")
    table.append(costs("('a', 1), ('b', 1)"))
    updates_df = costs("('b', 2)")

    def fail_commit(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "publish_text", fail_commit)
        table.replace_keys(make_run_selection(updates_df), updates_df)
    assert rows_of(table.read()) == [("a", 1), ("b", 1)]

    table.replace_keys(make_run_selection(updates_df), updates_df)
    assert rows_of(table.read()) == [("a", 1), ("b", 2)]
    # One folder from the rewritten initial load, plus two from the interrupted write (new rows and copied rows).
    assert len(table.unused_folders()) == 3


@pytest.mark.parametrize(
    ("count", "max_broadcast_bytes"),
    [(0, 2**20), (1, 2**20), (5, 2**20), (40, 2**20), (5, 0)],
)
def test_selection_is_consistent_across_in_list_broadcast_and_shuffle(
    spark, count, max_broadcast_bytes
):
    df = spark.range(100).selectExpr("IF(id > 0, concat('run-', id), NULL) AS run_id")
    selected_rows = [(f"run-{2 * index + 1}",) for index in range(count)]
    keys_df = df.filter(
        df["run_id"].isin([key for (key,) in selected_rows]) | df["run_id"].isNull()
    )
    selection = Selection(keys_df, max_broadcast_bytes)
    assert rows_of(selection.keep(df)) == sorted(selected_rows, key=repr)
    assert rows_of(selection.drop(df)) == [
        row for row in rows_of(df) if row not in selected_rows
    ]


def test_repeated_replace_keys_does_not_accumulate_parts_or_add_joins(warehouse, costs):
    for batch in range(12):
        batch_df = costs(f"('run-{batch % 3}', {batch})")
        warehouse.table("costs").replace_keys(
            make_run_selection(batch_df), batch_df, str(batch)
        )
    table = warehouse.table("costs")
    assert sorted(row.usd for row in table.read().collect()) == [9, 10, 11]
    assert (table.version().batch, len(table.version().parts)) == ("11", 3)
    assert "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, warehouse, costs):
    table = warehouse.table("costs")
    for usd in (1, 2):
        table.replace(costs(f"('a', {usd})"))
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.location)


def test_append_new_transforms_only_new_runs_and_skips_empty_commits(warehouse, costs):
    table = warehouse.table("costs")
    table.append_new(costs("('a', 1), ('c', 1)"))
    incoming_df = costs("('a', 0), ('b', 2), ('c', 0), ('d', 4)")
    table.append_new(
        incoming_df,
        lambda df: df.groupBy()
        .count()
        .selectExpr("'b' AS run_id", "int(count) AS usd"),
    )
    assert rows_of(table.read()) == [("a", 1), ("b", 2), ("c", 1)]

    previous_version = table.version()
    assert table.append_new(incoming_df.filter("run_id < 'd'")) is None
    assert table.append_new(incoming_df, lambda df: df.filter("usd > 9")) is None
    assert table.version() == previous_version


def test_second_writer_cannot_overwrite_version(spark, tmp_path):
    marker = HadoopPath(spark, str(tmp_path / "00000001.json"))
    marker.publish_text("first")
    with pytest.raises(FileExistsError):
        marker.publish_text("second")
    assert marker.read_text() == "first"


def test_readers_keep_their_snapshot_after_overwrite(warehouse, costs):
    table = warehouse.table("costs")
    table.append(costs("('a', 1)"))
    snapshot_df = table.read()
    table.replace(costs("('b', 2)"))
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([("a", 1)], [("b", 2)])


def test_compaction_preserves_rows_partitioning_and_batch_id(warehouse, costs):
    warehouse.table("costs", BY_AMOUNT).append(costs("('a', 1), ('b', 2)"), batch="7")
    table = warehouse.table("costs")
    table.replace_keys(make_run_selection(costs("('a', 0)")), costs("('a', 3)"))
    table.compact()

    (part,) = table.version().parts
    assert rows_of(table.read()) == [("a", 3), ("b", 2)]
    assert table.version().batch == "7"
    assert sorted(
        path.name for path in Path(table.loads_folder, part).glob("usd=*")
    ) == ["usd=2", "usd=3"]
    assert all(
        Path(folder).exists() and part not in folder
        for folder in table.unused_folders()
    )


def test_empty_partitioned_table_preserves_schema(warehouse, costs):
    warehouse.table("costs", BY_AMOUNT).append(costs("('a', 1)").filter("false"))
    assert warehouse.read("costs").dtypes == [("run_id", "string"), ("usd", "int")]
    assert warehouse.read("costs").count() == 0


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_own_tables(
    spark, costs
):
    other_df = ScratchFolder(spark).keep(costs("('a', 1)"))
    with ScratchFolder(spark) as scratch:
        assert scratch.location.startswith(get_scratch_root(spark))
        assert rows_of(scratch.keep(costs("('b', 2)"))) == [("b", 2)]
    assert not HadoopPath(spark, scratch.location).exists()
    assert rows_of(other_df) == [("a", 1)]
