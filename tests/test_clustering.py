"""Tests that clustering limits the data scanned when reading a run and rewritten when replacing one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.scans import list_data_files, collect_scan_metrics
from tests.tables import lineage, rows_of, write_table
from wattledger import Portfolio, Warehouse
from wattledger.operators.selection import Selection
from wattledger.plans.drilldown import LEVELS, Request, drill_down
from wattledger.plans.maintenance import compact_small_parts
from wattledger.sources import clustering
from wattledger.sources.tables import read_table
from wattledger.sources.warehouse import Table

RUNS, ROWS_PER_RUN = 400, 500
MARCH = date(2025, 3, 31)
APRIL = date(2025, 4, 30)
MAY = date(2025, 5, 31)
JUNE = date(2025, 6, 30)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE coalescing disabled, so small tables keep eight partitions as large ones would."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def history(session, tmp_path, monkeypatch):
    """Return a table populated by one large load of unsorted rows."""
    monkeypatch.setattr(clustering, "ROW_GROUP_BYTES", 2**15)
    table = Warehouse(session, str(tmp_path)).table("costs")
    table.append(create_costs_df(session, f"id % {RUNS}", RUNS * ROWS_PER_RUN))
    return table


def create_costs_df(session, run_number_expr: str, num_rows: int):
    technology_expr = (
        "elt(int(pmod(hash(id), 3)) + 1, 'Wind', 'Gas', 'Solar') AS technology"
    )
    return session.range(num_rows).selectExpr(
        f"printf('run-%03d', {run_number_expr}) AS run_id", technology_expr, "id AS usd"
    )


def read_parquet_rows(file: Path, columns: Sequence[str]) -> list[tuple]:
    return list(
        zip(*pq.ParquetFile(file).read(columns).select(columns).to_pydict().values())
    )


def is_sorted(file: Path, columns: Sequence[str]) -> bool:
    sort_keys = [
        [(value is not None, value) for value in row]
        for row in read_parquet_rows(file, columns)
    ]
    return sort_keys == sorted(sort_keys)


def has_disjoint_run_ranges(table: Table) -> bool:
    run_ids_per_file = sorted(
        read_parquet_rows(file, ["run_id"]) for file in list_data_files(table)
    )
    return all(
        max(prev_ids) < min(next_ids)
        for prev_ids, next_ids in pairwise(run_ids_per_file)
    )


def test_append_writes_sorted_files_with_disjoint_key_ranges(session, history):
    initial_files = list_data_files(history)
    history.append_new(create_costs_df(session, f"id % {2 * RUNS}", 20_000))
    for files in (initial_files, set(list_data_files(history)) - set(initial_files)):
        keys_per_file = sorted(
            read_parquet_rows(file, ["run_id", "technology"]) for file in files
        )
        assert len(files) == 8 and all(
            is_sorted(file, ["run_id", "technology"]) for file in files
        )
        assert all(
            prev_keys[-1] < next_keys[0]
            for prev_keys, next_keys in pairwise(keys_per_file)
        )


def test_run_filter_prunes_row_groups(session, history):
    assert all(
        pq.ParquetFile(file).num_row_groups > 4 for file in list_data_files(history)
    )
    single_run_df = history.read().filter("run_id = 'run-123'")
    assert (
        ROWS_PER_RUN
        == single_run_df.count()
        <= collect_scan_metrics(single_run_df)["rows"]
        < RUNS * ROWS_PER_RUN / 20
    )

    sparse_selection = Selection(
        session.sql("SELECT explode(array('run-001', 'run-200', 'run-398')) AS run_id")
    )
    assert (
        collect_scan_metrics(sparse_selection.keep(history.read()))["rows"]
        < RUNS * ROWS_PER_RUN / 8
    )


def test_replacing_one_run_rewrites_only_one_part(session, history):
    mtimes_before = {file: file.stat().st_mtime_ns for file in list_data_files(history)}
    target_file = next(iter(mtimes_before))
    target_rows = read_parquet_rows(target_file, ["run_id"])
    (run_id,) = target_rows[len(target_rows) // 2]
    replacement_df = session.sql(
        f"SELECT '{run_id}' AS run_id, 'Gas' AS technology, -1L AS usd"
    )
    history.replace_keys(Selection(replacement_df.select("run_id")), replacement_df)

    mtimes_after = {file: file.stat().st_mtime_ns for file in list_data_files(history)}
    assert mtimes_before.items() - mtimes_after.items() == {
        (target_file, mtimes_before[target_file])
    }
    written_row_counts = sorted(
        pq.ParquetFile(file).metadata.num_rows
        for file in mtimes_after.keys() - mtimes_before.keys()
    )
    assert (
        sum(written_row_counts)
        == len(target_rows) - ROWS_PER_RUN + 1
        < RUNS * ROWS_PER_RUN / 5
    )
    assert all(is_sorted(file, ["run_id", "technology"]) for file in mtimes_after)
    assert rows_of(history.read().filter(f"run_id = '{run_id}'")) == rows_of(
        replacement_df
    )
    assert history.read().count() == (RUNS - 1) * ROWS_PER_RUN + 1


def test_compaction_merges_only_small_parts(spark, history):
    large_files, history = list_data_files(history), Table(spark, history.location)
    for run_number in (901, 903, 902):
        history.append(create_costs_df(spark, str(run_number), 10))
    assert [compact_small_parts(history, small_bytes=20_000) for _ in range(2)] == [
        3,
        0,
    ]
    assert (
        set(large_files) < set(list_data_files(history))
        and history.version().added is None
    )
    assert rows_of(
        history.read().filter("run_id > 'run-9'").groupBy("run_id").count()
    ) == [(f"run-{run_number}", 10) for run_number in (901, 902, 903)]


def test_skewed_run_is_split_across_parts(session, tmp_path):
    table = Warehouse(session, str(tmp_path)).table("lines")
    table.append(
        create_costs_df(
            session, "IF(id % 4 = 0, id % 100, 7)", 40_000
        ).withColumnRenamed("usd", "source_row")
    )
    assert (
        max(pq.ParquetFile(file).metadata.num_rows for file in list_data_files(table))
        < 10_000
    )
    table.replace_keys(
        Selection(session.sql("SELECT 'run-007' AS run_id")),
        table.read().filter("false"),
    )
    assert table.read().count() == 10_000


def test_range_partitioned_input_is_evaluated_once_and_replace_repartitions_retained_rows(
    session, tmp_path
):
    rows_evaluated = session.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    costs_df = create_costs_df(session, "id DIV 100", 4_000).repartitionByRange(
        4, "run_id"
    )
    table = Warehouse(session, str(tmp_path)).table("costs", in_ranges=True)
    table.append(costs_df.mapInArrow(count_rows, costs_df.schema))
    assert (
        rows_evaluated.value == 4_000
        and len(list_data_files(table)) == 4
        and has_disjoint_run_ranges(table)
    )

    table.replace_keys(
        Selection(session.sql("SELECT 'run-007' AS run_id")), costs_df.filter("false")
    )
    assert rows_of(table.read()) == rows_of(costs_df.filter("run_id <> 'run-007'"))
    assert len(list_data_files(table)) > 4 and all(
        is_sorted(file, ["run_id", "technology"]) for file in list_data_files(table)
    )
