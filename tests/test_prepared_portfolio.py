"""Test that a warehouse build bounds the rows sorted per task and matches an unprepared portfolio's results."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest

from tests.messy import generate_messy_runs
from tests.tables import rows_of, small_facility, write_runs
from wattledger import Portfolio
from wattledger.operators import inputs, partitioning
from wattledger.sources.scratch import ScratchFolder


class RecordingScratch(ScratchFolder):
    """A scratch folder that records the physical plan of each DataFrame it materializes."""

    def __init__(self, spark) -> None:
        super().__init__(spark)
        self.plans = []

    def keep(self, df):
        self.plans.append(df._jdf.queryExecution().executedPlan().toString())
        return super().keep(df)


def get_collect_partition_counts(plan: str) -> list[int | None]:
    """Return the input partition count of each partial collect_set, or None where it was not repartitioned."""
    child_plans = [
        fragment.split("FileScan")[0]
        for fragment in re.split(r"ObjectHashAggregate.*partial_collect_set", plan)[1:]
    ]
    matches = [
        re.search(r"technology#\d+, (\d+)\), REPARTITION_BY_NUM", fragment)
        for fragment in child_plans
    ]
    return [match and int(match[1]) for match in matches]


@pytest.fixture(scope="module")
def odd_raw(spark, tmp_path_factory):
    """Return raw tables of dirty runs (one loaded 12 times) and synthetic runs that each have an all-null column."""
    runs = generate_messy_runs(3, seed=4)
    for column in (
        "run_id",
        "technology",
        "source_row",
        "input_name",
        "value_raw",
        "row_label",
    ):
        runs.append(run := small_facility(f"no-{column}"))
        for name in ("raw_inputs", "raw_capex"):
            run.tables[name] = [{**record, column: None} for record in run.tables[name]]
    return Portfolio.load(
        spark, write_runs(tmp_path_factory.mktemp("odd"), runs + runs[:1] * 11)
    ).raw


def test_duplicate_run_loads_do_not_cause_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "CELLS_PER_TASK", 100)
    run_id_expr = "CASE WHEN id < 10 THEN NULL WHEN id < 500 THEN string(id DIV 10) ELSE 'retried' END AS run_id"
    cells_df = spark.range(3000).selectExpr(
        run_id_expr, "'Solar' AS technology", "id % 10 AS source_row"
    )
    repartitioned_df = partitioning.repartition_by_plant(cells_df)
    assert rows_of(repartitioned_df) == rows_of(cells_df.distinct())
    partition_sizes_df = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row_count for _, row_count in partition_sizes_df.collect()) <= 100
    assert partitioning.repartition_by_plant(cells_df.filter("false")).isEmpty()
