"""Workbook ingestion: extract records from cells, land them as JSON Lines and load them into raw Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.sql import (
    with_columns,
    case_when,
    is_in,
    literal,
    aggregate_by,
    union_all,
)
from wattledger.operators import lcoe
from wattledger.operators.method import STANDARD, Method
from wattledger.operators.partitioning import repartition_by_key
from wattledger.operators.portfolio import Portfolio
from wattledger.operators.quality import MODEL_TABLES
from wattledger.operators.selection import Selection
from wattledger.operators.workbook import layout, tabs
from wattledger.operators.workbook.layout import Layout
from wattledger.operators.workbook.lineage import assign_run_ids, stamp_lineage
from wattledger.plans.concurrency import run_concurrently
from wattledger.plans.identities import register_workbooks
from wattledger.session import BULK_WRITE_SETTINGS, clone_session
from wattledger.sources.landing import land_records, read_delivery
from wattledger.sources.schemas import PERIODS_TYPE, Schema, get_stored_schema
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import InputTables
from wattledger.sources.warehouse import Table, Warehouse

REPORT_TABLE = "push_report"
# Each tab yields roughly 1,000 records; sorting them for this many workbooks takes about 100 MB.
WORKBOOKS_PER_TASK = 128
# Cells and records compress too well for a byte limit to bound the rows per task. File length is capped, though,
# and these settings limit each task to six files.
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.files.maxPartitionNum": None,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

_SHEET_KEYS = ["workbook_id", "tab"]
_OUTCOME_KEYS = [*_SHEET_KEYS, "table_name"]


@dataclass(frozen=True)
class Extraction:
    """Extraction config for one raw table. ``landed_extras`` are columns written only to the landing files."""

    tabs: Sequence[str]
    records: Callable[[DataFrame, Layout], DataFrame]
    landed_extras: Schema = field(default_factory=dict)


EXTRACTIONS = {
    "raw_inputs": Extraction([layout.INPUTS_TAB], tabs.input_records),
    "raw_capex": Extraction([layout.CAPEX_TAB], tabs.capex_records),
    "raw_opex": Extraction(
        [layout.OPEX_TAB], tabs.opex_records, landed_extras={"periods": PERIODS_TYPE}
    ),
    "raw_lcoe_calcs": Extraction(
        [layout.ANNUAL_RESULTS_TAB], tabs.annual_result_records
    ),
    "raw_pro_forma": Extraction(layout.PRO_FORMA_TABS, tabs.pro_forma_records),
    "raw_scorecard": Extraction([layout.SUMMARY_TAB], tabs.scorecard_records),
    "raw_summary_blocks": Extraction([layout.SUMMARY_TAB], tabs.summary_block_records),
    "raw_sign_off": Extraction([layout.SIGN_OFF_TAB], tabs.sign_off_records),
}


def push_workbooks(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    tables: Sequence[str] = MODEL_TABLES,
) -> DataFrame:
    """Extract the source tabs for ``tables`` from every pushed workbook, then land and load the records.

    The input location contains ``pushes``, ``sheet_cells`` and the layout settings. The raw tables and the landing
    files (under ``landing/``) are written to the output location, which the model jobs can then use as their raw
    location.

    Returns the current state of ``push_report``: one row per workbook, table and tab, with a ``status`` of
    ``loaded``, ``empty`` or ``missing``. A failed tab never blocks other tabs or workbooks.
    """
    return push_from_source(
        InputTables(spark, input_location), Warehouse(spark, output_location), tables
    )


def push_from_source(
    source: Mapping[str, DataFrame],
    warehouse: Warehouse,
    tables: Sequence[str] = MODEL_TABLES,
) -> DataFrame:
    """Ingest workbooks from the given source DataFrames. See ``push_workbooks``.

    Cells are scanned once, for tabs that are unreported or were previously missing. Nothing is committed if there
    is no new data.
    """
    report_table = warehouse.table(REPORT_TABLE)
    runs = assign_run_ids(source["pushes"])
    with ScratchFolder(
        clone_session(warehouse.spark, BULK_WRITE_SETTINGS | SMALL_PARTITION_CONF)
    ) as scratch:
        pending_tabs = scratch.keep(_find_pending_tabs(runs, tables, report_table))
        workbooks = Selection(pending_tabs.select("workbook_id").distinct())
        source_cells = source["sheet_cells"].filter(
            is_in("tab", [tab for name in tables for tab in EXTRACTIONS[name].tabs])
        )
        cells, num_tasks = workbooks.narrow(source_cells).drop(
            "project_id"
        ), _estimate_task_count(workbooks)
        cells = (
            repartition_by_key(cells, "workbook_id", num_tasks) if num_tasks else cells
        ).distinct()
        cells = _filter_cells_by_sheets(cells, pending_tabs)
        runs = workbooks.narrow(runs)
        setup_jobs = [
            partial(scratch.keep, cells, partition_by="tab"),
            partial(Layout, source),
            partial(register_workbooks, runs, warehouse),
        ]
        cells, workbook_layout, _ = run_concurrently(
            warehouse.spark, setup_jobs, call
        ).values()

        if cells.isEmpty() and all(warehouse.table(name).exists() for name in tables):
            outcomes_df = with_columns(
                pending_tabs, cells="bigint(NULL)", records="bigint(NULL)"
            )
        else:
            cell_counts = aggregate_by(cells, _SHEET_KEYS, cells="count(*)")
            record_counts = _load_tabs(
                cells, runs, workbook_layout, warehouse, tables, scratch, num_tasks
            )
            outcomes_df = pending_tabs.join(cell_counts, _SHEET_KEYS, "left").join(
                record_counts, _OUTCOME_KEYS, "left"
            )
        status_expr = case_when(
            [("records > 0", "'loaded'"), ("cells > 0", "'empty'")],
            otherwise="'missing'",
        )
        new_outcomes_df = outcomes_df.filter("NOT was_missing OR cells > 0").selectExpr(
            *_OUTCOME_KEYS,
            "run_id",
            f"{status_expr} AS status",
            "nvl(records, 0) AS record_count",
            "now() AS reported_at",
        )
        report_table.append_any(new_outcomes_df)
    return _get_latest_outcomes(report_table.read().filter(is_in("table_name", tables)))


def compute_workbook_lcoe(
    source: Mapping[str, DataFrame], method: Method = STANDARD
) -> DataFrame:
    """Compute technology and facility LCOE directly from each pushed workbook's cells, without writing any data."""
    cells = source["sheet_cells"]
    workbook_layout = Layout(source)
    raw_tables = {
        name: EXTRACTIONS[name].records(cells, workbook_layout) for name in MODEL_TABLES
    }
    lcoe_df = compute_lcoe_by_workbook_id(raw_tables, source["macrs_schedule"], method)
    with_run_id_df = lcoe_df.join(
        assign_run_ids(source["pushes"]).select("workbook_id", "run_id"), "workbook_id"
    )
    return with_run_id_df.selectExpr(
        "workbook_id", "technology", "run_id", *lcoe_df.columns[2:]
    )


def compute_lcoe_by_workbook_id(
    raw_tables: Mapping[str, DataFrame],
    macrs_schedule: DataFrame,
    method: Method = STANDARD,
) -> DataFrame:
    """Compute ``facility_lcoe`` keyed by ``workbook_id``, since run ids are not unique across workbooks."""
    rekeyed_tables = {
        name: with_columns(df, run_id="workbook_id") for name, df in raw_tables.items()
    }
    lcoe_df = lcoe.facility_lcoe(
        Portfolio({**rekeyed_tables, "macrs_schedule": macrs_schedule}), method
    )
    return lcoe_df.withColumnRenamed("run_id", "workbook_id")


def _find_pending_tabs(
    runs: DataFrame, tables: Sequence[str], report_table: Table
) -> DataFrame:
    """Return tabs with no ingested cells yet. ``was_missing`` flags those already reported as missing."""
    table_tab_pairs = [
        f"{literal(name)}, {literal(tab)}"
        for name in tables
        for tab in EXTRACTIONS[name].tabs
    ]
    stack_expr = f"stack({len(table_tab_pairs)}, {', '.join(table_tab_pairs)}) AS (table_name, tab)"
    expected_df = runs.selectExpr("workbook_id", "run_id", stack_expr)
    if not report_table.exists():
        return with_columns(expected_df, was_missing="false")
    prior_status_df = expected_df.join(
        aggregate_by(
            report_table.read(), _OUTCOME_KEYS, missing="every(status = 'missing')"
        ),
        _OUTCOME_KEYS,
        "left",
    )
    return with_columns(
        prior_status_df.filter("nvl(missing, true)"), was_missing="missing IS NOT NULL"
    ).drop("missing")


def _estimate_task_count(workbooks: Selection) -> int | None:
    """Return the task count for a large push, or None to let Spark decide if the default parallelism is enough."""
    num_tasks = math.ceil(workbooks.count / WORKBOOKS_PER_TASK)
    return (
        num_tasks
        if num_tasks > workbooks.keys.sparkSession.sparkContext.defaultParallelism
        else None
    )


def _filter_cells_by_sheets(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Filter cells to the given sheets. The join key is ``workbook_id``, so cells partitioned by it avoid a shuffle."""
    tabs_by_workbook = aggregate_by(
        sheets, ["workbook_id"], tabs="collect_set(tab)"
    ).toDF("wanted_id", "tabs")
    return cells.join(
        tabs_by_workbook,
        F.expr("workbook_id = wanted_id AND array_contains(tabs, tab)"),
        "left_semi",
    )


def _load_tabs(
    cells: DataFrame,
    runs: DataFrame,
    workbook_layout: Layout,
    warehouse: Warehouse,
    tables: Sequence[str],
    scratch: ScratchFolder,
    num_tasks: int | None,
) -> DataFrame:
    """Land and load records from materialized cells, and return the stored ``records`` count per sheet and table.

    ``raw_inputs`` is committed last because it makes a run visible to the model, which must never read a partial run.
    Each table's existing loads are scanned once for records from an interrupted push. New records are counted from
    the new load only.
    """
    existing_tables = [name for name in tables if warehouse.table(name).exists()]
    incoming_workbooks = (
        Selection(cells.select("workbook_id").distinct()) if existing_tables else None
    )
    count_dfs = []

    def extract_and_land(name: str) -> DataFrame:
        extraction = EXTRACTIONS[name]
        schema = get_stored_schema(name)
        pending_cells = cells
        if name in existing_tables:
            count_dfs.append(
                existing_counts := scratch.keep(
                    _count_records(
                        incoming_workbooks.narrow(warehouse.read(name)), name
                    )
                )
            )
            pending_cells = cells.join(existing_counts, _SHEET_KEYS, "left_anti")
        extracted_df = extraction.records(pending_cells, workbook_layout)
        records = stamp_lineage(
            extracted_df, runs, name, schema | extraction.landed_extras, num_tasks or 1
        )
        delivery = land_records(
            records,
            f"{warehouse.location}/landing",
            name.removeprefix("raw_"),
            num_tasks,
        )
        return read_delivery(cells.sparkSession, delivery, schema)

    def load_table(name: str, landed_df: DataFrame) -> None:
        table = warehouse.table(name, in_ranges=True)
        if new_load := table.append_any(landed_df):
            count_dfs.append(_count_records(table.read_loads(new_load), name))

    def ingest_deferring_inputs(name: str) -> DataFrame:
        landed_df = extract_and_land(name)
        if name != "raw_inputs":
            load_table(name, landed_df)
        return landed_df

    landed_dfs = run_concurrently(warehouse.spark, tables, ingest_deferring_inputs)
    if "raw_inputs" in landed_dfs:
        load_table("raw_inputs", landed_dfs["raw_inputs"])
    return union_all(count_dfs)


def _count_records(records: DataFrame, table_name: str) -> DataFrame:
    keys_df = records.selectExpr(
        "workbook_id", "source_tab AS tab", f"{literal(table_name)} AS table_name"
    )
    return aggregate_by(keys_df, _OUTCOME_KEYS, records="count(*)")


def _get_latest_outcomes(report_df: DataFrame) -> DataFrame:
    """Return the latest outcome per workbook, tab and table. A missing tab is reported again once it arrives."""
    outcome_expr = (
        "max_by(struct(run_id, status, record_count, reported_at), status <> 'missing')"
    )
    return aggregate_by(
        report_df.repartition("workbook_id"), _OUTCOME_KEYS, outcome=outcome_expr
    ).selectExpr(
        *_SHEET_KEYS,
        "outcome.run_id",
        "outcome.status",
        "outcome.record_count",
        "bool_or(outcome.status <> 'loaded') OVER (PARTITION BY workbook_id) AS any_error",
        "table_name",
        "outcome.reported_at",
    )
