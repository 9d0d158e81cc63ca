"""Jobs that build the cost model's staging, silver, calendar, fact, result and audit tables."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import with_columns, case_when, is_in, literal, union_all
from wattledger.operators import calendars, facts, lcoe, silver, staging
from wattledger.operators.method import STANDARD, Depreciation, Method
from wattledger.operators.portfolio import FACT_LINEAGE, STAGING_LINEAGE, Portfolio
from wattledger.operators.quality import count_rows_per_run
from wattledger.operators.runs import (
    get_distinct_runs,
    get_latest_runs,
    get_run_statuses,
)
from wattledger.operators.selection import Selection
from wattledger.plans.concurrency import run_concurrently
from wattledger.plans.prepared import PreparedPortfolio, RangedPortfolio
from wattledger.session import BULK_WRITE_SETTINGS, clone_session
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import InputTables, has_table
from wattledger.sources.views import register_views
from wattledger.sources.warehouse import Table, Warehouse, without_file_packing
from wattledger.technologies import FACILITY

_log = logging.getLogger(__name__)

TableBuilders = Mapping[str, Callable[[Portfolio], DataFrame]]

AUDIT_TABLE = "run_audit"
STARTED_TABLE = "started_runs"
LATEST_TABLE = "latest_runs"
RESULT_TABLES = ("lcoe_component", "lcoe_facility")
CALENDAR_TABLES: TableBuilders = {
    "dim_year": calendars.dim_year,
    "dim_month": calendars.dim_month,
}

# Tables that preserve the input's partitioning by run and its sort order by plant and month.
_EXPANDED_TABLES = {
    *CALENDAR_TABLES,
    *(
        f"{fact}_monthly"
        for fact in ("timeline", "generation", "opex", "tax_credit", "revenue")
    ),
    *(f"depreciation_{method}" for method in Depreciation),
}
# Staging and silver tables that aggregate across a run's plants. The rest process each plant without a shuffle.
_RUN_LEVEL_TABLES = {"stg_model_controls", "project_inputs"}
# Tables that cost far more to compute than to store. PreparedPortfolio already materializes their aggregates.
_EXPENSIVE_TABLES = {*RESULT_TABLES, "capex_monthly"}


def silver_tables(method: Method = STANDARD) -> TableBuilders:
    """Return the builders for the calculation-ready silver tables."""
    return {
        "project_inputs": silver.project_inputs,
        "capex_components": silver.capex_components,
        "opex_all_rates": silver.opex_all_rates,
        "generation_profile": silver.generation_profile,
        "tax_basis": partial(silver.tax_basis, include_fees=method.include_fees),
        "operating_lcs": silver.operating_lcs,
    }


def fact_tables(method: Method = STANDARD) -> TableBuilders:
    """Return the fact table builders, each of which adds a ``created_at`` timestamp."""
    # The result tables take longest to build, so submit them first.
    builders = {
        "lcoe_component": partial(lcoe.component_lcoe, method=method),
        "lcoe_facility": partial(lcoe.facility_lcoe, method=method),
        "timeline_monthly": facts.timeline_monthly,
        "generation_monthly": facts.generation_monthly,
        "capex_monthly": facts.capex_monthly,
        "opex_monthly": partial(facts.opex_monthly, method=method),
        "tax_credit_monthly": partial(facts.tax_credit_monthly, method=method),
        f"depreciation_{method.depreciation}": partial(
            facts.depreciation_monthly, method=method
        ),
        "revenue_monthly": facts.revenue_monthly,
    }
    return {
        name: partial(_build_fact_with_timestamp, build)
        for name, build in builders.items()
    }


def audited_layers(method: Method = STANDARD) -> dict[str, TableBuilders]:
    """Return the builders for the tables in the row count audit, grouped by layer."""
    return {
        "fct": fact_tables(method),
        "silver": silver_tables(method),
        "stg": staging.TABLES,
    }


def enforce_consistent_method(warehouse: Warehouse, method: Method) -> None:
    """Pin the warehouse to one accounting method, raising an error if it already uses a different one."""
    warehouse.commit_to("method", asdict(method))


def replace_tables(
    portfolio: Portfolio, warehouse: Warehouse, tables: TableBuilders
) -> dict[str, DataFrame]:
    """Overwrite each table with the portfolio's rows and return the written data by table name."""
    return _write_tables(
        portfolio, warehouse, tables, lambda name, table, df: table.replace(df)
    )


def build_staging(portfolio: Portfolio, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the twenty staging tables in a single pass over the raw tables."""
    with ScratchFolder(warehouse.spark) as scratch:
        return replace_tables(
            PreparedPortfolio(portfolio, scratch), warehouse, staging.TABLES
        )


def build_silver(
    portfolio: Portfolio, warehouse: Warehouse, method: Method = STANDARD
) -> dict[str, DataFrame]:
    """Overwrite the six silver tables. They do not depend on the opex tab."""
    enforce_consistent_method(warehouse, method)
    with ScratchFolder(warehouse.spark) as scratch:
        prepared = PreparedPortfolio(portfolio, scratch, with_opex_tab=False)
        return replace_tables(prepared, warehouse, silver_tables(method))


def append_fact(
    portfolio: Portfolio, warehouse: Warehouse, name: str, method: Method = STANDARD
) -> DataFrame:
    """Compute only the runs missing from a fact table, append them with their lineage, and return the full table."""
    enforce_consistent_method(warehouse, method)
    table = warehouse.table(name)
    with ScratchFolder(warehouse.spark) as scratch:
        pending_runs = table.pending(portfolio.runs(), scratch)
        if pending_runs is None or pending_runs.count:
            pending_portfolio = RangedPortfolio(
                portfolio.raw, pending_runs or portfolio.only, FACT_LINEAGE
            )
            _get_target_table(pending_portfolio, warehouse, name).append_any(
                fact_tables(method)[name](pending_portfolio)
            )
    return table.read()


def replace_facts(
    raw_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    names: Iterable[str],
    runs: Selection,
    method: Method = STANDARD,
) -> None:
    """Recompute and overwrite the selected runs in fact tables maintained by ``append_fact``."""
    tables = {name: fact_tables(method)[name] for name in names}
    portfolio = RangedPortfolio(raw_tables, runs, FACT_LINEAGE)
    _write_tables(
        portfolio,
        warehouse,
        tables,
        lambda name, table, df: table.replace_keys(runs, df),
    )


def build_runs(
    portfolio: Portfolio, warehouse: Warehouse, method: Method = STANDARD
) -> dict[str, DataFrame]:
    """Write the portfolio's runs to every table, with the audit table last. Return the written data by table name.

    If the portfolio has a run selection, only those runs' rows are replaced. Otherwise, tables are fully overwritten.
    """

    def write(name: str, table: Table, df: DataFrame) -> str:
        return (
            table.replace(df)
            if portfolio.only is None
            else table.replace_keys(portfolio.only, df)
        )

    enforce_consistent_method(warehouse, method)
    layers = audited_layers(method)
    audited_tables = {
        name: build for tables in layers.values() for name, build in tables.items()
    }
    # All tables are built from the scratch tables, so their writes inherit the scratch session's config.
    # Scratch file length is capped, so reading one file per task bounds the number of rows each task sorts.
    with ScratchFolder(
        without_file_packing(clone_session(warehouse.spark, BULK_WRITE_SETTINGS))
    ) as scratch:
        prepared = PreparedPortfolio(portfolio, scratch)
        written_dfs = _write_tables(
            prepared, warehouse, {**CALENDAR_TABLES, **audited_tables}, write
        )
        counts_df = count_rows_per_run(
            {name: written_dfs[name] for name in audited_tables},
            prepared.runs("run_label", "run_type"),
        )
        audit_df = with_columns(
            counts_df,
            layer=case_when(
                (is_in("table_name", tables), literal(layer))
                for layer, tables in layers.items()
            ),
            has_data="row_count > 0",
            processed_at="current_timestamp()",
        )
        audit_table = warehouse.table(AUDIT_TABLE)
        return {
            **written_dfs,
            AUDIT_TABLE: audit_table.read_loads(
                write(AUDIT_TABLE, audit_table, audit_df)
            ),
        }


@dataclass(frozen=True)
class CatchUpResult:
    """Result of ``process_new_runs``. ``runs`` has each run's status and, for processed runs, its headline metrics."""

    processed: int
    skipped: int
    runs: DataFrame


def process_new_runs(
    spark: SparkSession,
    raw_location: str,
    warehouse_location: str,
    method: Method = STANDARD,
) -> CatchUpResult:
    """Process all new and incomplete runs in a single batch.

    A run is complete once it has audit rows, which are written last, or if the ``run_log`` from earlier sessions
    marks it as done. Partial output from an interrupted batch is overwritten on the next attempt.
    """
    raw_tables = InputTables(spark, raw_location)
    warehouse = Warehouse(spark, warehouse_location)
    enforce_consistent_method(warehouse, method)
    # Table reads are pinned to a snapshot, so these statuses still reflect the start of the batch after later writes.
    statuses_df = get_run_statuses(
        raw_tables["raw_inputs"],
        _read_progress_events(raw_location, raw_tables, warehouse),
    )
    with ScratchFolder(spark) as scratch:
        initial_statuses_df = scratch.keep(statuses_df)
        status_counts = Counter(
            dict(initial_statuses_df.groupBy("status").count().collect())
        )
        _log.info("runs by status: %s", dict(status_counts))
        pending_runs = Selection(
            initial_statuses_df.filter("status <> 'skipped'").select("run_id")
        )
        if not pending_runs.count:
            skipped_df = with_columns(
                statuses_df, timeline_rows="bigint(NULL)", facility_lcoe="double(NULL)"
            )
            return CatchUpResult(0, status_counts["skipped"], skipped_df)

        warehouse.table(STARTED_TABLE).append_new(pending_runs.keys)
        written_dfs = build_runs(
            Portfolio(raw_tables, only=pending_runs), warehouse, method
        )
    return CatchUpResult(
        pending_runs.count,
        status_counts["skipped"],
        _join_headline_metrics(statuses_df, written_dfs),
    )


def refresh_latest_runs(
    spark: SparkSession,
    raw_location: str,
    warehouse_location: str,
    method: Method = STANDARD,
) -> DataFrame:
    """Rebuild the warehouse for each project's latest run, and return those runs' stored LCOE with ``project_id``.

    Staging, silver and calendar tables are overwritten with only these runs. Fact tables retain their history: the
    runs are appended, replacing any existing rows for them. The result tables are registered as SQL views.
    """
    raw_tables = InputTables(spark, raw_location)
    warehouse = Warehouse(spark, warehouse_location)
    if warehouse.table(STARTED_TABLE).exists():
        raise ValueError(
            f"{warehouse.location} is maintained by process_new_runs and would lose its older runs"
        )
    enforce_consistent_method(warehouse, method)
    latest_table = warehouse.table(LATEST_TABLE)
    latest_table.replace(
        get_latest_runs(
            get_distinct_runs(raw_tables["raw_inputs"], "project_id", "pushed_at")
        )
    )
    latest_runs_df = latest_table.read().select("project_id", "run_id")
    selection = Selection(latest_runs_df.select("run_id"))
    fact_builders = fact_tables(method)

    def write(name: str, table: Table, df: DataFrame) -> str:
        return (
            table.replace_keys(selection, df)
            if name in fact_builders
            else table.replace(df)
        )

    with ScratchFolder(spark) as scratch:
        tables = {
            **CALENDAR_TABLES,
            **fact_builders,
            **silver_tables(method),
            **staging.TABLES,
        }
        written_dfs = _write_tables(
            PreparedPortfolio(Portfolio(raw_tables, only=selection), scratch),
            warehouse,
            tables,
            write,
        )
    register_views(warehouse, RESULT_TABLES)
    return latest_runs_df.join(written_dfs["lcoe_facility"], "run_id")


def _join_headline_metrics(
    statuses_df: DataFrame, written_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    timeline_counts = (
        written_dfs[AUDIT_TABLE]
        .filter("table_name = 'timeline_monthly'")
        .selectExpr("run_id", "row_count AS months")
    )
    facility_lcoe_df = written_dfs["lcoe_facility"].filter(
        f"technology = {literal(FACILITY)}"
    )
    return (
        statuses_df.join(timeline_counts, "run_id", "left")
        .join(facility_lcoe_df.select("run_id", "lcoe_usd_per_unit"), "run_id", "left")
        .selectExpr(
            *statuses_df.columns,
            "IF(status = 'skipped', NULL, nvl(months, 0)) AS timeline_rows",
            "lcoe_usd_per_unit AS facility_lcoe",
        )
    )


def _write_tables(
    portfolio: Portfolio,
    warehouse: Warehouse,
    tables: TableBuilders,
    write: Callable[[str, Table, DataFrame], str],
) -> dict[str, DataFrame]:
    def build_and_write(name: str) -> DataFrame:
        table = _get_target_table(portfolio, warehouse, name)
        return table.read_loads(write(name, table, tables[name](portfolio)))

    return run_concurrently(warehouse.spark, tables, build_and_write)


def _get_target_table(portfolio: Portfolio, warehouse: Warehouse, name: str) -> Table:
    """Return the target table with write hints: whether its input is range-partitioned, sorted or needs staging."""
    is_sorted = isinstance(portfolio, RangedPortfolio) and name in _EXPANDED_TABLES
    is_range_partitioned = (
        isinstance(portfolio, PreparedPortfolio)
        and name in {*staging.TABLES, *silver_tables()} - _RUN_LEVEL_TABLES
    )
    needs_staging = (
        not isinstance(portfolio, PreparedPortfolio) and name in _EXPENSIVE_TABLES
    )
    return warehouse.table(
        name, in_ranges=is_range_partitioned, in_order=is_sorted, staged=needs_staging
    )


def _build_fact_with_timestamp(
    build: Callable[[Portfolio], DataFrame], portfolio: Portfolio
) -> DataFrame:
    fact_df = build(portfolio).drop(*(set(STAGING_LINEAGE) - set(FACT_LINEAGE)))
    return with_columns(fact_df, created_at="current_timestamp()")


def _read_progress_events(
    raw_location: str, raw_tables: InputTables, warehouse: Warehouse
) -> DataFrame:
    """Union run start and completion events from earlier sessions' ``run_log``, ``started_runs`` and ``run_audit``."""
    event_dfs = [
        raw_tables["raw_inputs"].filter("false").selectExpr("run_id", "'' AS event")
    ]
    if has_table(warehouse.spark, raw_location, "run_log"):
        event_dfs.append(raw_tables["run_log"].select("run_id", "event"))
    for name, event in ((STARTED_TABLE, "RUN_START"), (AUDIT_TABLE, "RUN_DONE")):
        if warehouse.table(name).exists():
            event_dfs.append(
                warehouse.read(name).selectExpr("run_id", f"'{event}' AS event")
            )
    return union_all(event_dfs)
