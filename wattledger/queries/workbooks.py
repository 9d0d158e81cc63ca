"""Queries over workbooks and landed files awaiting ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import aggregate_by
from wattledger.functions.text import parse_strict_number
from wattledger.operators import quality
from wattledger.operators.workbook import cells, lineage, tabs
from wattledger.operators.workbook.layout import Layout
from wattledger.plans import ingest, snapshots
from wattledger.sources.schemas import LINEAGE_SCHEMA
from wattledger.sources.tables import InputTables, read_table
from wattledger.sources.warehouse import Warehouse


def assign_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a normalized label and a deterministic run ID to each push."""
    runs = lineage.assign_run_ids(read_table(spark, data_dir, "pushes"))
    return runs.select(
        "workbook_id", "run_id", "run_label", "run_notes", "pushed_by", "snapshot_date"
    )


def normalize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cell as text, number and date, using the rules shared by all extractors."""
    return cells.normalize(read_table(spark, data_dir, "sheet_cells"))


def period_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month column headers from each workbook's capex and opex tabs."""
    return cells.extract_period_headers(read_table(spark, data_dir, "sheet_cells"))


def sheet_period_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monthly values from the capex and opex tabs, matched to their headers."""
    return cells.extract_period_values(read_table(spark, data_dir, "sheet_cells"))


def check_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pushed workbook has the ten expected tabs, and report their dimensions."""
    return cells.compute_tab_extents(
        read_table(spark, data_dir, "sheet_cells"),
        read_table(spark, data_dir, "pushes"),
    )


def sign_off_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the approved inputs in each pushed workbook by group and department."""
    input_tables = InputTables(spark, data_dir)
    sign_offs = tabs.sign_off_records(input_tables["sheet_cells"], Layout(input_tables))
    return quality.sign_off_coverage(
        sign_offs.join(input_tables["pushes"], "workbook_id", "left_semi")
    )


def push_all_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four model tabs of every workbook and return each tab's status."""
    return ingest.push_workbooks(spark, data_dir, Warehouse.fresh(spark).location).drop(
        "table_name", "reported_at"
    )


def push_inputs_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inputs tab as one record per sheet row and technology."""
    return _push_and_read_table(
        spark, data_dir, "raw_inputs", "source_row", "technology"
    )


def push_capex_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the capex tab and return each stored row with the count and sum of its monthly amounts."""
    raw_capex = _push_and_read_table(spark, data_dir, "raw_capex", "source_row")
    amounts_expr = "array_compact(transform(periods, period -> IF(period.period_date IS NULL, NULL, period.amount)))"
    return raw_capex.selectExpr(
        "* EXCEPT (adder_value, periods)",
        f"bigint(size({amounts_expr})) AS period_count",
        f"aggregate({amounts_expr}, double(NULL), (total, amount) -> nvl(total, 0) + amount) AS period_sum",
    )


def push_opex_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the opex tab as classified rows with their lifetime totals."""
    return _push_and_read_table(spark, data_dir, "raw_opex", "source_row")


def push_annual_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbook's annual LCOE sheet in long format."""
    return _push_and_read_table(
        spark, data_dir, "raw_lcoe_calcs", "source_row", "source_col"
    )


def push_pro_forma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the summary metrics of the four pro forma tabs."""
    return _push_and_read_table(
        spark, data_dir, "raw_pro_forma", "technology", "source_row"
    )


def push_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the return, speed, liquidity and risk scorecard."""
    return _push_and_read_table(spark, data_dir, "raw_scorecard", "source_row")


def push_summary_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the capex and liquidity blocks of the summary tab in long format."""
    return _push_and_read_table(
        spark, data_dir, "raw_summary_blocks", "source_row", "field"
    )


def push_sign_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sign-off records of input owners and approvals."""
    return _push_and_read_table(spark, data_dir, "raw_sign_off", "source_row")


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed opex files and return each file's load status with its stored row count and total value."""
    warehouse = Warehouse.fresh(spark)
    file_statuses = snapshots.load_snapshots(
        read_table(spark, data_dir, "landed_lines"), warehouse, "raw_opex"
    )
    loaded_totals = aggregate_by(
        warehouse.read("raw_opex"),
        snapshots.FILE,
        found="count(*)",
        total=f"sum({parse_strict_number('total_value')})",
    )
    return file_statuses.join(loaded_totals, snapshots.FILE, "left").selectExpr(
        *file_statuses.columns,
        "nvl(found, 0) AS loaded_rows",
        "total AS total_value_sum",
    )


def workbooks_to_lcoe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute technology and facility LCOE directly from each pushed workbook's cells."""
    return ingest.compute_workbook_lcoe(InputTables(spark, data_dir))


def _push_and_read_table(
    spark: SparkSession, data_dir: str, table: str, *key: str
) -> DataFrame:
    """Ingest one table and read back its key, run ID and data columns, dropping the other lineage columns."""
    warehouse = Warehouse.fresh(spark)
    ingest.push_workbooks(spark, data_dir, warehouse.location, [table])
    df = warehouse.read(table)
    id_columns = ["workbook_id", *key, "run_id"]
    return df.selectExpr(
        *id_columns,
        *[name for name in df.columns if name not in (*id_columns, *LINEAGE_SCHEMA)],
    )
