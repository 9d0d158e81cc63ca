"""SQL views that always read the latest version of a warehouse table.

A DataFrame view is pinned to its original files, and a catalog table caches its file listing per session. These
views store only SQL text that resolves the latest commit marker at query time. Readers therefore never need to
refresh, and writers do not need to know about the views or share a catalog with them.
"""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

from pyspark.sql import SparkSession

from wattledger.functions.sql import is_in, literal, quote_identifier
from wattledger.sources.clustering import PART_COLUMN
from wattledger.sources.files import HadoopPath
from wattledger.sources.schemas import to_ddl
from wattledger.sources.warehouse import PART_NAME_EXPR, Table, Warehouse

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_live_rows_sql(table: Table, without: Iterable[str] = ()) -> str:
    """Build a query for the table's committed rows at query time. Its columns are fixed when it is built.

    Spark opens only the latest commit marker and prunes unlisted parts before reading them. Markers are listed
    before data files, so a write that commits in between is either fully visible or not visible at all.
    """
    columns = table.read().drop(*without).dtypes
    versions_path = HadoopPath(table.spark, table.versions_folder).qualified()
    if not table.version().parts:
        _write_empty_schema_file(table)
    return f"""
        WITH markers AS (SELECT version, content FROM binaryFile.{quote_identifier(versions_path)}),
        published AS (
            SELECT explode(from_json(string(content), 'parts ARRAY<STRING>').parts) AS published_part
            FROM markers
            WHERE version = (SELECT max(version) FROM markers)
        )
        SELECT /*+ BROADCAST(published) */
            {", ".join(f"CAST({quote_identifier(name)} AS {dtype}) AS {quote_identifier(name)}" for name, dtype in columns)}
        FROM {_build_file_relation(table, dict(columns))}
        LEFT SEMI JOIN published ON published_part = {PART_NAME_EXPR}
    """


def register_views(warehouse: Warehouse, names: Iterable[str] | None = None) -> None:
    """Register temporary views for the named tables, or all tables by default. The views reflect later writes."""
    for name in warehouse.table_names() if names is None else names:
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {build_live_rows_sql(warehouse.table(name))}"
        )


def publish_view(spark: SparkSession, database: str, name: str, query: str) -> str:
    """Create a catalog view, or alter it in place so it stays available, and return its qualified name."""
    qualified_name = f"{quote_identifier(database)}.{quote_identifier(name)}"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(qualified_name) else 'CREATE'} VIEW {qualified_name} AS {query}"
    )
    return qualified_name


def _build_file_relation(table: Table, schema: dict[str, str]) -> str:
    """Build a SQL relation over the table's current and future files from which Spark infers the current schema."""
    scan_path = base_path = HadoopPath(table.spark, table.loads_folder).qualified()
    inferred_schema = dict(table.spark.read.parquet(base_path).dtypes)
    if not schema.items() <= inferred_schema.items() and (
        load_patterns := _get_compatible_load_patterns(table)
    ):
        scan_path = f"{base_path}/load={{{','.join(load_patterns)}}}"
        inferred_schema = dict(
            table.spark.read.option("basePath", base_path).parquet(scan_path).dtypes
        )
    # Spark infers the schema from one file. Schema merging is slower and only needed once loads have added columns.
    needs_schema_merge = not schema.keys() <= inferred_schema.keys()
    return f"parquet.{quote_identifier(scan_path)} WITH ('mergeSchema' = '{needs_schema_merge}', 'basePath' = {literal(base_path)})"


def _get_compatible_load_patterns(table: Table) -> list[str]:
    """Return globs for the last overwrite that dropped or retyped a column, if any, and for all later loads."""
    marker_schema = "columns map<string, string>, added string, version int"
    markers_df = table.spark.read.schema(marker_schema).json(table.versions_folder)
    current_columns = [
        f"{name} {dtype}" for name, dtype in table.version().columns.items()
    ]
    is_compatible = f"forall(map_entries(columns), column -> {is_in("column.key || ' ' || column.value", current_columns)})"
    (last_incompatible_version,) = (
        markers_df.filter(f"NOT {is_compatible}").selectExpr("max(version)").first()
    )
    if last_incompatible_version is None:
        return []
    (overwrite_load_id,) = (
        markers_df.filter(f"version = {last_incompatible_version + 1}")
        .select("added")
        .first()
    )
    # Load ids start with a zero-padded version, so a later load is greater at the first differing digit.
    version_prefix = overwrite_load_id.partition("-")[0]
    later_patterns = [
        f"{version_prefix[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(version_prefix)
        if digit != "9"
    ]
    return [_get_schema_load_name(table), overwrite_load_id, *later_patterns]


def _get_schema_load_name(table: Table) -> str:
    return f"columns{crc32(to_ddl(table.version().columns).encode())}"


def _write_empty_schema_file(table: Table) -> None:
    """Write a zero-row Parquet file so Spark can infer the schema of an empty table."""
    empty_df = table.read()
    folder = f"{table.loads_folder}/load={_get_schema_load_name(table)}/{PART_COLUMN}=0"
    if partition_column := (table.version().clustering or {}).get("partition_by"):
        empty_df = empty_df.drop(partition_column)
        folder = f"{folder}/{partition_column}={_NULL_PARTITION}"
    empty_df.write.parquet(folder, mode="ignore")
