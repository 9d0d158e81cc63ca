"""Read input tables from a location using their declared schemas."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import with_columns
from wattledger.sources.files import HadoopPath, escape_file_path
from wattledger.sources.schemas import (
    MONTHLY_TABLES,
    SCHEMAS,
    to_ddl,
    get_stored_schema,
)
from wattledger.sources.warehouse import Warehouse

# Replacement run ids used to cost workbooks whose original run id was already in use.
ALIAS_TABLE = "run_aliases"
PERIOD_COLUMN_PATTERN = re.compile(r"period_(\d{4})_(\d{2})_(\d{2})")
# Maximum files or loads per micro-batch. Limits the paths held on the driver while processing a backlog.
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class StreamSource:
    """A stream of table rows, or of file or load references that ``read`` resolves to each batch's rows, if any."""

    stream: DataFrame
    read: Callable[[DataFrame], DataFrame | None] | None = None

    def rows_of(self, batch_df: DataFrame) -> DataFrame | None:
        return batch_df if self.read is None else self.read(batch_df)

    def select(self, *columns: str) -> StreamSource:
        """Select columns at the source, since Spark cannot prune a streaming scan from inside a micro-batch."""
        if self.read is None:
            return StreamSource(self.stream.select(*columns))
        return StreamSource(
            self.stream,
            lambda batch_df: (
                None if (df := self.read(batch_df)) is None else df.select(*columns)
            ),
        )


def parse_period_columns(columns: Iterable[str]) -> dict[str, str]:
    """Map each ``period_yyyy_MM_dd`` column in ``columns`` to the ISO date in its name."""
    return {
        name: "-".join(match.groups())
        for name in columns
        if (match := PERIOD_COLUMN_PATTERN.fullmatch(name))
    }


def has_table(spark: SparkSession, location: str, name: str) -> bool:
    """Return whether the table exists as a Parquet export or a warehouse table."""
    return (
        HadoopPath(spark, _get_export_path(location, name)).exists()
        or Warehouse(spark, location).table(name).exists()
    )


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the external export ``<name>.parquet`` (a file or folder), falling back to the warehouse table."""
    path = _get_export_path(location, name)
    warehouse = Warehouse(spark, location)
    if not HadoopPath(spark, path).exists():
        return _apply_run_aliases(warehouse.read(name), warehouse)
    if warehouse.table(name).exists():
        raise ValueError(
            f"{location} has both {name}.parquet and a table {name}; keep them in separate locations"
        )
    return _read_files(spark, name, path)


def read_stored_or_empty(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a raw workbook table as stored, or return an empty DataFrame with its schema if it does not exist yet."""
    if (table := warehouse.table(name)).exists():
        return table.read()
    return warehouse.spark.sql(
        f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{to_ddl(get_stored_schema(name))}>>))"
    )


def stream_table(
    spark: SparkSession,
    location: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamSource:
    """Stream files as they are added to ``<name>.parquet``, falling back to the warehouse table.

    A stream's schema is fixed at startup, but new files may add month columns. For tables with a column per month,
    the stream therefore emits only file paths, and each micro-batch reads its files with their merged schema.
    """
    path = _get_export_path(location, name)
    if not HadoopPath(spark, path).exists():
        if not (warehouse := Warehouse(spark, location)).table(name).exists():
            raise FileNotFoundError(f"{location} has no table {name}")
        return stream_warehouse_tables(warehouse, [name], files_per_batch)

    reader = spark.readStream.schema(to_ddl(SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if HadoopPath(spark, path).is_file():
        # File streams require a folder or glob, so pass a single file as a glob that matches only that file.
        path = f"{location}/{{{name}.parquet}}"
    if name not in MONTHLY_TABLES:
        return StreamSource(reader.parquet(path))

    def read_batch(batch_df: DataFrame) -> DataFrame | None:
        files = [
            escape_file_path(row.file_path) for row in batch_df.distinct().collect()
        ]
        return _read_files(spark, name, *files) if files else None

    return StreamSource(reader.parquet(path).select("_metadata.file_path"), read_batch)


def stream_warehouse_tables(
    warehouse: Warehouse, names: Sequence[str], commits_per_batch: int = FILES_PER_BATCH
) -> StreamSource:
    """Stream the rows added by commits to warehouse tables. Uncommitted writes are never visible."""

    def read_batch(batch_df: DataFrame) -> DataFrame | None:
        loads_by_table = defaultdict(list)
        for name, load_id in batch_df.collect():
            loads_by_table[name].append(load_id)
        added_dfs = [
            _apply_run_aliases(
                warehouse.table(name).read_loads(*loads_by_table[name]), warehouse
            )
            for name in loads_by_table
        ]
        return (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), added_dfs
            )
            if added_dfs
            else None
        )

    return StreamSource(warehouse.follow(names, commits_per_batch), read_batch)


class InputTables(dict[str, DataFrame]):
    """A location's tables keyed by name, each loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, location: str, **overrides: DataFrame
    ) -> None:
        super().__init__(overrides)
        self._spark = spark
        self._location = location

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, read_table(self._spark, self._location, name))


def _get_export_path(location: str, name: str) -> str:
    return f"{location}/{name}.parquet"


def _read_files(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """Read the declared columns plus, for monthly tables, every period column found in any of the files."""
    inferred_schema = (
        dict(spark.read.option("mergeSchema", True).parquet(*paths).dtypes)
        if name in MONTHLY_TABLES
        else {}
    )
    period_schema = {
        column: inferred_schema[column]
        for column in sorted(parse_period_columns(inferred_schema))
    }
    return spark.read.schema(to_ddl({**SCHEMAS[name], **period_schema})).parquet(*paths)


def _apply_run_aliases(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    alias_table = warehouse.table(ALIAS_TABLE)
    if not ({"workbook_id", "run_id"} <= set(df.columns) and alias_table.exists()):
        return df
    return with_columns(
        df.join(alias_table.read(), "workbook_id", "left"), run_id="nvl(alias, run_id)"
    ).drop("alias")
