"""Versioned Parquet tables that jobs can append to, overwrite and repair without data loss.

Overwriting Parquet in place is unsafe because a failed job leaves the table incomplete. Instead, each write goes to
a new folder, split into parts by ``Clustering``, and a commit marker written last lists the table's active parts::

    timeline_monthly/_table/
        loads/load=00000001-5c1e90aa/load_part=0/*.parquet
        loads/load=00000001-5c1e90aa/load_part=1/*.parquet
        versions/version=1/marker.json

An interrupted write is never committed, so it is safe to retry, and a DataFrame stays pinned to the version it was read
from. The underscore prefix stops a direct read of the folder from mixing versions. Each table assumes a single writer.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.partitioning import estimate_tasks_for_cells
from wattledger.operators.selection import Selection
from wattledger.session import clone_session
from wattledger.sources.clustering import PART_COLUMN, Clustering
from wattledger.sources.files import HadoopPath
from wattledger.sources.schemas import to_ddl
from wattledger.sources.scratch import ScratchFolder

# The name of a scanned row's part, in the format used by commit markers.
PART_NAME_EXPR = f"concat('load=', load, '/{PART_COLUMN}=', {PART_COLUMN})"
_PARTITION_COLUMNS = {"load": "string", PART_COLUMN: "int"}
# Replacing keys repartitions the affected parts, compacting small ones, if they total at most this many rows.
MAX_RECUT_ROWS = 1_000_000


@dataclass(frozen=True)
class TableVersion:
    """The contents of a commit marker. ``added`` is the id of the load with new rows; ``batch`` tracks stream progress."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    clustering: dict | None = None
    parts: list[str] = field(default_factory=list)
    added: str | None = None
    batch: str | None = None


class Table:
    """A versioned Parquet table. Each write returns the id of the load containing its new rows."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        clustering: Clustering | None = None,
        in_ranges: bool = False,
        in_order: bool = False,
        staged: bool = False,
    ) -> None:
        self.spark = spark
        self.location = location
        self._in_ranges = in_ranges
        self._in_order = in_order
        self._staged = staged
        self.loads_folder = f"{location}/_table/loads"
        self.versions_folder = f"{location}/_table/versions"
        self._known = TableVersion(clustering=clustering and asdict(clustering))

    def version(self) -> TableVersion:
        """Return the latest version. Numbers are consecutive, so an exponential search avoids listing the markers."""
        number, step = self._known.number, 1
        while step:
            number, step = (
                (number + step, step * 2)
                if self._marker(number + step).exists()
                else (number, step // 2)
            )
        if number > self._known.number:
            self._known = TableVersion(**json.loads(self._marker(number).read_text()))
        return self._known

    def exists(self) -> bool:
        return self.version().number > 0

    def has_column(self, name: str) -> bool:
        return name in self.version().columns

    def read(self) -> DataFrame:
        """Read the latest version. Columns added by later loads are null in rows from earlier loads."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.location}")
        return self._scan(self._known.parts)

    def read_loads(self, *load_ids: str) -> DataFrame:
        """Read the rows added by the given loads, without listing or scanning the rest of the table."""
        return self._scan(f"load={load_id}" for load_id in load_ids)

    def append(self, rows: DataFrame, batch: str | None = None) -> str:
        """Append rows by column name, creating the table or adding new columns to its schema as needed."""
        return self._write(rows, batch=batch)

    def pending(
        self, keys_df: DataFrame, scratch: ScratchFolder, stored_as: str | None = None
    ) -> Selection | None:
        """Return the non-null keys in a single-column DataFrame that this table lacks, by anti-joining distinct keys.

        Returns None, meaning all keys are pending, if the table or its key column (``stored_as``) does not exist yet.
        """
        (key,) = keys_df.columns
        if not self.has_column(stored_as or key):
            return None
        existing_keys_df = self.read().select(stored_as or key).distinct().toDF(key)
        return Selection(
            scratch.keep(
                keys_df.dropna().distinct().join(existing_keys_df, key, "left_anti")
            )
        )

    def append_new(
        self,
        source_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        key: str = "run_id",
        stored_as: str | None = None,
    ) -> str | None:
        """Transform and append only source rows whose keys are not yet stored. Returns None if nothing is appended."""
        with ScratchFolder(self.spark) as scratch:
            pending_keys = self.pending(source_df.select(key), scratch, stored_as)
            if pending_keys is None:
                return self.append(transform(source_df))
            return (
                self.append_any(transform(pending_keys.keep(source_df)))
                if pending_keys.count
                else None
            )

    def append_any(self, rows: DataFrame) -> str | None:
        """Like ``append``, but skip the commit if the table already exists and ``rows`` is empty."""
        return self._write(rows, unless_empty=self.exists())

    def replace(self, rows: DataFrame) -> str:
        """Overwrite the whole table with ``rows``."""
        return self._write(rows, start_over=True)

    def replace_keys(
        self, keys: Selection, rows: DataFrame, batch: str | None = None
    ) -> str:
        """Replace the stored rows matching ``keys`` with ``rows``, which may be empty. Only affected parts are rewritten.

        Retained rows in large parts are copied file by file, preserving partitioning and sort order without a shuffle.
        """
        affected_parts = []
        if parts := self.version().parts:
            key_parts_df = keys.narrow(
                self._scan(parts, keys.column, f"{PART_NAME_EXPR} AS part")
            ).distinct()
            affected_parts = [
                row.part
                for row in keys.finish(key_parts_df).select("part").distinct().collect()
            ]
        if not affected_parts:
            return self._write(rows, batch=batch)
        copy_by_file = (
            keys.is_small and self._scan(affected_parts).count() > MAX_RECUT_ROWS
        )
        source_table = (
            Table(without_file_packing(self.spark), self.location)
            if copy_by_file
            else self
        )
        return self._write(
            rows,
            affected_parts,
            keys.drop(source_table._scan(affected_parts)),
            batch,
            carried_in_order=copy_by_file,
        )

    def compact(self, parts: Collection[str] | None = None) -> None:
        """Recluster the given parts, or all parts by default. Downstream streams do not reprocess the rows."""
        parts = self.version().parts if parts is None else parts
        self._write(None, parts, self._scan(parts))

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted part folders, which a retention job can delete once streams have caught up."""
        written_parts = HadoopPath(self.spark, self.loads_folder).names(
            f"load=*-*/{PART_COLUMN}=*"
        )
        return [
            f"{self.loads_folder}/{part}"
            for part in sorted(set(written_parts) - set(self.version().parts))
        ]

    def _marker(self, number: int) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.versions_folder}/version={number}/marker.json"
        )

    def _scan(self, folders: Iterable[str], *columns: str) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl(self.version().columns | _PARTITION_COLUMNS)
        )
        rows = reader.option("basePath", self.loads_folder).parquet(
            *[f"{self.loads_folder}/{folder}" for folder in folders]
        )
        return rows.selectExpr(
            *(columns or [f"`{name}`" for name in self._known.columns])
        )

    def _write(
        self,
        rows: DataFrame | None,
        removed_parts: Collection[str] = (),
        retained_df: DataFrame | None = None,
        batch: str | None = None,
        start_over: bool = False,
        unless_empty: bool = False,
        carried_in_order: bool = False,
    ) -> str | None:
        """Add ``rows`` and replace ``removed_parts`` with ``retained_df`` in a single atomic commit."""
        current_version = self.version()
        base_version = TableVersion() if start_over else current_version
        schema = (
            base_version.columns
            if rows is None
            else _merge_schemas(base_version.columns, dict(rows.dtypes))
        )
        load_id = f"{current_version.number + 1:08d}-{uuid4().hex[:8]}"
        written_parts = self._save_new(rows, load_id)
        written_parts += self._save(
            retained_df, f"{load_id}-rest", in_order=carried_in_order
        )
        if unless_empty and not written_parts:
            return None
        parts = sorted({*base_version.parts, *written_parts} - set(removed_parts))
        added_load_id = None if rows is None else load_id
        new_version = TableVersion(
            current_version.number + 1,
            schema,
            current_version.clustering,
            parts,
            added_load_id,
            batch or current_version.batch,
        )
        self._marker(new_version.number).publish_text(json.dumps(asdict(new_version)))
        self._known = new_version
        return load_id

    def _save_new(self, rows: DataFrame | None, load_id: str) -> list[str]:
        if rows is None or not self._staged:
            return self._save(rows, load_id, self._in_ranges, self._in_order)
        with ScratchFolder(self.spark) as scratch:
            staged_df = scratch.keep(rows)
            tasks = estimate_tasks_for_cells(staged_df)
            return self._save(
                staged_df,
                load_id,
                tasks=(
                    tasks
                    if tasks > self.spark.sparkContext.defaultParallelism
                    else None
                ),
            )

    def _save(
        self,
        rows: DataFrame | None,
        load_id: str,
        in_ranges: bool = False,
        in_order: bool = False,
        tasks: int | None = None,
    ) -> list[str]:
        if rows is None:
            return []
        clustering_config = self._known.clustering
        folder = f"{self.loads_folder}/load={load_id}"
        clustering = (
            Clustering(**clustering_config)
            if clustering_config
            else Clustering.by_run(rows.columns)
        )
        if in_order and not clustering.partition_by:
            clustering = replace(clustering, order=())
        if tasks:
            rows = clustering.cut(rows, tasks)
            in_ranges = True
        clustering.write(rows, folder, in_ranges or in_order)
        return [
            f"load={load_id}/{part}"
            for part in HadoopPath(self.spark, folder).names(f"{PART_COLUMN}=*")
        ]


def without_file_packing(spark: SparkSession) -> SparkSession:
    """Return a cloned session whose scans never pack multiple files into one task. The original is unchanged."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return clone_session(
        spark,
        {
            "spark.sql.files.openCostInBytes": max_partition_bytes,
            "spark.sql.files.maxPartitionNum": None,
        },
    )


def _merge_schemas(stored: dict[str, str], incoming: dict[str, str]) -> dict[str, str]:
    """Append new columns to the stored schema, rejecting type changes and reserved column names."""
    for name, dtype in incoming.items():
        if name in _PARTITION_COLUMNS:
            raise ValueError(f"the column name {name!r} is reserved")
        if stored.get(name, dtype) != dtype:
            raise ValueError(
                f"column {name} is stored as {stored[name]} and cannot take {dtype}"
            )
    return {**stored, **incoming}


class Warehouse:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder for one-off results."""
        return cls(spark, ScratchFolder(spark).location)

    def table(
        self,
        name: str,
        clustering: Clustering | None = None,
        in_ranges: bool = False,
        in_order: bool = False,
        staged: bool = False,
    ) -> Table:
        """Return the named table. Its ``clustering`` is fixed by the first write and defaults to clustering by run.

        With ``in_ranges``, new rows are assumed to be range-partitioned already and are written without a shuffle.
        With ``in_order``, they are also assumed to be sorted and are written without buffering or spilling.
        With ``staged``, new rows are first materialized to a scratch table so range sampling does not recompute them.
        The staged rows are counted so that a large write gets enough tasks to sort in memory.
        """
        return Table(
            self.spark,
            f"{self.location}/{name}",
            clustering,
            in_ranges,
            in_order,
            staged,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self) -> list[str]:
        names = HadoopPath(self.spark, self.location).names()
        return [
            name
            for name in names
            if not name.startswith("_") and self.table(name).exists()
        ]

    def follow(self, names: Iterable[str], commits_per_batch: int) -> DataFrame:
        """Stream the commits to the named tables as ``table_name`` and ``added``, the id of the new load."""
        reader = self.spark.readStream.schema("added string").option(
            "maxFilesPerTrigger", commits_per_batch
        )
        markers_df = reader.json(
            f"{self.location}/{{{','.join(names)}}}/_table/versions/*/marker.json"
        )
        commits_df = markers_df.selectExpr(
            "element_at(split(_metadata.file_path, '/'), -5) AS table_name", "added"
        )
        return commits_df.filter("added IS NOT NULL")

    def commit_to(self, setting: str, value: object) -> None:
        """Persist a setting that the stored data depends on, or raise if it was built with a different value."""
        setting_file = HadoopPath(self.spark, f"{self.location}/_{setting}.json")
        requested_json = json.dumps(value)
        if not setting_file.exists():
            setting_file.publish_text(requested_json)
        elif json.loads(stored_json := setting_file.read_text()) != json.loads(
            requested_json
        ):
            raise ValueError(
                f"{self.location} was built with the {setting} {stored_json}; use another folder for {requested_json}"
            )
