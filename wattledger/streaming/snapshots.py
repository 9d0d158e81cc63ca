"""Streaming ingestion of JSON lines from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.sql import with_columns, aggregate_by, union_all
from wattledger.plans.concurrency import run_concurrently
from wattledger.plans.identities import register_workbooks
from wattledger.plans.snapshots import (
    FILE,
    LINE,
    MAX_BAD_RECORDS,
    bad_lines,
    good_records,
    judged_lines,
    quarantine_of,
)
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import StreamSource
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import create_merge_writer, get_affected_keys


def get_file_counts_table_name(table: str) -> str:
    """Return the name of the table that tracks the files loaded into ``table``."""
    return f"{table}_file_counts"


def load_landed_lines(
    lines: StreamSource,
    warehouse: Warehouse,
    table: str = "raw_opex",
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataStreamWriter:
    """Append valid records, quarantine invalid lines, and update the per-file record counts.

    Lines already stored by any micro-batch are skipped. Files are never rejected because they may still be
    incomplete; a file that exceeds ``max_bad_records`` is flagged ``over_limit`` instead.
    """
    result_table = warehouse.table(get_file_counts_table_name(table))

    def merge_batch(batch_df: DataFrame, batch_id: str, scratch: ScratchFolder) -> None:
        validated_df = scratch.keep(judged_lines(batch_df, table))
        affected_files = get_affected_keys(validated_df, "file_path", scratch)
        dfs_by_table = {
            table: good_records(validated_df, table),
            quarantine_of(table): bad_lines(validated_df),
        }
        register_workbooks(dfs_by_table[table], warehouse)

        def append_and_count(table_name: str) -> DataFrame:
            target_table = warehouse.table(table_name)
            new_df = dfs_by_table[table_name]
            if target_table.has_column("file_path"):
                new_df = new_df.join(
                    affected_files.narrow(target_table.read()), LINE, "left_anti"
                )
            target_table.append(new_df)
            line_counts_df = aggregate_by(
                affected_files.narrow(target_table.read()), FILE, lines="count(*)"
            )
            return with_columns(
                affected_files.finish(line_counts_df), is_good=str(table_name == table)
            )

        zero_counts_df = with_columns(affected_files.keys, lines="0L", is_good="true")
        counts_df = aggregate_by(
            union_all(
                [
                    zero_counts_df,
                    *run_concurrently(
                        warehouse.spark, dfs_by_table, append_and_count
                    ).values(),
                ]
            ),
            FILE,
            good_records="sum(IF(is_good, lines, 0))",
            bad_records="sum(IF(is_good, 0, lines))",
        )
        result_table.replace_keys(
            affected_files,
            with_columns(counts_df, over_limit=f"bad_records > {max_bad_records}"),
            batch_id,
        )

    target_tables = map(warehouse.table, (table, quarantine_of(table)))
    return create_merge_writer(
        lines.select(*LINE, "line_text"), result_table, merge_batch, *target_tables
    )
