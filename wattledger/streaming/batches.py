"""Micro-batch helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wattledger.operators.selection import Selection
from wattledger.plans.maintenance import compact_small_parts
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import StreamSource
from wattledger.sources.warehouse import Table

BATCHES_PER_TIDYING = 25


def create_merge_writer(
    source: StreamSource,
    result: Table,
    merge: Callable[[DataFrame, str, ScratchFolder], None],
    *other_tables: Table,
) -> DataStreamWriter:
    """Create a checkpointed writer that calls ``merge`` with each micro-batch, its id and a scratch folder.

    ``merge`` must write ``result`` last and tag that commit with the batch id. After a restart, Spark replays the
    uncommitted batch; it is skipped if ``result`` already records that id, which keeps writes idempotent. Small parts
    in ``result`` and ``other_tables`` are compacted periodically.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (
            result.version().batch != str(batch_id)
            and (rows := source.rows_of(batch_df)) is not None
        ):
            with ScratchFolder(rows.sparkSession) as scratch:
                merge(rows, str(batch_id), scratch)
        if (batch_id + 1) % BATCHES_PER_TIDYING == 0:
            for table in (result, *other_tables):
                compact_small_parts(table)

    return source.stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{result.location}/_progress"
    )


def drain(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def get_affected_keys(
    rows: DataFrame, key_column: str, scratch: ScratchFolder
) -> Selection:
    """Return the distinct values of a key column in a micro-batch."""
    return Selection(scratch.keep(rows.select(key_column).distinct()))


def union_with_stored(rows: DataFrame, table: Table, keys: Selection) -> DataFrame:
    """Union ``rows`` with the stored rows matching ``keys``, if the table exists."""
    return rows.unionByName(keys.keep(table.read())) if table.exists() else rows
