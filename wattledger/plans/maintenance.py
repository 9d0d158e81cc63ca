"""Small-file compaction to maintain read performance after many small writes."""

from __future__ import annotations

from wattledger.functions.sql import aggregate_by
from wattledger.sources.warehouse import PART_NAME_EXPR, Table

SMALL_PART_BYTES = 4 * 2**20


def compact_small_parts(table: Table, small_bytes: int = SMALL_PART_BYTES) -> int:
    """Compact and recluster only the parts smaller than ``small_bytes``, and return the number of parts merged.

    Every append or replace adds at least one part. Sizes come from a file listing, so larger parts are never opened.
    """
    if len(active_parts := set(table.version().parts)) < 2:
        return 0
    files_df = (
        table.spark.read.format("binaryFile")
        .load(table.loads_folder)
        .selectExpr(f"{PART_NAME_EXPR} AS part", "length")
    )
    sizes_df = aggregate_by(files_df, ["part"], bytes="sum(length)")
    if (
        len(
            small_parts := active_parts
            & {row.part for row in sizes_df.filter(f"bytes < {small_bytes}").collect()}
        )
        < 2
    ):
        return 0
    table.compact(small_parts)
    return len(small_parts)
