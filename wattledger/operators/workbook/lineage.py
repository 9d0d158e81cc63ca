"""Generate run ids, content hashes and raw record lineage columns for workbook pushes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.functions.months import to_utc_wall_clock, format_utc_timestamp
from wattledger.functions.sql import with_columns, literal, aggregate_by
from wattledger.functions.text import format_plain_decimal
from wattledger.operators.partitioning import repartition_by_key
from wattledger.sources.schemas import LINEAGE_SCHEMA, Schema

_POSITION_COLUMNS = ("workbook_id", "source_tab", "source_row", "source_col")


def assign_run_ids(pushes: DataFrame) -> DataFrame:
    """Return each push's sanitized label, lineage columns and a deterministic run id based on label and push time.

    Spreadsheets count text in UTF-16 code units, so a non-BMP character becomes two underscores.
    """
    sanitized_label = r"regexp_replace(regexp_replace(label, r'[\x{10000}-\x{10FFFF}]', '__'), '[^A-Za-z0-9_-]', '_')"
    labelled = with_columns(
        pushes,
        run_label=f"IF(label <> '', {sanitized_label}, 'unlabeled')",
        stamp=format_utc_timestamp("pushed_at"),
    )
    return labelled.selectExpr(
        "workbook_id",
        "concat_ws('-', 'run', stamp, left(run_label, 20), left(sha2(concat(stamp, run_label), 256), 8)) AS run_id",
        "run_label",
        "nullif(notes, '') AS run_notes",
        "IF(pushed_by <> '', pushed_by, 'unknown') AS pushed_by",
        f"date({to_utc_wall_clock('pushed_at')}) AS snapshot_date",
        "run_type",
        "project_id",
        "model_name",
        "pushed_at",
        "workbook_name",
        "workbook_url",
    )


def content_fields(schema: Schema) -> Schema:
    """Return the schema's content fields, excluding lineage and sheet position columns."""
    return {
        name: dtype
        for name, dtype in sorted(schema.items())
        if name not in (*LINEAGE_SCHEMA, *_POSITION_COLUMNS)
    }


def compute_content_hashes(
    records: DataFrame, keys: Sequence[str], fields: Schema
) -> DataFrame:
    """Compute an order-independent ``content_hash`` and a ``record_count`` for each tab identified by ``keys``.

    The hash is a truncated SHA-256 of the sorted ``name=value|...`` lines, so a tab's lines must be collected into
    one row. Records are deduplicated before the shuffle, which bounds the line count by the size of one sheet.
    """
    field_exprs = ", ".join(
        f"concat('{name}=', nvl({_as_text(name, dtype)}, ''))"
        for name, dtype in fields.items()
    )
    position_columns = ", ".join(
        name for name in _POSITION_COLUMNS if name in records.columns
    )
    serialized = with_columns(records, line=f"concat_ws('|', {field_exprs})")
    lines_by_tab = aggregate_by(
        serialized,
        keys,
        lines=f"sort_array(collect_set(struct(line, {position_columns})).line)",
    )
    return lines_by_tab.selectExpr(
        *keys,
        r"left(sha2(array_join(lines, '\n'), 256), 12) AS content_hash",
        "bigint(size(lines)) AS record_count",
    )


def stamp_lineage(
    records: DataFrame, runs: DataFrame, table: str, schema: Schema, min_tasks: int = 1
) -> DataFrame:
    """Add lineage columns and ``snapshot_date`` to records, dropping those whose workbook has no matching run."""
    slug = table.removeprefix("raw_")
    # Hashing and the lineage join reuse this shuffle, so records are extracted once and shuffled without lineage columns.
    records = repartition_by_key(records, "workbook_id", min_tasks)
    snapshots = with_columns(
        runs.join(
            compute_content_hashes(records, ["workbook_id"], content_fields(schema)),
            "workbook_id",
        ),
        snapshot_id=f"concat_ws('-', {literal(slug)}, {format_utc_timestamp('pushed_at')}, content_hash)",
        source_table=literal(table),
    )
    # A separate shuffle materializes the hashes, so sampling for a range-partitioned write does not hash each tab twice.
    return records.join(snapshots.repartition("snapshot_id"), "workbook_id").selectExpr(
        *schema, "snapshot_date"
    )


def _as_text(column: str, dtype: str) -> str:
    if dtype == "double":
        return format_plain_decimal(column)
    # Arrays can hold hundreds of monthly values, so hash them to keep the serialized lines short.
    return (
        f"sha2(to_json({column}), 256)"
        if dtype.startswith("array")
        else f"string({column})"
    )
