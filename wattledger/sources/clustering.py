"""Cluster Parquet data so that reading or replacing one run touches few unrelated rows.

Each write is range-partitioned by key into *parts*, and each file is sorted. A run therefore falls in one part, or
two if it spans a range boundary, and readers can use Parquet statistics to skip the other files, row groups and pages.
The number of ranges is ``spark.sql.shuffle.partitions``; adaptive query execution coalesces the small ones.

Range partitioning requires a sampling pass and a shuffle. A job that expands its input, such as from plants to
monthly rows, should therefore partition the smaller input and mark the output ``in_ranges``, so it is only sorted.
If the job also sorts the input, the output is ``in_order`` and is written directly.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns
from wattledger.sources.files import HadoopPath

PART_COLUMN = "load_part"
# One eighth of Parquet's default, so a single-run query can skip most row groups in the file containing that run.
ROW_GROUP_BYTES = 16 * 2**20

# Candidate keys in priority order. Entity keys scope appends and replacements; detail keys distinguish an entity's rows.
_ENTITY_KEY_COLUMNS = ("forecast_run_id", "run_id", "workbook_id", "file_path")
_DETAIL_KEY_COLUMNS = (
    "calendar_month_end",
    "forecast_date",
    "calendar_year",
    "source_row",
    "line_num",
)


@dataclass(frozen=True)
class Clustering:
    """A table's partitioning and sort order. Sort and range columns missing from a write are ignored.

    Args:
        order: The sort columns within each file.
        ranges: The range-partitioning columns, if different from ``order``.
        partition_by: A low-cardinality column for directory partitioning. It is also the leading range key, so each
            task writes one or two full-size files instead of a small file per value.
    """

    order: Sequence[str]
    ranges: Sequence[str] = ()
    partition_by: str | None = None

    @classmethod
    def by_run(cls, columns: Collection[str]) -> Clustering:
        """Return the default clustering: by run, then technology, then month or sheet row."""
        entity_key, detail_key = (
            [name for name in names if name in columns][:1]
            for names in (_ENTITY_KEY_COLUMNS, _DETAIL_KEY_COLUMNS)
        )
        return cls([*entity_key, "technology", *detail_key])

    def cut(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Repartition by range. ``tasks`` sets the partition count; otherwise Spark derives it from compressed size."""
        range_columns, sort_columns = (
            [name for name in names if name in rows.columns]
            for names in (self.ranges, self.order)
        )
        keys = [
            *([self.partition_by] if self.partition_by else []),
            *(range_columns or sort_columns),
        ]
        if not keys:
            return rows
        return (
            rows.repartitionByRange(tasks, *keys)
            if tasks
            else rows.repartitionByRange(*keys)
        )

    def write(self, rows: DataFrame, folder: str, in_ranges: bool = False) -> None:
        """Write the rows to a new folder as ``load_part=<n>/[<partition_by>=<value>/]*.parquet``.

        With ``in_ranges``, each existing partition becomes a part. Setting it incorrectly slows reads but loses no data.
        """
        partition_columns = [self.partition_by] if self.partition_by else []
        sort_columns = [name for name in self.order if name in rows.columns]
        if in_ranges and not (sort_columns or partition_columns):
            _write_part_per_task(rows, folder)
            return
        if not in_ranges:
            rows = self.cut(rows)
        partitioned_df = with_columns(rows, **{PART_COLUMN: "spark_partition_id()"})
        # Sort by the partition columns first so the writer does not add its own sort and discard this ordering.
        writer = partitioned_df.sortWithinPartitions(
            PART_COLUMN, *partition_columns, *sort_columns
        ).write.partitionBy(PART_COLUMN, *partition_columns)
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)


def _write_part_per_task(rows: DataFrame, folder: str) -> None:
    """Write each task's output as its own part. Moving the files avoids the sort that ``partitionBy`` would add."""
    staging_folder = f"{folder}/_drafts"
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(staging_folder)
    spark = rows.sparkSession
    files = [
        f"{staging_folder}/{name}"
        for name in HadoopPath(spark, staging_folder).names("*.parquet")
    ]
    # Only the first task writes a file for an empty partition.
    if files and spark.read.schema(rows.schema).parquet(files[0]).isEmpty():
        files = files[1:]
    for part_id, file in enumerate(files):
        HadoopPath(spark, file).move_into(f"{folder}/{PART_COLUMN}={part_id}")
