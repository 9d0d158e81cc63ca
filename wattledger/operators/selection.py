"""Filter large tables to a set of runs, workbooks, files or projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import is_in, literal

MAX_BROADCAST_BYTES = 32 * 2**20
# Maximum number of keys in an IN filter, which Spark pushes down to Parquet as individual predicates.
MAX_LISTED_KEYS = 10


class Selection:
    """A set of distinct string or integer keys, with statistics computed once to choose the cheapest safe filter.

    ``keys`` must have a single column. It is scanned several times, so it should be a materialized table.
    """

    def __init__(
        self, keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        (column,) = keys.columns
        # Each broadcast row has about 64 bytes of overhead on top of the key itself.
        size_expr = f"nvl(sum(octet_length(string({column})) + 64), 0)"
        key_stats = keys.selectExpr(
            "count(*)", f"min({column})", f"max({column})", size_expr
        )
        self.count, min_key, max_key, total_bytes = key_stats.first()
        self.keys = keys
        self.column = column
        self._in_range = (
            f"{column} >= {literal(min_key)} AND {column} <= {literal(max_key)}"
        )
        self.is_small = total_bytes <= max_broadcast_bytes
        self._in_list = None
        if self.is_small and 0 < self.count <= MAX_LISTED_KEYS:
            self._in_list = is_in(
                column,
                (
                    [min_key, max_key]
                    if self.count <= 2
                    else [key for (key,) in keys.collect()]
                ),
            )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter without a shuffle: by exact key if the key set is small, otherwise by its min/max range.

        Run ids and file paths are date-prefixed, so the range predicate also lets Parquet skip most historical data.
        """
        if self._in_list:
            return df.filter(self._in_list)
        in_range = df.filter(self._in_range)
        return (
            in_range.join(F.broadcast(self.keys), self.column, "left_semi")
            if self.is_small
            else in_range
        )

    def finish(self, prefiltered: DataFrame) -> DataFrame:
        """Remove unselected keys left by ``narrow``. The semi join may shuffle, so aggregate first where possible."""
        return (
            prefiltered
            if self.is_small
            else prefiltered.join(self.keys, self.column, "left_semi")
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return only the rows whose key is in the selection."""
        return self.finish(self.narrow(df)).selectExpr(
            *[f"`{name}`" for name in df.columns]
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the selection."""
        if self._in_list:
            return df.filter(f"{self._in_list} IS NOT TRUE")
        return df.join(
            F.broadcast(self.keys) if self.is_small else self.keys,
            self.column,
            "left_anti",
        )
