"""Materialized intermediate results, and join strategies based on their measured size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.sources.scratch import ScratchFolder

MAX_BROADCAST_BYTES = 16 * 2**20
ARROW_BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_results_owner: ContextVar[Workspace | None] = ContextVar("results_owner", default=None)


class Workspace(ScratchFolder):
    """A scratch folder for steps with corpus-sized shuffles.

    A step's shuffle files are not read after its output is materialized, so Spark is configured to delete them eagerly
    instead of waiting for garbage collection. A job then needs disk space for its largest step, not for all steps.

    If the session has no Arrow batch size limit, a small one is set and left in place for lazily evaluated results.
    Each batch of texts has several copies in memory, both off-heap and in Python.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark)
        if spark.conf.get(_ARROW_BATCH_LIMIT, None) is None:
            spark.conf.set(_ARROW_BATCH_LIMIT, ARROW_BATCH_BYTES)

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Materialize a lookup table with one row per join key, so Spark can broadcast it or split skewed keys."""
        return broadcast_if_small(self.keep(df))


def persist_result(df: DataFrame) -> DataFrame:
    """Persist a result so that it outlives the workspace it was computed from, by default in its own folder."""
    return (_results_owner.get() or Workspace(df.sparkSession)).keep(df)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Delete on exit any results that operators persisted inside the block. Copy those that are needed afterwards."""
    with Workspace(spark) as workspace:
        token = _results_owner.set(workspace)
        try:
            yield
        finally:
            _results_owner.reset(token)


def is_small(df: DataFrame) -> bool:
    """Return whether a materialized table of numbers, strings and numeric structs is small enough to broadcast."""
    length_exprs = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    num_fields = len(df.columns) + sum(dtype.count(":") for _, dtype in df.dtypes)
    row_bytes = " + ".join([f"{32 + 8 * num_fields}L", *length_exprs])
    return df.selectExpr(f"nvl(sum({row_bytes}), 0)").first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table fits. Otherwise its joins shuffle, and Spark splits skewed keys."""
    return F.broadcast(df) if is_small(df) else df
