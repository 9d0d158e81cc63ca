"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import os
from types import TracebackType
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.files import ManagedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SCRATCH_ENV_VAR = "WATTLEDGER_SCRATCH_DIR"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be set on a cluster. The session is not modified.

    In local mode, fall back to the ``WATTLEDGER_SCRATCH_DIR`` environment variable, then to Spark's warehouse
    folder.
    """
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return os.environ.get(SCRATCH_ENV_VAR) or spark.conf.get("spark.sql.warehouse.dir")


class ScratchFolder:
    """A temporary folder for intermediate tables that downstream steps reuse.

    When used as a context manager, the folder is deleted on exit. Otherwise it is retained, so lazily evaluated
    results returned to the caller can still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = ManagedFolder(spark, get_scratch_root(spark), "wattledger")
        self.location = self._folder.location

    def keep(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        rows_per_file: int | None = None,
    ) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage and giving it a known size."""
        path = f"{self.location}/{uuid4().hex}"
        writer = (
            df.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else df.write
        )
        writer.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._folder.remove()
