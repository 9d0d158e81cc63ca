"""Spark session helpers for the CLI and scripts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Tuning for jobs that write many large tables. These jobs apply it to their own clone of the caller's session.
BULK_WRITE_SETTINGS = {
    # Spark's default timestamp type, INT96, is slower to encode.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Many tables share the same transformations. Omitting stage ids from class names lets them reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Results do not depend on session config. These settings only improve performance or reduce noise.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **BULK_WRITE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Smaller batches keep all of the capex sheet's several hundred columns in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. If ``master`` is omitted, spark-submit provides it."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("wattledger").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | None]
) -> SparkSession:
    """Clone the session with config overrides, leaving the original unchanged. A value of None unsets the key."""
    session = spark.newSession()
    for key, value in {
        **dict(spark.conf.getAll.items() - session.conf.getAll.items()),
        **overrides,
    }.items():
        if value is None:
            session.conf.unset(key)
        else:
            session.conf.set(key, value)
    return session
