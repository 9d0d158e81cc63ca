"""Publish warehouse tables as persistent views for SQL clients.

The views are registered in the session's catalog and share its lifetime, so they are permanent with a metastore.
They are not materialized: each query sees every append and reprocessing job that completed before it started.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from wattledger.functions.sql import literal, quote_identifier
from wattledger.operators.portfolio import FACT_LINEAGE
from wattledger.plans.concurrency import run_concurrently
from wattledger.plans.forecast import LONG_TABLE, ROLL_UPS
from wattledger.plans.model import RESULT_TABLES
from wattledger.sources.files import HadoopPath
from wattledger.sources.views import build_live_rows_sql, publish_view
from wattledger.sources.warehouse import Warehouse
from wattledger.technologies import PLANT_KEYS

DATABASE = "wattledger"
STANDARD_VIEWS = (
    "forecast_by_cost_code",
    "forecast_by_bucket",
    "forecast_capex_inputs",
    "lcoe_facility",
)

# Excluded from result views so that they match the output of ``facility_lcoe`` and ``component_lcoe``.
_METADATA_COLUMNS = (*FACT_LINEAGE, "created_at")


def publish_views(
    spark: SparkSession,
    warehouse_location: str,
    database: str = DATABASE,
    names: Iterable[str] | None = None,
) -> dict[str, str]:
    """Publish warehouse views to a database and return their fully qualified names.

    ``names`` lists stored tables or forecast rollups, and defaults to the ``STANDARD_VIEWS`` that the warehouse has
    data for. Rollups are computed from the stored long-format table, so they need no table of their own and always
    reflect its contents. Republishing is idempotent, except that it picks up new columns and types.
    """
    warehouse = Warehouse(spark, warehouse_location)
    if names is None:
        names = [
            name
            for name in STANDARD_VIEWS
            if warehouse.table(_get_source_table(name)).exists()
        ]
    if not (names := list(names)):
        raise FileNotFoundError(
            f"{warehouse.location} holds neither forecasts nor results"
        )

    def build_source_sql(table: str) -> str:
        return build_live_rows_sql(
            warehouse.table(table),
            without=_METADATA_COLUMNS if table in RESULT_TABLES else (),
        )

    sql_by_table = run_concurrently(
        spark, set(map(_get_source_table, names)), build_source_sql
    )
    # Dropping a database deletes its directory, so give it a dedicated empty one.
    db_location = HadoopPath(
        spark, f"{warehouse.location}/_databases/{database}"
    ).qualified()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {literal(db_location)}"
    )

    def publish(name: str) -> str:
        source_sql = sql_by_table[_get_source_table(name)]
        view_sql = (
            ROLL_UPS[name].sql(_repartition_by_plant_and_month(source_sql))
            if name in ROLL_UPS
            else source_sql
        )
        return publish_view(spark, database, name, view_sql)

    return run_concurrently(spark, names, publish)


def _get_source_table(view: str) -> str:
    return LONG_TABLE if view in ROLL_UPS else view


def _repartition_by_plant_and_month(spend_sql: str) -> str:
    """Repartition spend by the keys all rollups share, so a query over several rollups scans and shuffles it once."""
    return f"SELECT /*+ REPARTITION({', '.join(PLANT_KEYS)}, forecast_date) */ * FROM ({spend_sql})"
