"""Drill-down queries for forecast spend by run and date range, using only the stored forecast tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import literal, aggregate_by
from wattledger.operators import forecast
from wattledger.operators.selection import Selection
from wattledger.plans.forecast import LONG_TABLE
from wattledger.sources.warehouse import Warehouse

PAYMENT = "payment"

# Source table and grouping column for each drill-down level, from coarsest to finest grain.
LEVELS = {
    "category": ("forecast_capex_inputs", "major_category"),
    "milestone": ("forecast_by_milestone", "major_category"),
    "bucket": ("forecast_by_bucket", "pmt_bucket"),
    "account": ("forecast_by_cost_code", "acct_code"),
    PAYMENT: (LONG_TABLE, "acct_code"),
}


class Request(NamedTuple):
    """A forecast run and an inclusive date range."""

    run_id: str
    first_date: date
    last_date: date


def drill_down(
    spark: SparkSession,
    warehouse_location: str,
    requests: Sequence[Request] | DataFrame,
    level: str = PAYMENT,
) -> DataFrame:
    """Aggregate ``spend_usd`` by request, technology and the grouping column of ``level`` (see ``LEVELS``).

    The result includes ``source_line_count`` if the level's table has budget line counts. The ``payment`` level also
    identifies each account's largest payment. ``requests`` may be a DataFrame with the fields of ``Request``;
    it is read several times, so it should be materialized. A run may have multiple date ranges. Requests are
    deduplicated, and those with no matching spend return no rows.
    """
    table_name, group_column = LEVELS[level]
    if not isinstance(requests, DataFrame):
        requests = _requests_to_df(spark, requests)
    spend_df = join_requests(
        Warehouse(spark, warehouse_location).read(table_name),
        requests.select(*Request._fields),
    )
    group_keys = [*Request._fields, "technology", group_column]
    if level == PAYMENT:
        return forecast.find_largest_payments(spend_df, group_keys)
    count_exprs = (
        {"source_line_count": "sum(source_line_count)"}
        if "source_line_count" in spend_df.columns
        else {}
    )
    return aggregate_by(
        spend_df, group_keys, spend_usd="sum(monthly_spend_usd)", **count_exprs
    )


def join_requests(forecast_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each forecast row to every request that matches its run and covers its date.

    The join alone would require a full table scan, so the run ids and overall date bounds are also pushed down as
    literal predicates. This prunes other months' partitions and skips other runs' row groups.
    """
    min_date, max_date = requests.selectExpr(
        "string(min(first_date))", "string(max(last_date))"
    ).first()
    in_range_df = forecast_df.filter(
        f"forecast_date >= date({literal(min_date)}) AND forecast_date <= date({literal(max_date)})"
    )
    candidates_df = Selection(requests.select("run_id").distinct()).narrow(in_range_df)
    return candidates_df.join(requests.distinct(), "run_id").filter(
        "forecast_date BETWEEN first_date AND last_date"
    )


def _requests_to_df(spark: SparkSession, requests: Sequence[Request]) -> DataFrame:
    rows_sql = ", ".join(
        f"({literal(run_id)}, DATE '{start}', DATE '{end}')"
        for run_id, start, end in requests
    )
    schema_ddl = "run_id STRING, first_date DATE, last_date DATE"
    return spark.sql(
        f"SELECT inline(CAST(array({rows_sql}) AS ARRAY<STRUCT<{schema_ddl}>>))"
    )
