"""Build plant timelines and operating spans.

Monthly amounts rarely change: prices escalate once per operating year, and a few items start or stop in between.
A plant's operating life is therefore split into *spans*, ranges of months in which every amount is constant. A span
starts at the index ``month`` and lasts ``months``. Formulas are evaluated once per span; a monthly table repeats
the result for each month, and a lifetime total multiplies it by the span's length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wattledger.functions.months import (
    last_whole_month,
    month_end,
    month_index,
    calendar_months_between,
)
from wattledger.functions.sql import with_columns
from wattledger.operators.partitioning import repartition_by_key

OPERATING_YEAR = "(month - completion_month) DIV 12 + 1"


def schedule_plants(
    plants: DataFrame,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
    **run_aggregates: str,
) -> DataFrame:
    """Add milestone month indexes and drop plants with an empty timeline.

    A timeline covers the month ends from development start to end of life. ``run_aggregates`` maps column names to
    window aggregates over all plants in a run, including those dropped here. ``partitioner`` distributes the runs
    across partitions; the default is hash partitioning by ``run_id``.
    """
    run_aggregates = {
        "run_start_month": f"min({month_index('dev_start_date')})",
        **run_aggregates,
    }
    with_milestones = with_columns(
        partitioner(plants) if partitioner else repartition_by_key(plants, "run_id"),
        first_month=month_index("dev_start_date"),
        construction_month=month_index("construction_start_date"),
        completion_month=month_index("substantial_completion_date"),
        last_month=last_whole_month("end_of_useful_life_date"),
        total_operating_months=f"{calendar_months_between('substantial_completion_date', 'end_of_useful_life_date')} + 1",
        **{
            name: f"{agg_expr} OVER (PARTITION BY run_id)"
            for name, agg_expr in run_aggregates.items()
        },
    )
    return with_milestones.filter("first_month <= last_month")


def explode_timeline_months(plants: DataFrame) -> DataFrame:
    """Explode each scheduled plant into one row per ``month`` of its timeline."""
    exploded = plants.selectExpr(
        "*", "explode(sequence(first_month, last_month)) AS month"
    )
    return with_columns(exploded, calendar_month_end=month_end("month"))


def build_operating_spans(
    plants: DataFrame, change_points: Sequence[str] = ()
) -> DataFrame:
    """Split each scheduled plant's operating life into spans at completion anniversaries and ``change_points``.

    ``change_points`` are SQL arrays of month indexes at which an amount may differ from the previous month. A plant
    that never operates keeps one row with a null ``month``.
    """
    start_month = "greatest(first_month, completion_month)"
    boundary_arrays = [
        f"array({start_month}, last_month + 1)",
        "sequence(completion_month, last_month, 12)",
    ]
    boundary_arrays += [f"nvl({months}, array())" for months in change_points]
    boundaries = f"filter(concat({', '.join(boundary_arrays)}), cut -> cut >= {start_month} AND cut <= last_month + 1)"
    with_boundaries = with_columns(
        plants,
        cuts=f"IF(completion_month <= last_month, sort_array(array_distinct({boundaries})), NULL)",
    )
    boundary_pairs = (
        "arrays_zip(slice(cuts, 1, size(cuts) - 1), slice(cuts, 2, size(cuts) - 1))"
    )
    spans = with_boundaries.selectExpr(
        "*", f"inline_outer({boundary_pairs}) AS (month, next_cut)"
    )
    return with_columns(
        spans, months="next_cut - month", operating_year_num=OPERATING_YEAR
    )


def explode_span_months(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per month, adding ``calendar_month_end`` and ``operating_month_num``."""
    exploded = spans.selectExpr(
        "*", "explode(sequence(month, month + months - 1)) AS this_month"
    )
    return with_columns(
        exploded,
        calendar_month_end=month_end("this_month"),
        operating_month_num="this_month - completion_month + 1",
    )
