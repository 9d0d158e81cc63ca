"""Run selection and ordering. Runs are always ordered by push time, with the run id as the tiebreaker."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattledger.functions.sql import (
    with_columns,
    case_when,
    literal,
    aggregate_by,
    union_all,
)


def get_distinct_runs(df: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per run with the given ``attributes``, which raw tables repeat on every row.

    Conflicts resolve to the most frequent combination of values, counting duplicate rows. Ties are broken by the
    earliest push, then by the smallest values in the order of ``attributes``.
    """
    if not attributes:
        return df.select("run_id").distinct()
    candidates = aggregate_by(df, ["run_id", *attributes], dissent="-count(*)")
    order_by = ["dissent", "pushed_at"] if "pushed_at" in attributes else ["dissent"]
    return _select_row_per_group(candidates, ["run_id"], order_by, "min").select(
        "run_id", *attributes
    )


def get_latest_runs(runs: DataFrame, by: Sequence[str] = ("project_id",)) -> DataFrame:
    """Return the most recently pushed run in each group."""
    return _select_row_per_group(runs, by, ("pushed_at", "run_id"), "max")


def get_earliest_runs(
    runs: DataFrame, by: Sequence[str] = ("project_id",)
) -> DataFrame:
    """Return the earliest pushed run in each group."""
    return _select_row_per_group(runs, by, ("pushed_at", "run_id"), "min")


def _select_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    """Select the minimum or maximum row in each group, ordered by ``order_by``.

    Uses an aggregate instead of a ranking window so that large groups are reduced before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*by, *order_by)]
    selected = aggregate_by(
        df, by, chosen=f"{agg_func}(struct({', '.join([*order_by, *other_columns])}))"
    )
    return selected.filter("chosen IS NOT NULL").select(*by, "chosen.*")


def link_consecutive_runs(df: DataFrame) -> DataFrame:
    """Return ``project_id``, ``run_id`` and ``previous_run_id`` for every run except the first in its project.

    To avoid sorting a whole project in one task, runs are linked within hourly buckets of push time. The first run
    in each bucket is then linked to the last run in the project's previous non-empty bucket.
    """
    runs = with_columns(
        get_distinct_runs(df, "project_id", "pushed_at"),
        hour="floor(unix_seconds(pushed_at) / 3600)",
    )
    within_hour_links = runs.selectExpr(
        "project_id",
        "run_id",
        "lag(run_id) OVER (PARTITION BY project_id, hour ORDER BY pushed_at, run_id) AS previous_run_id",
    )
    hourly_bounds = aggregate_by(
        runs,
        ["project_id", "hour"],
        opening="min(struct(pushed_at, run_id))",
        closing="max(struct(pushed_at, run_id))",
    )
    cross_hour_links = hourly_bounds.selectExpr(
        "project_id",
        "opening.run_id",
        "lag(closing.run_id) OVER (PARTITION BY project_id ORDER BY hour) AS previous_run_id",
    )
    return within_hour_links.unionByName(cross_hour_links).filter(
        "previous_run_id IS NOT NULL"
    )


def align_with_previous_run(df: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """Key the rows of both runs in each ``link_consecutive_runs`` pair by the later run's id.

    ``is_previous`` flags rows from the earlier run. Grouping the result compares the runs like a full outer
    self-join, but evaluates ``df`` only once.
    """
    stack_expr = (
        "stack(2, run_id, false, previous_run_id, true) AS (source_run_id, is_previous)"
    )
    run_mapping = run_pairs.selectExpr("*", stack_expr)
    return (
        df.withColumnRenamed("run_id", "source_run_id")
        .join(run_mapping, "source_run_id")
        .drop("source_run_id")
    )


def get_run_statuses(raw_inputs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's status for a catch-up pass, based on the ``RUN_START`` and ``RUN_DONE`` events so far.

    Finished runs are ``skipped``, started but unfinished runs are ``restarted``, and all others are
    ``processed``, regardless of age.
    """
    progress = aggregate_by(
        events,
        ["run_id"],
        done="bool_or(event = 'RUN_DONE')",
        started="bool_or(event = 'RUN_START')",
    )
    status = case_when(
        [("done", "'skipped'"), ("started", "'restarted'")], otherwise="'processed'"
    )
    runs = aggregate_by(raw_inputs, ["run_id"], first_pushed_at="min(pushed_at)")
    return runs.join(progress, "run_id", "left").selectExpr(
        "run_id", "first_pushed_at", f"{status} AS status"
    )


def get_latest_pushes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest run per table and project, with its ``run_label``, ``pushed_by`` and ``pushed_at``."""
    pushes = union_all(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            "project_id",
            "run_id",
            "run_label",
            "pushed_by",
            "pushed_at",
        )
        for name, df in tables.items()
    )
    return get_latest_runs(pushes.distinct(), ["table_name", "project_id"]).select(
        *pushes.columns
    )
