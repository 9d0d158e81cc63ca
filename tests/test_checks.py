"""Tests for data quality checks on loads, workbook figures and inputs, using hand-calculated expected values."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql, create_duckdb_connection
from tests.tables import Record, lineage, rows_of, write_table
from wattledger.queries import quality, sql


@pytest.fixture
def checked(spark, tmp_path):
    """Return a function that runs a check on the tables in ``tmp_path`` and asserts parity with its SQL version."""

    def run_check(name: str):
        result_df = spark.createDataFrame(
            getattr(quality, name)(spark, str(tmp_path)).toArrow()
        )
        assert_matches_sql(
            result_df, create_duckdb_connection(tmp_path), sql.get_sql(name)
        )
        return result_df

    return run_check


def make_lcoe_record(
    run_id: str, project: str, day: int, lcoe: float | None, row: int = 1
) -> Record:
    return {
        **lineage(run_id, project, day),
        "source_row": row,
        "technology": "Solar",
        "lcoe_value": lcoe,
        "year": 2030,
    }


def test_workbook_lcoe_uses_baseline_of_most_frequent_project(tmp_path, checked):
    records = [
        make_lcoe_record("first-of-a", "a", 1, 10.0),
        make_lcoe_record("first-of-b", "b", 1, 99.0),
        *[make_lcoe_record("tied", project, 5, 10.005) for project in "ab"],
        *[
            make_lcoe_record("earlier-in-b", project, day, 10.0)
            for project, day in (("a", 7), ("b", 6))
        ],
        *[make_lcoe_record("repeated", "b", 9, 99.0)] * 3,
        *[make_lcoe_record("repeated", "a", 2, 99.0, row) for row in (2, 3)],
        make_lcoe_record("blank", "a", 3, None),
    ]
    write_table(tmp_path, "raw_lcoe_calcs", records)
    assert rows_of(
        checked("check_workbook_lcoe").select(
            "run_id", "baseline_run_id", "expected_lcoe", "is_match"
        )
    ) == [
        ("blank", "first-of-a", 10.0, None),
        ("earlier-in-b", "first-of-b", 99.0, False),
        ("first-of-a", "first-of-a", 10.0, True),
        ("first-of-b", "first-of-b", 99.0, True),
        ("repeated", "first-of-b", 99.0, True),
        ("tied", "first-of-a", 10.0, True),
    ]


def test_project_resolution_counts_duplicates_and_breaks_ties_by_lowest_id(
    tmp_path, checked
):
    def make_row(run_id: str, project: str, source_row: int) -> Record:
        return {
            **lineage(run_id, project),
            "source_row": source_row,
            "technology": "Solar",
        }

    write_table(
        tmp_path,
        "raw_inputs",
        [
            *[make_row("repeated", "b", 1)] * 5,
            make_row("tied", "a", 1),
            make_row("whole", "c", 1),
        ],
    )
    write_table(
        tmp_path,
        "raw_capex",
        [
            make_row("repeated", "a", 1),
            make_row("tied", "B", 1),
            make_row("whole", "c", 1),
        ],
    )
    write_table(tmp_path, "raw_opex", [make_row("whole", "c", 1)])
    write_table(tmp_path, "raw_lcoe_calcs", [make_row("repeated", "a", 1)])
    assert rows_of(checked("check_run_completeness")) == [
        ("repeated", "b", 1, 1, 0, 1, 4, False),
        ("tied", "B", 1, 1, 0, 0, 0, False),
        ("whole", "c", 1, 1, 1, 0, 0, True),
    ]
