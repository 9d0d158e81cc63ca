"""Tests comparing numerically solved and approximate results with exact calculations."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparison import create_duckdb_connection
from tests.messy import generate_messy_forecasts, generate_messy_runs
from tests.tables import write_runs, write_table
from wattledger.queries import sql
from wattledger.queries.forecast import vendor_reach
from wattledger.queries.history import input_benchmarks
from wattledger.queries.lcoe import implied_return


@pytest.fixture(scope="module", params=["sample", "messy"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    folder = tmp_path_factory.mktemp("messy")
    lines = generate_messy_forecasts(10, seed=6)
    distinct_vendor_lines = [
        {**lines[index % 9], "vendor": f"Firm {index}"} for index in range(50_000)
    ]
    write_table(folder, "raw_forecast", lines + distinct_vendor_lines)
    return write_runs(folder, generate_messy_runs(80, seed=6))


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    groups = create_duckdb_connection(data_dir).sql("""
        SELECT technology, section, input_name, list(value_num)
        FROM (SELECT DISTINCT * FROM raw_inputs WHERE value_num IS NOT NULL AND NOT is_kill AND run_type <> 'test')
        GROUP BY ALL
    """)
    values_by_key = {tuple(key): np.array(values) for *key, values in groups.fetchall()}
    results = input_benchmarks(spark, data_dir).collect()
    assert len(results) == len(values_by_key)
    for row in results:
        values = values_by_key[row[:3]]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01 and (
                values <= estimate
            ).mean() >= quantile - 0.01
