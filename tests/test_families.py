"""Tests comparing scenario families and run ordering with brute-force reference implementations."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest

from tests.tables import Run, lineage, rows_of, write_table
from wattledger.operators.components import connected_components
from wattledger.operators.runs import link_consecutive_runs
from wattledger.queries.history import scenario_families
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import read_table


def connected_components_reference(nodes, edges) -> dict[str, str]:
    component_by_node = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_by_node[src], component_by_node[dst]))
        component_by_node = {
            node: low if label == high else label
            for node, label in component_by_node.items()
        }
    return component_by_node


def generate_edited_sheets(random: Random, count: int) -> list[dict]:
    """Generate sheets, each derived from an earlier one by updating, inserting or deleting up to three rows."""
    sheets = [{row: {"Solar": "1", "Wind": "1"} for row in range(1, 6)}]
    while len(sheets) < count:
        sheet = dict(random.choice(sheets))
        for row in random.sample(range(2, 9), random.choice([0, 1, 1, 2, 3])):
            sheet[row] = {
                technology: random.choice([None, "", "1", "2"])
                for technology in ("Solar", "Wind")
                if random.random() < 0.6
            }
        sheets.append({row: cells for row, cells in sheet.items() if cells})
    return sheets


def test_families_are_connected_components_of_single_row_edits(spark, tmp_path):
    random = Random(7)
    sheets = {
        f"run-{random.random():.6f}": (random.choice("aab"), sheet)
        for sheet in generate_edited_sheets(random, 150)
    }
    records = []
    for run_id, (project, sheet) in sheets.items():
        run = Run(run_id, project=project)
        for row, cells in sheet.items():
            for technology, value in cells.items():
                run.input(technology, row, "Label", value)
        records += run.tables["raw_inputs"] * random.choice([1, 2])
    write_table(tmp_path, "raw_inputs", records)

    def are_adjacent(left_id: str, right_id: str) -> bool:
        (left_project, left), (right_project, right) = sheets[left_id], sheets[right_id]
        return (
            left_project == right_project
            and sum(left.get(row) != right.get(row) for row in {*left, *right}) <= 1
        )

    family_by_run = connected_components_reference(
        sheets, [pair for pair in combinations(sheets, 2) if are_adjacent(*pair)]
    )
    sizes = {
        family_id: list(family_by_run.values()).count(family_id)
        for family_id in family_by_run.values()
    }
    expected = [
        (run_id, project, family_by_run[run_id], sizes[family_by_run[run_id]])
        for run_id, (project, _) in sheets.items()
    ]
    assert min(sizes.values()) == 1 and max(sizes.values()) > 5
    assert rows_of(scenario_families(spark, str(tmp_path))) == sorted(expected)


@pytest.mark.parametrize("nodes_in_memory", [5, 1_000])
def test_connected_components_match_reference_regardless_of_memory_limit(
    spark, nodes_in_memory
):
    random = Random(8)
    nodes = [f"{number:03d}" for number in random.sample(range(1000), 120)]
    chain_nodes = nodes[:40]
    random_graph_nodes = nodes[40:118]
    pair_nodes = nodes[118:]
    edges = [("chain", *edge) for edge in pairwise(chain_nodes)] + [
        ("tangle", *random.sample(random_graph_nodes, 2)) for _ in range(60)
    ]
    edges = [("pair", *pair_nodes), *random.sample(edges, len(edges))]
    edge_table = pa.Table.from_pylist(
        [
            {"group": group, "child": max(endpoints), "parent": min(endpoints)}
            for group, *endpoints in edges
        ]
    )

    expected = connected_components_reference(
        nodes, [endpoints for _, *endpoints in edges]
    )
    with ScratchFolder(spark) as scratch:
        actual = rows_of(
            connected_components(
                spark.createDataFrame(edge_table), scratch, nodes_in_memory
            )
        )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_links_consecutive_runs_within_and_across_hours(spark, tmp_path):
    random = Random(9)
    runs = [
        lineage(f"run-{random.random():.6f}", project=random.choice("aaab"))
        for _ in range(200)
    ]
    for run in runs:
        run["pushed_at"] += timedelta(
            minutes=random.choice([0, 1, 30, 31, 90, 600, 100_000])
        )
    write_table(tmp_path, "raw_inputs", [*runs, *runs, lineage("alone", project="c")])

    sorted_runs = sorted(
        (run["project_id"], run["pushed_at"], run["run_id"]) for run in runs
    )
    expected = [
        (curr[0], curr[2], prev[2])
        for prev, curr in pairwise(sorted_runs)
        if prev[0] == curr[0]
    ]
    assert rows_of(
        link_consecutive_runs(read_table(spark, str(tmp_path), "raw_inputs"))
    ) == sorted(expected)
