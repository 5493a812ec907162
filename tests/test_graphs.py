"""Tests for hierarchies, connected components and grids against sequential graph traversals."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tallyhouse.jobs import maps
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.grids import connected_regions
from tallyhouse.operators.hierarchy import detect_cycles, path_sums, resolve_roots
from tests.support import assert_rows, frame, read_records

FOREST_SCHEMA = "id int, parent int, value int"


def label_connected_components(nodes, get_neighbours) -> dict:
    labels = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node in nodes and node not in labels:
                labels[node] = start
                stack.extend(get_neighbours(node))
    return labels


def region_labels(cells: set) -> list[tuple]:
    def get_neighbours(cell):
        grid, row, col = cell
        return [
            (grid, row + dr, col + dc) for dr, dc in [(0, 1), (1, 0), (0, -1), (-1, 0)]
        ]

    return [
        (*cell, *root[1:])
        for cell, root in label_connected_components(cells, get_neighbours).items()
    ]


def test_detect_cycles_flags_cycle_members_and_descendants(spark):
    rows = [
        (1, 2, 0),
        (2, 3, 0),
        (3, 2, 0),
        (4, None, 0),
        (5, 5, 0),
        (6, 99, 0),
        (7, 6, 0),
    ]
    expected = [(node, node in (1, 2, 3, 5)) for node, *_ in rows]
    assert_rows(
        detect_cycles(frame(spark, rows, FOREST_SCHEMA), "id", "parent"), expected
    )


@pytest.mark.parametrize(("target", "reached"), [(0, True), (1, False)])
def test_only_root_to_leaf_sums_match_target(spark, target, reached):
    tree = frame(spark, [(1, None, 1), (2, 1, 2), (3, 1, -1)], FOREST_SCHEMA)
    assert_rows(
        path_sums(tree, "id", "parent", "value", target), [(1, 2, 0, 3, reached)]
    )


@pytest.mark.parametrize("length", [8, 9, 10, 65, 3_000])
@pytest.mark.parametrize("top", [None, -99])
def test_resolve_roots_distinguishes_chains_from_cycles(spark, length, top):
    chain = [(node, node - 1 if node else top, 2) for node in range(length)]
    cycle = [(-1, -2, 1), (-2, -1, 1)]
    expected = [
        (node, 0, node, 2 * node + 2, node == length - 1) for node in range(length)
    ]
    expected += [(node, None, None, None, False) for node, *_ in cycle]
    forest = frame(spark, chain + cycle, FOREST_SCHEMA)
    assert_rows(resolve_roots(forest, "id", "parent", "value"), expected)


def test_resolve_roots_handles_skewed_parent_key(spark, tiny_tasks):
    rows = [(0, None, 1), *[(node, max(node - 60, 0), 1) for node in range(1, 181)]]
    depths = {node: (node + 59) // 60 for node, *_ in rows}
    expected = [
        (node, 0, depth, depth + 1, depth == 3) for node, depth in depths.items()
    ]
    assert_rows(
        resolve_roots(frame(spark, rows, FOREST_SCHEMA), "id", "parent", "value"),
        expected,
    )


def test_connected_components_with_high_degree_node(spark, tiny_tasks):
    rng = Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    edges = [(a, b) for a, b in edges if a != b] + [
        (999, node) for node in range(300, 400)
    ]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    actual = connected_components(
        frame(spark, [*edges, (5000, 5000)], "a int, b int"), "a", "b"
    )
    assert_rows(
        actual, label_connected_components(set(adjacency), adjacency.get).items()
    )


def test_regions_merge_across_tile_boundaries(spark):
    rng = Random(4)
    coords = [(row, col) for row in range(-5, 16) for col in range(-5, 16)]
    cells = {(1, *cell) for cell in coords if rng.random() < 0.58}
    cells |= {(2, row, col) for row, col in coords if (row + col) % 2}
    cells |= {
        (3, row, col)
        for row, col in coords
        if row % 2 or col == (15 if row % 4 else -5)
    }
    df = frame(spark, [*cells, *cells], "grid int, y int, x int")
    assert_rows(
        connected_regions(df, "grid", "y", "x", tile_size=4), region_labels(cells)
    )


def test_grid_region_labels_and_island_counts(spark, data_dir):
    records = read_records(data_dir, "grid_cells")
    land_cells = {
        (r["grid_id"], r["row_no"], r["col_no"]) for r in records if r["cell"] == "1"
    }
    labels = region_labels(land_cells)
    assert_rows(maps.grid_region_labels(spark, data_dir), labels)

    sizes_by_grid = {record["grid_id"]: Counter() for record in records}
    for grid, _, _, *region in labels:
        sizes_by_grid[grid][tuple(region)] += 1
    expected = [
        (
            grid,
            len(region_sizes),
            region_sizes.total(),
            max(region_sizes.values(), default=0),
        )
        for grid, region_sizes in sizes_by_grid.items()
    ]
    assert_rows(maps.grid_island_counts(spark, data_dir), expected)


def test_island_counts_are_empty_for_empty_input(spark, empty_folder):
    assert_rows(maps.grid_island_counts(spark, empty_folder), [])
