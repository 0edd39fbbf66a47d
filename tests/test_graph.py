"""Test the graph algorithms against pure-Python reference results on difficult topologies."""

import random
from collections import defaultdict
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from unittest import mock

from duewise import workspace
from duewise.operators import graph


def reference_longest_paths(lower_bounds, edges):
    parents = defaultdict(list)
    for node, parent, weight in edges:
        parents[node].append((parent, weight))
    sorter = TopologicalSorter(
        {node: [parent for parent, _ in parents[node]] for node in lower_bounds}
    )
    with suppress(CycleError):
        sorter.prepare()
    distances = {}
    while ready := sorter.get_ready():
        for node in ready:
            distances[node] = max(
                [
                    lower_bounds[node],
                    *(distances[parent] + weight for parent, weight in parents[node]),
                ]
            )
        sorter.done(*ready)
    return distances


def run_longest_paths(spark, lower_bounds, edges):
    rows = [
        (node, lower_bound, None, None) for node, lower_bound in lower_bounds.items()
    ]
    rows += [(node, None, parent, weight) for node, parent, weight in edges]
    constraints_df = spark.createDataFrame(
        rows, "node bigint, floor bigint, parent bigint, weight bigint"
    )
    return sorted(
        map(tuple, graph.longest_paths(constraints_df, graph.add_weights).collect())
    )


def test_longest_paths_match_reference_with_ladders_and_cycles(spark):
    rng = random.Random(1)
    lower_bounds = {node: rng.randrange(30) for node in range(400)}
    pairs = [(node, node - offset) for node in range(2, 9) for offset in (1, 2)]
    pairs += [(20 + n, 20 + (n + 1) % 7) for n in range(7)] + [
        (30, 22),
        (31, 30),
        (31, 8),
        (22, 8),
    ]
    pairs += [tuple(rng.sample(range(50, 400), 2)) for _ in range(380)]
    edges = [(*pair, rng.randrange(4)) for pair in pairs]
    expected = reference_longest_paths(lower_bounds, edges)
    assert 8 in expected and 31 not in expected
    assert run_longest_paths(spark, lower_bounds, edges) == sorted(expected.items())


def test_long_chain_converges_in_few_iterations(spark):
    length = 2000
    with mock.patch.object(
        graph, "stage_counted", wraps=graph.stage_counted
    ) as stage_spy:
        actual = run_longest_paths(
            spark,
            dict.fromkeys(range(length), 0),
            [(n + 1, n, 1) for n in range(length - 1)],
        )
    assert actual == [(node, node) for node in range(length)]
    assert stage_spy.call_count < 15


def test_deep_ladder_graph_stages_only_frontier(spark):
    depth, row_counts = 60, []
    lower_bounds = {node: node % 7 * 9 for node in range(depth + 3)}
    edges = [
        (node, node - offset, node % 3) for node in range(2, depth) for offset in (1, 2)
    ] + [(50, 3, 200)]
    edges += [
        (depth, depth + 1, 1),
        (depth + 1, depth, 1),
        (depth + 2, depth, 1),
        (depth + 2, 55, 1),
    ]

    def stage_and_record(df, column="*"):
        staged = workspace.stage_counted(df, column)
        row_counts.append(staged[0].count())
        return staged

    with mock.patch.object(graph, "stage_counted", stage_and_record):
        assert run_longest_paths(spark, lower_bounds, edges) == sorted(
            reference_longest_paths(lower_bounds, edges).items()
        )
    assert max(row_counts[len(edges).bit_length() + 2 :]) <= 4


def test_connected_components_on_path_star_and_pairs(spark):
    groups = [
        list(range(600)),
        list(range(1000, 1300)),
        *([-n, -n - 1] for n in range(2, 40, 2)),
    ]
    path, star, *pairs = groups
    edges = [
        *zip(path, path[1:]),
        *((leaf, star[7]) for leaf in star if leaf != star[7]),
        *pairs,
        *pairs,
    ]
    nodes_by_component = defaultdict(list)
    for node, component in graph.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups)
    )
