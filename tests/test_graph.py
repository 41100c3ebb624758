from collections import defaultdict, deque
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import explode, lit

from signalframe.operators.graph import connected_components, compute_reachability
from tests.rows import values


def generate_random_edges(num_nodes, max_edges, seed):
    rng = Random(seed)
    return sorted({tuple(rng.sample(range(num_nodes), 2)) for _ in range(max_edges)})


def compute_shortest_distances(start, edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def test_reachability_matches_bfs_from_each_node(spark):
    num_nodes = 150
    graphs = {
        "sparse": generate_random_edges(num_nodes, 120, seed=1),
        "dense": generate_random_edges(num_nodes, 600, seed=2),
        "hub": [
            edge for node in range(1, num_nodes) for edge in ((0, node), (node, 0))
        ],
        "ring": [(node, (node + 1) % 16) for node in range(16)],
        "bare": [],
    }
    nodes_df = (
        spark.range(num_nodes)
        .toDF("node")
        .withColumn("graph", explode(lit(list(graphs))))
    )
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "graph string, source bigint, target bigint")

    expected = []
    for name in sorted(graphs):
        for node in range(num_nodes):
            distances = compute_shortest_distances(node, graphs[name])
            max_hops = max(distances.values())
            farthest = min(
                target for target, distance in distances.items() if distance == max_hops
            )
            expected.append((name, node, len(distances) - 1, max_hops, farthest))
    actual = compute_reachability(nodes_df, edges_df, scope=["graph"])
    assert (
        values(actual, "graph", "node", "reached_count", "hops", "farthest") == expected
    )


@pytest.mark.parametrize(
    "links",
    [
        list(pairwise(range(3000))),
        [
            *generate_random_edges(400, 230, seed=3),
            *[(1000, spoke) for spoke in range(1001, 1500)],
        ],
    ],
    ids=["long chain", "scattered with a hub"],
)
def test_connected_components_match_bfs(spark, links):
    actual = connected_components(
        spark.createDataFrame(links, "source bigint, target bigint")
    )
    nodes_by_component = defaultdict(set)
    for node, component in values(actual, "node", "component"):
        nodes_by_component[component].add(node)
    undirected_edges = links + [edge[::-1] for edge in links]
    assert actual.count() == len({source for source, _ in undirected_edges})
    for component in nodes_by_component.values():
        assert component == set(
            compute_shortest_distances(min(component), undirected_edges)
        )
