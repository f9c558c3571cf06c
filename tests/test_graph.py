"""Test graph traversals against brute force on a graph with a hub, cycles and a long chain."""

import random
from itertools import count, pairwise

import pytest

from scene_ledger.operators import graph
from scene_ledger.runtime.scratch import ScratchTable
from tests.build import make_df, values

# Source-to-target node offsets for random edges: mostly forward, occasionally backward.
STRIDES = [1, 1, 1, 1, 1, 2, 2, 3, 0, -1, -3]


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(5)
    random_dag = [
        tuple(f"t{n:02}" for n in sorted(rng.sample(range(40), 2))) for _ in range(45)
    ]
    chain = list(pairwise(f"c{n:02}" for n in range(40)))
    hub = [("hub", f"leaf{n}") for n in range(60)]
    cycles = [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("z", "below"),
        ("c05", "y"),
        ("hub", "below"),
    ]
    rootless_cycle = [("r1", "r2"), ("r2", "r1"), ("r2", "r3"), ("r3", "r4")]
    return (
        random_dag
        + chain
        + hub
        + cycles
        + rootless_cycle
        + [("c02", "c09"), ("self", "self")] * 2
    )


@pytest.fixture
def table(spark, edges):
    return make_df("source string, target string", edges).coalesce(2)


def assert_descendants(edges, edges_df, start_nodes, **options):
    visited = {node: (0, node) for node in start_nodes}
    for hops in count(1):
        frontier = {
            (dst, visited[src][1])
            for src, dst in edges
            if src in visited and dst not in visited
        }
        if not frontier:
            break
        visited |= {
            node: (hops, origin) for node, origin in sorted(frontier, reverse=True)
        }
    actual_df = graph.descendants(
        edges_df, make_df("node string", [(node,) for node in start_nodes]), **options
    )
    expected = sorted(
        (node, *hops_and_origin)
        for node, hops_and_origin in visited.items()
        if node not in start_nodes
    )
    assert values(actual_df, "node", "hops", "origin") == expected


def assert_longest_chains(edges, edges_df):
    sources = {node: set() for edge in edges for node in edge}
    for source, target in edges:
        sources[target] |= {source} - {target}
    depth = {}
    while ready := [
        n for n in sources.keys() - depth.keys() if sources[n] <= depth.keys()
    ]:
        depth |= {
            n: 1 + max((depth[source] for source in sources[n]), default=-1)
            for n in ready
        }
    expected = sorted((n, len(sources[n]), depth.get(n)) for n in sources if sources[n])
    assert (
        values(graph.node_depths(edges_df), "node", "source_count", "depth") == expected
    )


def test_descendants(edges, table, as_if_large):
    start_nodes = ["c00", "c01", "hub", "t00", "t01", "t05", "r2", "self", "absent"]
    assert_descendants(edges, table, start_nodes)


def test_longest_chains(edges, table, as_if_large):
    assert_longest_chains(edges, table)


def test_pointer_jumping_on_many_small_random_graphs(spark):
    rng = random.Random(8)
    edges = []
    for graph_id in range(300):
        for _ in range(rng.randrange(5, 22)):
            node = rng.randrange(14)
            edges.append(
                (f"{graph_id}:{node}", f"{graph_id}:{node + rng.choice(STRIDES)}")
            )
    start_nodes = {f"{rng.randrange(300)}:{rng.randrange(10)}" for _ in range(500)}
    edges_df = make_df("source string, target string", edges)
    assert_descendants(edges, edges_df, start_nodes, max_single_hops=0)
    assert_longest_chains(edges, edges_df)


def test_long_chain_converges_in_few_passes(spark, monkeypatch):
    pass_counter = count()
    original_add = ScratchTable.add

    def counting_add(*args, **aggregates):
        assert next(pass_counter) < 35
        return original_add(*args, **aggregates)

    monkeypatch.setattr(ScratchTable, "add", counting_add)
    nodes = [f"n{i}" for i in range(1000)]
    edges = [
        *pairwise(nodes),
        *(("shared input", node) for node in nodes),
        ("n999", "n990"),
    ]
    edges_df = make_df("source string, target string", edges)
    assert_descendants(edges, edges_df, ["n0"], max_single_hops=2)
    assert_longest_chains(edges, edges_df)


def test_traversal_leaves_no_cached_rdds(spark):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    labels = graph.connected_components(
        make_df("source long, target long", pairwise(range(9)))
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert {checkpoint_dir in file for file in labels.inputFiles()} == {True}


def test_connected_components(edges, table, as_if_large):
    components = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    nodes_by_label = {}
    for node, label in values(graph.connected_components(table), "node", "component"):
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(nodes_by_label.values()) == sorted(map(sorted, components))
