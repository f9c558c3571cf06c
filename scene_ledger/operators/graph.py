"""Graph traversals of arbitrary depth over a table of edges from `source` to `target`.

Each iteration is materialized in the shared scratch directory, so query plans stay small and a
lost executor costs one task. High-degree nodes are aggregated before a shuffle or salted in a
join. Iteration numbers are passed as columns or strings so all iterations reuse generated code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.operators.columns import union_all
from scene_ledger.operators.shortcuts import longest_paths, shortest_paths
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import (
    ScratchTable,
    materialize,
    materialize_counted,
    materialize_if_large,
)
from scene_ledger.runtime.sizes import is_small

EDGE_COLUMNS = ("source", "target")
MAX_SINGLE_HOPS = 16


def descendants(
    edges: DataFrame, start_nodes: DataFrame, max_single_hops: int = MAX_SINGLE_HOPS
) -> DataFrame:
    """Return each reachable `node` with its minimum `hops` and smallest `origin` at that distance.

    Breadth-first search shuffles only what it visits, but scans the edges once per hop. If it has
    not finished after `max_single_hops`, fall back to pointer jumping over all edges.
    """
    visited = ScratchTable(edges.sparkSession)
    frontier, _ = visited.add(
        start_nodes.selectExpr("node", "node AS origin", "0 AS hops")
    )
    for _ in range(max_single_hops):
        sources = frontier.selectExpr("node AS source", "origin", "hops + 1 AS hops")
        out_edges = salted_join(edges, sources, ["source"], with_copies=True)
        neighbours = out_edges.groupBy("target").agg(F.min("origin"), F.min("hops"))
        unvisited = _filter_unvisited(
            neighbours.toDF(*frontier.columns), visited.read()
        )
        frontier, metrics = visited.add(unvisited)
        if not metrics["rows"]:
            return visited.read().filter("hops > 0")
    return shortest_paths(_simplify_edges(edges), visited.read()).filter("hops > 0")


def node_depths(edges: DataFrame) -> DataFrame:
    """Return the in-degree (`source_count`) and longest-path `depth` of each non-root `node`.

    The depth is null for nodes in or downstream of a cycle. Each iteration prunes edges whose
    source has no remaining incoming edges. Once an iteration no longer halves the edge count,
    pointer jumping handles the remainder.
    """
    iterations = ScratchTable(edges.sparkSession)
    remaining, metrics = iterations.add(
        _simplify_edges(edges).withColumn("depth", F.lit(1))
    )
    levels_pruned, halved = 0, True
    while halved:
        previous_count = metrics["rows"]
        non_roots = remaining.selectExpr("target AS source").distinct()
        next_edges = salted_join(remaining, non_roots, ["source"], "semi")
        remaining, metrics = iterations.add(
            next_edges.withColumn("depth", F.col("depth") + 1)
        )
        levels_pruned = levels_pruned + 1
        halved = 0 < 2 * metrics["rows"] <= previous_count
    remaining_depths = longest_paths(remaining).withColumn(
        "depth", F.col("hops") + levels_pruned
    )
    depth = F.when(F.count_if("after_cycle") == 0, F.max("depth")).cast("int")
    return (
        union_all([iterations.read(), remaining_depths])
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.count_if(F.col("depth") == 1).alias("source_count"), depth.alias("depth")
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected `component`.

    Each iteration contracts every node into a nearby node with a lower hash and relabels its
    edges. This removes a constant fraction of the nodes, regardless of path length (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The label mappings are
    then composed from the last iteration back to the first.
    """
    edges, edge_count = materialize_counted(_to_undirected(edges))
    mappings = []
    while edge_count:
        mapping = materialize(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        source_relabelled = _relabel(edges, "source", mapping)
        relabelled = _relabel(source_relabelled, "target", mapping, sampled=edges)
        edges, edge_count = materialize_counted(_to_undirected(relabelled))
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _filter_unvisited(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the candidate nodes that have not been visited.

    Later hops find few nodes, so materializing them avoids shuffling the whole visited set.
    """
    if not is_small(visited):
        candidates = materialize(candidates)
        visited = visited.join(candidates, "node", "semi")
    return candidates.join(visited, "node", "anti")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate edges and self-loops."""
    return edges.filter("source != target").select(*EDGE_COLUMNS).distinct()


def _to_undirected(edges: DataFrame) -> DataFrame:
    return _simplify_edges(
        edges.select(F.least(*EDGE_COLUMNS), F.greatest(*EDGE_COLUMNS)).toDF(
            *EDGE_COLUMNS
        )
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node it will be contracted into.

    Follow the minimum-hash neighbour twice and pick whichever of the two has the lower hash.
    The two-hop lookahead contracts a hub and all its leaves in one iteration.
    """

    def sort_key(name: str) -> Column:
        return F.expr(f"struct(xxhash64('{seed}', {name}) AS hash, {name} AS id)")

    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    min_neighbours = adjacency.groupBy("node").agg(
        F.min(sort_key("other"))["id"].alias("near")
    )
    min_neighbours = materialize_if_large(min_neighbours)
    two_hops = salted_join(min_neighbours, min_neighbours.toDF("near", "far"), ["near"])
    return two_hops.select(
        "node", F.least(sort_key("near"), sort_key("far"))["id"].alias("component")
    )


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, sampled: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its `component` from `labels`, if it has one."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = salted_join(rows, lookup, [column], "left", sampled)
    return joined.withColumn(column, F.coalesce("_label", column)).select(*rows.columns)
