"""Shortest or longest paths by pointer jumping: a chain of n edges takes about log n iterations.

Each edge remains a single row and stores the `best` known path ending with it. In each iteration
it extends the best path to its source, then updates its source pointer:

- If all edges into the source are settled, this one is settled too, and its `source` becomes null.
- If the unsettled ones all come from one node, it points to that node and adds their `length`.
- Otherwise the pointer is unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.operators.columns import union_all
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import ScratchTable
from scene_ledger.runtime.sizes import is_small

# Lengths on a cycle double every iteration, so cap them far above any real path length.
_INFINITE_HOPS = 2**61


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the minimum (`hops`, `origin`) per reachable `node`, seeded from `start_nodes`."""
    path = F.struct(F.col("hops").cast("bigint").alias("hops"), "origin")
    initial_paths = start_nodes.select(
        F.col("node").alias("target"), path.alias("best")
    )
    settled = _jump_until_converged(
        union_all([_init_path_state(edges), initial_paths]), longest=False
    )
    best = (
        settled.dropna(subset="best").groupBy("target").agg(F.min("best").alias("best"))
    )
    return best.selectExpr("target AS node", "best.origin", "int(best.hops) AS hops")


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return each edge's `target`, longest-path `hops`, and whether a cycle leads to it."""
    single_hop = F.expr("struct(1L AS hops)")
    settled = _jump_until_converged(
        _init_path_state(edges).withColumn("best", single_hop), longest=True
    )
    return settled.selectExpr(
        "target", "best.hops", "source IS NOT NULL AS after_cycle"
    )


def _init_path_state(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("source", "target", "1L AS length", "false AS advanced")


def _jump_until_converged(edges: DataFrame, longest: bool) -> DataFrame:
    """Run pointer jumping until convergence, rewriting only the unsettled edges."""
    iterations = ScratchTable(edges.sparkSession)
    state, _ = iterations.add(edges)
    unsettled = state.dropna(subset="source")
    while True:
        updated = _pointer_jump(unsettled, state, longest)
        latest, metrics = iterations.add(
            updated, advanced=F.count_if("advanced"), left=F.count("source")
        )
        unsettled = latest.dropna(subset="source")
        state = iterations.read().filter(F.isnull("source")).union(unsettled)
        if not (metrics["advanced"] and metrics["left"]):
            return state


def _pointer_jump(unsettled: DataFrame, state: DataFrame, longest: bool) -> DataFrame:
    """Run one pointer-jumping iteration.

    Longest paths grow indefinitely on a cycle, so for them only settling an edge counts as progress.
    """
    aggregate, combine = (F.max, F.greatest) if longest else (F.min, F.least)
    if is_small(unsettled) and not is_small(state):
        state = state.join(unsettled.selectExpr("source AS target"), "target", "semi")
    incoming = state.groupBy("target").agg(
        aggregate("best").alias("source_best"),
        aggregate(F.when(F.isnotnull("source"), F.col("length"))).alias("step"),
        F.min("source").alias("before"),
        F.equal_null(F.min("source"), F.max("source")).alias("can_skip"),
    )
    incoming = incoming.withColumnRenamed("target", "source")
    joined = salted_join(unsettled, incoming, ["source"], "left", with_copies=True)

    extended = F.col("source_best").withField(
        "hops", _add_length_capped(F.col("source_best.hops"))
    )
    best = combine(F.col("best"), extended)
    is_blocked = ~F.col("can_skip")
    return joined.select(
        F.when(is_blocked, F.col("source")).otherwise(F.col("before")).alias("source"),
        "target",
        _add_length_capped(F.when(is_blocked, 0).otherwise(F.zeroifnull("step"))).alias(
            "length"
        ),
        (F.isnull("before") if longest else ~best.eqNullSafe(F.col("best"))).alias(
            "advanced"
        ),
        best.alias("best"),
    )


def _add_length_capped(hops: Column) -> Column:
    return F.least(hops + F.col("length"), F.lit(_INFINITE_HOPS))
