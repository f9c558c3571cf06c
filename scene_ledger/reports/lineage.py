"""Transitive lineage reports: descendants, connected components and rebuild order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.operators import graph
from scene_ledger.operators.skew import salted_join
from scene_ledger.plans.removal import product_ids
from scene_ledger.runtime.scratch import materialize


def _edges(lineage: DataFrame) -> DataFrame:
    return lineage.selectExpr("source_dataset_ref AS source", "dataset_ref AS target")


def _all_nodes(datasets: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return all dataset ids and edge endpoints, flagging those in `datasets` as `indexed`."""
    endpoints = lineage.select(
        F.explode(F.array("dataset_ref", "source_dataset_ref")), F.lit(False)
    )
    nodes = datasets.selectExpr("id AS node", "true AS indexed").union(endpoints)
    return nodes.groupBy("node").agg(F.bool_or("indexed").alias("indexed"))


def descendants_of_product(
    products: DataFrame, datasets: DataFrame, lineage: DataFrame, name: str
) -> DataFrame:
    """Return descendants of a product's datasets, with the nearest origin's id and hop count."""
    origins = datasets.filter(
        F.col("dataset_type_ref").isin(product_ids(products, name))
    )
    descendants = graph.descendants(_edges(lineage), origins.selectExpr("id AS node"))
    return descendants.join(
        datasets.withColumnRenamed("id", "node"), "node", "left"
    ).selectExpr(
        "node AS dataset_id", "hops", "origin AS origin_id", "dataset_type_ref"
    )


def lineage_components(datasets: DataFrame, lineage: DataFrame) -> DataFrame:
    """Assign each dataset to a weakly connected component, identified by its minimum id."""
    members = materialize(graph.connected_components(_edges(lineage)))
    components = members.groupBy("component").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    labeled_members = salted_join(members, components, ["component"])
    # Only self-loops are needed here; the endpoints of all other edges are already in `members`.
    return (
        _all_nodes(datasets, lineage.filter("dataset_ref = source_dataset_ref"))
        .join(labeled_members, "node", "full")
        .select(
            F.col("node").alias("dataset_id"),
            F.coalesce("family_id", "node").alias("family_id"),
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
            F.coalesce("indexed", F.lit(False)).alias("indexed"),
        )
    )


def rebuild_order(datasets: DataFrame, lineage: DataFrame) -> DataFrame:
    """Assign each dataset a rebuild `wave` in topological order, or flag it as `blocked`."""
    has_sources = F.col("source_count").isNotNull()
    return (
        _all_nodes(datasets, lineage)
        .join(graph.node_depths(_edges(lineage)), "node", "left")
        .select(
            F.col("node").alias("dataset_id"),
            F.zeroifnull("source_count").alias("source_count"),
            F.when(has_sources, F.col("depth")).otherwise(0).alias("wave"),
            (has_sources & F.col("depth").isNull()).alias("blocked"),
        )
    )
