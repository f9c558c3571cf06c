"""Cluster tiles by their cover metrics so that skip thresholds can be set per cluster."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.messages import COVER_METRICS
from scene_ledger.reports.clouds import mean_cover_by_tile
from scene_ledger.runtime.scratch import materialize_counted
from scene_ledger.runtime.threads import run_concurrently
from scene_ledger.sources.store import Replace, Store, Version
from scene_ledger.sources.tables import LEDGER, LOG, WORK_CATALOG, Table

MEAN_COLUMNS = [f"mean_{name}" for name in COVER_METRICS]
NUM_SEEDS = 4

TILE_CLUSTERS = Table(
    "tile_groups",
    {"tile": "string", **dict.fromkeys(MEAN_COLUMNS, "double"), "cluster_id": "int"},
)
CLUSTER_CENTROIDS = Table(
    "tile_group_centres",
    {
        "cluster_id": "int",
        **dict.fromkeys(MEAN_COLUMNS, "double"),
        "tile_count": "bigint",
    },
)


def cluster_tiles(tile_means: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a `cluster_id` to the rows of `mean_cover_by_tile`.

    k-means can converge to a poor local optimum, so it is run with several seeds, and the model
    with the lowest within-cluster sum of squares is used.
    """
    tile_means, num_tiles = materialize_counted(tile_means)
    if num_tiles < 2:
        return tile_means.withColumn("cluster_id", F.lit(0))
    features = VectorAssembler(inputCols=MEAN_COLUMNS, outputCol="features").transform(
        tile_means
    )
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = partial(KMeans, k=num_clusters, solver="row", predictionCol="cluster_id")
    fit_tasks = (partial(k_means(seed=seed).fit, features) for seed in range(NUM_SEEDS))
    best_model = min(
        run_concurrently(tile_means.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return TILE_CLUSTERS.conform(best_model.transform(features))


def store_tile_clusters(store: Store, num_clusters: int = 4) -> DataFrame:
    """Cluster the store's tiles and write the assignments and each cluster's centroid and size."""

    def stage_clusters(version: Version) -> Version:
        tile_means = mean_cover_by_tile(*map(version.read, (LOG, LEDGER, WORK_CATALOG)))
        staged = version.stage(
            Replace(TILE_CLUSTERS, cluster_tiles(tile_means, num_clusters))
        )
        centroid_aggs = (F.avg(name).alias(name) for name in MEAN_COLUMNS)
        by_cluster = staged.read(TILE_CLUSTERS).groupBy("cluster_id")
        centroids = by_cluster.agg(*centroid_aggs, F.count("*").alias("tile_count"))
        return staged.stage(Replace(CLUSTER_CENTROIDS, centroids))

    return store.update(stage_clusters).read(TILE_CLUSTERS)
