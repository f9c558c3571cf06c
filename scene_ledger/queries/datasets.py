"""Queries for the dataset index: deletes, purges, extents and lineage."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scene_ledger.errors import UnknownNameError
from scene_ledger.jobs import index
from scene_ledger.queries import defaults
from scene_ledger.reports import lineage, products
from scene_ledger.sources.folders import open_folder, read_tables, trial_store
from scene_ledger.sources.tables import (
    DATASETS,
    LEDGER,
    LINEAGE,
    PRODUCTS,
    SPATIAL_CACHE,
)

logger = logging.getLogger(__name__)


def delete_datasets_since(
    spark: SparkSession, folder: str, day: date = defaults.LAST_MONTH
) -> DataFrame:
    """Return the rows affected by deleting all datasets indexed on or after `day`.

    This rolls back a bad indexing run. Datasets are deleted with their locations, lineage and cache
    rows, and their products' cached extents are cleared. Derived datasets are kept.
    """
    return index.delete_datasets_since(trial_store(spark, folder), day).read(
        index.AFFECTED_ROWS
    )


def purge_product(
    spark: SparkSession, folder: str, product: str = defaults.PRODUCT
) -> DataFrame:
    """Return the rows deleted by purging a product, or no rows if the product is unknown.

    A purge deletes the product, its datasets and their locations, lineage and cache rows, and
    removes references to it from other products. Derived datasets are kept.
    """
    store = trial_store(spark, folder)
    try:
        index.purge_product(store, product)
    except UnknownNameError as exc:
        logger.warning("nothing is purged: %s", exc)
    return store.latest().read(index.AFFECTED_ROWS).drop("effect")


def products_after_purge(
    spark: SparkSession, folder: str, product: str = defaults.PRODUCT
) -> DataFrame:
    """Return the products remaining after a purge, or no rows if the product is unknown.

    The purged product is removed from their arrays of related products. `lost_source_count` is the
    number of their datasets derived directly from it.
    """
    tables = read_tables(spark, folder, PRODUCTS, DATASETS, LINEAGE)
    return products.products_after_purge(*tables, product)


def purge_impact_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Report what purging each product would delete and how many jobs it would orphan.

    Review this before a purge. Each product is evaluated independently, and no data is modified.
    """
    snapshot = open_folder(spark, folder)
    return products.purge_impact(index.read_index(snapshot), snapshot.read(LEDGER))


def refresh_product_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each product's time range, setting `changed` if the cached range was stale.

    Deletes clear the range; this rebuilds it from the datasets' cache rows. `uncached_count` is the
    number of datasets that have no cache row yet.
    """
    return index.refresh_product_extents(trial_store(spark, folder))


def refresh_product_overviews(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's datasets by region and by month for the catalog browser.

    `listed` shows whether the entry was in the product's cache, exposing both missing entries and
    stale entries with no remaining datasets.
    """
    return index.refresh_product_overviews(trial_store(spark, folder))


def spatial_cache_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's cache rows that are incomplete, orphaned or reference the wrong product.

    A purge deletes cache rows by their product reference, so mismatched rows are deleted with the
    wrong product or left behind when their own product is purged.
    """
    return products.cache_quality(
        *read_tables(spark, folder, PRODUCTS, DATASETS, SPATIAL_CACHE)
    )


def lineage_descendants(
    spark: SparkSession, folder: str, product: str = defaults.PRODUCT
) -> DataFrame:
    """Return all datasets derived from a product, directly or transitively.

    These cannot be reproduced once the product is purged. `hops` is the distance to the product's
    nearest dataset, and `origin_id` is the lowest dataset id at that distance.
    """
    tables = read_tables(spark, folder, PRODUCTS, DATASETS, LINEAGE)
    return lineage.descendants_of_product(*tables, product)


def lineage_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's family: its connected component in the undirected lineage graph.

    No edges cross components, so each can be safely archived or deleted as a unit. A component is
    identified by its lowest dataset id.
    """
    return lineage.lineage_components(*read_tables(spark, folder, DATASETS, LINEAGE))


def lineage_rebuild_order(spark: SparkSession, folder: str) -> DataFrame:
    """Group datasets into topological levels (waves), so each is rebuilt after all its sources.

    Root datasets are wave 0. Datasets in or downstream of a cycle are `blocked` and have no wave.
    """
    return lineage.rebuild_order(*read_tables(spark, folder, DATASETS, LINEAGE))
