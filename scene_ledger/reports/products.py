"""Reports on indexed products: cache consistency and purge impact."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.times import format_month
from scene_ledger.operators.columns import with_match_flag, is_matched, union_all
from scene_ledger.operators.skew import salted_join
from scene_ledger.plans.removal import PRODUCT_LISTS, product_ids, without_products
from scene_ledger.sources.tables import (
    CATALOG,
    DATASETS,
    LINEAGE,
    PRODUCTS,
    SPATIAL_CACHE,
    Table,
)


def _join_product_metrics(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join products to metrics keyed by `dataset_type_ref`."""
    return products.join(
        metrics.withColumnRenamed("dataset_type_ref", "id"), "id", "left"
    )


def product_extents(
    products: DataFrame, datasets: DataFrame, cache: DataFrame
) -> DataFrame:
    """Recompute product time ranges from their datasets' cache rows and flag those `changed`."""
    cached = with_match_flag(cache.select("id", "center_time", "region_code"), "cached")
    extents = (
        datasets.join(cached, "id", "left")
        .groupBy("dataset_type_ref")
        .agg(
            F.count("*").alias("dataset_count"),
            F.count_if(F.col("cached").isNull()).alias("uncached_count"),
            F.min("center_time").alias("time_earliest"),
            F.max("center_time").alias("time_latest"),
            F.count_distinct("region_code").alias("region_count"),
        )
    )
    time_range = F.struct("time_earliest", "time_latest")
    return (
        _join_product_metrics(
            products.select("id", "name", time_range.alias("stored")), extents
        )
        .fillna(0, ["dataset_count", "uncached_count", "region_count"])
        .withColumn("changed", time_range != F.col("stored"))
        .drop("stored")
    )


def product_overviews(
    products: DataFrame, datasets: DataFrame, cache: DataFrame
) -> DataFrame:
    """Count each product's datasets per region and per month, as shown in the catalog browser.

    `listed` is true if the entry appears in the product's `cache_rows`. A listed entry with no
    remaining datasets has a count of 0.
    """
    entry_keys = ["product_id", "cache_name", "entry_key"]
    cache_exprs = {
        "region": F.col("region_code"),
        "time_overview": format_month("center_time"),
    }
    dataset_products = datasets.selectExpr("id", "dataset_type_ref AS product_id")
    counts = (
        cache.join(dataset_products, "id")
        .withColumns(cache_exprs)
        .unpivot(
            ["product_id", "center_time"], list(cache_exprs), "cache_name", "entry_key"
        )
        .dropna(subset="entry_key")
        .groupBy(*entry_keys)
        .agg(
            F.count("*").alias("datasets"),
            F.min("center_time").alias("time_earliest"),
            F.max("center_time").alias("time_latest"),
        )
    )
    entries = products.select(F.col("id").alias("product_id"), F.inline("cache_rows"))
    listed = entries.filter(F.col("cache_name").isin(*cache_exprs)).dropna().distinct()
    return counts.join(with_match_flag(listed, "listed"), entry_keys, "full").select(
        *entry_keys,
        F.zeroifnull("datasets").alias("dataset_count"),
        "time_earliest",
        "time_latest",
        is_matched("listed"),
    )


def cache_quality(
    products: DataFrame, datasets: DataFrame, cache: DataFrame
) -> DataFrame:
    """Count each product's total, incomplete, orphaned and misfiled cache rows.

    A row is orphaned if its dataset is missing, and misfiled if its dataset belongs to another
    product.
    """
    dataset_products = datasets.selectExpr("id", "dataset_type_ref AS owner")
    counts = (
        cache.join(dataset_products, "id", "left")
        .groupBy("dataset_type_ref")
        .agg(
            F.count("*").alias("cached_rows"),
            F.count_if(F.isnull("center_time")).alias("without_time"),
            F.count_if(F.isnull("region_code")).alias("without_region"),
            F.count_if(F.isnull("owner")).alias("orphaned_rows"),
            F.count_if(F.col("owner") != F.col("dataset_type_ref")).alias(
                "misfiled_rows"
            ),
        )
    )
    return _join_product_metrics(products.select("id", "name"), counts).fillna(0)


def products_after_purge(
    products: DataFrame, datasets: DataFrame, lineage: DataFrame, name: str
) -> DataFrame:
    """Return the products left after purging `name`, counting datasets that would lose a source.

    The result is empty if `name` does not match a product.
    """
    ids = product_ids(products, name)
    purged_datasets = datasets.filter(F.col("dataset_type_ref").isin(ids))
    sources = purged_datasets.selectExpr("id AS source_dataset_ref")
    removed_edges = salted_join(
        lineage, sources, sources.columns, "semi", with_copies=True
    )
    affected_datasets = removed_edges.selectExpr("dataset_ref AS id").distinct()
    counts = (
        datasets.join(with_match_flag(affected_datasets, "lost"), "id", "left")
        .groupBy("dataset_type_ref")
        .agg(
            F.count("*").alias("dataset_count"),
            F.count("lost").alias("lost_source_count"),
        )
    )
    remaining = without_products(products, ids).filter(
        F.lit(bool(ids)) & ~F.col("id").isin(ids)
    )
    return _join_product_metrics(
        remaining.select("id", "name", *PRODUCT_LISTS), counts
    ).fillna(0)


def purge_impact(index: Mapping[Table, DataFrame], ledger: DataFrame) -> DataFrame:
    """Count the rows deleted and jobs orphaned if each product were purged on its own."""
    datasets, one = index[DATASETS], F.lit(1)
    partial_counts = union_all(
        [
            datasets.select("dataset_type_ref", one.alias("dataset_rows")),
            _locations_and_jobs(index[CATALOG], ledger, datasets),
            _lineage_rows(index[LINEAGE], datasets),
            index[SPATIAL_CACHE].select("dataset_type_ref", one.alias("spatial_rows")),
        ]
    )
    count_cols = ("dataset_rows", "location_rows", "lineage_rows", "spatial_rows")
    totals = partial_counts.groupBy("dataset_type_ref").agg(
        *(F.sum(name).alias(name) for name in (*count_cols, "orphaned_jobs"))
    )
    cache_entries = F.array_size("cache_rows").cast("bigint").alias("cache_entries")
    impact = _join_product_metrics(index[PRODUCTS], totals)
    return impact.select(
        "id", "name", *count_cols, cache_entries, "orphaned_jobs"
    ).fillna(0)


def _locations_and_jobs(
    catalog: DataFrame, ledger: DataFrame, datasets: DataFrame
) -> DataFrame:
    job_counts = ledger.groupBy(F.col("src_product_id").alias("id")).count()
    per_dataset = (
        catalog.join(job_counts, "id", "left")
        .groupBy(F.col("dataset_ref").alias("id"))
        .agg(F.count("*").alias("location_rows"), F.sum("count").alias("orphaned_jobs"))
    )
    return per_dataset.join(datasets.select("id", "dataset_type_ref"), "id").drop("id")


def _lineage_rows(lineage: DataFrame, datasets: DataFrame) -> DataFrame:
    """Attribute each edge's row count to the distinct products of its two endpoints."""
    edges = lineage.groupBy(*LINEAGE.columns).agg(F.count("*").alias("lineage_rows"))
    for key in LINEAGE.columns:
        products = datasets.selectExpr(
            f"id AS {key}", f"dataset_type_ref AS product_of_{key}"
        )
        edges = salted_join(edges, products, [key], "left", sampled=lineage)
    endpoint_products = F.array_distinct(
        F.array(*(f"product_of_{key}" for key in LINEAGE.columns))
    )
    return edges.select(
        F.explode(endpoint_products).alias("dataset_type_ref"), "lineage_rows"
    )
