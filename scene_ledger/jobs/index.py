"""Dataset index maintenance: cascading deletes, cached summaries and the enriched catalog."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.operators.columns import union_all
from scene_ledger.plans.removal import (
    BLANKED,
    DELETED,
    INDEX_TABLES,
    RemovalPlan,
    affected_rows,
    plan_delete_since,
    plan_purge,
)
from scene_ledger.reports.catalog import enrich_catalog
from scene_ledger.reports.products import product_extents, product_overviews
from scene_ledger.sources.store import Replace, SplitOff, Store, Version
from scene_ledger.sources.tables import (
    CATALOG,
    DATASETS,
    PRODUCTS,
    SPATIAL_CACHE,
    Table,
)

# Maps each index table to the table that archives its deleted rows.
REMOVED_TABLES = {
    table: replace(table, name=f"removed_{table.name}") for table in INDEX_TABLES
}

# Results of the latest removal. Earlier results remain available in earlier store versions.
AFFECTED_ROWS = Table(
    "affected_rows",
    {
        "table_name": "string",
        "row_key": "string",
        "effect": "string",
        "row_count": "bigint",
    },
)
REMOVAL_SUMMARY = Table(
    "removal_balance",
    {
        "table_name": "string",
        "rows_before": "bigint",
        "rows_kept": "bigint",
        "rows_deleted": "bigint",
    },
)
EXTENT_REPORT = Table(
    "extent_report",
    {
        "id": "bigint",
        "name": "string",
        "dataset_count": "bigint",
        "uncached_count": "bigint",
        "time_earliest": "timestamp_ntz",
        "time_latest": "timestamp_ntz",
        "region_count": "bigint",
        "changed": "boolean",
    },
)
PRODUCT_OVERVIEWS = Table(
    "product_overviews",
    {
        "product_id": "bigint",
        "cache_name": "string",
        "entry_key": "string",
        "dataset_count": "bigint",
        "time_earliest": "timestamp_ntz",
        "time_latest": "timestamp_ntz",
        "listed": "boolean",
    },
)
ENRICHED_CATALOG = Table(
    "enriched_catalog",
    {
        "id": "bigint",
        "mission": "string",
        "scene_level": "string",
        "acquired": "timestamp_ntz",
        "acquired_date": "date",
        "baseline": "int",
        "orbit": "int",
        "tile": "string",
        "src_uri": "string",
    },
    key=("id",),
    required=("id",),
    partition_by=("scene_level",),
    sort_by=("tile", "acquired"),
)


def read_index(version: Version) -> dict[Table, DataFrame]:
    """Read the five index tables involved in a cascading delete."""
    return {table: version.read(table) for table in INDEX_TABLES}


def delete_datasets_since(store: Store, start_date: date) -> Version:
    """Delete datasets added on or after `start_date`, cascading to dependent rows."""
    return _apply_removal(store, lambda index: plan_delete_since(index, start_date))


def purge_product(store: Store, name: str) -> Version:
    """Delete a product and all its datasets. An unknown name fails before anything is written."""
    return _apply_removal(store, lambda index: plan_purge(index, name))


def refresh_product_extents(store: Store) -> DataFrame:
    """Recompute each product's cached time range, and report which ones changed."""

    def refresh(version: Version) -> Version:
        products = version.read(PRODUCTS)
        extents = product_extents(
            products, version.read(DATASETS), version.read(SPATIAL_CACHE)
        )
        draft = version.stage(Replace(EXTENT_REPORT, extents))
        time_ranges = draft.read(EXTENT_REPORT).select(
            "id", "time_earliest", "time_latest"
        )
        refreshed = products.drop("time_earliest", "time_latest").join(
            time_ranges, "id"
        )
        return draft.stage(Replace(PRODUCTS, refreshed))

    return store.update(refresh).read(EXTENT_REPORT)


def refresh_product_overviews(store: Store) -> DataFrame:
    """Rebuild each product's counts by region and month, which are overstated after a delete."""

    def refresh(version: Version) -> Version:
        overviews = product_overviews(
            *map(version.read, (PRODUCTS, DATASETS, SPATIAL_CACHE))
        )
        return version.stage(Replace(PRODUCT_OVERVIEWS, overviews))

    return store.update(refresh).read(PRODUCT_OVERVIEWS)


def store_enriched_catalog(store: Store) -> Version:
    """Overwrite the enriched catalog, partitioned by scene level and sorted by tile and time."""

    def enrich(version: Version) -> Version:
        return version.stage(
            Replace(ENRICHED_CATALOG, enrich_catalog(version.read(CATALOG)))
        )

    return store.update(enrich)


def _apply_removal(
    store: Store, build_plan: Callable[[Mapping[Table, DataFrame]], RemovalPlan]
) -> Version:
    def remove(version: Version) -> Version:
        plan = build_plan(read_index(version))
        is_deleted = F.col("effect") == DELETED
        table_plans = plan.items()
        draft = version.stage(
            *(
                SplitOff(table, df, is_deleted, REMOVED_TABLES[table])
                for table, df in table_plans
            )
        )
        deleted_by_table = {
            table: draft.beyond(version, target)
            for table, target in REMOVED_TABLES.items()
        }
        deleted = (
            affected_rows(table, df, DELETED) for table, df in deleted_by_table.items()
        )
        cleared_products = plan[PRODUCTS].filter(F.col("effect") == BLANKED)
        affected = union_all(
            [*deleted, affected_rows(PRODUCTS, cleared_products, BLANKED)]
        )
        summary = _summarize_removal(version, draft)
        return draft.stage(
            Replace(AFFECTED_ROWS, affected), Replace(REMOVAL_SUMMARY, summary)
        )

    return store.update(remove)


def _summarize_removal(before: Version, after: Version) -> DataFrame:
    """Summarize kept and deleted rows per table, using the counts recorded at write time."""

    def build_row(table: Table) -> Column:
        removed_files = after.files(REMOVED_TABLES[table]).without(
            before.files(REMOVED_TABLES[table]).parts
        )
        kept_count, deleted_count = (
            sum(files.parts.values()) for files in (after.files(table), removed_files)
        )
        return F.expr(
            f"struct('{table.name}', {kept_count + deleted_count}L, {kept_count}L, {deleted_count}L)"
        )

    summary = after.spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(build_row, REMOVED_TABLES)))
    )
    return summary.toDF(*REMOVAL_SUMMARY.columns)
