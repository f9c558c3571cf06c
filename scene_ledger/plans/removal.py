"""Plan the deletion of datasets from the index, including locations, lineage and cache rows.

Deletes do not cascade through lineage: derived datasets are kept and only the edge is removed.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.errors import UnknownNameError
from scene_ledger.functions.times import timestamp_literal
from scene_ledger.operators.columns import with_match_flag
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import materialize_if_large
from scene_ledger.sources.tables import (
    CATALOG,
    DATASETS,
    LINEAGE,
    PRODUCTS,
    SPATIAL_CACHE,
    Table,
)

INDEX_TABLES = (DATASETS, CATALOG, LINEAGE, SPATIAL_CACHE, PRODUCTS)
EXTENT_COLUMNS = ("time_earliest", "time_latest", "footprint")
PRODUCT_LISTS = ("derived_product_refs", "source_product_refs")

DELETED = "deleted"
BLANKED = "blanked"

# The index tables with an added `effect` column, which is null for unaffected rows.
RemovalPlan = dict[Table, DataFrame]


def affected_rows(table: Table, df: DataFrame, effect: str) -> DataFrame:
    """Return `table_name`, `row_key`, `effect` and `row_count` for deleted or blanked rows."""
    keyed = df.select(
        F.lit(table.name).alias("table_name"),
        F.concat_ws(">", *(table.key or table.columns)).alias("row_key"),
        F.lit(effect).alias("effect"),
    )
    if table.key:
        return keyed.withColumn("row_count", F.lit(1).cast("bigint"))
    return keyed.groupBy(*keyed.columns).agg(F.count("*").alias("row_count"))


def added_since(start_date: date) -> Column:
    """Return whether a row was added on or after `start_date`."""
    return F.col("added") >= timestamp_literal(start_date)


def product_ids(products: DataFrame, name: str) -> list[int]:
    """Collect the ids of products with this exact name; the products table is small and static."""
    return [
        row.id for row in products.filter(F.col("name") == name).select("id").collect()
    ]


def without_products(products: DataFrame, ids: list[int]) -> DataFrame:
    """Remove the given ids from each product's arrays of related products."""
    return products.withColumns(
        {
            name: F.filter(name, lambda ref: ref.isNull() | ~ref.isin(ids))
            for name in PRODUCT_LISTS
        }
    )


def plan_delete_since(
    index: Mapping[Table, DataFrame], start_date: date
) -> RemovalPlan:
    """Plan to delete datasets added since `start_date` and clear their products' cached extents."""
    deleted = _materialize_deleted_datasets(index, added_since(start_date))
    affected_ids = deleted.select(F.col("dataset_type_ref").alias("id")).distinct()
    products = index[PRODUCTS].join(
        affected_ids.withColumn("effect", F.lit(BLANKED)), "id", "left"
    )
    extent_exprs = {
        name: F.when(F.col("effect").isNull(), F.col(name)) for name in EXTENT_COLUMNS
    }
    cache = index[SPATIAL_CACHE].join(
        with_match_flag(deleted.select("id"), "doomed"), "id", "left"
    )
    return {
        DATASETS: _mark(index[DATASETS], added_since(start_date)),
        **_mark_dependents(index, deleted),
        SPATIAL_CACHE: _mark(cache, F.col("doomed")),
        PRODUCTS: products.withColumns(extent_exprs),
    }


def plan_purge(index: Mapping[Table, DataFrame], name: str) -> RemovalPlan:
    """Plan a product purge. Cache rows match on their own product id, not their dataset's."""
    ids = product_ids(index[PRODUCTS], name)
    if not ids:
        raise UnknownNameError(f"there is no product {name!r}")
    matches_product = F.col("dataset_type_ref").isin(ids)
    return {
        DATASETS: _mark(index[DATASETS], matches_product),
        **_mark_dependents(
            index, _materialize_deleted_datasets(index, matches_product)
        ),
        SPATIAL_CACHE: _mark(index[SPATIAL_CACHE], matches_product),
        PRODUCTS: _mark(without_products(index[PRODUCTS], ids), F.col("id").isin(ids)),
    }


def _mark(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn("effect", F.when(condition, DELETED))


def _materialize_deleted_datasets(
    index: Mapping[Table, DataFrame], condition: Column
) -> DataFrame:
    """Materialize the datasets to delete so Spark can broadcast a small set and avoid shuffles."""
    return materialize_if_large(
        index[DATASETS].filter(condition).select("id", "dataset_type_ref")
    )


def _mark_dependents(
    index: Mapping[Table, DataFrame], deleted: DataFrame
) -> dict[Table, DataFrame]:
    return {
        CATALOG: _mark_referencing_rows(index[CATALOG], deleted, "dataset_ref"),
        LINEAGE: _mark_referencing_rows(
            index[LINEAGE], deleted, "dataset_ref", "source_dataset_ref"
        ),
    }


def _mark_referencing_rows(
    df: DataFrame, deleted: DataFrame, *columns: str
) -> DataFrame:
    """Mark rows that reference a deleted dataset in any of the given columns.

    Uses one equi-join per column because a single OR condition would run as a nested loop join.
    """
    joined = df
    for column in columns:
        deleted_ids = with_match_flag(
            deleted.select(F.col("id").alias(column)), f"doomed_{column}"
        )
        joined = salted_join(
            joined, deleted_ids, [column], "left", sampled=df, with_copies=True
        )
    return _mark(joined, F.coalesce(*(f"doomed_{column}" for column in columns)))
