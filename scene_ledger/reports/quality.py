"""Data quality checks for key uniqueness and referential integrity."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.operators.columns import union_all
from scene_ledger.sources import tables
from scene_ledger.sources.constraints import (
    find_missing_references,
    find_duplicate_keys,
)
from scene_ledger.sources.tables import Table

# Expected unique keys, as (table, key columns).
EXPECTED_KEYS = (
    (tables.LEDGER, tables.PROCESSOR_SCENE_KEY),
    (tables.CATALOG, ("uri_scheme", "uri_body")),
    (tables.LINEAGE, ("dataset_ref", "source_dataset_ref")),
    (tables.REPORTS, ("seq",)),
    (tables.REQUESTS, ("request_id",)),
    (tables.TILE_GRID, ("name",)),
)

# Expected foreign keys, as (table, column, referenced table).
EXPECTED_REFERENCES = (
    (tables.LEDGER, "src_product_id", tables.CATALOG),
    (tables.LOG, "job_id", tables.LEDGER),
    (tables.DATASETS, "dataset_type_ref", tables.PRODUCTS),
    (tables.CATALOG, "dataset_ref", tables.DATASETS),
    (tables.LINEAGE, "dataset_ref", tables.DATASETS),
    (tables.LINEAGE, "source_dataset_ref", tables.DATASETS),
    (tables.SPATIAL_CACHE, "id", tables.DATASETS),
)


def key_violations(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Return duplicate `EXPECTED_KEYS` values as strings, loading tables with `read_table`."""
    return union_all(
        find_duplicate_keys(read_table(table), keys).select(
            F.lit(table.name).alias("table_name"),
            F.col(keys[0]).cast("string").alias("key_1"),
            F.concat_ws("", *keys[1:]).alias("key_2"),
            "row_count",
        )
        for table, keys in EXPECTED_KEYS
    )


def dangling_references(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Return unmatched foreign keys in `EXPECTED_REFERENCES`, loading tables with `read_table`."""
    return union_all(
        find_missing_references(read_table(table), column, read_table(target)).select(
            F.lit(f"{table.name}.{column}").alias("source_column"),
            F.col(column).cast("string").alias("missing_value"),
            "row_count",
        )
        for table, column, target in EXPECTED_REFERENCES
    )
