"""Initial load of a store from a folder of input tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.errors import InputError
from scene_ledger.jobs.quarantine import QUARANTINE, filter_valid, to_quarantine_rows
from scene_ledger.operators.columns import summarize_row_counts, union_all
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime import files
from scene_ledger.runtime.scratch import materialize_if_large
from scene_ledger.runtime.threads import run_concurrently
from scene_ledger.sources import tables
from scene_ledger.sources.constraints import (
    find_missing_references,
    require_no_violations,
    table_violations,
)
from scene_ledger.sources.folders import input_path
from scene_ledger.sources.formats import PARQUET, read_validated
from scene_ledger.sources.store import Append, Replace, Store, Version
from scene_ledger.sources.tables import (
    CATALOG,
    LEDGER,
    LOG,
    SETTINGS,
    WORK_CATALOG,
    Table,
)
from scene_ledger.sources.tile_file import read_tile_file

JOB_TABLES = (CATALOG, WORK_CATALOG, LEDGER, LOG, SETTINGS)
DATASET_TABLES = (
    tables.DATASETS,
    tables.LINEAGE,
    tables.SPATIAL_CACHE,
    tables.PRODUCTS,
    tables.TILE_GRID,
)

LOAD_SUMMARY = Table(
    "load_summary",
    {
        "table_name": "string",
        "rows_read": "bigint",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
    },
)

_LOADED_FROM = "loaded_from"


def load_job_store(
    store: Store, folder: str, with_datasets: bool = False, file_format: str = PARQUET
) -> DataFrame:
    """Validate a folder's tables, commit them as the store's first version, and return row counts.

    A schema mismatch, key violation or missing required value fails the load. Locations without a
    URI, jobs with an unknown scene and log lines with an unknown job are quarantined instead.
    Reloading the same folder is a no-op, even if the store has newer versions.

    Args:
        with_datasets: Also load the tables that deletes, purges and lineage reports need.
    """
    folder = files.absolute(store.spark, folder)
    input_tables = (*JOB_TABLES, *DATASET_TABLES) if with_datasets else JOB_TABLES

    def read(table: Table) -> DataFrame:
        return read_validated(
            store.spark, input_path(folder, table, file_format), table, file_format
        )

    def load(version: Version) -> Version:
        if not version.number:
            inputs = run_concurrently(
                store.spark, (partial(read, table) for table in input_tables)
            )
            return _stage_load(version, dict(zip(input_tables, inputs))).mark(
                _LOADED_FROM, folder
            )
        has_all_tables = all(table.name in version.tables for table in input_tables)
        if version.marks.get(_LOADED_FROM) != folder or not has_all_tables:
            raise InputError(
                f"{store.root} already holds other data; load into a new store"
            )
        return version

    return store.update(load).read(LOAD_SUMMARY)


def load_tile_file(store: Store, path: str) -> Version:
    """Overwrite the store's tile grid with the entries of a tile file."""

    def load(version: Version) -> Version:
        return version.stage(
            Replace(tables.TILE_GRID, read_tile_file(store.spark, path))
        )

    return store.update(load)


def _stage_load(version: Version, inputs: dict[Table, DataFrame]) -> Version:
    require_no_violations(
        *(table_violations(df, table) for table, df in inputs.items())
    )
    validated = _validate_inputs(inputs)
    accepted = inputs | {table: filter_valid(df) for table, df in validated.items()}
    draft = version.stage(
        *(Replace(table, df) for table, df in accepted.items()),
        Append(
            QUARANTINE,
            union_all(to_quarantine_rows(table, df) for table, df in validated.items()),
        ),
    )
    return draft.stage(Replace(LOAD_SUMMARY, _summarize_load(inputs, draft)))


def _validate_inputs(inputs: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Flag invalid rows, checking foreign keys against raw inputs so rejections do not cascade."""
    missing_uri_reason = F.when(
        F.col("uri_scheme").isNull() | F.col("uri_body").isNull(), "no_address"
    )
    return {
        CATALOG: inputs[CATALOG].withColumn("reason", missing_uri_reason),
        WORK_CATALOG: inputs[WORK_CATALOG].withColumn("reason", missing_uri_reason),
        LEDGER: _check_foreign_key(
            inputs[LEDGER], "src_product_id", inputs[CATALOG], "unknown_scene"
        ),
        LOG: _check_foreign_key(inputs[LOG], "job_id", inputs[LEDGER], "unknown_job"),
    }


def _check_foreign_key(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, reason: str
) -> DataFrame:
    """Flag orphaned rows. Missing keys are usually few, so Spark can broadcast them in the join."""
    missing_keys = materialize_if_large(
        find_missing_references(df, foreign_key, parent_df).select(foreign_key)
    )
    return salted_join(
        df, missing_keys.withColumn("reason", F.lit(reason)), [foreign_key], "left"
    )


def _summarize_load(inputs: Mapping[Table, DataFrame], draft: Version) -> DataFrame:
    return summarize_row_counts(
        "table_name",
        rows_read={table.name: df for table, df in inputs.items()},
        rows_loaded={table.name: draft.read(table) for table in inputs},
        rows_rejected={
            table.name: draft.read(QUARANTINE).filter(F.col("table_name") == table.name)
            for table in inputs
        },
    )
