"""Access to a data folder: either a store or a plain folder of `TABLE.parquet` inputs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scene_ledger.runtime.scratch import new_scratch_path
from scene_ledger.sources.formats import PARQUET, file_type
from scene_ledger.sources.store import Store, Version
from scene_ledger.sources.stored_table import TableFiles
from scene_ledger.sources.tables import INPUT_TABLES, Table


def input_path(folder: str, table: Table, file_format: str = PARQUET) -> str:
    """Return a table's path in a plain folder. The path may be a file or a directory."""
    return f"{folder}/{table.name}.{file_type(file_format)}"


def open_folder(spark: SparkSession, folder: str) -> Version:
    """Return a store's latest version, or a plain folder's tables wrapped in a `Version`."""
    latest = Store(spark, folder).latest()
    if latest.number:
        return latest
    paths = {table.name: input_path(latest.root, table) for table in INPUT_TABLES}
    return replace(
        latest, tables={name: TableFiles({path: None}) for name, path in paths.items()}
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a consistent snapshot of a data folder."""
    snapshot = open_folder(spark, folder)
    return [snapshot.read(table) for table in tables]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from a data folder."""
    return open_folder(spark, folder).read(table)


def scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch folder."""
    return Store(spark, new_scratch_path(spark, "store"))


def trial_store(spark: SparkSession, folder: str) -> Store:
    """Create a scratch store seeded with a folder's input tables, for a dry run of a job.

    This is a shallow clone: the first version references the source files without copying them.
    """
    source = open_folder(spark, folder)
    store = scratch_store(spark)
    loaded_tables = (table for table in INPUT_TABLES if table.name in source.tables)
    inputs = {table.name: source.files(table) for table in loaded_tables}
    store.commit(replace(store.latest(), tables=inputs))
    return store
