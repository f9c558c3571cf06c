"""Populating the stored working catalog and syncing it with the full catalog."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.plans import work_catalog as plans
from scene_ledger.runtime.scratch import materialize, materialize_if_large
from scene_ledger.sources.store import Append, Replace, Store, Upsert, Version
from scene_ledger.sources.tables import CATALOG, LEDGER, WORK_CATALOG, Table

SEED_REPORT = Table(
    "seed_report",
    {
        "name": "string",
        "location_id": "bigint",
        "uri_body": "string",
        "outcome": "string",
    },
)
DRIFT_REPORT = Table(
    "drift_report",
    {
        "id": "bigint",
        "drift": "string",
        "work_uri": "string",
        "catalog_uri": "string",
        "job_count": "bigint",
    },
)


def fill_by_tiles(store: Store, tiles: Sequence[str], acquired_after: date) -> Version:
    """Insert the tiles' source scenes acquired after the given date, skipping existing IDs."""

    def fill(version: Version) -> Version:
        selected_scenes = plans.select_by_tiles_and_date(
            version.read(CATALOG), tiles, acquired_after
        )
        new_scenes = selected_scenes.join(version.read(WORK_CATALOG), "id", "anti")
        return version.stage(Append(WORK_CATALOG, new_scenes))

    return store.update(fill)


def seed_by_names(store: Store, names: DataFrame | Sequence[str]) -> DataFrame:
    """Insert the first catalog row matching each `name`, and report the outcome per name."""
    if not isinstance(names, DataFrame):
        names = store.spark.createDataFrame([(name,) for name in names], "name string")

    def seed(version: Version) -> Version:
        matches = plans.find_by_names(
            names, version.read(CATALOG), version.read(WORK_CATALOG)
        )
        matches = materialize(matches)
        new_scenes = (
            matches.filter(F.col("outcome") == "inserted").select("hit.*").distinct()
        )
        report = matches.selectExpr(
            "name", "hit.id AS location_id", "hit.uri_body", "outcome"
        )
        return version.stage(
            Append(WORK_CATALOG, new_scenes), Replace(SEED_REPORT, report)
        )

    return store.update(seed).read(SEED_REPORT)


def sync_with_catalog(store: Store) -> DataFrame:
    """Insert missing rows, update changed rows, delete obsolete rows, and report the drift."""

    def sync(version: Version) -> Version:
        drift = plans.find_drift(version.read(WORK_CATALOG), version.read(CATALOG))
        drift = materialize_if_large(drift)
        changes = drift.withColumn("row", F.coalesce("catalog_row", "work_row"))
        return version.stage(
            Upsert(
                WORK_CATALOG,
                changes.select("row.*", "drift"),
                removed=F.col("drift") == "gone",
            ),
            Replace(DRIFT_REPORT, plans.describe_drift(drift, version.read(LEDGER))),
        )

    return store.update(sync).read(DRIFT_REPORT)
