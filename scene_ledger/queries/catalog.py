"""Queries for the scene catalog and the working catalog."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scene_ledger.functions.geometry import Box
from scene_ledger.jobs import index, work_catalog
from scene_ledger.operators.columns import with_match_flag
from scene_ledger.plans import work_catalog as work_plans
from scene_ledger.queries import defaults
from scene_ledger.reports import catalog
from scene_ledger.sources.folders import read_table, read_tables, trial_store
from scene_ledger.sources.settings import wanted_scenes
from scene_ledger.sources.tables import (
    CATALOG,
    LEDGER,
    SETTINGS,
    TILE_GRID,
    WORK_CATALOG,
)
from scene_ledger.sources.tile_file import get_tile_bounding_boxes


def enrich_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog with URIs parsed into scene columns, partitioned by processing level.

    Readers filtering by level, tile or time can then skip files instead of parsing URIs. Fields
    that cannot be parsed are null, and the row is kept.
    """
    return index.store_enriched_catalog(trial_store(spark, folder)).read(
        index.ENRICHED_CATALOG
    )


def scene_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog row's full URI, download folder, page heading and short label.

    The catalog points to metadata files, but workers and users need the adjacent product folder.
    """
    return catalog.scene_paths(read_table(spark, folder, CATALOG))


def scenes_in_area(
    spark: SparkSession, folder: str, area: Box = defaults.FOCUS_AREA
) -> DataFrame:
    """Return the source scenes whose tile intersects an area of interest.

    This avoids listing tiles manually. Tiles are approximated by their bounding boxes, and `inside`
    flags boxes fully contained in the area. Tiles without a parseable geometry never match.
    """
    scenes, grid = read_tables(spark, folder, CATALOG, TILE_GRID)
    return catalog.scenes_in_area(scenes, get_tile_bounding_boxes(grid), area)


def tile_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count scenes by processing state for each tile and month.

    Each scene is counted once, under its highest-priority job state: finished, running, skipped,
    stopped or unprocessed. `in_work` counts the scenes in the working catalog.
    """
    return catalog.tile_progress(
        *read_tables(spark, folder, CATALOG, WORK_CATALOG, LEDGER)
    )


def acquisition_gaps(spark: SparkSession, folder: str, max_days: int = 10) -> DataFrame:
    """Find gaps in each tile's output time series.

    A gap is an interval longer than `max_days` between consecutive acquisition dates with a
    finished job. `scenes_inside` shows whether the catalog has scenes to backfill it.
    """
    return catalog.acquisition_gaps(
        *read_tables(spark, folder, CATALOG, LEDGER), max_days
    )


def fill_work_catalog(
    spark: SparkSession,
    folder: str,
    tiles: Sequence[str] = defaults.FOCUS_TILES,
    after: date = defaults.SEASON_START,
) -> DataFrame:
    """Return the working catalog after inserting recent scenes for `tiles`, flagging new rows.

    This is the first step of a processing campaign. Tile matching is case-insensitive, `after` is
    exclusive, and rows with existing ids are left unchanged.
    """
    store = trial_store(spark, folder)
    existing_ids = with_match_flag(
        store.latest().read(WORK_CATALOG).select("id"), "known"
    )
    updated = work_catalog.fill_by_tiles(store, tiles, after).read(WORK_CATALOG)
    is_inserted = F.col("known").isNull().alias("inserted")
    return updated.join(existing_ids, "id", "left").select(
        *WORK_CATALOG.columns, is_inserted
    )


def seed_work_catalog_by_names(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the working catalog from the `wanted_scenes` setting and return each name's outcome.

    Each name is a wildcard pattern that selects the matching catalog row with the lowest id. Its
    `outcome` is `inserted`, `present` or `not_found`, so mistyped names are not silently ignored.
    """
    store = trial_store(spark, folder)
    return work_catalog.seed_by_names(
        store, wanted_scenes(store.latest().read(SETTINGS))
    )


def resolve_scene_names(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each scene name from the working catalog in the full catalog.

    Reindexing a scene assigns a new id, leaving its name as the only join key. If several rows
    match, the lowest id is returned; `in_work` shows whether that id is in the working catalog.
    """
    return work_plans.resolve_scene_names(
        *read_tables(spark, folder, WORK_CATALOG, CATALOG)
    )


def work_catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that syncing the working catalog would insert, update or delete.

    `drift` is `missing` (a source scene not yet in the working catalog), `changed` or `gone`.
    `job_count` is the number of jobs referencing the row.
    """
    return work_catalog.sync_with_catalog(trial_store(spark, folder))
