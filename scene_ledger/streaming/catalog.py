"""Ingest newly indexed source scenes into the working catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.scenes import is_source_scene
from scene_ledger.jobs.inserts import filter_new_rows, deduplicate_by_key
from scene_ledger.operators.columns import with_match_flag, union_all
from scene_ledger.operators.scene_rows import with_tile_and_time
from scene_ledger.runtime.scratch import materialize
from scene_ledger.sources.store import Append, Replace, Version
from scene_ledger.sources.tables import CATALOG, LEDGER, WORK_CATALOG, Table
from scene_ledger.streaming.runner import StreamJob

TILE_BACKLOG = Table(
    "tile_backlog",
    {
        "tile": "string",
        "scene_count": "bigint",
        "inserted_count": "bigint",
        "backlog": "bigint",
        "newest_acquired": "timestamp_ntz",
    },
    key=("tile",),
)

_BACKLOG_STATE_MARKER = "tile_backlog:state"


def _filter_source_scenes(rows: DataFrame) -> DataFrame:
    return rows.filter(is_source_scene("uri_body"))


def _compute_backlog_deltas(
    scenes: DataFrame, jobs: DataFrame, inserted: bool
) -> DataFrame:
    """Return each scene's contribution to its tile's backlog aggregates."""
    claimed_ids = with_match_flag(
        jobs.selectExpr("src_product_id AS id").distinct(), "taken"
    )
    return with_tile_and_time(scenes.join(claimed_ids, "id", "left")).select(
        "tile",
        F.lit(1).alias("scene_count"),
        F.lit(int(inserted)).alias("inserted_count"),
        F.col("taken").isNull().cast("int").alias("backlog"),
        F.col("acquired").alias("newest_acquired"),
    )


def _stage_intake(version: Version, scenes: DataFrame) -> Version:
    """Append new scenes and update the counts, recomputing only if their source tables changed."""
    new_scenes = materialize(
        filter_new_rows(version, WORK_CATALOG, deduplicate_by_key(WORK_CATALOG, scenes))
    )
    base_counts = version.read(TILE_BACKLOG)
    if version.marks.get(_BACKLOG_STATE_MARKER) != version.fingerprint(
        WORK_CATALOG, LEDGER
    ):
        existing_scenes = _filter_source_scenes(version.read(WORK_CATALOG))
        recomputed = _compute_backlog_deltas(
            existing_scenes, version.read(LEDGER), inserted=False
        )
        base_counts = union_all(
            [recomputed, base_counts.select("tile", "inserted_count")]
        )
    matching_jobs = version.lookup(
        LEDGER, new_scenes.selectExpr("id AS src_product_id")
    )
    sums = (
        F.sum(name).alias(name) for name in ("scene_count", "inserted_count", "backlog")
    )
    tile_backlog = (
        union_all(
            [
                base_counts,
                _compute_backlog_deltas(new_scenes, matching_jobs, inserted=True),
            ]
        )
        .groupBy("tile")
        .agg(*sums, F.max("newest_acquired").alias("newest_acquired"))
        .dropna(subset="scene_count")
    )
    draft = version.stage(
        Append(WORK_CATALOG, new_scenes), Replace(TILE_BACKLOG, tile_backlog)
    )
    return draft.mark(_BACKLOG_STATE_MARKER, draft.fingerprint(WORK_CATALOG, LEDGER))


INTAKE_STREAM = StreamJob(
    "catalog_intake", [CATALOG], _stage_intake, _filter_source_scenes
)
