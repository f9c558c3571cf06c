"""Relinking orphaned jobs to scenes that were deleted from the catalog and then reindexed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.jobs.ledger import read_referenced_jobs, require_unique_keys
from scene_ledger.operators.columns import with_match_flag
from scene_ledger.operators.scene_rows import with_scene
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import materialize, materialize_if_large
from scene_ledger.sources.store import Append, Replace, Store, Upsert, Version
from scene_ledger.sources.tables import CATALOG, LEDGER, WORK_CATALOG, Table

RELINKED = "relinked"

# Jobs whose scene was missing from the catalog in the latest run, with the outcome for each.
ORPHANED_JOBS = Table(
    "orphaned_jobs",
    {
        "job_id": "bigint",
        "processor_id": "bigint",
        "old_src_product_id": "bigint",
        "target_id": "bigint",
        "verdict": "string",
        "src_product_id": "bigint",
    },
)

_URI_COLUMNS = ["uri_scheme", "uri_body"]


def relink_jobs(store: Store) -> Version:
    """Relink jobs per `classify_orphaned_jobs` and add their new scenes to the working catalog."""

    def relink(version: Version) -> Version:
        ledger, work_catalog, catalog = map(
            version.read, (LEDGER, WORK_CATALOG, CATALOG)
        )
        draft = version.stage(
            Replace(
                ORPHANED_JOBS, classify_orphaned_jobs(ledger, work_catalog, catalog)
            )
        )
        relinked = draft.read(ORPHANED_JOBS).filter(F.col("verdict") == RELINKED)
        links = relinked.selectExpr("job_id AS id", "src_product_id")
        jobs = (
            read_referenced_jobs(version, relinked)
            .drop("src_product_id")
            .join(links, "id")
        )
        scenes = version.lookup(CATALOG, relinked.selectExpr("target_id AS id"))
        new_scenes = scenes.join(work_catalog.select("id"), "id", "anti")
        draft = draft.stage(Upsert(LEDGER, jobs), Append(WORK_CATALOG, new_scenes))
        require_unique_keys(draft, links)
        return draft

    return store.update(relink)


def classify_orphaned_jobs(
    ledger: DataFrame, work_catalog: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build the `ORPHANED_JOBS` rows. The target is the lowest catalog ID with the scene's URI.

    Jobs are unique per processor and scene. An existing job for the target takes precedence;
    otherwise the orphan with the lowest job ID is relinked.
    """
    orphans = with_scene(ledger, catalog.select("id"), "anti")
    orphan_uris = with_scene(
        orphans, work_catalog.dropna(subset=_URI_COLUMNS), "left"
    ).selectExpr(
        "id AS job_id",
        "processor_id",
        "src_product_id AS old_src_product_id",
        *_URI_COLUMNS
    )
    # Materialize for accurate size statistics, so Spark skips the catalog shuffle if orphans are few.
    orphan_uris = materialize_if_large(orphan_uris)
    matching_scenes = salted_join(
        catalog, orphan_uris.select(*_URI_COLUMNS).distinct(), _URI_COLUMNS, "semi"
    )
    targets = matching_scenes.groupBy(*_URI_COLUMNS).agg(F.min("id").alias("target_id"))
    orphan_targets = materialize(
        salted_join(orphan_uris, targets, _URI_COLUMNS, "left")
    )

    existing_keys = ledger.selectExpr("processor_id", "src_product_id AS target_id")
    candidates = (
        orphan_targets.groupBy(*existing_keys.columns)
        .agg(F.min("job_id").alias("id"))
        .dropna()
    )
    relinkable = with_match_flag(
        candidates.join(existing_keys, existing_keys.columns, "anti").selectExpr(
            "id AS job_id"
        ),
        "moves",
    )
    outcome = (
        F.when(F.isnull("uri_body"), "no_address")
        .when(F.isnull("target_id"), "not_indexed")
        .when(F.isnull("moves"), "conflict")
        .otherwise(RELINKED)
    )
    scene_id = F.when(F.col("moves"), F.col("target_id")).otherwise(
        F.col("old_src_product_id")
    )
    flagged = orphan_targets.join(relinkable, "job_id", "left")
    return ORPHANED_JOBS.conform(
        flagged.withColumns({"verdict": outcome, "src_product_id": scene_id})
    )
