"""Continuously process workers' job requests and outcome reports.

Events are applied in arrival order rather than event-time order, so results do not depend on
batch boundaries.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.jobs.dispatch import stage_responses
from scene_ledger.jobs.outcomes import read_last_applied_reports, stage_reports
from scene_ledger.jobs.publish import STATUS_PAGE
from scene_ledger.operators.columns import with_match_flag, union_all
from scene_ledger.plans.claims import Policy
from scene_ledger.plans.outcomes import BY_ARRIVAL
from scene_ledger.plans.queue import DEFAULT_LISTING, DEFAULT_PATTERN, default_listing
from scene_ledger.plans.routing import select_requests
from scene_ledger.reports.dashboard import status_summary, sum_status_counts
from scene_ledger.runtime.scratch import materialize
from scene_ledger.runtime.sizes import is_small
from scene_ledger.sources.store import Replace, Store, Upsert, Version
from scene_ledger.sources.tables import LEDGER, REPORTS, REQUESTS, WORK_CATALOG, Table
from scene_ledger.streaming.runner import StreamJob

STATUS_COUNTS = replace(STATUS_PAGE, name="status_counts")

# The default listing as of the version recorded in `_QUEUE_VERSION_MARKER`. The queue is ordered
# by tile, so the scenes claimed by a batch fall in the blocks of only a few grid zones.
FREE_SCENES = Table(
    "free_scenes",
    {
        "id": "bigint",
        "uri_body": "string",
        "rank": "struct<no_tile:boolean,tile:string,no_time:boolean,age:bigint>",
        "zone": "int",
    },
    key=("id",),
    required=("id",),
    block_by="zone",
    block_size=1,
    sort_by=("id",),
)

_COUNTS_STATE_MARKER = "status_counts:state"
_QUEUE_VERSION_MARKER = "free_scenes:version"
_FIFO_POLICY = Policy(order=("request_id",))


def _stage_reports(version: Version, reports: DataFrame) -> Version:
    """Apply reports and adjust the status counts for the jobs that ended.

    The counts are fully recomputed if the ledger is small or another writer has changed it.
    """
    draft = stage_reports(version, reports, BY_ARRIVAL)
    counts_in_sync = version.marks.get(_COUNTS_STATE_MARKER) == version.fingerprint(
        LEDGER
    )
    if counts_in_sync and draft is version:
        return version
    ledger = draft.read(LEDGER)
    should_recompute = not counts_in_sync or is_small(ledger)
    counts = (
        status_summary(ledger) if should_recompute else _adjust_status_counts(draft)
    )
    draft = draft.stage(Replace(STATUS_COUNTS, counts))
    return draft.mark(_COUNTS_STATE_MARKER, draft.fingerprint(LEDGER))


def _adjust_status_counts(draft: Version) -> DataFrame:
    ended_job_ids = read_last_applied_reports(draft).selectExpr("job_id AS id")
    decrements = ended_job_ids.selectExpr("'running' AS status", "-1 AS job_count")
    increments = draft.lookup(LEDGER, ended_job_ids).selectExpr(
        "status", "1 AS job_count"
    )
    return sum_status_counts(
        union_all([draft.read(STATUS_COUNTS), decrements, increments])
    )


def _stage_requests(version: Version, requests: DataFrame) -> Version:
    """Serve requests from the stored queue to avoid joining or parsing large tables per batch."""
    refreshed = _refresh_queue(version)
    listings = {
        DEFAULT_LISTING: lambda work_catalog, ledger: refreshed.read(FREE_SCENES)
    }
    return stage_responses(
        refreshed, requests, replace(_FIFO_POLICY, listings=listings)
    )


def _refresh_queue(version: Version) -> Version:
    """Update the queue with all ledger and working catalog changes since its last refresh.

    Folders are immutable, so every change appears in a folder unique to one of the two versions.
    """
    queue_version = version.marks.get(_QUEUE_VERSION_MARKER)
    store = Store(version.spark, version.root)
    base = (
        store.version(queue_version)
        if queue_version
        else Version(version.spark, version.root)
    )

    def diff_ids(
        left: Version, right: Version, table: Table, *columns: str
    ) -> DataFrame:
        left_df = left.beyond(right, table)
        right_df = right.beyond(left, table)
        return (
            left_df.selectExpr(*columns)
            .subtract(right_df.selectExpr(*columns))
            .select("id")
        )

    ledger_spec = (LEDGER, "src_product_id AS id")
    catalog_spec = (WORK_CATALOG, "id", "uri_body")
    stale_ids = diff_ids(version, base, *ledger_spec).union(
        diff_ids(base, version, *catalog_spec)
    )
    candidate_ids = materialize(
        diff_ids(base, version, *ledger_spec).union(
            diff_ids(version, base, *catalog_spec)
        )
    )
    jobs = version.lookup(LEDGER, candidate_ids.toDF("src_product_id"))
    unclaimed = default_listing(version.lookup(WORK_CATALOG, candidate_ids), jobs)
    upserts = FREE_SCENES.conform(
        unclaimed.withColumn("zone", F.hash(F.substring("tile", 1, 2)))
    )
    changes = union_all(
        [upserts, with_match_flag(version.lookup(FREE_SCENES, stale_ids), "leaving")]
    )
    draft = version.stage(Upsert(FREE_SCENES, changes, removed=F.isnotnull("leaving")))
    return draft.mark(_QUEUE_VERSION_MARKER, version.number)


def _filter_default_claims(requests: DataFrame) -> DataFrame:
    return select_requests(requests, "process", DEFAULT_PATTERN)


REPORT_STREAM = StreamJob("apply_reports", [REPORTS], _stage_reports)
CLAIM_STREAM = StreamJob(
    "claim_jobs", [REQUESTS], _stage_requests, _filter_default_claims
)

# Handles all actions and patterns. When two lanes overlap, batch boundaries do affect which one
# is assigned a job.
REQUEST_STREAM = StreamJob("serve_requests", [REQUESTS], _stage_requests)
