"""Queries for initializing the job store, dispatching jobs and applying job reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scene_ledger.jobs import dispatch, load, outcomes, power, release, relink
from scene_ledger.operators.columns import union_all
from scene_ledger.plans import queue
from scene_ledger.plans.claims import ANSWERS, NO_CANDIDATE, SERVED
from scene_ledger.queries import defaults
from scene_ledger.sources.folders import (
    read_table,
    read_tables,
    scratch_store,
    trial_store,
)
from scene_ledger.sources.settings import describe_settings, enabled_processor_ids
from scene_ledger.sources.store import Replace, Store, Version
from scene_ledger.sources.tables import (
    LEDGER,
    REPORTS,
    REQUESTS,
    SETTINGS,
    WORK_CATALOG,
    Table,
)


def _trial_store_with_feed(
    spark: SparkSession, folder: str, feed: Table
) -> tuple[Store, DataFrame]:
    store = trial_store(spark, folder)
    return store, store.latest().read(feed)


def _read_served_responses(version: Version) -> DataFrame:
    return version.read(ANSWERS).filter(F.col("outcome") == SERVED)


def load_job_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new job store and return the loaded and quarantined row counts per table.

    Locations without a URI, jobs without a scene and log lines without a job are quarantined. A
    schema mismatch or key violation fails the entire load.
    """
    return load.load_job_store(scratch_store(spark), folder)


def switch_power(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored settings initially, after a shutdown and after the next startup.

    Turning the power off drains the fleet before maintenance. `claims_open` shows whether new
    scenes can be claimed in each phase.
    """
    store = scratch_store(spark)
    settings = read_table(spark, folder, SETTINGS)
    versions_by_phase = {
        "initial": store.update(
            lambda version: version.stage(Replace(SETTINGS, settings))
        ),
        "shutdown": power.shut_down(store),
        "startup": power.start_up(store),
    }
    return union_all(
        describe_settings(version.read(SETTINGS)).select(
            F.lit(phase).alias("phase"), "*"
        )
        for phase, version in versions_by_phase.items()
    )


def unprocessed_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Return unclaimed source scenes, numbered in dispatch order.

    Scenes are ordered by tile, acquisition time (descending) and id. A scene is excluded from the
    queue once it has a job, regardless of processor or status.
    """
    return queue.numbered_queue(*read_tables(spark, folder, WORK_CATALOG, LEDGER))


def next_candidates(
    spark: SparkSession, folder: str, listing: str = queue.DEFAULT_LISTING
) -> DataFrame:
    """Preview the first five queued scenes for each pattern that workers request.

    `candidate_count` shows how much work remains for the pattern. Nothing is claimed, so a scene
    can appear under multiple patterns.
    """
    tables = read_tables(spark, folder, REQUESTS, WORK_CATALOG, LEDGER)
    return queue.next_candidates(*tables, listing=listing)


def backlog_by_processor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source scenes that each enabled processor has no job for.

    The queue excludes a scene once any processor claims it, so `taken_by_others` flags scenes that
    would never be dispatched to this processor.
    """
    work_catalog, ledger, settings = read_tables(
        spark, folder, WORK_CATALOG, LEDGER, SETTINGS
    )
    return queue.backlog_by_processor(
        work_catalog, ledger, enabled_processor_ids(settings)
    )


def route_job_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate job requests and return the verdict and delivery count for each.

    A request is either `accepted` or rejected with the first applicable reason: `incomplete`,
    `invalid_action`, `missing_processor`, `unknown_listing` or `power_off`.
    """
    version = dispatch.store_routed_requests(
        *_trial_store_with_feed(spark, folder, REQUESTS)
    )
    routed = union_all(
        map(version.read, (dispatch.ACCEPTED_REQUESTS, dispatch.REJECTED_REQUESTS))
    )
    return routed.select("request_id", "action", "deliveries", "verdict")


def claim_process_jobs(
    spark: SparkSession, folder: str, pattern: str = queue.DEFAULT_PATTERN
) -> DataFrame:
    """Claim scenes for requests with the given URI pattern and return the new jobs.

    The earliest request gets the first queued scene, and job ids continue from the ledger's last
    id. Requests are omitted if the queue is empty or the power is off.
    """
    version = dispatch.claim_scenes(
        *_trial_store_with_feed(spark, folder, REQUESTS), pattern
    )
    return _read_served_responses(version).selectExpr(
        "job_id",
        "request_id",
        "processor_id",
        "worker_id",
        "src_product_id",
        "src_uri",
        "ts AS start_time",
    )


def claim_jobs_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Serve all patterns in one batch and return each process request's assigned scene, if any.

    Overlapping patterns share one queue. No scene is assigned twice or skipped over and left
    unclaimed, and a request goes unserved only if no matching scene remains.
    """
    version = dispatch.claim_scenes(
        *_trial_store_with_feed(spark, folder, REQUESTS), pattern=None
    )
    responses = version.read(ANSWERS).filter(
        F.col("outcome").isin(SERVED, NO_CANDIDATE)
    )
    return responses.select("request_id", "pattern", "src_product_id")


def claim_retry_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Assign failed jobs to retry requests and return each assignment with its log message.

    Each processor retries its own jobs, starting with the fewest attempts, so that a repeatedly
    failing job does not block the rest.
    """
    return _read_served_responses(
        dispatch.claim_retries(*_trial_store_with_feed(spark, folder, REQUESTS))
    ).selectExpr(
        "job_id",
        "request_id",
        "processor_id",
        "worker_id",
        "attempts",
        "ts AS updated_at",
        "src_uri",
        "log_message",
    )


def claim_update_jobs(
    spark: SparkSession,
    folder: str,
    old_processor_id: int = 1,
    new_processor_id: int = 2,
) -> DataFrame:
    """Reassign jobs to a new processor and return the ledger with each reassignment's request id.

    Used to reprocess scenes with a newer version. A reassigned job keeps its id and previous output
    and restarts at attempt 1. Scenes that already have a job for the new processor are unaffected.
    """
    store, requests = _trial_store_with_feed(spark, folder, REQUESTS)
    version = dispatch.claim_reassignments(
        store, requests, "update", old_processor_id, new_processor_id
    )
    reassignments = _read_served_responses(version).selectExpr(
        "job_id AS id", "request_id"
    )
    jobs = version.read(LEDGER).drop("start_time", "finished_time", "err_msg")
    return jobs.join(reassignments, "id", "left")


def claim_delete_jobs(
    spark: SparkSession,
    folder: str,
    old_processor_id: int = 2,
    new_processor_id: int = 3,
) -> DataFrame:
    """Assign a retired processor's jobs to delete requests and return the assignments.

    `old_product_uri` is the output to delete. The job runs under the deleting processor and is
    removed from the ledger when its worker reports it as finished.
    """
    store, requests = _trial_store_with_feed(spark, folder, REQUESTS)
    version = dispatch.claim_reassignments(
        store, requests, "delete", old_processor_id, new_processor_id
    )
    return _read_served_responses(version).select(
        "job_id",
        "request_id",
        "worker_id",
        "old_status",
        "src_uri",
        "old_src_uri",
        "old_product_uri",
    )


def serve_job_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Serve all four request actions in one batch and return the response to each request.

    `outcome` is `served`, `no_candidate` or the rejection reason. No job is assigned twice:
    retries take precedence over updates and deletes.
    """
    return dispatch.serve_requests(
        *_trial_store_with_feed(spark, folder, REQUESTS)
    ).read(ANSWERS)


def apply_job_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the earliest valid report for each running job and return the updated ledger.

    Only the processor running a job may end it. Finished jobs record their output, failed or
    skipped jobs record the reason, and finished delete jobs are removed.
    """
    return outcomes.apply_reports(*_trial_store_with_feed(spark, folder, REPORTS)).read(
        LEDGER
    )


def rejected_job_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports that would be rejected, to help identify misbehaving workers.

    `reason` is the first that applies of `incomplete`, `invalid_status`, `unknown_job`,
    `wrong_processor`, `not_running` and `superseded`. Superseded reports include `winning_seq`.
    """
    return outcomes.audit_reports(*_trial_store_with_feed(spark, folder, REPORTS)).drop(
        "message", "dst_path"
    )


def relink_reindexed_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Relink orphaned jobs to their reindexed scenes and return the result for each job.

    A deleted and reindexed scene gets a new id, so its jobs disappear from the dashboard and it
    would be processed twice. Its URI, still in the working catalog, is used to look up the new id.
    `verdict` is `relinked`, or the first that applies of `no_address`, `not_indexed`, `conflict`.
    """
    return relink.relink_jobs(trial_store(spark, folder)).read(relink.ORPHANED_JOBS)


def release_stale_jobs(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Mark stale jobs as failed and return their updated ledger rows.

    Applies to jobs in `stale_running_jobs` with no pending report. Failing them allows a retry;
    left running, they would block their scenes indefinitely.
    """
    version = release.release_stale_jobs(
        *_trial_store_with_feed(spark, folder, REPORTS), now
    )
    released = version.read(release.RELEASED_JOBS).select("job_id", "last_activity")
    state_cols = (
        "processor_id",
        "worker_id",
        "status",
        "attempts",
        "finished_time",
        "err_msg",
    )
    return (
        version.read(LEDGER)
        .selectExpr("id AS job_id", *state_cols)
        .join(released, "job_id")
    )
