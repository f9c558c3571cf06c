"""Queries that backfill each streaming job from a folder's feeds over several micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scene_ledger.jobs.outcomes import read_applied_reports
from scene_ledger.plans.claims import ANSWERS, NO_CANDIDATE, SERVED
from scene_ledger.plans.routing import POWER_OFF
from scene_ledger.sources.folders import trial_store
from scene_ledger.sources.store import Version
from scene_ledger.sources.tables import LEDGER
from scene_ledger.streaming import catalog, failures, ledger, log
from scene_ledger.streaming.backfill import backfill
from scene_ledger.streaming.runner import StreamJob


def _backfilled(spark: SparkSession, folder: str, job: StreamJob) -> Version:
    store = trial_store(spark, folder)
    return backfill(store, job, *map(store.latest().read, job.feeds))


def stream_step_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return step events appended from the log stream, enriched with processor and worker.

    Late log lines and lines without a timestamp are kept. Lines for unknown jobs are also kept,
    with a null processor and worker.
    """
    return _backfilled(spark, folder, log.STEP_EVENT_STREAM).read(log.STEP_EVENTS)


def stream_outcome_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and total duration per step and outcome in hourly event-time windows.

    A late log line updates its original window, with no limit on lateness.
    """
    return _backfilled(spark, folder, log.OUTCOME_STREAM).read(log.HOURLY_OUTCOMES)


def stream_job_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's run time and latest message, for auto-refreshing dashboard pages.

    Each batch upserts only the jobs it has log lines for, so a refresh never scans the log.
    """
    return log.job_progress(_backfilled(spark, folder, log.PROGRESS_STREAM))


def stream_worker_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp and job of each worker's latest log line, to detect dead workers.

    Late log lines are counted but never move the last-seen timestamp backward.
    """
    return log.get_workers_last_seen(_backfilled(spark, folder, log.WORKER_STREAM))


def stream_cloud_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and latest cloud cover per tile, updated as skip messages arrive.

    This gives early warning of which tiles a campaign is skipping because of cloud cover.
    """
    return log.get_cloud_skips_by_tile(_backfilled(spark, folder, log.CLOUD_STREAM))


def stream_unreported_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return all failed steps, flagging those not followed by a failure report within a minute.

    These jobs would otherwise stay in the running state undetected. A late report clears the flag.
    """
    return failures.get_unreported_failures(
        _backfilled(spark, folder, failures.FAILURE_STREAM)
    )


def stream_catalog_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest indexed source scenes into the working catalog and return the backlog per tile.

    This replaces populating the working catalog manually. Existing rows are never updated.
    """
    return _backfilled(spark, folder, catalog.INTAKE_STREAM).read(catalog.TILE_BACKLOG)


def stream_apply_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the report stream and return the ledger with the report that ended each job.

    Each job's first valid report is chosen by arrival order rather than event time, so the result
    does not depend on batch boundaries.
    """
    version = _backfilled(spark, folder, ledger.REPORT_STREAM)
    applied = read_applied_reports(version).selectExpr(
        "job_id AS id", "seq AS applied_seq"
    )
    result_cols = ("id", "status", "dst_path", "err_msg", "finished_time", "updated_at")
    return version.read(LEDGER).select(*result_cols).join(applied, "id", "left")


def stream_claim_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each worker's scene request: the next unclaimed scene, if any.

    Requests are served exactly once, in arrival order, and their jobs are written to the ledger in
    the same commit.
    """
    responses = _backfilled(spark, folder, ledger.CLAIM_STREAM).read(ANSWERS)
    valid_responses = responses.filter(
        F.col("outcome").isin(SERVED, NO_CANDIDATE, POWER_OFF)
    )
    return valid_responses.select("request_id", "worker_id", "job_id", "src_product_id")
