"""Releasing stale jobs whose workers have stopped responding."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.times import timestamp_literal
from scene_ledger.jobs.outcomes import stage_job_completions
from scene_ledger.reports.fleet import HOUR, stale_running_jobs
from scene_ledger.sources.store import Append, Store, Version
from scene_ledger.sources.tables import LEDGER, LOG, Table

RELEASED_JOBS = Table(
    "released_jobs",
    {
        "job_id": "bigint",
        "processor_id": "bigint",
        "worker_id": "string",
        "last_activity": "timestamp_ntz",
        "ts": "timestamp_ntz",
        "message": "string",
    },
)


def release_stale_jobs(
    store: Store, pending_reports: DataFrame, now: datetime, timeout: timedelta = HOUR
) -> Version:
    """Mark running jobs as failed after an inactivity timeout, so that they can be retried.

    Jobs otherwise end only on a report, so a crashed worker's scene would stay claimed forever.
    Each release is logged like a reported failure and recorded in `released_jobs`.

    Args:
        pending_reports: Reports that have not been applied yet. Their jobs are not released.
    """

    def release(version: Version) -> Version:
        ledger = version.read(LEDGER)
        log = version.read(LOG)
        stale_jobs = stale_running_jobs(ledger, log, pending_reports, now, timeout)
        message = F.format_string(
            "Released after %d seconds of silence", "silent_seconds"
        )
        released_jobs = stale_jobs.filter("NOT report_waiting").withColumns(
            {"ts": timestamp_literal(now), "message": message}
        )
        draft = version.stage(Append(RELEASED_JOBS, released_jobs))
        if draft is version:
            return version
        failure_columns = {"status": F.lit("failed"), "dst_path": F.lit(None)}
        return stage_job_completions(
            draft, draft.last_appended(RELEASED_JOBS).withColumns(failure_columns)
        )

    return store.update(release)
