"""Archive the log lines of old, closed jobs to keep the log table small."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.times import timestamp_literal
from scene_ledger.operators.columns import with_match_flag
from scene_ledger.operators.skew import salted_join
from scene_ledger.reports.logs import logs_for_job
from scene_ledger.runtime.scratch import materialize_counted
from scene_ledger.sources.store import SplitOff, Store, Upsert, Version
from scene_ledger.sources.tables import LEDGER, LOG, Table

ARCHIVED_LOG = replace(LOG, name="archived_log", sequence=None)

# Per-job summary of archived log lines, used by run-time reports.
ARCHIVED_JOBS = Table(
    "archived_jobs",
    {
        "job_id": "bigint",
        "line_count": "bigint",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
    },
    key=("job_id",),
    required=("job_id",),
    block_by="job_id",
)


def archive_log(store: Store, cutoff: date) -> Version:
    """Archive the logs of jobs from `find_closed_jobs`, recording line counts and time ranges."""

    def stage_archive(version: Version) -> Version:
        log = version.read(LOG)
        closed_jobs, job_count = materialize_counted(
            find_closed_jobs(log, version.read(LEDGER), cutoff)
        )
        if not job_count:
            return version
        flagged_log = salted_join(
            log,
            with_match_flag(closed_jobs.select("job_id"), "closed"),
            ["job_id"],
            "left",
        )
        return version.stage(
            SplitOff(LOG, flagged_log, F.col("closed"), ARCHIVED_LOG),
            Upsert(ARCHIVED_JOBS, closed_jobs, merge=_aggregate_by_job),
        )

    return store.update(stage_archive)


def find_closed_jobs(log: DataFrame, ledger: DataFrame, cutoff: date) -> DataFrame:
    """Find closed jobs that have no log lines at or after the cutoff.

    A job is closed if it finished or was skipped before the cutoff, or is missing from the ledger.
    Failed and canceled jobs are excluded because their logs are needed for troubleshooting.
    """
    cutoff_ts = timestamp_literal(cutoff)
    is_closed = F.col("status").isin("finished", "skipped") & (
        F.col("updated_at") < cutoff_ts
    )
    lines = log.selectExpr(
        "job_id", "1 AS line_count", "ts AS first_ts", "ts AS last_ts"
    )
    inactive_jobs = _aggregate_by_job(lines).filter(
        F.isnull("last_ts") | (F.col("last_ts") < cutoff_ts)
    )
    return inactive_jobs.join(
        ledger.filter(~is_closed).selectExpr("id AS job_id"), "job_id", "anti"
    )


def read_full_job_log(version: Version, job_id: int) -> DataFrame:
    """Read a job's log page, including both live and archived lines."""
    return logs_for_job(version.read(LOG).union(version.read(ARCHIVED_LOG)), job_id)


def read_log_timestamps(version: Version) -> DataFrame:
    """Read `job_id` and `ts` for all live lines and each archived job's first and last line.

    Run-time and liveness reports use this in place of the log, so they never scan the archive.
    """
    live_timestamps = version.read(LOG).select("job_id", "ts")
    if not version.files(ARCHIVED_JOBS).parts:
        return live_timestamps
    boundary_ts = F.explode(F.array("first_ts", "last_ts"))
    return live_timestamps.union(
        version.read(ARCHIVED_JOBS).select("job_id", boundary_ts)
    )


def summarize_log_storage(version: Version) -> DataFrame:
    """Return live and archived line counts, total message size and time range per job."""
    lines = version.read(LOG).unionByName(
        with_match_flag(version.read(ARCHIVED_LOG), "archived"), True
    )
    return lines.groupBy("job_id").agg(
        F.count_if(F.isnull("archived")).alias("live_lines"),
        F.count("archived").alias("archived_lines"),
        F.sum(F.octet_length("message")).alias("message_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _aggregate_by_job(spans: DataFrame) -> DataFrame:
    agg_exprs = F.sum("line_count"), F.min("first_ts"), F.max("last_ts")
    return spans.groupBy("job_id").agg(*agg_exprs).toDF(*ARCHIVED_JOBS.columns)
