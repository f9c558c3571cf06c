"""Ingest the job log and maintain incremental views so that pages need not rescan it.

Each view keeps its state in its table, so no watermark is needed and late lines are never dropped.
The stored log deduplicates redelivered lines; the views expect unique IDs in their feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.messages import is_skip_message
from scene_ledger.functions.times import seconds_between
from scene_ledger.jobs.ledger import read_referenced_jobs
from scene_ledger.jobs.log import stage_log_lines
from scene_ledger.operators.scene_rows import with_tile
from scene_ledger.operators.skew import salted_join
from scene_ledger.reports.clouds import cover_lines, job_scenes
from scene_ledger.reports.logs import merge_log_summaries, summarize_logs
from scene_ledger.reports.steps import step_events
from scene_ledger.runtime.scratch import materialize_if_large
from scene_ledger.sources.store import Append, Upsert, Version
from scene_ledger.sources.tables import LOG, WORK_CATALOG, Table
from scene_ledger.streaming.runner import StreamJob

STEP_EVENTS = Table(
    "step_events",
    {
        "log_id": "bigint",
        "job_id": "bigint",
        "processor_id": "bigint",
        "worker_id": "string",
        "ts": "timestamp_ntz",
        "step": "string",
        "outcome": "string",
        "seconds": "double",
    },
)
HOURLY_OUTCOMES = Table(
    "hourly_outcomes",
    {
        "window_start": "timestamp_ntz",
        "step": "string",
        "outcome": "string",
        "line_count": "bigint",
        "total_seconds": "double",
    },
    key=("window_start", "step", "outcome"),
    required=("window_start", "step", "outcome"),
)
JOB_PROGRESS = Table(
    "job_progress",
    {
        "job_id": "bigint",
        "line_count": "bigint",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "last_log_id": "bigint",
        "last_message": "string",
    },
    key=("job_id",),
    required=("job_id",),
    block_by="job_id",
)
WORKER_HEARTBEATS = Table(
    "worker_signs",
    {
        "worker_id": "string",
        "line_count": "bigint",
        "last": "struct<ts:timestamp_ntz,log_id:bigint,job_id:bigint>",
    },
    key=("worker_id",),
    required=("worker_id",),
)
TILE_SKIPS = Table(
    "tile_skips",
    {
        "tile": "string",
        "line_count": "bigint",
        "total_cc": "double",
        "last": "struct<ts:timestamp_ntz,log_id:bigint,cc:double>",
    },
    key=("tile",),
    required=("tile",),
)


def job_progress(version: Version) -> DataFrame:
    """Return each job's elapsed run time and latest message."""
    duration = seconds_between("first_ts", "last_ts").alias("execution_seconds")
    progress = version.read(JOB_PROGRESS)
    return progress.select(
        "job_id", "line_count", "first_ts", "last_ts", duration, "last_message"
    )


def get_workers_last_seen(version: Version) -> DataFrame:
    """Return each worker's line count and the timestamp and job ID of its latest log line."""
    return version.read(WORKER_HEARTBEATS).selectExpr(
        "worker_id",
        "last.ts AS last_log_time",
        "last.job_id AS last_job_id",
        "line_count",
    )


def get_cloud_skips_by_tile(version: Version) -> DataFrame:
    """Return each tile's mean and latest cloud cover from its skip messages."""
    return version.read(TILE_SKIPS).selectExpr(
        "tile",
        "line_count",
        "total_cc / line_count AS mean_cc",
        "last.cc AS latest_cc",
        "last.ts AS latest_ts",
    )


def _aggregate_totals(df: DataFrame, key: str, *sum_columns: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("line_count", *sum_columns))
    return df.groupBy(key).agg(*sums, F.max("last").alias("last"))


def _stage_step_events(version: Version, lines: DataFrame) -> Version:
    jobs = read_referenced_jobs(version, lines).selectExpr(
        "id AS job_id", "processor_id", "worker_id"
    )
    jobs = materialize_if_large(jobs)
    enriched_events = salted_join(
        step_events(lines), jobs, ["job_id"], "left", sampled=lines
    )
    return version.stage(Append(STEP_EVENTS, enriched_events))


def _count_by_hour(lines: DataFrame) -> DataFrame:
    """Aggregate step outcomes into hourly windows.

    No watermark is set: late lines must update their window, and the state is a few rows per hour.
    """
    return (
        step_events(lines.dropna(subset="ts"))
        .groupBy(F.window("ts", "1 hour"), "step", "outcome")
        .agg(F.count("*").alias("line_count"), F.sum("seconds").alias("total_seconds"))
        .withColumn("window_start", F.col("window.start"))
    )


def _stage_hourly_outcomes(version: Version, changed_hours: DataFrame) -> Version:
    return version.stage(Upsert(HOURLY_OUTCOMES, changed_hours))


def _stage_job_progress(version: Version, lines: DataFrame) -> Version:
    return version.stage(
        Upsert(JOB_PROGRESS, summarize_logs(lines), merge=merge_log_summaries)
    )


def _extract_heartbeats(lines: DataFrame) -> DataFrame:
    timestamped = lines.dropna(subset="ts")
    return timestamped.selectExpr(
        "job_id", "1 AS line_count", "struct(ts, id, job_id) AS last"
    )


def _stage_worker_heartbeats(version: Version, signs: DataFrame) -> Version:
    def aggregate_by_worker(df: DataFrame) -> DataFrame:
        return _aggregate_totals(df, "worker_id")

    job_totals = materialize_if_large(_aggregate_totals(signs, "job_id"))
    workers = (
        read_referenced_jobs(version, job_totals)
        .selectExpr("id AS job_id", "worker_id")
        .dropna()
    )
    updates = aggregate_by_worker(job_totals.join(workers, "job_id"))
    return version.stage(Upsert(WORKER_HEARTBEATS, updates, merge=aggregate_by_worker))


def _extract_skip_metrics(lines: DataFrame) -> DataFrame:
    return cover_lines(lines.filter(is_skip_message("message")), ["cc"]).selectExpr(
        "job_id", "1 AS line_count", "cc AS total_cc", "struct(ts, log_id, cc) AS last"
    )


def _stage_tile_skips(version: Version, figures: DataFrame) -> Version:
    def aggregate_by_tile(df: DataFrame) -> DataFrame:
        return _aggregate_totals(df, "tile", "total_cc")

    job_totals = materialize_if_large(_aggregate_totals(figures, "job_id", "total_cc"))
    jobs = materialize_if_large(
        read_referenced_jobs(version, job_totals).select("id", "src_product_id")
    )
    scenes = job_scenes(
        jobs, version.lookup(WORK_CATALOG, jobs.selectExpr("src_product_id AS id"))
    )
    updates = aggregate_by_tile(with_tile(job_totals.join(scenes, "job_id")))
    return version.stage(Upsert(TILE_SKIPS, updates, merge=aggregate_by_tile))


LOG_STREAM = StreamJob("append_log", [LOG], stage_log_lines)
STEP_EVENT_STREAM = StreamJob("step_events", [LOG], _stage_step_events)
OUTCOME_STREAM = StreamJob(
    "outcome_windows", [LOG], _stage_hourly_outcomes, _count_by_hour, "update"
)
PROGRESS_STREAM = StreamJob("job_progress", [LOG], _stage_job_progress)
WORKER_STREAM = StreamJob(
    "worker_last_seen", [LOG], _stage_worker_heartbeats, _extract_heartbeats
)
CLOUD_STREAM = StreamJob("cloud_skips", [LOG], _stage_tile_skips, _extract_skip_metrics)
