"""Worker fleet reports: throughput, concurrency, latency and stale jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.functions.times import (
    hour_start,
    timestamp_literal,
    seconds_between,
    week_start,
)
from scene_ledger.operators.columns import with_match_flag, is_matched
from scene_ledger.operators.ordering import running_total, with_running_aggregates
from scene_ledger.operators.quantiles import nearest_rank_percentile, ranked_values
from scene_ledger.operators.scene_rows import with_scene
from scene_ledger.operators.skew import salted_join
from scene_ledger.sources.tables import FINAL_STATUSES

HOUR = timedelta(hours=1)
SECONDS_PER_DAY = 86_400


def stale_running_jobs(
    ledger: DataFrame,
    log: DataFrame,
    reports: DataFrame,
    now: datetime,
    idle_timeout: timedelta = HOUR,
) -> DataFrame:
    """Return running jobs inactive for longer than `idle_timeout`, with two triage flags.

    `worker_alive` is true if the worker was active on another job within the timeout.
    `report_waiting` is true if a report with a final status has been sent for the job.
    """
    last_log_times = log.groupBy("job_id").agg(F.max("ts").alias("last_line"))
    jobs = ledger.withColumnRenamed("id", "job_id").join(
        last_log_times, "job_id", "left"
    )
    jobs = jobs.withColumn("last_activity", F.greatest("updated_at", "last_line"))
    is_idle = F.col("last_activity") < timestamp_literal(now - idle_timeout)
    stale = jobs.filter(is_idle & (F.col("status") == "running"))
    stale = stale.select("job_id", "processor_id", "worker_id", "last_activity")
    active_workers = with_match_flag(
        jobs.filter(~is_idle).select("worker_id").distinct(), "worker_alive"
    )
    final_reports = reports.filter(F.col("status").isin(*FINAL_STATUSES)).select(
        "job_id", "processor_id"
    )
    flagged = stale.join(
        with_match_flag(final_reports.distinct(), "report_waiting"),
        final_reports.columns,
        "left",
    )
    return salted_join(
        flagged, active_workers, ["worker_id"], "left", sampled=ledger
    ).select(
        *stale.columns,
        seconds_between("last_activity", timestamp_literal(now)).alias(
            "silent_seconds"
        ),
        is_matched("worker_alive"),
        is_matched("report_waiting"),
    )


def worker_daily_throughput(ledger: DataFrame) -> DataFrame:
    """Return each worker's daily job counts by final status and rolling 7-day failure rate."""
    ended_jobs = ledger.filter(F.col("status").isin(*FINAL_STATUSES))
    counts = (
        F.count_if(F.col("status") == name).alias(f"{name}_jobs")
        for name in FINAL_STATUSES
    )
    daily_counts = (
        ended_jobs.dropna(subset=["worker_id", "finished_time"])
        .groupBy("worker_id", F.to_date("finished_time").alias("work_date"))
        .agg(*counts)
    )
    window = (
        Window.partitionBy("worker_id")
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(-6, 0)
    )
    week_jobs = F.sum(sum(F.col(f"{name}_jobs") for name in FINAL_STATUSES)).over(
        window
    )
    return daily_counts.withColumns(
        {
            "week_jobs": week_jobs,
            "week_failure_rate": F.sum("failed_jobs").over(window) / week_jobs,
        }
    )


def processing_latency(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute exact indexing-to-output latency statistics per processor and week."""
    finished = with_scene(ledger.filter(F.col("status") == "finished"), catalog)
    latencies = finished.filter(F.col("added") <= F.col("finished_time")).select(
        "processor_id",
        week_start("finished_time").alias("week_start"),
        seconds_between("added", "finished_time").alias("seconds"),
    )
    group_keys = ["processor_id", "week_start"]
    within_day_count = F.when(
        F.col("value") <= SECONDS_PER_DAY, F.col("copies")
    ).otherwise(0)
    return (
        ranked_values(latencies, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("job_count"),
            F.sum(within_day_count).alias("within_day"),
            nearest_rank_percentile(50).alias("p50_seconds"),
            nearest_rank_percentile(95).alias("p95_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )


def open_jobs_by_hour(
    ledger: DataFrame, first_hour: datetime, now: datetime
) -> DataFrame:
    """Return the starting and peak number of open jobs per processor and hour, up to `now`.

    Each job emits +1 when it starts and -1 when it ends, so it produces two rows regardless of
    its duration. A running total of these deltas gives the concurrency at any instant.
    """
    start = hour_start(timestamp_literal(first_hour))
    end_time = F.when(F.col("status") != "running", F.col("updated_at"))
    intervals = ledger.dropna(subset="start_time").select(
        "processor_id",
        F.greatest("start_time", start).alias("opened"),
        F.least(end_time, timestamp_literal(now)).alias("closed"),
    )
    deltas = (
        intervals.filter(F.col("opened") < F.col("closed"))
        .selectExpr(
            "processor_id", "stack(2, opened, 1, closed, -1) AS (instant, change)"
        )
        .groupBy("processor_id", "instant")
        .agg(F.sum("change").alias("change"))
    )
    loads = with_running_aggregates(
        deltas, ["processor_id"], ["instant"], load=running_total("change")
    )
    on_the_hour = F.col("instant") == hour_start("instant")
    hourly_stats = loads.groupBy(
        "processor_id", hour_start("instant").alias("hour_start")
    ).agg(
        F.sum("change").alias("change"),
        F.sum(F.when(~on_the_hour, F.col("change"))).alias("change_after_start"),
        F.max("load").alias("peak"),
    )

    hours = F.sequence(
        start, F.greatest(timestamp_literal(now), start), F.expr("INTERVAL 1 HOUR")
    )
    calendar = (
        ledger.select("processor_id")
        .distinct()
        .withColumn("hour_start", F.explode(hours))
    )
    open_at_end = F.sum("change").over(
        Window.partitionBy("processor_id").orderBy("hour_start")
    )
    open_at_start = F.zeroifnull(open_at_end) - F.zeroifnull("change_after_start")
    return (
        calendar.filter(F.col("hour_start") < timestamp_literal(now))
        .join(hourly_stats, ["processor_id", "hour_start"], "left")
        .select(
            "processor_id",
            "hour_start",
            open_at_start.alias("open_at_start"),
            F.greatest(open_at_start, "peak").alias("peak_open"),
        )
    )
