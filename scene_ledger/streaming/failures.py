"""Monitor the log and report feeds for failed steps with no subsequent failure report.

A stream-stream outer join would need a watermark, which would drop late rows and delay the most
recent ones. Both sides are persisted in tables instead: a failed step is recorded immediately,
and its row is updated whenever a matching report arrives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.messages import FAILED_STEP_START
from scene_ledger.functions.times import MICROS_PER_SECOND, epoch_micros
from scene_ledger.operators.columns import union_all
from scene_ledger.operators.ranges import bucket_index, with_range_min
from scene_ledger.runtime.scratch import materialize
from scene_ledger.sources.store import Append, Upsert, Version
from scene_ledger.sources.tables import LOG, REPORTS, Table
from scene_ledger.streaming.runner import StreamJob

GRACE_PERIOD_MICROS = 60 * MICROS_PER_SECOND

FAILED_STEPS = Table(
    "failed_steps",
    {
        "log_id": "bigint",
        "job_id": "bigint",
        "step": "string",
        "ts": "timestamp_ntz",
        "block": "bigint",
        "seq": "bigint",
    },
    key=("log_id",),
    required=("log_id", "job_id", "block"),
    block_by="job_id",
)
FAILURE_REPORTS = Table(
    "failure_reports",
    {"job_id": "bigint", "ts": "timestamp_ntz", "block": "bigint", "seq": "bigint"},
    required=("job_id", "block"),
    block_by="job_id",
)


def get_unreported_failures(version: Version) -> DataFrame:
    """Return every failed step with its first report within the grace period, if there is one."""
    return version.read(FAILED_STEPS).selectExpr(
        "log_id",
        "job_id",
        "step",
        "ts AS failed_at",
        "seq AS report_seq",
        "seq IS NULL AS unreported",
    )


def _union_feeds(log: DataFrame, reports: DataFrame) -> DataFrame:
    step = F.explode(
        F.regexp_extract_all("message", F.lit(FAILED_STEP_START), 1)
    ).alias("step")
    candidate_lines = log.filter(F.col("message").contains("' failed after "))
    failures = candidate_lines.select(F.col("id").alias("log_id"), "job_id", step, "ts")
    failure_reports = reports.filter(F.col("status") == "failed").select(
        "job_id", "ts", "seq"
    )
    events = union_all([failures, failure_reports]).dropna(subset=["job_id", "ts"])
    return events.withColumn(
        "block", bucket_index(epoch_micros("ts"), GRACE_PERIOD_MICROS)
    )


def _get_candidate_blocks(events: DataFrame, block_offset: int) -> DataFrame:
    """Return the job IDs and time blocks that may contain matches for the events."""
    blocks = F.array("block", F.col("block") + block_offset)
    return events.select("job_id", F.explode(blocks).alias("block"))


def _event_time_micros() -> Column:
    return epoch_micros("ts").alias("micros")


def _stage_events(version: Version, events: DataFrame) -> Version:
    events = materialize(events)
    reports = events.filter(F.col("seq").isNotNull())
    first_reports = reports.groupBy("job_id", "ts", "block").agg(
        F.min("seq").alias("seq")
    )
    draft = version.stage(Append(FAILURE_REPORTS, first_reports))

    affected_failures = draft.lookup(FAILED_STEPS, _get_candidate_blocks(reports, -1))
    failures = union_all(
        [events.filter(F.col("seq").isNull()), affected_failures]
    ).drop("seq")
    candidate_reports = draft.lookup(
        FAILURE_REPORTS, _get_candidate_blocks(failures, +1)
    )
    left = failures.select("*", _event_time_micros())
    right = candidate_reports.select("*", _event_time_micros())
    matched = with_range_min(
        left, right, ["job_id"], "micros", "seq", GRACE_PERIOD_MICROS
    )
    return draft.stage(Upsert(FAILED_STEPS, matched))


FAILURE_STREAM = StreamJob(
    "unreported_failures", [LOG, REPORTS], _stage_events, _union_feeds
)
