"""Validate and apply worker reports for finished, failed and skipped jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import materialize_if_large
from scene_ledger.sources.tables import FINAL_STATUSES, LEDGER, REPORTS

BY_TIME = ("ts", "seq")
BY_ARRIVAL = ("seq",)


def validate_reports(
    reports: DataFrame, ledger: DataFrame, order_by: Sequence[str] = BY_TIME
) -> DataFrame:
    """Add a rejection `reason` to deduplicated reports; it is null for accepted reports.

    A report is valid if it comes from the processor of a running job. For each job, the first valid
    report by `order_by` is accepted; the rest are superseded and reference it in `winning_seq`.
    An aggregation finds the first report, so a hot job key is never sorted in a single task.
    """
    reports = materialize_if_large(reports)
    has_final_status = F.col("status").isin(*FINAL_STATUSES)
    first_reports = (
        reports.filter(has_final_status & REPORTS.is_complete())
        .groupBy("job_id", F.col("processor_id").alias("job_processor"))
        .agg(F.min(F.struct(*order_by))["seq"].alias("first_seq"))
    )
    jobs = ledger.selectExpr(
        "id AS job_id", "processor_id AS job_processor", "status AS job_status"
    ).join(first_reports, ["job_id", "job_processor"], "left")
    reason = (
        F.when(~REPORTS.is_complete(), "incomplete")
        .when(F.isnull("status") | ~has_final_status, "invalid_status")
        .when(F.isnull("job_status"), "unknown_job")
        .when(~F.equal_null("processor_id", "job_processor"), "wrong_processor")
        .when(F.col("job_status") != "running", "not_running")
        .when(F.col("seq") != F.col("first_seq"), "superseded")
    )
    return salted_join(reports, jobs, ["job_id"], "left").select(
        *REPORTS.columns,
        reason.alias("reason"),
        F.when(reason == "superseded", F.col("first_seq")).alias("winning_seq"),
    )


def ended_jobs(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return updated ledger rows for ended jobs, setting `dst_path` if finished, else `err_msg`.

    Args:
        outcomes: One row per `job_id` with `status`, `message`, `dst_path` and `ts`, such as the
            accepted reports.
    """
    updates = outcomes.selectExpr(
        "job_id AS id", "status AS outcome", "message", "dst_path AS output", "ts"
    )
    is_finished = F.col("outcome") == "finished"
    updated_jobs = ledger.join(updates, "id").withColumns(
        {
            "status": F.col("outcome"),
            "dst_path": F.when(is_finished, F.col("output")).otherwise(
                F.col("dst_path")
            ),
            "err_msg": F.when(is_finished, F.col("err_msg")).otherwise(
                F.col("message")
            ),
            "finished_time": F.col("ts"),
            "updated_at": F.col("ts"),
        }
    )
    return LEDGER.conform(updated_jobs)


def is_finished_delete() -> Column:
    """Return whether a job is a finished delete, which the ledger no longer needs to track."""
    return (F.col("status") == "finished") & F.col("action").eqNullSafe("delete")
