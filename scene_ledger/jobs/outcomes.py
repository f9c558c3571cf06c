"""Ingestion of job completion reports from workers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.messages import final_line
from scene_ledger.jobs.inserts import filter_new_rows
from scene_ledger.jobs.ledger import read_referenced_jobs, build_log_append
from scene_ledger.jobs.quarantine import filter_rejected
from scene_ledger.plans.outcomes import (
    BY_TIME,
    ended_jobs,
    is_finished_delete,
    validate_reports,
)
from scene_ledger.sources.store import Append, Replace, Store, Upsert, Version
from scene_ledger.sources.tables import LEDGER, REPORTS

REPORT_AUDIT = replace(
    REPORTS,
    name="report_audit",
    columns={**REPORTS.columns, "reason": "string", "winning_seq": "bigint"},
)

# All processed reports, partitioned into applied and quarantined. This history prevents a
# redelivered report from completing a later run of the same job.
VALIDATED_REPORTS = replace(
    REPORT_AUDIT,
    name="judged_reports",
    columns={**REPORT_AUDIT.columns, "verdict": "string"},
    partition_by=("verdict",),
    sort_by=("seq",),
)
APPLIED = "applied"
QUARANTINED = "quarantined"


def apply_reports(
    store: Store, reports: DataFrame, order_by: Sequence[str] = BY_TIME
) -> Version:
    """Apply and log the first valid report for each running job, and quarantine the rest."""
    return store.update(lambda version: stage_reports(version, reports, order_by))


def audit_reports(store: Store, reports: DataFrame) -> DataFrame:
    """Record which reports would be rejected and why, without applying any."""

    def audit(version: Version) -> Version:
        validated = validate_reports(
            REPORTS.conform(reports).distinct(), version.read(LEDGER)
        )
        return version.stage(Replace(REPORT_AUDIT, filter_rejected(validated)))

    return store.update(audit).read(REPORT_AUDIT)


def read_applied_reports(version: Version) -> DataFrame:
    """Read all reports that have been applied to the ledger."""
    return version.read(VALIDATED_REPORTS).filter(F.col("verdict") == APPLIED)


def read_last_applied_reports(version: Version) -> DataFrame:
    """Read the applied reports from the latest batch."""
    return version.last_appended(VALIDATED_REPORTS).filter(F.col("verdict") == APPLIED)


def read_quarantined_reports(version: Version) -> DataFrame:
    """Read all quarantined reports with their rejection `reason`."""
    return version.read(VALIDATED_REPORTS).filter(F.col("verdict") == QUARANTINED)


def validate_new_reports(
    version: Version, reports: DataFrame, order_by: Sequence[str] = BY_TIME
) -> DataFrame:
    """Validate reports against the version's ledger, skipping those already processed."""
    new_reports = filter_new_rows(
        version, VALIDATED_REPORTS, REPORTS.conform(reports).distinct()
    )
    return validate_reports(
        new_reports, read_referenced_jobs(version, reports), order_by
    )


def stage_reports(
    version: Version, reports: DataFrame, order_by: Sequence[str] = BY_TIME
) -> Version:
    """Stage the changes for `apply_reports` without committing them."""
    return stage_validated_reports(
        version, validate_new_reports(version, reports, order_by)
    )


def stage_validated_reports(version: Version, validated: DataFrame) -> Version:
    """Stage changes that record the validated reports and apply the accepted ones."""
    outcome = F.when(F.isnull("reason"), APPLIED).otherwise(QUARANTINED)
    draft = version.stage(
        Append(VALIDATED_REPORTS, validated.withColumn("verdict", outcome))
    )
    return (
        version
        if draft is version
        else stage_job_completions(draft, read_last_applied_reports(draft))
    )


def stage_job_completions(version: Version, completions: DataFrame) -> Version:
    """Stage ledger updates and final-status log lines for completed jobs; see `ended_jobs`."""
    jobs = ended_jobs(completions, read_referenced_jobs(version, completions))
    return version.stage(
        Upsert(LEDGER, jobs, removed=is_finished_delete()),
        build_log_append(
            version, completions.withColumn("message", final_line("status"))
        ),
    )
