"""Operational queries for monitoring fleet load, processors, outputs and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scene_ledger.queries import defaults
from scene_ledger.reports import fleet, outputs, processors, quality
from scene_ledger.sources import settings
from scene_ledger.sources.folders import open_folder, read_table, read_tables
from scene_ledger.sources.tables import CATALOG, LEDGER, LOG, REPORTS, SETTINGS


def stale_running_jobs(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Return running jobs with no update or log activity for over an hour.

    `worker_alive` indicates that the worker has since been active on another job.
    `report_waiting` indicates that the job's final report has been sent but not yet applied.
    """
    return fleet.stale_running_jobs(
        *read_tables(spark, folder, LEDGER, LOG, REPORTS), now
    )


def worker_daily_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Count ended jobs by worker, day and status.

    The failure rate uses a trailing window of seven calendar days to distinguish a failing machine
    from a one-day spike.
    """
    return fleet.worker_daily_throughput(read_table(spark, folder, LEDGER))


def processing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latency from scene indexing to finished output, per processor and week.

    Includes exact percentiles and how many outputs were produced within a day.
    """
    return fleet.processing_latency(*read_tables(spark, folder, LEDGER, CATALOG))


def open_jobs_by_hour(
    spark: SparkSession,
    folder: str,
    first_hour: datetime = defaults.QUARTER_START,
    now: datetime = defaults.NOW,
) -> DataFrame:
    """Count each processor's open jobs at the start and at the peak of every hour.

    Peak concurrency shows how many workers a processor needs. A job is open from its start until
    its last update, or until `now` if still running. Hours with no activity are included.
    """
    return fleet.open_jobs_by_hour(read_table(spark, folder, LEDGER), first_hour, now)


def processor_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return settings and job counts for every processor that is registered or has jobs.

    This identifies registered processors that never ran and jobs from unregistered processors.
    Missing or unparseable settings are null.
    """
    settings_df, ledger = read_tables(spark, folder, SETTINGS, LEDGER)
    return processors.registry_usage(settings.processors(settings_df), ledger)


def retry_outcomes(spark: SparkSession, folder: str, retry_limit: int = 3) -> DataFrame:
    """Compute the success rate per processor and attempt, among jobs that reached that attempt.

    This shows when further retries stop being worthwhile. `exhausted_jobs` counts failed jobs at or
    above `retry_limit`.
    """
    return processors.retry_outcomes(read_table(spark, folder, LEDGER), retry_limit)


def processor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare job statuses for each pair of processors on the scenes they have in common.

    Each status combination includes a count, a share and an example scene, to help investigate
    regressions in a new version.
    """
    return processors.processor_comparison(read_table(spark, folder, LEDGER))


def failure_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed jobs by the first line of their error message.

    Numbers, case and whitespace are normalized so that each error maps to one row. The worker count
    helps distinguish a faulty machine from a faulty processor.
    """
    return processors.failure_signatures(read_table(spark, folder, LEDGER))


def outdated_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return finished jobs whose source has been superseded by one with a higher baseline.

    Versions of a scene are matched on tile and acquisition time. `already_taken` indicates that the
    same processor has a job for the latest version, so it does not need to be queued.
    """
    return outputs.outdated_outputs(*read_tables(spark, folder, LEDGER, CATALOG))


def output_path_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return finished jobs that share an output path.

    Only the most recently finished job's output can still exist at that path; the others are
    flagged as `overwritten`.
    """
    return outputs.path_collisions(read_table(spark, folder, LEDGER))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate key values, since file-based tables cannot enforce unique constraints.

    `reports.quality.EXPECTED_KEYS` lists the key columns. Rows with a null key column are ignored.
    """
    return quality.key_violations(open_folder(spark, folder).read)


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find referenced ids that no longer exist and count the rows referencing each.

    These accumulate because deletes do not cascade to the ledger or log.
    `reports.quality.EXPECTED_REFERENCES` lists the foreign key columns.
    """
    return quality.dangling_references(open_folder(spark, folder).read)
