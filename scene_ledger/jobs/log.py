"""Ingestion of worker log lines into the log table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.times import timestamp_literal
from scene_ledger.jobs.archive import ARCHIVED_LOG
from scene_ledger.jobs.inserts import filter_new_rows, deduplicate_by_key
from scene_ledger.jobs.quarantine import QUARANTINE, to_quarantine_rows
from scene_ledger.sources.store import Append, Store, Version
from scene_ledger.sources.tables import LOG


def stage_log_lines(
    version: Version, lines: DataFrame, default_time: datetime | None = None
) -> Version:
    """Stage the changes for `append_log` without committing them."""
    default_time = default_time or datetime.now(UTC).replace(tzinfo=None)
    null_reasons = (F.when(F.col(name).isNull(), f"no_{name}") for name in LOG.required)
    lines = LOG.conform(lines)
    is_complete = LOG.is_complete()
    valid_lines = lines.filter(is_complete).withColumn(
        "ts", F.coalesce("ts", timestamp_literal(default_time))
    )
    rejected_lines = to_quarantine_rows(
        LOG, lines.filter(~is_complete).withColumn("reason", F.coalesce(*null_reasons))
    )
    new_lines = filter_new_rows(version, LOG, deduplicate_by_key(LOG, valid_lines))
    return version.stage(
        Append(LOG, filter_new_rows(version, ARCHIVED_LOG, new_lines)),
        Append(
            QUARANTINE, filter_new_rows(version, QUARANTINE, rejected_lines.distinct())
        ),
    )


def append_log(
    store: Store, lines: DataFrame, default_time: datetime | None = None
) -> Version:
    """Append lines to their event-date partitions, including late arrivals, deduplicating by ID.

    Lines missing an ID, job ID or message are quarantined.

    Args:
        default_time: Timestamp for lines that have none. Defaults to the current UTC time.
    """
    return store.update(lambda version: stage_log_lines(version, lines, default_time))
