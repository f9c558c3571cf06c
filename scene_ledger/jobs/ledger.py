"""Ledger reads and writes, including constraint checks and change logging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.runtime.sizes import is_small, shuffle_partitions
from scene_ledger.sources.constraints import (
    uniqueness_violations,
    require_no_violations,
    table_violations,
)
from scene_ledger.sources.store import Append, Replace, Store, Version
from scene_ledger.sources.tables import LEDGER, LOG, PROCESSOR_SCENE_KEY

# Worker log lines arrive with their own IDs. Ledger-generated IDs start far above that range so
# that a later worker line is not mistaken for a duplicate of a stored line.
FIRST_LEDGER_LINE_ID = 10**15


def read_referenced_jobs(version: Version, df: DataFrame) -> DataFrame:
    """Read the jobs referenced by `df.job_id` for a join, or the whole ledger if it is small."""
    ledger = version.read(LEDGER)
    return (
        ledger
        if is_small(ledger)
        else version.lookup(LEDGER, df.selectExpr("job_id AS id"))
    )


def require_valid_ledger(ledger: DataFrame) -> None:
    """Raise on a duplicate key, a missing required value, or an unknown status or action."""
    require_no_violations(table_violations(ledger, LEDGER))


def require_unique_keys(draft: Version, changed_jobs: DataFrame) -> None:
    """Raise if the changed jobs (`id`, `src_product_id`) violate a unique key in the draft."""
    same_scene_jobs = draft.lookup(LEDGER, changed_jobs.select("src_product_id"))
    require_no_violations(
        uniqueness_violations(changed_jobs, LEDGER, LEDGER.key),
        uniqueness_violations(same_scene_jobs, LEDGER, PROCESSOR_SCENE_KEY),
    )


def stage_ledger(version: Version, ledger: DataFrame) -> Version:
    """Stage a full overwrite of the ledger and validate the written data."""
    draft = version.stage(Replace(LEDGER, ledger))
    require_valid_ledger(draft.read(LEDGER))
    return draft


def write_ledger(store: Store, ledger: DataFrame) -> Version:
    """Overwrite the ledger and commit it as the next version."""
    return store.update(lambda version: stage_ledger(version, ledger))


def build_log_append(version: Version, lines: DataFrame) -> Append:
    """Build a log append with new IDs from `job_id`, `message` and `ts`, one line per job.

    Lines are hashed into buckets with interleaved IDs, so no single task has to number them all.
    """
    num_buckets = shuffle_partitions(version.spark)
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(num_buckets))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("job_id")).cast("bigint")
        - 1
    )
    first_id = max(version.last_id(LOG) + 1, FIRST_LEDGER_LINE_ID)
    return Append(
        LOG,
        lines.withColumn("id", first_id + row_index * num_buckets + bucket),
        flat=True,
    )
