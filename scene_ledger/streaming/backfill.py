"""Backfill a streaming job's tables from archived feeds before it consumes the live feeds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.errors import InputError
from scene_ledger.runtime.files import ManagedFolder, make_folder
from scene_ledger.runtime.scratch import get_checkpoint_dir
from scene_ledger.runtime.threads import run_concurrently
from scene_ledger.sources.store import Store, Version
from scene_ledger.sources.tables import Table
from scene_ledger.streaming.runner import StreamJob

# Small row groups let a batch be split across all tasks even if it has only a few files.
_FEED_WRITE_OPTIONS = {"parquet.block.row.count.limit": "100000"}
_BATCH_COLUMN = "delivery"


def backfill(
    store: Store, job: StreamJob, *archives: DataFrame, batches: int = 3
) -> Version:
    """Replay one archive per feed through the job, in the original arrival order.

    The archives are split into separately committed batches so that no batch exceeds the cluster's
    capacity. The store records the batch folders and the stream's checkpoint tracks which have
    been processed, so a second call resumes an interrupted backfill and is otherwise a no-op.
    """
    if batches < 1:
        raise InputError("a backfill needs at least one batch")
    pending_marker, version, staging_dir = f"backfill:{job.name}", store.latest(), None
    if pending_marker not in version.marks:
        if job.last_batch(version) is not None:
            raise InputError(
                f"{job.name} has run in {store.root}, and would count rows twice"
            )
        staging_dir = ManagedFolder(
            store.spark, get_checkpoint_dir(store.spark), "feed"
        )
        write_tasks = (
            partial(_write_batches, archive, table, staging_dir.path, batches)
            for archive, table in zip(archives, job.feeds, strict=True)
        )
        folders_by_feed = run_concurrently(store.spark, write_tasks)
        version = store.update(
            lambda latest: latest.mark(pending_marker, folders_by_feed)
        )
    if not version.marks[pending_marker]:
        return version
    for folders in zip(*version.marks[pending_marker]):
        job.drain(store, *folders)
    version = store.update(lambda latest: latest.mark(pending_marker, []))
    if staging_dir:
        staging_dir.remove()
    return version


def _write_batches(
    archive: DataFrame, table: Table, depot: str, count: int
) -> list[str]:
    """Write all batches of a feed in one pass and return their folders, including empty ones."""
    path = f"{depot}/{table.name}"
    bucketed = archive.withColumn(
        _BATCH_COLUMN, _assign_range_bucket(archive, table.key[0], count)
    )
    bucketed.write.options(**_FEED_WRITE_OPTIONS).partitionBy(_BATCH_COLUMN).parquet(
        path
    )
    folders = [f"{path}/{_BATCH_COLUMN}={index}" for index in range(count)]
    for folder in folders:
        make_folder(archive.sparkSession, folder)
    return folders


def _assign_range_bucket(df: DataFrame, key: str, count: int) -> Column:
    """Return each row's approximate quantile bucket for `key`. Nulls go in the first bucket."""
    quantiles = [index / count for index in range(count)]
    bounds = (df.agg(F.percentile_approx(key, quantiles, 100)).first()[0] or [])[1:]
    return sum(
        (F.when(F.col(key) > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )
