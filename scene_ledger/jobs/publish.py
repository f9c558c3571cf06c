"""Publishing the datasets read by the monitoring dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scene_ledger.functions.messages import COVER_METRICS
from scene_ledger.jobs.archive import read_log_timestamps
from scene_ledger.operators.columns import summarize_row_counts
from scene_ledger.reports import clouds, dashboard, logs
from scene_ledger.sources.store import Replace, Store, Version
from scene_ledger.sources.tables import CATALOG, LEDGER, LOG, WORK_CATALOG, Table

STATUS_PAGE = Table(
    "status",
    {"status": "string", "status_order": "int", "job_count": "bigint"},
    sort_by=("status_order",),
)
WORKERS_PAGE = Table(
    "workers",
    {
        "worker_id": "string",
        "total_jobs": "bigint",
        "running_jobs": "bigint",
        "finished_jobs": "bigint",
        "failed_jobs": "bigint",
        "skipped_jobs": "bigint",
        "last_seen": "timestamp_ntz",
        "worker_rank": "bigint",
    },
    sort_by=("worker_rank",),
)
PRODUCTS_PAGE = Table(
    "products",
    {
        "job_id": "bigint",
        "worker_id": "string",
        "source_path": "string",
        "acquired": "timestamp_ntz",
        "tile": "string",
        "execution_seconds": "bigint",
        "total_execution_time": "string",
        "status": "string",
        "err_msg": "string",
    },
    sort_by=("worker_id", "status"),
)
LOGS_PAGE = Table("logs", LOG.columns, sort_by=("job_id", "ts", "id"))
CLOUD_PAGE = Table(
    "cloud_skips",
    {
        "log_id": "bigint",
        "job_id": "bigint",
        **dict.fromkeys(COVER_METRICS, "double"),
        "acquired": "timestamp_ntz",
        "tile": "string",
    },
    sort_by=("tile", "acquired"),
)
PAGES = (STATUS_PAGE, WORKERS_PAGE, PRODUCTS_PAGE, LOGS_PAGE, CLOUD_PAGE)


def publish_dashboard(source: Version, target: Store) -> DataFrame:
    """Atomically overwrite all dashboard datasets from one source version and return row counts.

    Log lines are clustered by job and cloud skips by tile, so that a page reads few row groups.
    Both strategies handle skew by splitting a very large job or tile across several files.
    """
    ledger = source.read(LEDGER)
    log = source.read(LOG)
    timestamps = read_log_timestamps(source)
    skips = clouds.cloud_skips(log, ledger, source.read(WORK_CATALOG))
    page_writes = (
        Replace(STATUS_PAGE, dashboard.status_summary(ledger)),
        Replace(
            WORKERS_PAGE,
            dashboard.ranked_workers(dashboard.workers_overview(ledger, timestamps)),
        ),
        Replace(
            PRODUCTS_PAGE,
            dashboard.products_overview(ledger, source.read(CATALOG), timestamps),
        ),
        Replace(LOGS_PAGE, log.repartitionByRange("job_id", "id")),
        Replace(CLOUD_PAGE, skips.hint("rebalance", "tile")),
    )
    provenance = f"{source.root} version {source.number}"
    published = target.update(
        lambda version: version.stage(*page_writes).mark("made_from", provenance)
    )
    return summarize_row_counts(
        "data_set", row_count={page.name: published.read(page) for page in PAGES}
    )


def read_published_log(published: Version, job_id: int) -> DataFrame:
    """Read one job's log from a published version."""
    return logs.logs_for_job(published.read(LOGS_PAGE), job_id)


def read_published_cloud_series(published: Version, tiles: Sequence[str]) -> DataFrame:
    """Read the cloud cover time series for the given tiles from a published version."""
    return clouds.cloud_series(published.read(CLOUD_PAGE), tiles)
