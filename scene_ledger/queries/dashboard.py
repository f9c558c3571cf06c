"""Queries for the monitoring dashboard."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scene_ledger import sql_access
from scene_ledger.functions import scenes
from scene_ledger.jobs import publish
from scene_ledger.jobs.archive import read_log_timestamps
from scene_ledger.queries import defaults
from scene_ledger.reports import clouds, dashboard, outputs
from scene_ledger.sources.folders import (
    open_folder,
    read_table,
    read_tables,
    scratch_store,
)
from scene_ledger.sources.tables import (
    CATALOG,
    LEDGER,
    LOG,
    REPORTS,
    WORK_CATALOG,
    Table,
)

JOBS_BY_BASELINE = """
    WITH jobs AS (
        SELECT status,
               scene_baseline(uri_body) AS baseline,
               scene_tile(uri_body) AS tile,
               scene_acquired(uri_body) AS acquired
        FROM process_executions job JOIN dataset_location scene ON scene.id = job.src_product_id
    )
    SELECT baseline,
           status,
           count(*) AS job_count,
           count(DISTINCT tile) AS tile_count,
           min(acquired) AS first_acquired,
           max(acquired) AS last_acquired
    FROM jobs
    GROUP BY baseline, status
"""

# AQE cannot split skewed partitions on the right side of a left join, so salt the worker key.
WORKERS_WITH_PRODUCTS = f"""
    WITH products AS (
        SELECT *, pmod(hash(job_id), {sql_access.NUM_SALT_BUCKETS}) AS salt FROM worker_products_view
    ), salts AS (
        SELECT DISTINCT worker_id, pmod(hash(job.id), {sql_access.NUM_SALT_BUCKETS}) AS salt
        FROM process_executions job SEMI JOIN dataset_location scene ON scene.id = src_product_id
    )
    SELECT worker_id, worker_rank, last_seen,
           coalesce(product_rank, 0) AS product_rank, job_id, status, l1c_source
    FROM workers_view LEFT JOIN salts USING (worker_id) LEFT JOIN products USING (worker_id, salt)
"""

QUEUE_BY_TILE = """
    SELECT tile,
           min(queue_position) AS first_position,
           max(queue_position) AS last_position,
           min_by(id, queue_position) AS next_id,
           max_by(id, queue_position) AS last_id
    FROM free_scenes('MSIL1C')
    GROUP BY tile
"""

QUEUE_FORECAST = f"""
    SELECT *, 168D * last_position / (
        SELECT nullif(count(*), 0) FROM process_executions
        WHERE start_time >= CAST(:now AS TIMESTAMP_NTZ) - INTERVAL 168 HOURS
          AND start_time < CAST(:now AS TIMESTAMP_NTZ)
    ) AS hours_to_clear
    FROM ({QUEUE_BY_TILE})
"""


def _with_log_times(
    spark: SparkSession, folder: str, *tables: Table
) -> list[DataFrame]:
    snapshot = open_folder(spark, folder)
    return [*map(snapshot.read, tables), read_log_timestamps(snapshot)]


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard to a scratch store and return the size of each dataset.

    Status, workers, products, logs and cloud skips are built from one snapshot and replaced in a
    single commit, keeping the pages consistent.
    """
    return publish.publish_dashboard(open_folder(spark, folder), scratch_store(spark))


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count jobs per status, ordered from running to skipped. Statuses with no jobs are omitted."""
    return dashboard.status_summary(read_table(spark, folder, LEDGER)).orderBy(
        "status_order"
    )


def workers_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Count each worker's jobs by status, listing the most recently seen worker first.

    `last_seen` is the latest update or log timestamp across the worker's currently assigned jobs.
    Canceled jobs are only included in the total.
    """
    workers = dashboard.workers_overview(*_with_log_times(spark, folder, LEDGER))
    return workers.orderBy(workers["last_seen"].desc(), "worker_id")


def products_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job with its scene, worker, execution time and result for the products page.

    Execution time is the span of the job's log timestamps, in seconds and as `MM:SS`, or `N/A` if
    there are none. Jobs whose scene is no longer in the catalog are excluded.
    """
    return dashboard.products_overview(*_with_log_times(spark, folder, LEDGER, CATALOG))


def failed_products_summary(
    spark: SparkSession, folder: str, worker: str = defaults.WORKER
) -> DataFrame:
    """Return the products page filtered to one worker's failed jobs, with short scene names.

    Use this to triage a worker with an unusually high failure rate. An empty `worker` returns
    failures for all workers.
    """
    tables = _with_log_times(spark, folder, LEDGER, CATALOG)
    summary = dashboard.products_summary(*tables, worker, only_failed=True)
    return summary.drop("total_execution_time", "status")


def execution_time_histogram(
    spark: SparkSession, folder: str, bins: int = 50
) -> DataFrame:
    """Compute execution time histograms for all jobs and for failed jobs.

    Each scope has equal-width bins between its minimum and maximum, including empty bins. Jobs
    without an execution time are counted separately in `missing_jobs`.
    """
    return dashboard.execution_time_histogram(products_overview(spark, folder), bins)


def job_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header of each job's log page: product, output, preview image and log summary.

    Every job has a row, even if its scene is unknown or its log is empty.
    """
    return dashboard.job_detail(*read_tables(spark, folder, LEDGER, CATALOG, LOG))


def job_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return `job_detail` with a second image: the quicklook of the reference L2A scene.

    Comparing the two images provides a quick visual check of the output.
    """
    return dashboard.job_page(*read_tables(spark, folder, LEDGER, CATALOG, LOG))


def processed_by_worker(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worker's job history with source URIs, ranked newest first.

    `recency` ranks all of the worker's jobs; `finished_recency` ranks only finished jobs.
    """
    return dashboard.processed_by_worker(*read_tables(spark, folder, LEDGER, CATALOG))


def product_for_job(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the product for each job id in the report feed.

    `found` is false if the job or its scene is unknown, so an invalid id does not fail the query.
    """
    return dashboard.product_for_job(
        *read_tables(spark, folder, REPORTS, LEDGER, CATALOG)
    )


def match_reference_l2a(spark: SparkSession, folder: str) -> DataFrame:
    """Match each output to its reference L2A scene and that scene's quicklook.

    Time and tile are parsed from the output name. If several scenes match, the first by URI is
    used. Unmatched outputs are kept.
    """
    return outputs.match_reference_l2a(*read_tables(spark, folder, LEDGER, CATALOG))


def overview_object_addresses(
    spark: SparkSession, folder: str, tenant: str = defaults.TENANT
) -> DataFrame:
    """Return the bucket and object key of each output's overview image.

    Multi-tenant object stores require the bucket as `tenant:bucket`. Outputs outside S3 are kept
    with a null bucket and key.
    """
    return outputs.overview_addresses(read_table(spark, folder, LEDGER), tenant)


def cloud_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Parse data, water, snow and cloud cover from skip messages, adding the scene's tile and time.

    Workers report these metrics only as free text when they skip a scene. A message must have at
    least one parseable metric; unparseable metrics are null.
    """
    return clouds.cloud_skips(*read_tables(spark, folder, LOG, LEDGER, WORK_CATALOG))


def cloud_series(
    spark: SparkSession, folder: str, tiles: Sequence[str] = defaults.FOCUS_TILES
) -> DataFrame:
    """Return time series for the coverage plots, with one point per skip message and metric.

    Results are filtered to `tiles`, unless the list is empty or contains `all`.
    """
    log, ledger, work = read_tables(spark, folder, LOG, LEDGER, WORK_CATALOG)
    selected_scenes = work.filter(
        clouds.is_selected_tile(scenes.tile("uri_body"), tiles)
    )
    return clouds.cloud_series(clouds.cloud_skips(log, ledger, selected_scenes))


def cloud_skip_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tiles that have `cloud_series` data, with their message and scene counts."""
    return clouds.cloud_skip_tiles(
        *read_tables(spark, folder, LOG, LEDGER, WORK_CATALOG)
    )


def cloud_by_tile_month(
    spark: SparkSession, folder: str, clear_up_to: float = 20.0
) -> DataFrame:
    """Aggregate logged cloud cover by tile and month, for both skipped and accepted scenes.

    Counts the scenes within the `clear_up_to` percent threshold and identifies the least cloudy.
    Each scene is counted once, using its latest logged value.
    """
    tables = read_tables(spark, folder, LOG, LEDGER, WORK_CATALOG)
    return clouds.cloud_by_tile_month(*tables, clear_up_to)


def sql_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count jobs by scene baseline and status using the registered SQL views and functions.

    Shows whether a new source data baseline performs worse than earlier ones. Also serves as the
    usage example for `sql_access`.
    """
    sql_access.register(open_folder(spark, folder))
    return spark.sql(JOBS_BY_BASELINE)


def sql_worker_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Rank workers by latest activity, and each worker's products newest first, using SQL.

    Both rankings match the dashboard. A worker with no products has one row with `product_rank` 0.
    """
    sql_access.register(open_folder(spark, folder))
    return spark.sql(WORKERS_WITH_PRODUCTS)


def sql_queue_forecast(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Return each tile's queue position range and time until its last scene is claimed, using SQL.

    `hours_to_clear` assumes the claim rate of the week before `now`, and is null if that is zero.
    """
    sql_access.register(open_folder(spark, folder))
    return spark.sql(QUEUE_FORECAST, args={"now": now.isoformat()})
