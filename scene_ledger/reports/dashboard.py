"""Reports for the status, workers, products and job pages of the monitoring dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions import paths, scenes
from scene_ledger.functions.text import blank_if_null, null_if_blank, encode_category
from scene_ledger.functions.times import duration_label, duration_text, integer_divide
from scene_ledger.operators.ordering import (
    newest_first,
    running_total,
    with_row_numbers,
    with_running_aggregates,
)
from scene_ledger.operators.scene_rows import with_scene
from scene_ledger.operators.skew import salted_join
from scene_ledger.reports.logs import job_spans, summarize_logs
from scene_ledger.reports.outputs import match_reference_l2a
from scene_ledger.runtime.scratch import materialize, materialize_if_large
from scene_ledger.sources.tables import STATUSES

UNKNOWN_PRODUCT = "Unknown Product"


def select_jobs(
    ledger: DataFrame,
    worker: str | None = None,
    status: str | None = None,
    processor_id: int | None = None,
) -> DataFrame:
    """Return jobs matching all given filters. An empty `worker` (a blank field) is ignored."""
    filters = {
        "worker_id": worker or None,
        "status": status,
        "processor_id": processor_id,
    }
    for name, value in filters.items():
        if value is not None:
            ledger = ledger.filter(F.col(name) == value)
    return ledger


def status_summary(ledger: DataFrame) -> DataFrame:
    """Return the job count and display order for each status."""
    return sum_status_counts(ledger.selectExpr("status", "1 AS job_count"))


def sum_status_counts(counts: DataFrame) -> DataFrame:
    """Sum `job_count` by `status` into a `status_summary`. Input counts may be negative."""
    totals = counts.groupBy("status").agg(F.sum("job_count").alias("job_count"))
    status_order = encode_category(STATUSES, "status").alias("status_order")
    return totals.filter("job_count > 0").select("status", status_order, "job_count")


def workers_overview(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Return each worker's job counts and the time of its latest job update or log line."""
    last_log_times = log.groupBy(F.col("job_id").alias("id")).agg(
        F.max("ts").alias("last_line")
    )
    statuses = ("running", "finished", "failed", "skipped")
    return (
        ledger.filter(F.col("worker_id").isNotNull())
        .join(last_log_times, "id", "left")
        .groupBy("worker_id")
        .agg(
            F.count("*").alias("total_jobs"),
            *(
                F.count_if(F.col("status") == name).alias(f"{name}_jobs")
                for name in statuses
            ),
            F.max(F.greatest("updated_at", "last_line")).alias("last_seen"),
        )
    )


def ranked_workers(overview: DataFrame) -> DataFrame:
    """Add `worker_rank` to a `workers_overview`, ranking the most recently seen worker first."""
    order_by = [*newest_first("last_seen"), "worker_id"]
    return with_row_numbers(overview, "worker_rank", [], order_by)


def products_overview(
    ledger: DataFrame, catalog: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the scene, worker, run time and result of each job whose scene is in the catalog."""
    jobs = with_scene(ledger, catalog).withColumnRenamed("id", "job_id")
    return jobs.join(job_spans(log), "job_id", "left").select(
        "job_id",
        "worker_id",
        paths.source_path("uri_scheme", "uri_body").alias("source_path"),
        scenes.acquired("uri_body").alias("acquired"),
        scenes.tile("uri_body").alias("tile"),
        "execution_seconds",
        duration_text("execution_seconds").alias("total_execution_time"),
        "status",
        "err_msg",
    )


def products_summary(
    ledger: DataFrame,
    catalog: DataFrame,
    log: DataFrame,
    worker: str | None = None,
    only_failed: bool = False,
) -> DataFrame:
    """Return `products_overview` with short labels and optional worker and failure filters."""
    if worker or only_failed:
        # Materializing gives Spark accurate size statistics for the filtered jobs. If there are
        # few, it can avoid shuffling the rows of other jobs.
        status = "failed" if only_failed else None
        ledger = materialize_if_large(select_jobs(ledger, worker, status))
        job_ids = ledger.selectExpr("id AS job_id")
        log = salted_join(
            log.select("job_id", "ts"), job_ids, ["job_id"], "semi", with_copies=True
        )
    return products_overview(ledger, catalog, log).select(
        "job_id",
        paths.product_label("source_path").alias("label"),
        "acquired",
        "tile",
        "execution_seconds",
        "total_execution_time",
        "status",
        blank_if_null("err_msg").alias("err_msg"),
    )


def execution_time_histogram(overview: DataFrame, bins: int = 50) -> DataFrame:
    """Build equal-width histograms of `products_overview` run times for all and for failed jobs.

    If all run times are equal, the range is padded by half a second on each side. Bins use integer
    arithmetic in half-second units to avoid rounding errors at bin edges.
    """
    seconds = F.col("execution_seconds")
    scopes = F.when(F.col("status") == "failed", F.lit(["all", "failed"])).otherwise(
        F.lit(["all"])
    )
    scoped = overview.withColumn("scope", F.explode(scopes))
    duration_counts = materialize(
        scoped.groupBy("scope", seconds).agg(F.count("*").alias("jobs"))
    )

    padding = (F.min(seconds) == F.max(seconds)).cast("int")
    ranges = duration_counts.groupBy("scope").agg(
        (2 * F.min(seconds) - padding).alias("low"),
        (2 * (F.max(seconds) - F.min(seconds) + padding)).alias("width"),
        F.sum(F.when(seconds.isNull(), F.col("jobs")).otherwise(0)).alias(
            "missing_jobs"
        ),
    )
    low = F.col("low")
    width = F.col("width")
    bin_index = F.col("bin")
    assigned_bin = F.least(
        integer_divide(bins * (2 * seconds - low), width), F.lit(bins - 1)
    )
    bin_counts = (
        duration_counts.filter(seconds.isNotNull())
        .join(F.broadcast(ranges), "scope")  # Safe to broadcast: one row per scope
        .groupBy("scope", assigned_bin.cast("int").alias("bin"))
        .agg(F.sum("jobs").alias("jobs"))
    )
    all_bins = ranges.dropna().withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    label_seconds = integer_divide(
        F.greatest(low * bins + bin_index * width, F.lit(0)), 2 * bins
    )
    return all_bins.join(bin_counts, ["scope", "bin"], "left").select(
        "scope",
        "bin",
        (low / 2 + bin_index * width / 2 / bins).alias("lower_edge"),
        (low / 2 + (bin_index + 1) * width / 2 / bins).alias("upper_edge"),
        duration_label(label_seconds).alias("label"),
        F.zeroifnull("jobs").alias("job_count"),
        "missing_jobs",
    )


def job_detail(ledger: DataFrame, catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Return each job's log page header: product, output path, overview image and log summary."""
    jobs = with_scene(ledger, catalog, "left").withColumnRenamed("id", "job_id")
    return jobs.join(summarize_logs(log), "job_id", "left").select(
        "job_id",
        F.coalesce(paths.product_name("uri_body"), F.lit(UNKNOWN_PRODUCT)).alias(
            "product_name"
        ),
        null_if_blank("dst_path").alias("dst_path"),
        paths.overview_path("dst_path").alias("overview_path"),
        F.zeroifnull("line_count").alias("line_count"),
        "first_ts",
        "last_ts",
        "last_message",
    )


def job_page(ledger: DataFrame, catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Return `job_detail` with the reference L2A quicklook, for display beside the overview."""
    quicklooks = match_reference_l2a(ledger, catalog).select("job_id", "quicklook_path")
    return job_detail(ledger, catalog, log).join(quicklooks, "job_id", "left")


def processed_by_worker(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank each worker's jobs from newest to oldest, both overall and among finished jobs."""
    jobs = with_scene(ledger.filter(F.col("worker_id").isNotNull()), catalog).select(
        F.col("id").alias("job_id"),
        "worker_id",
        paths.location_uri("uri_scheme", "uri_body").alias("l1c_source"),
        "updated_at",
        (F.col("status") == "finished").alias("finished"),
    )
    ranked_jobs = with_running_aggregates(
        jobs,
        ["worker_id"],
        [*newest_first("updated_at"), "job_id"],
        recency=running_total(F.lit(1)),
        finished_so_far=running_total(F.col("finished").cast("int")),
    )
    finished_recency = F.when(F.col("finished"), F.col("finished_so_far")).alias(
        "finished_recency"
    )
    return ranked_jobs.select(
        "job_id", "worker_id", "l1c_source", "recency", finished_recency
    )


def worker_history(
    ledger: DataFrame, catalog: DataFrame, worker: str, only_finished: bool = False
) -> DataFrame:
    """Return `job_id` and `l1c_source` for one worker's jobs, newest first."""
    worker_jobs = ledger.filter(F.col("worker_id") == worker)
    jobs = select_jobs(worker_jobs, status="finished" if only_finished else None)
    return (
        processed_by_worker(jobs, catalog)
        .orderBy("recency")
        .select("job_id", "l1c_source")
    )


def product_for_job(
    job_ids: DataFrame, ledger: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Look up the product name for each distinct `job_id` and add a `found` flag."""
    product_names = with_scene(ledger, catalog).select(
        F.col("id").alias("job_id"),
        paths.product_name("uri_body").alias("product_name"),
    )
    joined = (
        job_ids.select("job_id")
        .dropna()
        .distinct()
        .join(product_names, "job_id", "left")
    )
    return joined.withColumn("found", F.col("product_name").isNotNull())
