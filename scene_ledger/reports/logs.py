"""Job log reports: listings, summaries and the job history that the ledger does not retain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions import messages, paths
from scene_ledger.functions.text import (
    regexp_extract_or_null,
    decode_category,
    encode_category,
)
from scene_ledger.functions.times import micros_between, seconds_between
from scene_ledger.operators.columns import with_computed_once
from scene_ledger.operators.ordering import (
    preceding_max,
    nulls_last,
    running_min,
    running_total,
    with_running_aggregates,
)
from scene_ledger.operators.scene_rows import with_scene
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import materialize_if_large
from scene_ledger.sources.tables import FINAL_STATUSES, LOG_DATE


def daily_volume(log: DataFrame) -> DataFrame:
    """Return line count, job count, message bytes and id range per `log_date` of a stored log."""
    return log.groupBy(LOG_DATE).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("job_id").alias("jobs"),
        F.sum(F.octet_length("message")).alias("message_bytes"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def job_spans(log: DataFrame) -> DataFrame:
    """Return each job's `execution_seconds`: whole seconds from first to last log timestamp."""
    duration = seconds_between(F.min("ts"), F.max("ts"))
    return log.groupBy("job_id").agg(duration.alias("execution_seconds"))


def summarize_logs(log: DataFrame) -> DataFrame:
    """Return each job's line count, first timestamp, and last line's timestamp, id and message."""
    has_timestamp = F.col("ts").isNotNull()
    line_summaries = log.select(
        "job_id",
        F.lit(1).alias("line_count"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.when(has_timestamp, F.col("id")).alias("last_log_id"),
        F.when(has_timestamp, F.col("message")).alias("last_message"),
    )
    return merge_log_summaries(line_summaries)


def merge_log_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial `summarize_logs` results into one row per job."""
    merged = summaries.groupBy("job_id").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_ts").alias("first_ts"),
        F.max(F.struct("last_ts", "last_log_id", "last_message")).alias("last"),
    )
    return merged.select("job_id", "line_count", "first_ts", "last.*")


def log_listing(log: DataFrame) -> DataFrame:
    """Number each job's log lines in timestamp order and add the gap since the previous line."""
    numbered = with_running_aggregates(
        log.selectExpr("id AS log_id", "job_id", "ts", "message"),
        ["job_id"],
        [*nulls_last("ts"), "log_id"],
        rescan=True,
        line_no=running_total(F.lit(1)),
        previous=preceding_max("ts"),
    )
    gap = micros_between("previous", "ts").alias("gap_micros")
    return numbered.select("log_id", "job_id", "line_no", "ts", "message", gap)


def logs_for_job(log: DataFrame, job_id: int) -> DataFrame:
    """Return the sorted `log_listing` for one job; empty if the job is unknown."""
    return log_listing(log.filter(F.col("job_id") == job_id)).orderBy("line_no")


def source_products(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `job_id`, `processor_id` and `src_uri` for jobs whose scene has a URI."""
    return with_scene(ledger, catalog.filter(F.col("uri_body").isNotNull())).select(
        F.col("id").alias("job_id"),
        "processor_id",
        paths.product_uri("uri_body").alias("src_uri"),
    )


def logs_for_products(
    products: DataFrame, ledger: DataFrame, catalog: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the log lines of all jobs whose `src_uri` is in `products`, across processors."""
    requested = products.select("src_uri").distinct()
    uris = catalog.select(paths.product_uri("uri_body").alias("src_uri"))
    jobs = salted_join(
        source_products(ledger, catalog), requested, ["src_uri"], "semi", uris
    )
    # Materializing gives Spark the actual size of `jobs`. If it is small, Spark broadcasts it
    # and avoids shuffling the log.
    lines = salted_join(log, materialize_if_large(jobs), ["job_id"])
    return lines.selectExpr(
        "id AS log_id", "src_uri", "job_id", "processor_id", "ts", "message"
    )


def logs_for_product(
    src_uri: str, ledger: DataFrame, catalog: DataFrame, log: DataFrame
) -> DataFrame:
    """Return `logs_for_products` for one URI in time order; empty for a blank or unknown URI."""
    requested = source_products(ledger, catalog).filter(F.col("src_uri") == src_uri)
    return logs_for_products(requested, ledger, catalog, log).orderBy(
        *nulls_last("ts"), "log_id"
    )


def transition_events(log: DataFrame) -> DataFrame:
    """Parse the log lines written by the ledger into events of `kind` final, update or retry."""
    message = F.col("message")
    formats = {
        "final": (messages.FINAL_PREFIX, messages.FINAL_LINE),
        "update": (messages.UPDATE_PREFIX, messages.UPDATE_LINE),
        "retry": (messages.RETRY_PREFIX, messages.RETRY_LINE),
    }
    kind_exprs = (
        F.when(message.startswith(prefix) & message.rlike(pattern), kind)
        for kind, (prefix, pattern) in formats.items()
    )

    def extract_group(kind: str, group: int) -> Column:
        return F.when(
            F.col("kind") == kind,
            regexp_extract_or_null(message, formats[kind][1], group),
        )

    events = with_computed_once(log, kind=F.coalesce(*kind_exprs)).filter(
        F.col("kind").isNotNull()
    )
    return events.select(
        F.col("id").alias("log_id"),
        "job_id",
        "ts",
        "kind",
        F.lower(extract_group("final", 1)).alias("status"),
        extract_group("update", 1).try_cast("bigint").alias("old_processor_id"),
        extract_group("update", 2).try_cast("bigint").alias("new_processor_id"),
        extract_group("retry", 1).alias("old_worker_id"),
        extract_group("retry", 2).alias("new_worker_id"),
        extract_group("retry", 3).try_cast("int").alias("attempt"),
    )


def run_history(log: DataFrame) -> DataFrame:
    """Group each job's timestamped lines into runs; each retry or update starts a new run.

    Lines are deduplicated first, so a duplicate retry line does not start an extra run.
    """
    deduped = (
        log.dropna(subset="ts")
        .groupBy("job_id", "ts", "message")
        .agg(F.min("id").alias("id"))
    )
    # Encode as integers so Spark can use hash aggregation; strings would force another full sort.
    restart = encode_category(
        messages.RESTART_KINDS, messages.restart_kind("message")
    ).alias("restart")
    outcome = encode_category(FINAL_STATUSES, messages.final_status("message")).alias(
        "outcome"
    )
    numbered = with_running_aggregates(
        deduped.select("job_id", "ts", "id", restart, outcome),
        ["job_id"],
        ["ts", "id"],
        line_no=running_total(F.lit(1)),
        restarts=running_total(F.isnotnull("restart").cast("int")),
        first_line=running_min(F.struct("ts", "id", "restart")),
    )
    # If a job's first line is a restart, there is no earlier run to count.
    run_no = F.col("restarts") + F.isnull("first_line.restart").cast("int")
    opened_by = decode_category(messages.RESTART_KINDS, F.max("restart"))
    last_outcome = F.max_by("outcome", F.when(F.isnotnull("outcome"), F.col("line_no")))
    return numbered.groupBy("job_id", run_no.alias("run_no")).agg(
        F.coalesce(opened_by, F.lit("process")).alias("opened_by"),
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.count("*").alias("line_count"),
        decode_category(FINAL_STATUSES, last_outcome).alias("outcome"),
    )


def ledger_log_audit(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Return jobs whose ledger status differs from their latest logged status.

    Canceled jobs are excluded because cancellation is never logged.
    """
    restart_status = F.when(messages.restart_kind("message").isNotNull(), "running")
    logged_status = F.coalesce(restart_status, messages.final_status("message"))
    latest_status_lines = (
        with_computed_once(log, meaning=logged_status)
        .dropna(subset=["ts", "meaning"])
        .groupBy("job_id")
        .agg(F.max(F.struct("ts", "id", "meaning")).alias("line"))
    )
    jobs = ledger.filter(F.col("status") != "canceled")
    return (
        jobs.selectExpr("id AS job_id", "status AS ledger_status")
        .join(latest_status_lines, "job_id", "left")
        .select(
            "job_id",
            "ledger_status",
            F.coalesce("line.meaning", F.lit("running")).alias("logged_status"),
            F.col("line.id").alias("log_id"),
            F.col("line.ts").alias("logged_at"),
        )
        .filter(F.col("ledger_status") != F.col("logged_status"))
    )
