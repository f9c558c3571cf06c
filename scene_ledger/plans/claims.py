"""Plan job assignments for a batch of worker requests.

Workers do not lock and claim individual rows. Equivalent requests form a queue (`lane`) with
ranked candidate scenes, and `allocate_to_requests` assigns the k-th scene to the k-th request:

    action           queue key               candidates
    process          listing and pattern     matching unclaimed scenes, in listing order
    retry            processor               its failed jobs, fewest attempts first
    update, delete   old and new processor   the old one's jobs missing from the new one, by id

Each planner takes deduplicated, valid requests for its own actions and returns one `ANSWERS` row
per request. Requests are scanned several times, so they should be cheap to read.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions import messages, paths
from scene_ledger.operators.allocation import allocate_to_requests
from scene_ledger.operators.columns import union_all
from scene_ledger.operators.ordering import nulls_last, with_row_numbers
from scene_ledger.operators.patterns import match_patterns
from scene_ledger.operators.skew import salted_join
from scene_ledger.plans.queue import (
    LISTINGS,
    Listing,
    requested_listing,
    requested_pattern,
)
from scene_ledger.plans.routing import has_action
from scene_ledger.runtime.scratch import ScratchTable, materialize, materialize_if_large
from scene_ledger.sources.tables import LEDGER, Table

SERVED = "served"
NO_CANDIDATE = "no_candidate"

# Responses to workers. `outcome` is one of the two values above, or a request's rejection reason.
# The `old_` columns hold the previous state of a job that the worker takes over.
ANSWERS = Table(
    "answers",
    {
        "request_id": "bigint",
        "action": "string",
        "worker_id": "string",
        "processor_id": "bigint",
        "pattern": "string",
        "ts": "timestamp_ntz",
        "outcome": "string",
        "job_id": "bigint",
        "src_product_id": "bigint",
        "src_uri": "string",
        "attempts": "int",
        "old_status": "string",
        "old_src_uri": "string",
        "old_product_uri": "string",
        "log_message": "string",
    },
    key=("request_id",),
    required=("request_id",),
    sort_by=("request_id",),
)


@dataclass(frozen=True)
class Policy:
    """Rules for allocating jobs to requests.

    Attributes:
        order: Request columns that determine the order in which requests are served.
        listings: The listings available to process requests.
        retry_limit: Failed jobs with this many attempts are not retried; no limit if None.
        movable_statuses: Statuses in which a job may move to another processor; all if None.
    """

    order: Sequence[str] = ("ts", "request_id")
    listings: Mapping[str, Listing] = field(default_factory=lambda: LISTINGS)
    retry_limit: int | None = None
    movable_statuses: Sequence[str] | None = None


def plan_new_jobs(
    requests: DataFrame,
    ledger: DataFrame,
    work_catalog: DataFrame,
    last_job_id: int,
    policy: Policy = Policy(),
) -> DataFrame:
    """Assign unclaimed scenes to process requests, with sequential job IDs after `last_job_id`."""
    resolved = requests.withColumns(
        {"listing": requested_listing(), "pattern": requested_pattern()}
    )
    queue_key = F.struct("listing", "pattern").alias("lane")

    def get_candidates(listing: str) -> DataFrame:
        patterns = (
            resolved.filter(F.col("listing") == listing).select("pattern").distinct()
        )
        matched = match_patterns(
            policy.listings[listing](work_catalog, ledger), "uri_body", patterns
        )
        tagged = matched.withColumn("listing", F.lit(listing))
        return tagged.select(queue_key, F.col("id").alias("item"), "rank")

    candidates = map(get_candidates, policy.listings)
    allocations = materialize(
        allocate_to_requests(resolved.select("*", queue_key), policy.order, candidates)
    )
    numbered = with_row_numbers(
        _filter_served(allocations), "number", ["action"], policy.order, rescan=True
    )
    jobs = numbered.withColumns(
        {"job_id": F.col("number") + last_job_id, "attempts": F.lit(1)}
    )
    return _build_responses(allocations, _with_scene_uri(jobs, work_catalog))


def plan_retries(
    requests: DataFrame,
    ledger: DataFrame,
    work_catalog: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """Assign each processor's failed jobs to its retry requests, incrementing the attempt count."""
    failed = ledger.filter(F.col("status") == "failed")
    if policy.retry_limit is not None:
        failed = failed.filter(F.zeroifnull("attempts") < policy.retry_limit)
    queue_key = F.col("processor_id").alias("lane")
    rank = F.struct(*nulls_last("attempts"), "id").alias("rank")
    candidates = _filter_in_work_catalog(failed, work_catalog).select(
        queue_key, F.col("src_product_id").alias("item"), rank
    )

    queued = requests.select("*", queue_key)
    allocations = materialize(
        allocate_to_requests(queued, policy.order, [candidates], overlapping=False)
    )
    jobs = _with_existing_job(
        _filter_served(allocations), failed, work_catalog, owner="processor_id"
    )
    attempts = F.zeroifnull("old_attempts") + 1
    message = messages.retry_line("old_worker_id", "worker_id", attempts)
    return _build_responses(
        allocations, jobs.withColumns({"attempts": attempts, "log_message": message})
    )


def plan_moves(
    requests: DataFrame,
    ledger: DataFrame,
    work_catalog: DataFrame,
    policy: Policy = Policy(),
    excluded_jobs: DataFrame | None = None,
) -> DataFrame:
    """Reassign jobs from the old processor to the new one for update and delete requests.

    Target processors are handled sequentially, earliest request first, so no job is assigned to
    two of them. Each target's queues are allocated together, so it never receives a scene twice.

    Args:
        excluded_jobs: The `job_id` values of jobs that must not be reassigned.
    """
    movable = _filter_in_work_catalog(ledger, work_catalog).withColumnRenamed(
        "id", "job_id"
    )
    if excluded_jobs is not None:
        movable = movable.join(excluded_jobs, "job_id", "anti")
    if policy.movable_statuses is not None:
        movable = movable.filter(F.col("status").isin(*policy.movable_statuses))
    moves = ScratchTable(requests.sparkSession)
    pending = requests
    next_target = F.min_by("new_processor_id", F.struct(*policy.order))
    has_multiple_targets = F.min("new_processor_id") != F.max("new_processor_id")
    movable = movable.selectExpr(
        "processor_id AS old_processor_id", "job_id", "src_product_id"
    )
    available, has_more = movable, True
    while has_more:
        target, has_more = pending.agg(next_target, has_multiple_targets).first()
        is_target = F.col("new_processor_id") == target
        existing_scenes = ledger.filter(F.col("processor_id") == target).select(
            "src_product_id"
        )
        candidates = available.join(existing_scenes, "src_product_id", "anti")
        moves.add(
            _allocate_moves_to_processor(pending.filter(is_target), candidates, policy)
        )
        pending = pending.filter(~is_target)
        allocations = moves.read()
        available = movable.join(
            _filter_served(allocations), ["old_processor_id", "src_product_id"], "anti"
        )
    jobs = _with_existing_job(
        _filter_served(allocations), ledger, work_catalog, owner="old_processor_id"
    ).withColumns(
        {
            "attempts": F.lit(1),
            "old_src_uri": F.col("uri_body"),
            "log_message": messages.update_line("old_processor_id", "new_processor_id"),
        }
    )
    return _build_responses(allocations, jobs, processor="new_processor_id")


def new_ledger_rows(served: DataFrame) -> DataFrame:
    """Build new ledger rows for served process requests."""
    new_jobs = _mark_running(served.filter(has_action("process"))).withColumn(
        "start_time", F.col("ts")
    )
    return LEDGER.conform(new_jobs, fill=True)


def restarted_ledger_rows(served: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build ledger rows for retried and moved jobs, keeping old results until the next report."""
    previous = ledger.selectExpr(
        "id",
        "action AS old_action",
        "dst_path",
        "start_time",
        "finished_time",
        "err_msg",
    )
    action = F.when(has_action("retry"), F.col("old_action")).otherwise(F.col("action"))
    restarted = _mark_running(served.filter(~has_action("process"))).join(
        previous, "id"
    )
    return LEDGER.conform(restarted.withColumn("action", action))


def _allocate_moves_to_processor(
    requests: DataFrame, jobs: DataFrame, policy: Policy
) -> DataFrame:
    owners = requests.select("old_processor_id")
    queue_key = F.col("old_processor_id").alias("lane")
    requested_jobs = salted_join(
        jobs, materialize_if_large(owners.distinct()), owners.columns, "semi"
    )
    candidates = requested_jobs.select(queue_key, "src_product_id", "job_id").toDF(
        "lane", "item", "rank"
    )
    return allocate_to_requests(
        requests.select("*", queue_key), policy.order, [candidates]
    )


def _mark_running(served: DataFrame) -> DataFrame:
    return served.selectExpr(
        "*", "job_id AS id", "'running' AS status", "ts AS updated_at"
    )


def _filter_in_work_catalog(jobs: DataFrame, work_catalog: DataFrame) -> DataFrame:
    return jobs.join(
        work_catalog.selectExpr("id AS src_product_id"), "src_product_id", "semi"
    )


def _filter_served(allocations: DataFrame) -> DataFrame:
    return allocations.dropna(subset="item").withColumnRenamed("item", "src_product_id")


def _with_scene_uri(served: DataFrame, work_catalog: DataFrame) -> DataFrame:
    return served.join(
        work_catalog.selectExpr("id AS src_product_id", "uri_body"), "src_product_id"
    )


def _with_existing_job(
    served: DataFrame, ledger: DataFrame, work_catalog: DataFrame, owner: str
) -> DataFrame:
    """Add each scene's URI and its existing job for the processor in column `owner`.

    Both tables are joined directly to the batch, so neither is shuffled when the batch is small.
    """
    existing_jobs = ledger.selectExpr(
        f"processor_id AS {owner}",
        "src_product_id",
        "id AS job_id",
        "worker_id AS old_worker_id",
        "status AS old_status",
        "attempts AS old_attempts",
        "dst_path AS old_product_uri",
    )
    scene_uris = _with_scene_uri(served, work_catalog).select("request_id", "uri_body")
    return served.join(existing_jobs, [owner, "src_product_id"]).join(
        scene_uris, "request_id"
    )


def _build_responses(
    allocations: DataFrame, jobs: DataFrame, processor: str = "processor_id"
) -> DataFrame:
    served = jobs.withColumns(
        {"outcome": F.lit(SERVED), "src_uri": paths.product_uri("uri_body")}
    )
    unserved = allocations.filter(F.isnull("item")).withColumn(
        "outcome", F.lit(NO_CANDIDATE)
    )
    responses = union_all([served, unserved]).withColumn(
        "processor_id", F.col(processor)
    )
    return ANSWERS.conform(responses, fill=True)
