"""Dispatch jobs in response to worker requests.

Every request gets one row in the `answers` table, in the same commit as the resulting ledger rows
and log lines. A request that already has a response is never reprocessed.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.jobs.inserts import filter_new_rows
from scene_ledger.jobs.ledger import (
    read_referenced_jobs,
    build_log_append,
    require_unique_keys,
)
from scene_ledger.operators.columns import union_all
from scene_ledger.plans import claims
from scene_ledger.plans.claims import ANSWERS, SERVED, Policy
from scene_ledger.plans.queue import DEFAULT_PATTERN
from scene_ledger.plans.routing import (
    MOVE_ACTIONS,
    REQUEST_ACTIONS,
    has_action,
    is_accepted,
    route_requests,
    select_requests,
)
from scene_ledger.runtime.scratch import (
    materialize,
    materialize_if_large,
    materialize_observed,
)
from scene_ledger.sources.settings import power_is_on
from scene_ledger.sources.store import Append, Store, Upsert, Version
from scene_ledger.sources.tables import LEDGER, REQUESTS, SETTINGS, WORK_CATALOG

REJECTED_REQUESTS = replace(
    REQUESTS,
    name="refused_requests",
    columns={**REQUESTS.columns, "deliveries": "bigint", "verdict": "string"},
)
ACCEPTED_REQUESTS = replace(
    REJECTED_REQUESTS, name="accepted_requests", partition_by=("action",)
)


def store_routed_requests(
    store: Store, requests: DataFrame, policy: Policy = Policy()
) -> Version:
    """Store accepted requests by action for later serving, and rejected ones with the reason."""

    def stage_routed_requests(version: Version) -> Version:
        routed = _route_with_policy(version, requests, policy)
        for table in (ACCEPTED_REQUESTS, REJECTED_REQUESTS):
            routed = filter_new_rows(version, table, routed)
        routed = materialize_if_large(routed)
        return version.stage(
            Append(ACCEPTED_REQUESTS, routed.filter(is_accepted())),
            Append(REJECTED_REQUESTS, routed.filter(~is_accepted())),
        )

    return store.update(stage_routed_requests)


def serve_requests(
    store: Store, requests: DataFrame, policy: Policy = Policy()
) -> Version:
    """Respond to requests of any action and record the assigned jobs in the ledger and log."""
    return store.update(lambda version: stage_responses(version, requests, policy))


def claim_scenes(
    store: Store,
    requests: DataFrame,
    pattern: str | None = DEFAULT_PATTERN,
    policy: Policy = Policy(),
) -> Version:
    """Serve `process` requests for one URI pattern, or for all patterns if it is None."""
    return serve_requests(store, select_requests(requests, "process", pattern), policy)


def claim_retries(
    store: Store, requests: DataFrame, policy: Policy = Policy()
) -> Version:
    """Serve `retry` requests, prioritizing each processor's failed jobs by fewest attempts."""
    return serve_requests(store, select_requests(requests, "retry"), policy)


def claim_reassignments(
    store: Store,
    requests: DataFrame,
    action: str,
    old_processor_id: int,
    new_processor_id: int,
    policy: Policy = Policy(),
) -> Version:
    """Serve `update` or `delete` requests that reassign jobs between the given processors."""
    selected_requests = select_requests(
        requests, action, None, old_processor_id, new_processor_id
    )
    return serve_requests(store, selected_requests, policy)


def stage_responses(
    version: Version, requests: DataFrame, policy: Policy = Policy()
) -> Version:
    """Stage the changes for `serve_requests`; return `version` as is if no request is pending."""
    unanswered = filter_new_rows(
        version, ANSWERS, _route_with_policy(version, requests, policy)
    )
    count_exprs = {
        action: F.count_if(is_accepted() & has_action(action))
        for action in REQUEST_ACTIONS
    }
    pending, counts = materialize_observed(unanswered, **count_exprs)
    if not counts["rows"]:
        return version
    actions = {action for action in REQUEST_ACTIONS if counts[action]}
    planned_responses = _plan_responses(
        version, pending.filter(is_accepted()), actions, policy
    )
    rejected = pending.filter(~is_accepted()).withColumnRenamed("verdict", "outcome")
    rejection_responses = ANSWERS.conform(rejected, fill=True)
    draft = version.stage(
        Append(ANSWERS, union_all([*planned_responses, rejection_responses]))
    )
    return _stage_jobs(draft, actions) if actions else draft


def _route_with_policy(
    version: Version, requests: DataFrame, policy: Policy
) -> DataFrame:
    return route_requests(
        requests, power_is_on(version.read(SETTINGS)), policy.listings
    )


def _plan_responses(
    version: Version, accepted: DataFrame, actions: Collection[str], policy: Policy
) -> list[DataFrame]:
    """Plan responses for the requested actions. Retried jobs are excluded from reassignment."""
    ledger = version.read(LEDGER)
    work_catalog = version.read(WORK_CATALOG)
    has_moves = any(action in actions for action in MOVE_ACTIONS)
    plans, retried_job_ids = [], None
    if "process" in actions:
        action_requests = accepted.filter(has_action("process"))
        plans.append(
            claims.plan_new_jobs(
                action_requests, ledger, work_catalog, version.last_id(LEDGER), policy
            )
        )
    if "retry" in actions:
        retries = claims.plan_retries(
            accepted.filter(has_action("retry")), ledger, work_catalog, policy
        )
        if has_moves:
            retries = materialize(retries)
            retried_job_ids = retries.select("job_id")
        plans.append(retries)
    if has_moves:
        action_requests = accepted.filter(has_action(*MOVE_ACTIONS))
        plans.append(
            claims.plan_moves(
                action_requests, ledger, work_catalog, policy, retried_job_ids
            )
        )
    return plans


def _stage_jobs(draft: Version, actions: set[str]) -> Version:
    """Upsert the newly assigned jobs into the ledger; only retries and reassignments are logged."""
    served = draft.last_appended(ANSWERS).filter(F.col("outcome") == SERVED)
    jobs = claims.new_ledger_rows(served)
    log_appends = []
    if actions != {"process"}:
        jobs = jobs.union(
            claims.restarted_ledger_rows(served, read_referenced_jobs(draft, served))
        )
        restart_lines = served.selectExpr(
            "job_id", "log_message AS message", "ts"
        ).dropna()
        log_appends.append(build_log_append(draft, restart_lines))
    draft = draft.stage(Upsert(LEDGER, jobs), *log_appends)
    if actions != {"retry"}:
        require_unique_keys(draft, served.selectExpr("job_id AS id", "src_product_id"))
    return draft
