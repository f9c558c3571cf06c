"""Validate job requests from workers."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.plans.queue import LISTINGS, requested_listing, requested_pattern
from scene_ledger.sources.tables import REQUESTS

# Updates and deletes reassign a job to another processor, which regenerates or removes its output.
MOVE_ACTIONS = ("update", "delete")
REQUEST_ACTIONS = ("process", "retry", *MOVE_ACTIONS)

ACCEPTED = "accepted"
POWER_OFF = "power_off"


def has_action(*actions: str) -> Column:
    """Return whether a request's action is one of `actions`."""
    return F.col("action").isin(*actions)


def is_accepted() -> Column:
    """Return whether `route_requests` accepted a request."""
    return F.col("verdict") == ACCEPTED


def select_requests(
    requests: DataFrame,
    action: str | None = None,
    pattern: str | None = None,
    old_processor_id: int | None = None,
    new_processor_id: int | None = None,
) -> DataFrame:
    """Return the requests matching all given filters. Only process requests have a pattern."""
    filters = (
        (F.col("action"), action),
        (F.when(has_action("process"), requested_pattern()), pattern),
        (F.col("old_processor_id"), old_processor_id),
        (F.col("new_processor_id"), new_processor_id),
    )
    for column, value in filters:
        if value is not None:
            requests = requests.filter(column == value)
    return requests


def route_requests(
    requests: DataFrame, power_on: bool, listings: Collection[str] = LISTINGS
) -> DataFrame:
    """Deduplicate and validate requests, adding a `deliveries` count and a `verdict`.

    When `power_on` is false, only process requests are blocked, not retries, updates or deletes.
    """
    is_missing_processor = F.when(
        has_action(*MOVE_ACTIONS),
        F.isnull("old_processor_id") | F.isnull("new_processor_id"),
    ).otherwise(F.isnull("processor_id"))
    verdict = (
        F.when(~REQUESTS.is_complete(), "incomplete")
        .when(F.isnull("action") | ~has_action(*REQUEST_ACTIONS), "invalid_action")
        .when(is_missing_processor, "missing_processor")
        .when(~has_action("process"), ACCEPTED)
        .when(~requested_listing().isin(*listings), "unknown_listing")
        .otherwise(ACCEPTED if power_on else POWER_OFF)
    )
    deduplicated = requests.groupBy(*REQUESTS.columns).agg(
        F.count("*").alias("deliveries")
    )
    return deduplicated.withColumn("verdict", verdict)
