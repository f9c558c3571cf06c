"""Allocate items to queued requests, where each queue (`lane`) has its own ranked candidates.

The k-th request in a queue gets the queue's k-th item. When candidate lists overlap, items are
first allocated among the queues, so that:

- no item is allocated twice;
- a queue has unmet demand only if all its candidates are allocated;
- no queue skips an item that remains unallocated.

A contested item goes to the queue with the earliest request overall; otherwise a hash of the item
and queue breaks the tie. Hashing distributes a long shared list in a few iterations, whereas a
fixed queue priority would need one iteration per queue.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.operators.columns import union_all
from scene_ledger.operators.ordering import Order, top_n_per_group, with_row_numbers
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import (
    materialize,
    materialize_if_large,
    materialize_observed,
)


def allocate_to_requests(
    requests: DataFrame,
    order: Order,
    candidates: Iterable[DataFrame],
    overlapping: bool = True,
) -> DataFrame:
    """Return each request with its allocated `item`, or null if none is available.

    Args:
        requests: Requests with a `lane` column identifying their queue. Scanned several times.
        order: Sort order in which requests are served.
        candidates: DataFrames of `lane`, `item` and `rank`, allocated lowest rank first. All
            candidates for a queue must be in one DataFrame; rank types may differ between them.
        overlapping: Whether an item allocated to one queue becomes unavailable to the others.
    """
    earliest_hash = F.min_by(F.xxhash64("lane"), F.struct(*order))
    summary = requests.agg(F.count("*"), F.min("lane") != F.max("lane"), earliest_hash)
    demand, has_multiple_queues, first_queue_hash = summary.first()
    # No queue needs more candidates than the total number of requests.
    top_dfs = (
        top_n_per_group(df, "place", ["lane"], ["rank", "item"], demand)
        for df in candidates
    )
    ranked = union_all(df.select("lane", "item", "place") for df in top_dfs)
    if overlapping and has_multiple_queues:
        queues = requests.groupBy("lane").agg(F.count("*").alias("demand"))
        priority = F.struct(
            F.xxhash64("lane") != first_queue_hash, F.xxhash64("lane", "item"), "lane"
        )
        allocations = allocate_to_queues(ranked, queues, priority)
    else:
        allocations = ranked.withColumnRenamed("place", "turn")
    numbered_requests = with_row_numbers(requests, "turn", ["lane"], order, rescan=True)
    return numbered_requests.join(allocations, ["lane", "turn"], "left").drop(
        "lane", "turn"
    )


def allocate_to_queues(
    candidates: DataFrame, queues: DataFrame, priority: Column
) -> DataFrame:
    """Return the `item` allocated to each `lane` and `turn`, numbered from 1 in candidate order.

    Each item goes to the highest-priority queue that lists it. An over-allocated queue truncates
    its list after the last item it needs, and the surplus is reallocated (Gale and Shapley,
    "College admissions and the stability of marriage", 1962).

    Args:
        candidates: `lane`, `item` and the item's position (`place`) in that queue's list.
        queues: Each `lane` and its `demand`.
        priority: Ranks the queues competing for an item, lowest value first. Must have no ties.
    """
    candidates = materialize(candidates)
    queues = materialize(queues)
    limits = queues.withColumn("last_place", F.lit(None).cast("bigint"))
    best = F.min_by(F.struct("lane", "place", "demand"), priority).alias("best")
    while True:
        eligible = salted_join(candidates, limits, ["lane"]).filter(
            "place <= nvl(last_place, place)"
        )
        allocations = eligible.groupBy("item").agg(best).select("item", "best.*")
        allocations, metrics = materialize_observed(
            with_row_numbers(allocations, "turn", ["lane"], ["place"]),
            spare=F.count_if(F.col("turn") > F.col("demand")),
        )
        if not metrics["spare"]:
            return allocations.select("lane", "turn", "item")
        cutoffs = allocations.filter("turn = demand").selectExpr(
            "lane", "place AS last_place"
        )
        limits = materialize_if_large(queues.join(cutoffs, "lane", "left"))
