"""Build the queue of scenes awaiting processing."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.errors import UnknownNameError
from scene_ledger.functions import paths, scenes
from scene_ledger.functions.text import contains_pattern
from scene_ledger.operators.ordering import (
    Order,
    top_n_per_group,
    newest_first,
    nulls_last,
    with_row_numbers,
)
from scene_ledger.operators.patterns import match_patterns
from scene_ledger.operators.scene_rows import with_tile_and_time
from scene_ledger.runtime.scratch import materialize_if_large

DEFAULT_PATTERN = scenes.SOURCE_LEVEL
DEFAULT_LISTING = "default"

# A listing maps the working catalog and ledger to candidate scenes: `id`, `uri_body` and a
# `rank` of any sortable type. Scenes are allocated in ascending order of rank, then id.
Listing = Callable[[DataFrame, DataFrame], DataFrame]


def requested_pattern() -> Column:
    """Return the requested pattern that a scene URI must contain, or the default if null."""
    return F.coalesce("src_pattern", F.lit(DEFAULT_PATTERN))


def requested_listing() -> Column:
    """Return the requested listing name, or the default if null."""
    return F.coalesce("listing", F.lit(DEFAULT_LISTING))


def unclaimed_scenes(
    catalog: DataFrame, ledger: DataFrame, processor_id: int | None = None
) -> DataFrame:
    """Return catalog rows with no job, considering only jobs of `processor_id` if given."""
    if processor_id is not None:
        ledger = ledger.filter(F.col("processor_id") == processor_id)
    return catalog.join(
        ledger.select(F.col("src_product_id").alias("id")), "id", "anti"
    )


def _queue_order() -> Order:
    return [*nulls_last("tile"), *newest_first("acquired")]


def default_listing(work: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return unclaimed scenes ranked by tile, then by acquisition time, newest first."""
    rank = F.struct(*_queue_order())
    unclaimed = with_tile_and_time(unclaimed_scenes(work, ledger))
    return unclaimed.select("id", "uri_body", "tile", "acquired", rank.alias("rank"))


def independent_listing(processor_id: int) -> Listing:
    """Return a variant of the default listing that ignores other processors' claims."""

    def list_candidates(work: DataFrame, ledger: DataFrame) -> DataFrame:
        return default_listing(
            work, ledger.filter(F.col("processor_id") == processor_id)
        )

    return list_candidates


# Listings available to requests, unless an `Policy` allows others.
LISTINGS: Mapping[str, Listing] = {DEFAULT_LISTING: default_listing}


def numbered_queue(
    work: DataFrame, ledger: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return all unclaimed scenes matching the pattern, with their queue positions."""
    unclaimed = unclaimed_scenes(
        work.filter(contains_pattern("uri_body", pattern)), ledger
    )
    src_uri = paths.product_uri("uri_body").alias("src_uri")
    queue = with_tile_and_time(unclaimed).select("id", "tile", "acquired", src_uri)
    numbered = with_row_numbers(queue, "queue_position", [], [*_queue_order(), "id"])
    return numbered.select("id", "queue_position", "tile", "acquired", "src_uri")


def next_candidates(
    requests: DataFrame,
    work: DataFrame,
    ledger: DataFrame,
    limit: int = 5,
    listing: str = DEFAULT_LISTING,
    listings: Mapping[str, Listing] = LISTINGS,
) -> DataFrame:
    """Return the listing's top `limit` scenes for each pattern in the process requests.

    Each task keeps only match counts and its top N, so the full set of matches is never stored.
    """
    if listing not in listings:
        raise UnknownNameError(f"listing {listing!r} is not one of {sorted(listings)}")
    process_requests = requests.filter(F.col("action") == "process")
    patterns = process_requests.select(requested_pattern().alias("pattern")).distinct()
    matches = match_patterns(listings[listing](work, ledger), "uri_body", patterns)
    matches = matches.select("pattern", "id", "rank")
    match_counts = matches.groupBy("pattern").agg(F.count("*").alias("candidate_count"))
    top_matches = top_n_per_group(
        matches, "candidate_rank", ["pattern"], ["rank", "id"], limit
    )
    return (
        materialize_if_large(top_matches.join(match_counts, "pattern"))
        .join(work, "id")
        .select(
            "pattern",
            F.col("candidate_rank").cast("int"),
            "id",
            paths.product_uri("uri_body").alias("src_uri"),
            "candidate_count",
        )
    )


def backlog_by_processor(
    work: DataFrame, ledger: DataFrame, processor_ids: Sequence[int]
) -> DataFrame:
    """Return, for each given processor, the source scenes it has no job for."""
    ids = F.lit(list(processor_ids)).cast("array<bigint>")
    selected_id = F.when(
        F.array_contains(ids, F.col("processor_id")), F.col("processor_id")
    )
    claims = ledger.groupBy("src_product_id").agg(
        F.collect_set(selected_id).alias("taken_by")
    )
    source_scenes = work.filter(scenes.is_source_scene("uri_body")).select(
        F.col("id").alias("src_product_id"),
        paths.product_uri("uri_body").alias("src_uri"),
    )
    return source_scenes.join(claims, "src_product_id", "left").select(
        F.explode(F.coalesce(F.array_except(ids, "taken_by"), ids)).alias(
            "processor_id"
        ),
        "src_product_id",
        "src_uri",
        F.col("taken_by").isNotNull().alias("taken_by_others"),
    )
