"""Select catalog rows for the working catalog, from which jobs are allocated."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions import scenes
from scene_ledger.operators.columns import with_match_flag, is_matched
from scene_ledger.operators.patterns import match_patterns
from scene_ledger.sources.tables import CATALOG


def select_by_tiles_and_date(
    catalog: DataFrame, tiles: Sequence[str], after: date
) -> DataFrame:
    """Return source scenes acquired after the date whose URI matches a tile, ignoring case."""
    tile_regex = "|".join(map(re.escape, tiles))
    matches_tile = (
        F.col("uri_body").rlike(f"(?i)T(?:{tile_regex})") if tiles else F.lit(False)
    )
    return catalog.filter(matches_tile & (scenes.acquired_day("uri_body") > after))


def find_by_names(names: DataFrame, catalog: DataFrame, work: DataFrame) -> DataFrame:
    """Look up each `name` as a wildcard pattern, returning the lowest-id catalog match as `hit`.

    `outcome` is the result of adding that row to the working catalog: `inserted`, `present` or
    `not_found`.
    """
    patterns = names.select(F.col("name").alias("pattern")).dropna().distinct()
    matches = match_patterns(catalog, "uri_body", patterns)
    first_matches = matches.groupBy("pattern").agg(
        F.min(F.struct(*CATALOG.columns)).alias("hit")
    )
    hits = first_matches.join(
        with_match_flag(work.select("id"), "known"),
        F.col("hit.id") == F.col("id"),
        "left",
    )
    outcome = F.when(F.col("hit").isNull(), "not_found").when(F.col("known"), "present")
    return patterns.join(hits, "pattern", "left").select(
        F.col("pattern").alias("name"),
        "hit",
        outcome.otherwise("inserted").alias("outcome"),
    )


def resolve_scene_names(work: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each scene name in the working catalog to the catalog rows whose URI contains it.

    Names have a fixed format, so the lookup is an equi-join on names extracted from each URI.
    """
    names = (
        work.select(scenes.extract_source_name("uri_body").alias("name"))
        .dropna()
        .distinct()
    )
    matches = (
        catalog.withColumn("name", F.explode(scenes.all_source_names("uri_body")))
        .groupBy("name")
        .agg(
            F.count("*").alias("match_count"),
            F.min("id").alias("location_id"),
            F.min_by("uri_body", "id").alias("uri_body"),
        )
        .join(
            with_match_flag(work.selectExpr("id AS location_id"), "in_work"),
            "location_id",
            "left",
        )
    )
    return names.join(matches, "name", "left").select(
        "name",
        F.zeroifnull("match_count").alias("match_count"),
        "location_id",
        "uri_body",
        is_matched("in_work"),
    )


def find_drift(work: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ids that differ between the two catalogs, with both rows and the `drift` type.

    `drift` is `gone` (deleted from the catalog), `changed` (the rows differ) or `missing` (a source
    scene absent from the working catalog).
    """
    row_struct = F.struct(*CATALOG.columns)
    joined = work.select("id", row_struct.alias("work_row")).join(
        catalog.select("id", row_struct.alias("catalog_row")), "id", "full"
    )
    is_source = scenes.is_source_scene("catalog_row.uri_body")
    drift = (
        F.when(F.col("catalog_row").isNull(), "gone")
        .when(F.col("work_row") != F.col("catalog_row"), "changed")
        .when(F.col("work_row").isNull() & is_source, "missing")
    )
    return joined.withColumn("drift", drift).filter(F.col("drift").isNotNull())


def describe_drift(drift: DataFrame, ledger: DataFrame) -> DataFrame:
    """Format the output of `find_drift` as a report with the number of affected jobs per row."""
    job_counts = ledger.groupBy(F.col("src_product_id").alias("id")).count()
    return drift.join(job_counts, "id", "left").select(
        "id",
        "drift",
        F.col("work_row.uri_body").alias("work_uri"),
        F.col("catalog_row.uri_body").alias("catalog_uri"),
        F.zeroifnull("count").alias("job_count"),
    )
