"""Enrich rows with scene metadata, tile and acquisition time."""

from pyspark.sql import DataFrame

from scene_ledger.functions import scenes
from scene_ledger.operators.columns import with_computed_once


def with_scene(jobs: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Join ledger rows to the scene catalog on `src_product_id`."""
    return jobs.join(
        catalog.withColumnRenamed("id", "src_product_id"), "src_product_id", how
    )


def with_tile_and_time(rows: DataFrame) -> DataFrame:
    """Add `tile` and `acquired`, parsed from `uri_body`."""
    return with_computed_once(
        rows, tile=scenes.tile("uri_body"), acquired=scenes.acquired("uri_body")
    )


def dated_scenes(rows: DataFrame) -> DataFrame:
    """Add `tile` and `acquired` from `uri_body`, dropping rows where either cannot be parsed."""
    return with_tile_and_time(rows).dropna(subset=["tile", "acquired"])


def with_tile(rows: DataFrame) -> DataFrame:
    """Add `tile` from `uri_body`, dropping rows where it cannot be parsed."""
    return with_computed_once(rows, tile=scenes.tile("uri_body")).dropna(subset="tile")
