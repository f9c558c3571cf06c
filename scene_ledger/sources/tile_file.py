"""The tile grid: a JSON array of tile names, each with its GeoJSON geometry as text."""

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scene_ledger.errors import InputError, UnknownNameError
from scene_ledger.functions import geometry
from scene_ledger.operators.columns import with_computed_once
from scene_ledger.runtime import files
from scene_ledger.runtime.scratch import materialize_counted


def read_tile_file(spark: SparkSession, path: str) -> DataFrame:
    """Read tile entries, numbered in file order. Parsing is eager, so malformed files fail here."""
    if not files.exists(spark, path):
        raise InputError(f"there is no tile file at {path}")
    entries = spark.read.json(
        path, "name string, geometry string", multiLine=True, mode="FAILFAST"
    )
    # A JSON array is not splittable, so its entries are read in order.
    numbered = entries.select(
        F.monotonically_increasing_id().alias("entry_no"), "name", "geometry"
    )
    error_message = f"the tile file {path} is not a valid JSON array of tiles"
    try:
        grid, count = materialize_counted(numbered)
    except Py4JJavaError as error:
        if "MALFORMED_RECORD_IN_PARSING" not in str(error):
            raise
        raise InputError(error_message) from error
    # Spark parses a blank file as zero rows and a single top-level object as one row.
    if count <= 1 and not _starts_with_json_array(spark, path):
        raise InputError(error_message)
    return grid


def get_latest_tiles(grid: DataFrame) -> DataFrame:
    """Return each tile's name and geometry, deduplicated by name, keeping the last entry."""
    named_tiles = grid.filter(F.col("name").isNotNull())
    return named_tiles.groupBy("name").agg(
        F.max_by("geometry", "entry_no").alias("geometry")
    )


def get_tile_bounding_boxes(grid: DataFrame) -> DataFrame:
    """Return each tile's bounding box, or null if its geometry is malformed or empty."""
    tiles = get_latest_tiles(grid).select(
        "name", geometry.extract_coordinates("geometry").alias("positions")
    )
    return with_computed_once(tiles, **geometry.bounds("positions")).drop("positions")


def get_tile_geometry(grid: DataFrame, name: str) -> dict:
    """Return a tile's geometry as a GeoJSON object."""
    tile = get_latest_tiles(grid).filter(F.col("name") == name).first()
    if tile is None:
        raise UnknownNameError(f"the grid has no tile {name!r}")
    try:
        return json.loads(tile["geometry"] or "")
    except json.JSONDecodeError as error:
        raise InputError(f"tile {name!r} has no readable geometry") from error


def _starts_with_json_array(spark: SparkSession, path: str) -> bool:
    text_df = spark.read.text(path, wholetext=True)
    return not text_df.filter(F.col("value").rlike(r"^\uFEFF?\s*\[")).isEmpty()
