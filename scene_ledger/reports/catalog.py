"""Reports on catalog contents and processing coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.functions import paths, scenes
from scene_ledger.functions.geometry import Box
from scene_ledger.functions.text import decode_category, encode_category
from scene_ledger.functions.times import month_start
from scene_ledger.operators.columns import with_match_flag
from scene_ledger.operators.scene_rows import dated_scenes, with_tile
from scene_ledger.operators.skew import salted_join

# Processing states in priority order. A scene takes the highest-priority state among its jobs.
SCENE_STATES = ("finished", "running", "skipped", "stopped", "unprocessed")


def enrich_catalog(catalog: DataFrame) -> DataFrame:
    """Parse each catalog row's URI into scene metadata columns."""
    acquired = scenes.acquired("uri_body")
    return catalog.select(
        "id",
        scenes.mission("uri_body").alias("mission"),
        scenes.level("uri_body").alias("scene_level"),
        acquired.alias("acquired"),
        acquired.cast("date").alias("acquired_date"),
        scenes.baseline("uri_body").alias("baseline"),
        scenes.orbit("uri_body").alias("orbit"),
        scenes.tile("uri_body").alias("tile"),
        paths.product_uri("uri_body").alias("src_uri"),
    )


def scene_paths(catalog: DataFrame) -> DataFrame:
    """Derive the URIs, source path, product name and label for each catalog row."""
    source_path = paths.source_path("uri_scheme", "uri_body")
    return catalog.select(
        "id",
        paths.location_uri("uri_scheme", "uri_body").alias("location_uri"),
        source_path.alias("source_path"),
        paths.product_uri("uri_body").alias("src_uri"),
        paths.product_name("uri_body").alias("product_name"),
        paths.product_label(source_path).alias("label"),
    )


def scenes_in_area(catalog: DataFrame, tile_boxes: DataFrame, area: Box) -> DataFrame:
    """Return source scenes whose tile bounding box intersects `area`.

    `inside` indicates that the bounding box is fully contained in the area.
    """
    min_x, min_y, max_x, max_y = map(F.col, Box._fields)
    intersects_x = (min_x <= area.max_x) & (max_x >= area.min_x)
    intersects_y = (min_y <= area.max_y) & (max_y >= area.min_y)
    inside_x = (min_x >= area.min_x) & (max_x <= area.max_x)
    inside_y = (min_y >= area.min_y) & (max_y <= area.max_y)
    tiles = tile_boxes.filter(intersects_x & intersects_y).withColumnRenamed(
        "name", "tile"
    )
    source_scenes = catalog.filter(scenes.is_source_scene("uri_body")).select(
        "id", "uri_body"
    )
    return salted_join(with_tile(source_scenes), tiles, ["tile"]).select(
        "id",
        "tile",
        scenes.acquired("uri_body").alias("acquired"),
        *Box._fields,
        (inside_x & inside_y).alias("inside"),
    )


def tile_progress(
    catalog: DataFrame, work_catalog: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count the scenes in each of `SCENE_STATES` per tile and month."""
    is_stopped = F.col("status").isin("failed", "canceled")
    job_state = F.when(is_stopped, "stopped").otherwise(F.col("status"))
    best_states = ledger.groupBy(F.col("src_product_id").alias("id")).agg(
        F.min(encode_category(SCENE_STATES, job_state)).alias("best")
    )
    scene_state = F.coalesce(
        decode_category(SCENE_STATES, "best"), F.lit("unprocessed")
    )
    return (
        dated_scenes(catalog)
        .join(best_states, "id", "left")
        .join(with_match_flag(work_catalog.select("id"), "in_work"), "id", "left")
        .groupBy("tile", month_start("acquired").alias("acquired_month"))
        .agg(
            F.count("*").alias("scene_count"),
            F.count("in_work").alias("in_work"),
            *(F.count_if(scene_state == name).alias(name) for name in SCENE_STATES),
        )
    )


def acquisition_gaps(
    catalog: DataFrame, ledger: DataFrame, max_days: int = 10
) -> DataFrame:
    """Find gaps longer than `max_days` between a tile's acquisition dates with finished outputs."""
    finished_ids = ledger.filter(F.col("status") == "finished").selectExpr(
        "src_product_id AS id"
    )
    daily_counts = (
        dated_scenes(catalog)
        .join(with_match_flag(finished_ids.distinct(), "covered"), "id", "left")
        .groupBy("tile", F.to_date("acquired").alias("day"))
        .agg(F.count("*").alias("scenes"), F.bool_or("covered").alias("covered"))
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of scene count.
    window = Window.partitionBy("tile").orderBy("day")
    covered_days = daily_counts.withColumn(
        "so_far", F.sum("scenes").over(window)
    ).filter("covered")
    gap_end = F.lead("day").over(window)
    count_before_gap_end = F.lead(F.col("so_far") - F.col("scenes")).over(window)
    return covered_days.select(
        "tile",
        F.col("day").alias("gap_start"),
        gap_end.alias("gap_end"),
        F.datediff(gap_end, "day").alias("gap_days"),
        (count_before_gap_end - F.col("so_far")).alias("scenes_inside"),
    ).filter(F.col("gap_days") > max_days)
