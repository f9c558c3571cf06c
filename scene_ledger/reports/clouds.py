"""Reports on the data, water, snow and cloud cover metrics logged during scene screening."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.messages import (
    COVER_METRICS,
    extract_cover_metric,
    is_skip_message,
)
from scene_ledger.functions.times import month_start
from scene_ledger.operators.columns import with_computed_once
from scene_ledger.operators.scene_rows import (
    dated_scenes,
    with_scene,
    with_tile,
    with_tile_and_time,
)
from scene_ledger.operators.skew import lazy_salted_join, salted_join

ALL_TILES = "all"


def cover_lines(log: DataFrame, metrics: Sequence[str] = COVER_METRICS) -> DataFrame:
    """Parse `metrics` into columns, keeping log lines that contain at least one of them."""
    metric_exprs = {name: extract_cover_metric("message", name) for name in metrics}
    lines = with_computed_once(
        log.filter(F.col("message").contains("%")), **metric_exprs
    )
    valid_lines = lines.dropna(how="all", subset=list(metrics))
    return valid_lines.select(F.col("id").alias("log_id"), "job_id", "ts", *metrics)


def job_scenes(ledger: DataFrame, work_catalog: DataFrame) -> DataFrame:
    """Return `job_id`, `src_product_id` and `uri_body` for jobs with a scene in the catalog."""
    return with_scene(ledger, work_catalog).selectExpr(
        "id AS job_id", "src_product_id", "uri_body"
    )


def cloud_skips(
    log: DataFrame, ledger: DataFrame, work_catalog: DataFrame, lazy: bool = False
) -> DataFrame:
    """Return each skip message's cover metrics with the scene's tile and acquisition time.

    Args:
        lazy: Set for views that may never be read. Skewed job ids are then detected for salting
            by a second scan at read time instead of by eager sampling.
    """
    lines = cover_lines(log.filter(is_skip_message("message"))).drop("ts")
    if lazy:
        joined = lazy_salted_join(
            lines, job_scenes(ledger, work_catalog), ["job_id"], ["log_id"]
        )
    else:
        joined = salted_join(
            lines, job_scenes(ledger, work_catalog), ["job_id"], sampled=log
        )
    return with_tile_and_time(joined).select(
        "log_id", "job_id", *COVER_METRICS, "acquired", "tile"
    )


def is_selected_tile(tile: Column, tiles: Sequence[str]) -> Column:
    """Check whether `tile` is in `tiles`. An empty list or one containing `all` matches any tile."""
    return tile.isin(*tiles) if tiles and ALL_TILES not in tiles else F.lit(True)


def cloud_series(skips: DataFrame, tiles: Sequence[str] = (ALL_TILES,)) -> DataFrame:
    """Unpivot `cloud_skips` to one row per log line and metric, for time series plots."""
    points = skips.filter(is_selected_tile(F.col("tile"), tiles)).unpivot(
        ["log_id", "tile", "acquired"],
        list(COVER_METRICS),
        "statistic",
        "cover_percent",
    )
    non_null_points = points.dropna(subset="cover_percent")
    return non_null_points.select(
        "log_id", "statistic", "tile", "acquired", "cover_percent"
    )


def cloud_skip_tiles(
    log: DataFrame, ledger: DataFrame, work_catalog: DataFrame
) -> DataFrame:
    """Count skip messages with cover metrics, and their distinct scenes, per tile."""
    counts_per_job = (
        cover_lines(log.filter(is_skip_message("message"))).groupBy("job_id").count()
    )
    return (
        with_tile(counts_per_job.join(job_scenes(ledger, work_catalog), "job_id"))
        .groupBy("tile")
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("src_product_id").alias("scene_count"),
        )
    )


def cloud_by_tile_month(
    log: DataFrame,
    ledger: DataFrame,
    work_catalog: DataFrame,
    clear_threshold: float = 20,
) -> DataFrame:
    """Aggregate cloud cover by tile and month, using the last logged value for each scene."""
    latest_line = F.max(F.struct("log_id", "cc")).alias("line")
    latest_per_job = (
        cover_lines(log, ["cc"]).groupBy(F.col("job_id").alias("id")).agg(latest_line)
    )
    by_scene = latest_per_job.join(ledger, "id").groupBy("src_product_id")
    latest_per_scene = by_scene.agg(F.max("line").alias("line"))
    cover = F.col("line.cc")
    return (
        dated_scenes(with_scene(latest_per_scene, work_catalog))
        .groupBy("tile", month_start("acquired").alias("acquired_month"))
        .agg(
            F.count("*").alias("scene_count"),
            F.avg(cover).alias("mean_cc"),
            F.min(cover).alias("min_cc"),
            F.count_if(cover <= clear_threshold).alias("clear_count"),
            F.min_by("src_product_id", F.struct(cover, "src_product_id")).alias(
                "clearest_id"
            ),
        )
    )


def mean_cover_by_tile(
    log: DataFrame, ledger: DataFrame, work_catalog: DataFrame
) -> DataFrame:
    """Average each cover metric per tile, using only log lines that contain all four metrics."""
    complete_lines = cover_lines(log).dropna(subset=list(COVER_METRICS))
    sums = (F.sum(name).alias(name) for name in COVER_METRICS)
    per_job = complete_lines.groupBy("job_id").agg(F.count("*").alias("lines"), *sums)
    means = (
        (F.sum(name) / F.sum("lines")).alias(f"mean_{name}") for name in COVER_METRICS
    )
    return (
        with_tile(per_job.join(job_scenes(ledger, work_catalog), "job_id"))
        .groupBy("tile")
        .agg(*means)
    )
