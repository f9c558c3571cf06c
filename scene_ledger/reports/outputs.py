"""Job output reports: preview image locations, path collisions and outdated outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions import paths, scenes
from scene_ledger.functions.text import last_segment
from scene_ledger.operators.columns import (
    with_match_flag,
    is_matched,
    with_computed_once,
)
from scene_ledger.operators.scene_rows import dated_scenes, with_scene
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import materialize, materialize_if_large


def outputs(ledger: DataFrame) -> DataFrame:
    """Return jobs that have an output path, with `id` renamed to `job_id`."""
    return ledger.filter(F.col("dst_path") != "").withColumnRenamed("id", "job_id")


def output_of_job(ledger: DataFrame, job_id: int) -> str | None:
    """Return a job's output path, or None if the job is unknown or has no output path."""
    row = outputs(ledger).filter(F.col("job_id") == job_id).select("dst_path").first()
    return row.dst_path if row else None


def overview_addresses(ledger: DataFrame, tenant: str) -> DataFrame:
    """Return the bucket and key of each output's overview image; both are null outside S3."""
    image_path = paths.overview_path("dst_path")
    is_s3 = paths.is_s3("dst_path")
    bucket = F.when(is_s3, paths.s3_bucket(image_path))
    return outputs(ledger).select(
        "job_id",
        image_path.alias("overview_path"),
        is_s3.alias("is_s3"),
        bucket.alias("bucket"),
        F.when(is_s3, paths.s3_key(image_path)).alias("object_key"),
        paths.qualified_bucket(bucket, tenant).alias("qualified_bucket"),
    )


def match_reference_l2a(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each output to a catalog L2A scene by time and tile, and add its quicklook path."""
    fields = F.split(last_segment("dst_path"), "_")
    parsed_outputs = outputs(ledger).select(
        "job_id",
        F.get(fields, 2).alias("time_text"),
        F.get(fields, 5).alias("tile_text"),
    )
    join_keys = ["time_text", "tile_text"]
    l2a_scenes = with_computed_once(
        catalog.filter(F.col("uri_body").contains("MSIL2A_")),
        time_text=scenes.extract_l2a_time_string("uri_body"),
        tile_text=F.concat(F.lit("T"), scenes.tile("uri_body")),
    )
    references = l2a_scenes.groupBy(*join_keys).agg(
        F.min("uri_body").alias("reference_uri")
    )
    quicklook = paths.quicklook_path("reference_uri").alias("quicklook_path")
    matched = salted_join(parsed_outputs, references, join_keys, "left")
    return matched.select("job_id", *join_keys, "reference_uri", quicklook)


def path_collisions(ledger: DataFrame) -> DataFrame:
    """Return finished jobs that share an output path, along with each path's last writer."""
    finished = outputs(ledger).filter(F.col("status") == "finished")
    path_stats = finished.groupBy("dst_path").agg(
        F.count("*").alias("sharing_jobs"),
        F.count_distinct("src_product_id").alias("sharing_scenes"),
        F.max(F.struct("finished_time", "job_id"))["job_id"].alias("last_writer_id"),
    )
    shared_paths = path_stats.filter(F.col("sharing_jobs") > 1)
    overwritten = (F.col("job_id") != F.col("last_writer_id")).alias("overwritten")
    collisions = salted_join(
        finished.select("job_id", "dst_path"), shared_paths, ["dst_path"]
    )
    return collisions.select("job_id", *shared_paths.columns, overwritten)


def outdated_outputs(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return finished jobs whose tile and acquisition time are available at a higher baseline."""
    scene_keys = ["tile", "acquired"]
    parsed = with_computed_once(
        dated_scenes(catalog), baseline=scenes.baseline("uri_body")
    )
    versions = materialize(parsed.select("id", *scene_keys, "baseline").dropna())
    latest_versions = versions.groupBy(*scene_keys).agg(
        F.min_by("id", F.struct(-F.col("baseline"), "id")).alias("newest_id"),
        F.max("baseline").alias("newest_baseline"),
    )
    finished = ledger.filter(F.col("status") == "finished")
    job_versions = with_scene(
        finished.select("id", "processor_id", "src_product_id"), versions
    )
    joined = salted_join(job_versions, latest_versions, scene_keys, sampled=versions)
    outdated = materialize_if_large(
        joined.filter(F.col("baseline") < F.col("newest_baseline"))
    )
    claimed = ledger.selectExpr("processor_id", "src_product_id AS newest_id")
    return salted_join(
        outdated, with_match_flag(claimed, "already_taken"), claimed.columns, "left"
    ).select(
        F.col("id").alias("job_id"),
        *scene_keys,
        "baseline",
        "newest_id",
        "newest_baseline",
        is_matched("already_taken"),
    )
