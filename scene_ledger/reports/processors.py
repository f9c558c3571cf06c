"""Processor reports: registry usage, retries, failures and pairwise comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.functions.messages import failure_signature
from scene_ledger.operators.columns import with_match_flag, is_matched


def registry_usage(processors: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the settings and job count of every processor that is `registered` or has jobs."""
    job_counts = ledger.groupBy(F.col("processor_id").alias("id")).count()
    return (
        with_match_flag(processors, "registered")
        .join(job_counts, "id", "full")
        .select(
            F.col("id").alias("processor_id"),
            is_matched("registered"),
            "processor_name",
            "baseline",
            "enabled",
            "retry_limit",
            F.col("parameters")["cloud_threshold"].alias("cloud_threshold"),
            "required_bands",
            "updated_at",
            F.zeroifnull("count").alias("job_count"),
        )
    )


def attempts_by_status(ledger: DataFrame) -> DataFrame:
    """Return the job count and total attempts per status."""
    attempts = F.sum(F.zeroifnull("attempts")).alias("attempts")
    return ledger.groupBy("status").agg(F.count("*").alias("jobs"), attempts)


def retry_outcomes(ledger: DataFrame, retry_limit: int = 3) -> DataFrame:
    """Compute the success rate per processor and attempt, among jobs that reached that attempt."""
    counts = ledger.groupBy(
        "processor_id", F.zeroifnull("attempts").alias("attempts")
    ).agg(
        F.count("*").alias("job_count"),
        F.count_if(F.col("status") == "finished").alias("finished_jobs"),
        F.count_if(F.col("status") == "failed").alias("failed_jobs"),
    )
    attempts_desc_window = Window.partitionBy("processor_id").orderBy(
        F.desc("attempts")
    )
    reached_jobs = F.sum("job_count").over(attempts_desc_window)
    exhausted_jobs = F.when(
        F.col("attempts") >= retry_limit, F.col("failed_jobs")
    ).otherwise(0)
    return counts.withColumns(
        {
            "reached_jobs": reached_jobs,
            "success_rate": F.col("finished_jobs") / reached_jobs,
            "exhausted_jobs": exhausted_jobs,
        }
    )


def processor_comparison(ledger: DataFrame) -> DataFrame:
    """Compare job statuses on shared scenes for each pair of processors.

    Scenes are pre-aggregated by profile: their (processor, status) entries, at most one per
    processor. Pairs are then generated once per profile rather than once per scene.
    """
    profile = F.array_sort(F.collect_list(F.struct("processor_id", "status"))).alias(
        "profile"
    )
    profiles = (
        ledger.groupBy("src_product_id")
        .agg(profile)
        .filter(F.size("profile") > 1)
        .groupBy("profile")
        .agg(F.count("*").alias("scenes"), F.min("src_product_id").alias("example"))
    )
    later_entries = F.slice("profile", F.col("index") + 2, F.size("profile"))
    exploded = profiles.select("*", F.posexplode("profile").alias("index", "a"))
    pair_counts = (
        exploded.withColumn("b", F.explode(later_entries))
        .groupBy(
            F.col("a.processor_id").alias("processor_a"),
            F.col("b.processor_id").alias("processor_b"),
            F.col("a.status").alias("status_a"),
            F.col("b.status").alias("status_b"),
        )
        .agg(
            F.sum("scenes").alias("scene_count"),
            F.min("example").alias("example_scene"),
        )
    )
    pair_total = F.sum("scene_count").over(
        Window.partitionBy("processor_a", "processor_b")
    )
    pair_share = (F.col("scene_count") / pair_total).alias("pair_share")
    return pair_counts.select(*pair_counts.columns[:-1], pair_share, "example_scene")


def failure_signatures(ledger: DataFrame) -> DataFrame:
    """Group failed jobs by error message, with numbers masked."""
    failed = ledger.filter(F.col("status") == "failed")
    return failed.groupBy(failure_signature("err_msg").alias("signature")).agg(
        F.count("*").alias("job_count"),
        F.count_distinct("worker_id").alias("worker_count"),
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
        F.min("id").alias("example_job_id"),
    )
