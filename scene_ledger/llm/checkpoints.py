"""Checkpoint intermediate results of jobs whose shuffles are as large as the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from scene_ledger.runtime.scratch import materialize_observed

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files right after each write in this context, without waiting for GC.

    Shuffle files are no longer needed once a table is written. When contexts overlap, e.g. across
    threads, only the one that enabled the setting disables it, so it is never left enabled.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Write `df` to shared storage and return the reloaded DataFrame and observed aggregates."""
    with shuffles_freed(df.sparkSession):
        return materialize_observed(df, **aggregates)


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write `df` to shared storage and return the reloaded DataFrame and its row count."""
    df, metrics = checkpoint_with_metrics(df)
    return df, metrics["rows"]


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and return the reloaded DataFrame."""
    return checkpoint_with_metrics(df)[0]
