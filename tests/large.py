"""Helpers for forcing the large-data code paths on small test inputs."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from scene_ledger.operators import skew
from scene_ledger.runtime import sizes


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def paths_of_large_data(spark: SparkSession) -> Iterator[None]:
    """Treat every input as large: slice windows, salt joins and materialize shared results."""
    no_group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, no_group_limit_conf
    ):
        patch.setattr(sizes, "broadcast_limit", lambda spark: -1)
        patch.setattr(skew, "SAMPLED_SHARE", 1.0)
        patch.setattr(skew, "MIN_SAMPLED_ROWS", 2)
        yield
