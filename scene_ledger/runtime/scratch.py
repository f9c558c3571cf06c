"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

Writing a result there cuts its lineage and survives the loss of any executor. Unlike an RDD
checkpoint it also keeps column pruning, and gives Spark the true size to choose joins by.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from scene_ledger.errors import InputError
from scene_ledger.runtime.files import ManagedFolder
from scene_ledger.runtime.sizes import is_small
from scene_ledger.runtime.writing import write_observed

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise InputError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="scene-ledger-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active scratch scope, or else the checkpoint directory."""
    scope = _active_scope.get()
    return ManagedFolder(
        spark, scope.path if scope else get_checkpoint_dir(spark), label
    ).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit."""
    scope = ManagedFolder(spark, get_checkpoint_dir(spark), "scope")
    token = _active_scope.set(scope)
    try:
        yield
    finally:
        _active_scope.reset(token)
        scope.remove()


def materialize_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the metrics from `write_observed`."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    metrics = write_observed(rows, path, **aggregates)
    return spark.read.schema(rows.schema).parquet(path), metrics


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    rows, metrics = materialize_observed(rows)
    return rows, metrics["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once."""
    return materialize_observed(rows)[0]


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for reuse. Small ones are faster to recompute."""
    return rows if is_small(rows) else materialize(rows)


class ScratchTable:
    """An intermediate table that is appended to once per iteration and read in a single scan."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "table")
        self._pieces: list[str] = []
        self._schema = None

    def add(self, rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Append a batch; return the materialized batch and the metrics from `write_observed`."""
        path = f"{self._folder}/{len(self._pieces)}"
        metrics = write_observed(rows, path, **aggregates)
        self._pieces.append(path)
        self._schema = rows.schema
        return self._spark.read.schema(self._schema).parquet(path), metrics

    def read(self) -> DataFrame:
        """Read all batches appended so far."""
        return self._spark.read.schema(self._schema).parquet(*self._pieces)
