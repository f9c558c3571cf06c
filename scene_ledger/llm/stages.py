"""Run pipeline stages sequentially, with checkpoints so that an interrupted run can resume.

Each stage attempt writes to a new folder. Once the write completes, a small checkpoint file records
its path, so partial output is never read and nothing is ever overwritten:

    output/near_dedup.json      {"input": ..., "path": "output/near_dedup-1f3a", "rows": 950}
    output/near_dedup-1f3a/     the stage's output, as Parquet
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scene_ledger.llm.checkpoints import shuffles_freed
from scene_ledger.runtime.files import (
    ManagedFolder,
    absolute,
    create_text_atomically,
    exists,
    read_text,
)
from scene_ledger.runtime.scratch import scratch_scope
from scene_ledger.runtime.writing import write_observed

# Takes a Spark session, the previous stage's output, and the data folder.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageCheckpoint(NamedTuple):
    """The input path, output path and output row count of a completed stage."""

    input: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, StageCheckpoint]:
    """Run the stages on `documents` in `data_dir`, skipping those checkpointed in `output_dir`.

    Raises `ValueError` if a checkpoint records a different input, e.g. after changing `data_dir` or
    reordering the stages. Changes to files inside `data_dir` are not detected. A stage's
    intermediate tables are removed as soon as its output is written.
    """
    checkpoints = {}
    input_path = absolute(spark, f"{data_dir}/documents.parquet")
    output_dir = absolute(spark, output_dir)
    for name, stage in stages:
        checkpoint_file = f"{output_dir}/{name}.json"
        if not exists(spark, checkpoint_file):
            path = ManagedFolder(spark, output_dir, name).path
            with scratch_scope(spark):
                output_df = stage(spark, spark.read.parquet(input_path), data_dir)
                with shuffles_freed(spark):
                    n_rows = write_observed(output_df, path)["rows"]
            create_text_atomically(
                spark,
                checkpoint_file,
                json.dumps(StageCheckpoint(input_path, path, n_rows)._asdict()),
            )
        checkpoint = checkpoints[name] = StageCheckpoint(
            **json.loads(read_text(spark, checkpoint_file))
        )
        if checkpoint.input != input_path:
            raise ValueError(
                f"{checkpoint_file} is for {checkpoint.input}; use a new output folder"
            )
        input_path = checkpoint.path
    return checkpoints
