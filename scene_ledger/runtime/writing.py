"""Parquet writes that collect metrics during the write to avoid a second pass over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Output is only read after its write has returned, so no _SUCCESS marker is needed.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def write_observed(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **aggregates: Column
) -> dict:
    """Write Parquet to a new directory; return the row count (key `rows`) and each aggregate."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in aggregates.items())
    observed = rows.observe(observation, F.expr("count(*) AS rows"), *metric_exprs)
    observed.write.options(**_NO_SUCCESS_FILE).partitionBy(*partition_by).parquet(path)
    return observation.get
