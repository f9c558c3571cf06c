"""Exact quantiles. Spark's own `percentile` holds all values of a group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.times import integer_divide
from scene_ledger.operators.ordering import running_total, with_running_aggregates
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import materialize


def ranked_values(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct `value`, as input for this module's aggregates.

    `copies` is the value's frequency, `last_rank` is the 1-based rank of its last occurrence,
    and `group_size` is the group's row count. Group keys and values must not be null.
    """
    by_value = rows.groupBy(*group_cols, F.col(value_col).alias("value"))
    counts = materialize(by_value.agg(F.count("*").alias("copies")))
    sizes = counts.groupBy(*group_cols).agg(F.sum("copies").alias("group_size"))
    ranked = with_running_aggregates(
        counts, group_cols, ["value"], rescan=True, last_rank=running_total("copies")
    )
    return salted_join(ranked, sizes, group_cols, sampled=counts)


def _value_at(rank: Column) -> Column:
    return F.min(F.when(F.col("last_rank") >= rank, F.col("value")))


def nearest_rank_percentile(percent: int) -> Column:
    """Return the smallest value with at least the given percentage of the group at or below it."""
    return _value_at(integer_divide(F.col("group_size") * percent + 99, 100))


def interpolated_percentile(percent: int) -> Column:
    """Return the percentile, interpolating linearly between adjacent values when needed."""
    scaled_index = (F.col("group_size") - 1) * percent
    lower = _value_at(integer_divide(scaled_index, 100) + 1)
    upper = _value_at(integer_divide(scaled_index + 99, 100) + 1)
    interpolated = lower + (upper - lower) * (F.max(scaled_index % 100) / 100)
    return F.when(lower == upper, lower).otherwise(interpolated)
