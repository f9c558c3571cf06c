"""Exact row numbers and running aggregates for groups of any size, or over a whole table.

A standard window sorts each group in one task, which works for all but hot groups. Hot groups are
range-partitioned into slices and materialized, since Spark's range boundaries vary between
evaluations. The window runs per group and slice, offset by the aggregate of the preceding slices:

    job 7, slice 0:   4 lines   offset 0   ->  lines 1 to 4
    job 7, slice 1:   3 lines   offset 4   ->  lines 5 to 7
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.functions.text import ColumnOrName, as_column
from scene_ledger.functions.times import epoch_micros
from scene_ledger.operators.skew import hash_is_in, sample_hot_key_hashes, salted_join
from scene_ledger.runtime.scratch import materialize
from scene_ledger.runtime.sizes import is_small, shuffle_partitions

# For rank limits up to this threshold, Spark applies a map-side top-N per group before shuffling.
_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_RANGE_BOUNDARY_COUNT = 512

_GROUP = "_group"
_SLICE = "_slice"
_BOUND = "_bound"

# Sort columns, each ascending with nulls first. The ordering must not have ties.
Order = Sequence[ColumnOrName]


def nulls_last(value: ColumnOrName) -> Order:
    """Return sort keys for ascending order with nulls last."""
    return [as_column(value).isNull(), value]


def newest_first(ts: ColumnOrName) -> Order:
    """Return sort keys for descending timestamp order with nulls last."""
    return [as_column(ts).isNull(), -epoch_micros(ts)]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over an ordered group.

    Attributes:
        aggregate: Aggregate function, applied to both input values and its own partial results.
        combine: Merges two partial results, either of which may be null.
        last_row: Inclusive end of the window frame, relative to the current row.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]
    last_row: int = Window.currentRow

    def over(
        self, group_cols: Sequence[str], order: Order, initial_value: Column
    ) -> Column:
        """Return the running aggregate within each group, combined with `initial_value`."""
        window = Window.partitionBy(*group_cols).orderBy(*order)
        frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.combine(self.aggregate(self.value).over(frame), initial_value)


def running_total(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum non-null value up to and including the current row."""
    return RunningAggregate(as_column(value), F.min, F.least)


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum non-null value before the current row."""
    return RunningAggregate(as_column(value), F.max, F.greatest, last_row=-1)


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    rescan: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, computed per group in the given order.

    Args:
        rescan: Skip materializing the input, which hot groups read several times. Set this if the
            rows come directly from files and are cheaper to rescan.
    """
    if not group_cols:
        return _running_aggregates_by_slice(rows, group_cols, order, aggs)
    window_exprs = {
        name: agg.over(group_cols, order, F.lit(None)) for name, agg in aggs.items()
    }
    if is_small(rows):
        return rows.withColumns(window_exprs)
    rows = rows if rescan else materialize(rows)
    hot_hashes = sample_hot_key_hashes(rows, group_cols)
    if not hot_hashes:
        return rows.withColumns(window_exprs)
    is_hot = hash_is_in(group_cols, hot_hashes)
    hot_results = _running_aggregates_by_slice(
        rows.filter(is_hot), group_cols, order, aggs
    )
    return rows.filter(~is_hot).withColumns(window_exprs).unionByName(hot_results)


def with_row_numbers(
    rows: DataFrame,
    name: str,
    group_cols: Sequence[str],
    order: Order,
    rescan: bool = False,
) -> DataFrame:
    """Number rows from 1 per group, or globally if ungrouped. See `with_running_aggregates`."""
    return with_running_aggregates(
        rows, group_cols, order, rescan, **{name: running_total(F.lit(1))}
    )


def top_n_per_group(
    rows: DataFrame, name: str, group_cols: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return each group's first `n` rows, numbered from 1. The rest are not shuffled or written."""
    if is_small(rows) or n < int(rows.sparkSession.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        numbered = rows.withColumn(name, row_number)
    else:
        numbered = with_row_numbers(
            _prefilter_top_n(rows, group_cols, order, n), name, group_cols, order
        )
    return numbered.filter(F.col(name) <= n).withColumn(
        name, F.col(name).cast("bigint")
    )


def _prefilter_top_n(
    rows: DataFrame, group_cols: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Keep roughly the first `2 * n` rows per group, for `n` beyond the map-side limit.

    Rows are sampled by hash, and sample number `_RANGE_BOUNDARY_COUNT` is the cutoff. On average,
    `n` rows contain half that many samples. The probability that they contain all of them, making
    the cutoff too early, is below 1e-40.
    """
    sample_interval = 2 * n // _RANGE_BOUNDARY_COUNT + 1
    sort_key = F.struct(*order)
    boundaries = rows.filter(F.xxhash64(*order) % sample_interval == 0).select(
        *group_cols, sort_key.alias(_BOUND)
    )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(_BOUND))
    cutoffs = boundaries.withColumn("_number", row_number).filter(
        F.col("_number") == _RANGE_BOUNDARY_COUNT
    )
    bounded = salted_join(
        rows, materialize(cutoffs.drop("_number")), group_cols, "left"
    )
    return bounded.filter(F.isnull(_BOUND) | (sort_key <= F.col(_BOUND))).select(
        *rows.columns
    )


def _running_aggregates_by_slice(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    range_partitioned = rows.repartitionByRange(*group_cols, *order)
    slice_keys = {
        _GROUP: F.struct(F.lit(0), *group_cols),
        _SLICE: F.spark_partition_id(),
    }
    sliced = materialize(range_partitioned.withColumns(slice_keys))
    offset_exprs = []
    results = {}
    preceding = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name, agg in aggs.items():
        offset = agg.aggregate(agg.aggregate(agg.value)).over(preceding)
        offset_exprs.append(offset.alias(f"_carried_{name}"))
        results[name] = agg.over(list(slice_keys), order, F.col(f"_carried_{name}"))
    # Safe to broadcast at any data size: at most one row per hot group plus one per slice.
    offsets = F.broadcast(sliced.groupBy(*slice_keys).agg(*offset_exprs))
    repartitioned = sliced.repartitionById(
        shuffle_partitions(rows.sparkSession), _SLICE
    )
    return (
        repartitioned.join(offsets, list(slice_keys))
        .withColumns(results)
        .select(*rows.columns, *results)
    )
