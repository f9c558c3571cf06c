"""Range lookups that avoid joining probes to events, so a hot key causes no row explosion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.times import integer_divide
from scene_ledger.operators.columns import union_all
from scene_ledger.operators.ordering import running_min, with_running_aggregates


def bucket_index(position: Column, width: int) -> Column:
    """Return the index of the fixed-width bucket containing `position`."""
    return integer_divide(position - F.pmod(position, F.lit(width)), width)


def with_range_min(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    width: int,
) -> DataFrame:
    """Add the minimum `value_col` among same-key events in each probe's range.

    The range is `[position, position + width]`, inclusive. With buckets of that width, each range
    spans a suffix of one bucket and a prefix of the next, so a running minimum in each direction
    resolves all probes at once.

    Args:
        probes: Distinct rows with the key columns and an integer `position_col`.
        events: Rows with the key columns, `position_col` and a non-null integer `value_col`.
    """
    position = F.col(position_col)
    bucket = bucket_index(F.col(position_col), width)

    def make_scan_key(bucket_id: Column, is_forward: bool, sort_key: Column) -> Column:
        fields = {
            "_block": bucket_id,
            "_forwards": F.lit(is_forward),
            "_place": sort_key,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    backward_key = make_scan_key(bucket, False, -position)
    probe_scan_keys = F.inline(
        F.array(backward_key, make_scan_key(bucket + 1, True, position + width))
    )
    event_scan_keys = F.inline(
        F.array(backward_key, make_scan_key(bucket, True, position))
    )
    scan_rows = union_all(
        [
            probes.select("*", probe_scan_keys),
            events.select(*keys, value_col, event_scan_keys),
        ]
    )
    events_first = ["_place", F.col(value_col).isNull(), value_col, *probes.columns]
    group_cols = [*keys, "_block", "_forwards"]
    running_mins = with_running_aggregates(
        scan_rows, group_cols, events_first, _least=running_min(value_col)
    )
    probe_results = running_mins.filter(F.col(value_col).isNull())
    return probe_results.groupBy(*probes.columns).agg(F.min("_least").alias(value_col))
