"""Column expression helpers for processing arrays within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise recompute it per use in a lambda."""
    return F.transform(F.array(value), body)[0]


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array, doubling the stride on each pass."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array)))), array, scan_step
        )

    return let(values, scan)
