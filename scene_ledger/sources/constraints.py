"""Validation of keys and other constraints, which Parquet does not enforce."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.errors import ConstraintError
from scene_ledger.operators.columns import union_all
from scene_ledger.sources.tables import Table

MAX_REPORTED_VIOLATIONS = 5


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `row_count` per key, excluding rows with a null in any key column."""
    return (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`."""
    return count_by(df, keys).filter(F.col("row_count") > 1)


def find_missing_references(
    df: DataFrame, column: str, target_df: DataFrame
) -> DataFrame:
    """Return foreign key values with no matching `id` in `target_df`, with their `row_count`."""
    return count_by(df, [column]).join(
        target_df.select(F.col("id").alias(column)), column, "anti"
    )


def uniqueness_violations(
    df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Return one violation per duplicate key: the message in `fault`, the key in `example`."""
    message = F.lit(f"{table.name} repeats a key")
    example = F.to_json(F.struct(*keys))
    return (
        find_duplicate_keys(df, keys).select(message, example).toDF("fault", "example")
    )


def value_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one violation per row that fails a not-null or allowed-values constraint.

    The filter is pushed down, so Parquet null-count statistics resolve most checks without
    reading any rows.
    """
    checks = {f"without {name}": F.isnull(name) for name in table.required}
    for name, allowed in table.allowed.items():
        checks[f"with an unknown {name}"] = ~F.col(name).isin(*allowed)
    messages = (
        F.when(cond, f"{table.name} has a row {reason}")
        for reason, cond in checks.items()
    )
    example = F.to_json(F.struct(*table.key or table.columns))
    invalid_df = df.filter(reduce(operator.or_, checks.values(), F.lit(False)))
    return invalid_df.select(F.coalesce(*messages, F.lit("")), example).toDF(
        "fault", "example"
    )


def table_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the violations of all constraints declared on the table."""
    keys = [key for key in (table.key, *table.other_keys) if key]
    return union_all(
        [
            value_violations(df, table),
            *(uniqueness_violations(df, table, key) for key in keys),
        ]
    )


def require_no_violations(*violations: DataFrame) -> None:
    """Run all checks in one query and raise ConstraintError with the first violations, if any."""
    rows = (
        union_all(violations).orderBy("fault", "example").take(MAX_REPORTED_VIOLATIONS)
    )
    if rows:
        raise ConstraintError(
            "; ".join(f"{message}: {example}" for message, example in rows)
        )
