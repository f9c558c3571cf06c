"""Small helpers for composing DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once, even if a later filter uses it.

    Predicate pushdown inlines a projection's expressions into the filter, which would evaluate
    every regular expression again. Filters on a generator's output are not pushed down.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarize_row_counts(
    label_col: str, **dfs_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows in one job, returning a column per keyword argument and a row per mapping key."""
    tagged = union_all(
        df.select(F.lit(name).alias(label_col), F.lit(column).alias("column"))
        for column, dfs in dfs_by_column.items()
        for name, df in dfs.items()
    )
    names = sorted({name for dfs in dfs_by_column.values() for name in dfs})
    placeholders = tagged.sparkSession.range(1).select(
        F.explode(F.lit(names)).alias(label_col)
    )
    counts = (
        F.count_if(F.col("column") == column).alias(column) for column in dfs_by_column
    )
    return union_all([tagged, placeholders]).groupBy(label_col).agg(*counts)


def with_match_flag(rows: DataFrame, name: str) -> DataFrame:
    """Add a constant true column that identifies matched rows after a left join."""
    return rows.withColumn(name, F.lit(True))


def is_matched(name: str) -> Column:
    """Return a `with_match_flag` column with the nulls from a left join replaced by false."""
    return F.col(name).isNotNull().alias(name)
