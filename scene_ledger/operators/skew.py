"""Skew-tolerant joins for a left side with hot keys, such as a runaway job in the log.

Adaptive query execution splits a skewed join only if both sides are plain shuffles, which excludes
joins to aggregates. Salting hot keys works for any plan and adds no shuffle: their rows are
distributed across many salts, and the matching lookup rows are replicated once per salt.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.runtime.sizes import is_small, shuffle_partitions, will_broadcast

# A key is hot at about 5,000 rows or more. Any key excluded by the hot key limit has less than
# a quarter of an average task's rows.
SAMPLED_SHARE = 0.01
MIN_SAMPLED_ROWS = 50
HOT_KEYS_PER_TASK = 4

SALTS_PER_TASK = 4
MAX_SALTS = 2000

_SALT = "_salt"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sampled: DataFrame | None = None,
    with_copies: bool = False,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join like `rows.join(lookup, join_keys, how)`, salting the hot keys of `rows`.

    If the lookup is small enough for Spark to broadcast, `rows` is not shuffled, so sampling and
    salting are skipped.

    Args:
        how: Join type: inner, left, semi or anti.
        sampled: A DataFrame upstream of `rows` that is cheaper to sample for hot keys.
        with_copies: Set if `rows` may contain many duplicates. The salt then includes the
            partition ID, which unlike a random number is stable across task retries.
        salt_by: Columns that distinguish rows with the same key. Defaults to all columns.
    """
    skip_salting = is_small(rows) or will_broadcast(lookup)
    hot_hashes = (
        []
        if skip_salting
        else sample_hot_key_hashes(rows if sampled is None else sampled, join_keys)
    )
    if not hot_hashes:
        return rows.join(lookup, list(join_keys), how)

    num_salts = _salt_count(rows)
    is_hot = hash_is_in(join_keys, hot_hashes)
    row_hash = F.hash(
        *salt_by or rows.columns, *([F.spark_partition_id()] if with_copies else [])
    )
    row_salt = F.when(is_hot, F.pmod(row_hash, F.lit(num_salts))).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = rows.withColumn(_SALT, row_salt)
    replicated = lookup.withColumn(_SALT, all_salts)
    return salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)


def lazy_salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Build an inner `salted_join` for views, triggering no Spark job until it is read.

    Every key is salted because there is no sample. A second scan of `rows` finds each key's salts,
    and lookup rows are replicated only for those, so rare keys are not inflated.
    """
    if is_small(rows) or will_broadcast(lookup):
        return rows.join(lookup, list(join_keys))
    salted = rows.withColumn(_SALT, F.pmod(F.hash(*salt_by), F.lit(_salt_count(rows))))
    replicated = (
        salted.select(*join_keys, _SALT).distinct().join(lookup, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, _SALT]).drop(_SALT)


def sample_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys in a sample, up to a few per shuffle partition.

    Sampling affects only how work is distributed, never the join result.
    """
    sample = rows.select(*keys).sample(SAMPLED_SHARE, seed=0)
    counts = sample.groupBy(F.xxhash64(*keys).alias("hash")).count()
    hot_keys = counts.filter(F.col("count") >= MIN_SAMPLED_ROWS).orderBy(
        F.desc("count")
    )
    max_hot_keys = shuffle_partitions(rows.sparkSession) * HOT_KEYS_PER_TASK
    return [row["hash"] for row in hot_keys.take(max_hot_keys)]


def hash_is_in(keys: Sequence[str], hashes: Collection[int]) -> Column:
    """Check whether the `xxhash64` of the key columns is in `hashes`, which must be non-empty."""
    literals = ", ".join(f"{value}L" for value in sorted(hashes))
    return F.expr(f"xxhash64({', '.join(keys)}) IN ({literals})")


def _salt_count(rows: DataFrame) -> int:
    return min(shuffle_partitions(rows.sparkSession) * SALTS_PER_TASK, MAX_SALTS)
