"""DataFrame size estimates from query plan statistics, without running a Spark job.

Sampling for hot keys, splitting groups and materializing intermediate tables help on large inputs
but only add latency on small ones, such as most streaming micro-batches. These checks select the
execution strategy and never affect results. The threshold is the session's
`spark.sql.autoBroadcastJoinThreshold`, the size that every task is assumed to fit in memory.
"""

from pyspark.sql import DataFrame, SparkSession


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes.

    A negative value means automatic broadcasting is disabled and no input counts as small.
    """
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_small(rows: DataFrame) -> bool:
    """Return whether the total size of the source files is within the broadcast threshold."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return sum(sizes) <= broadcast_limit(rows.sparkSession)


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is small enough for a broadcast join."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= broadcast_limit(rows.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
