"""Reports on the processing steps logged by the workers' step tracker."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.functions.messages import (
    FAILED_STEP_WITH_REASON,
    REASON_PREFIX,
    STEP_LINE,
    STEP_PREFIX,
)
from scene_ledger.operators.quantiles import interpolated_percentile, ranked_values


def step_events(log: DataFrame) -> DataFrame:
    """Parse each step line into its step name, outcome, duration in seconds and any error.

    Supports streaming input. Step lines make up most of the log, so the regex runs only once per
    line and the match is parsed from the right with plain string functions.
    """
    message, head, outcome_text, reason = map(
        F.col, ("message", "head", "verdict", "reason")
    )
    lines = (
        log.filter(message.startswith(STEP_PREFIX))
        .withColumn(
            "head", F.explode(F.regexp_extract_all(message, F.lit(STEP_LINE), 0))
        )
        .withColumn("verdict", F.substring_index(head, "' ", -1))
    )
    suffix = F.substr(message, F.length(head) + 1)
    has_reason = outcome_text.startswith("failed") & suffix.startswith(REASON_PREFIX)
    step_length = F.length(head) - F.length(outcome_text) - len(STEP_PREFIX) - len("' ")
    comma_pos = F.instr(reason, ",")
    return lines.withColumn(
        "reason", F.when(has_reason, F.substr(suffix, F.lit(len(REASON_PREFIX) + 1)))
    ).select(
        F.col("id").alias("log_id"),
        "job_id",
        "ts",
        head.substr(F.lit(len(STEP_PREFIX) + 1), step_length).alias("step"),
        F.substring_index(outcome_text, " ", 1).alias("outcome"),
        F.split_part(outcome_text, F.lit(" "), F.lit(3))
        .cast("double")
        .alias("seconds"),
        F.substring_index(reason, ",", 1).alias("error_type"),
        F.when(comma_pos > 0, F.substr(reason, comma_pos + 1)).alias("error_text"),
    )


def step_stats(log: DataFrame) -> DataFrame:
    """Compute counts and exact duration statistics per step and outcome."""
    durations = ranked_values(step_events(log), ["step", "outcome"], "seconds")
    stats = durations.groupBy("step", "outcome").agg(
        F.sum("copies").alias("line_count"),
        (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias(
            "mean_seconds"
        ),
        interpolated_percentile(50).alias("p50_seconds"),
        interpolated_percentile(95).alias("p95_seconds"),
        F.max("value").alias("max_seconds"),
    )
    share = F.col("line_count") / F.sum("line_count").over(Window.partitionBy("step"))
    return stats.select(
        *stats.columns[:3], share.alias("outcome_share"), *stats.columns[3:]
    )


def step_top_errors(log: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most frequent error types for each step."""
    message = F.col("message")
    failures = log.filter(
        message.contains(REASON_PREFIX) & message.rlike(FAILED_STEP_WITH_REASON)
    )
    errors = failures.groupBy(
        F.regexp_extract(message, FAILED_STEP_WITH_REASON, 1).alias("step"),
        F.regexp_extract(message, FAILED_STEP_WITH_REASON, 2).alias("error_type"),
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("job_id").alias("job_count"),
        F.max("ts").alias("last_ts"),
    )
    # Spark applies the rank limit in each task before the shuffle, so no single partition has to
    # hold all of a step's errors.
    frequency_window = Window.partitionBy("step").orderBy(
        F.desc("line_count"), "error_type"
    )
    rank = F.row_number().over(frequency_window)
    ranked = errors.select("step", rank.alias("error_rank"), *errors.columns[1:])
    return ranked.filter(F.col("error_rank") <= top_n)
