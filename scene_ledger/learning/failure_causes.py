"""Clustering of differently worded failure messages that share a root cause.

Failed jobs are first reduced to distinct error signatures. Each signature is represented as a set
of terms weighted by inverse document frequency (IDF): its tokens and its most frequent failed step.
A stack trace shows where a job failed rather than why, so its frames share the weight of one token.

For each term, the most frequent signature containing it is a candidate match, and each signature
is linked to the most similar candidate among its terms. The cost therefore scales with the number
of terms rather than signature pairs, and the number of clusters need not be known in advance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.text import blank_if_null, null_if_blank
from scene_ledger.operators.graph import connected_components
from scene_ledger.operators.skew import salted_join
from scene_ledger.reports.steps import step_events
from scene_ledger.runtime.scratch import materialize, materialize_counted

# Matches stack trace lines: indented lines, and headers that end in a colon.
_STACK_FRAME_PATTERN = r"(?md)(?<=\n) .*|^.*: ?(?=\n)"


def group_failure_causes(
    ledger: DataFrame, log: DataFrame, min_similarity: float = 0.45
) -> DataFrame:
    """Label each failed job with a `cause`, the most common signature in its cluster.

    Args:
        min_similarity: Minimum cosine similarity required to link two signatures.
    """
    failures = materialize(_get_failed_jobs(ledger, log))
    signatures, signature_count = materialize_counted(
        failures.groupBy("signature").agg(
            F.count("*").alias("jobs"),
            F.mode("failed_step", deterministic=True).alias("step"),
        )
    )
    edges = _links(signatures, signature_count, min_similarity)
    components = connected_components(edges).withColumnRenamed("node", "signature")
    members = signatures.join(components, "signature", "left").select(
        "signature", "jobs", F.coalesce("component", "signature").alias("component")
    )
    causes = members.groupBy("component").agg(
        _most_common_signature().alias("cause"), F.sum("jobs").alias("cause_jobs")
    )
    signature_causes = salted_join(members, causes, ["component"]).select(
        "signature", "cause", "cause_jobs"
    )
    labeled_failures = salted_join(failures, signature_causes, ["signature"])
    return labeled_failures.select(
        "job_id", "failed_step", "signature", "cause", "cause_jobs"
    )


def _most_common_signature() -> Column:
    return F.max_by("signature", F.struct("jobs", "signature"))


def _get_failed_jobs(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Return failed jobs with their last failed step, using its error if `err_msg` is blank."""
    candidate_lines = log.filter(F.col("message").contains("' failed after "))
    reason = F.concat_ws(",", "error_type", "error_text").alias("reason")
    last_steps = (
        step_events(candidate_lines)
        .filter(F.col("outcome") == "failed")
        .groupBy("job_id")
        .agg(F.max(F.struct("ts", "log_id", "step", reason)).alias("last"))
    )
    failed_jobs = ledger.filter(F.col("status") == "failed").withColumnRenamed(
        "id", "job_id"
    )
    error = F.coalesce(null_if_blank("err_msg"), "last.reason")
    return failed_jobs.join(last_steps, "job_id", "left").select(
        "job_id",
        F.col("last.step").alias("failed_step"),
        _error_signature(error).alias("signature"),
    )


def _error_signature(error: Column) -> Column:
    """Normalize an error's case and whitespace, mask its numbers and deduplicate its lines."""
    masked = F.regexp_replace(F.lower(blank_if_null(error)), "[0-9]+", "#")
    lines = F.split(
        F.btrim(F.regexp_replace(masked, r"[ \t\r]+", " "), F.lit(" \n")), " ?\n"
    )
    return F.array_join(F.array_distinct(lines), "\n")


def _compute_term_weights(signatures: DataFrame) -> DataFrame:
    """Return each signature's distinct terms, with `share` as the fraction of full term weight."""

    def tokenize(text: Column | str) -> Column:
        return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)

    step = F.concat(F.lit("step:"), F.lower(F.trim("step")))
    message_tokens = F.array_union(
        tokenize(F.regexp_replace("signature", _STACK_FRAME_PATTERN, "")), F.array(step)
    )
    tokenized = signatures.withColumn("message", message_tokens)
    tokenized = tokenized.withColumn(
        "frames", F.array_except(tokenize("signature"), "message")
    )
    message_terms = tokenized.select(
        "signature", "jobs", F.lit(1.0), F.explode("message")
    )
    frame_terms = tokenized.select(
        "signature", "jobs", 1 / F.size("frames"), F.explode("frames")
    )
    return (
        message_terms.union(frame_terms)
        .toDF("signature", "jobs", "share", "term")
        .dropna(subset="term")
    )


def _links(
    signatures: DataFrame, signature_count: int, min_similarity: float
) -> DataFrame:
    term_weights = _compute_term_weights(signatures)
    idf = F.log1p(F.lit(signature_count) / F.count("*"))
    term_stats = term_weights.groupBy("term").agg(
        idf.alias("rarity"), _most_common_signature().alias("nominee")
    )
    weight = F.col("rarity") * F.sqrt("share")
    vectors = materialize(
        salted_join(term_weights, term_stats, ["term"])
        .groupBy(F.col("signature").alias("source"))
        .agg(
            F.array_sort(
                F.collect_list(F.struct("term", weight.alias("weight")))
            ).alias("terms"),
            F.collect_set("nominee").alias("nominees"),
        )
    )

    def dot(*vector_columns: str) -> Column:
        products = F.map_zip_with(
            *map(F.map_from_entries, vector_columns), lambda _, a, b: a * b
        )
        return F.aggregate(
            F.array_compact(F.map_values(products)), F.lit(0.0), lambda acc, x: acc + x
        )

    pairs = vectors.select("source", "terms", F.explode("nominees").alias("target"))
    targets = vectors.selectExpr("source AS target", "terms AS theirs")
    cosine = dot("terms", "theirs") / F.sqrt(
        dot("terms", "terms") * dot("theirs", "theirs")
    )
    candidate_pairs = pairs.filter(F.col("source") != F.col("target"))
    return (
        salted_join(candidate_pairs, targets, ["target"], sampled=pairs)
        .withColumn("similarity", cosine)
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("source")
        .agg(F.max_by("target", F.struct("similarity", "target")).alias("target"))
    )
