"""Job run time prediction from processor, worker pool and tile, for capacity planning.

The three features have multiplicative effects, so the model is linear in log run time.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions import scenes
from scene_ledger.functions.times import timestamp_literal, seconds_between
from scene_ledger.learning import models
from scene_ledger.operators.scene_rows import with_scene
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.scratch import materialize, materialize_observed
from scene_ledger.sources.store import Replace, Store, Version
from scene_ledger.sources.tables import CATALOG, LEDGER, Table

MODEL = "run_time"

# Regularization prior: each feature starts with this many pseudo-observations of zero effect.
PRIOR_JOBS = 1.5

RUN_TIME_SCORES = Table(
    "run_time_scores",
    {
        "job_id": "bigint",
        "actual_seconds": "bigint",
        "predicted_seconds": "double",
        "baseline": "double",
    },
)


def build_examples(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build examples from jobs that finished on the first attempt, so durations cover one run."""
    single_runs = ledger.filter(
        (F.col("status") == "finished")
        & (F.col("action") == "process")
        & (F.col("attempts") == 1)
        & (F.col("finished_time") > F.col("start_time"))
    )
    return with_scene(single_runs, catalog).select(
        F.col("id").alias("job_id"),
        "processor_id",
        "worker_id",
        scenes.tile("uri_body").alias("tile"),
        "finished_time",
        seconds_between("start_time", "finished_time").alias("actual_seconds"),
    )


def score(model: PipelineModel | None, jobs: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to rows with `processor_id`, `worker_id` and `tile`."""
    if model is None:
        return jobs.withColumn("predicted_seconds", F.lit(0.0))
    seconds = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_seconds")
    return model.transform(jobs.select("*", _build_features())).select(
        *jobs.columns, seconds
    )


def train_run_time_model(store: Store, holdout_start: date) -> DataFrame:
    """Train on jobs finished before `holdout_start`, save the model, and score the holdout set.

    The error is recorded in `model_errors`, along with that of a per-processor median baseline.
    """

    def train(version: Version) -> Version:
        jobs = materialize(build_examples(version.read(LEDGER), version.read(CATALOG)))
        is_holdout = F.col("finished_time") >= timestamp_literal(holdout_start)
        draft = models.stage_model(version, MODEL, _fit(jobs.filter(~is_holdout)))

        scored_df = score(models.load_model(draft, MODEL), jobs.filter(is_holdout))
        draft = draft.stage(
            Replace(
                RUN_TIME_SCORES, _with_baseline(scored_df, jobs.filter(~is_holdout))
            )
        )
        return models.stage_error_metrics(
            draft,
            MODEL,
            draft.read(RUN_TIME_SCORES),
            truth="actual_seconds",
            prediction="predicted_seconds",
            metric="mean_absolute_error",
        )

    return store.update(train).read(RUN_TIME_SCORES)


def _build_features() -> Column:
    pool = F.lower(F.trim(F.substring_index("worker_id", "-", 1)))
    return models.traits(processor=F.col("processor_id"), pool=pool, tile=F.col("tile"))


def _fit(training_df: DataFrame) -> PipelineModel | None:
    """Fit on count-weighted means per feature combination, equivalent to fitting on every job."""
    label = F.avg(F.log1p("actual_seconds")).alias("label")
    aggregated = training_df.groupBy(_build_features()).agg(
        label, F.count("*").alias("jobs")
    )
    aggregated, stats = materialize_observed(
        aggregated, jobs=F.sum("jobs"), spread=F.stddev_pop("label")
    )
    if not stats["jobs"]:
        return None
    # Spark divides regParam by the label standard deviation, so scale it to compensate.
    regression = LinearRegression(
        weightCol="jobs",
        regParam=PRIOR_JOBS * stats["spread"] / stats["jobs"],
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    return models.fit_on_features(aggregated, regression)


def _with_baseline(scored_df: DataFrame, training_df: DataFrame) -> DataFrame:
    median = F.percentile_approx("actual_seconds", 0.5).alias("median")
    medians = materialize(training_df.rollup("processor_id").agg(median))
    global_median = medians.filter(F.isnull("processor_id")).select("median").scalar()
    baseline = F.coalesce("median", global_median, F.lit(0))
    with_medians = salted_join(
        scored_df, medians, ["processor_id"], "left", sampled=training_df
    )
    return with_medians.withColumn("baseline", baseline)
