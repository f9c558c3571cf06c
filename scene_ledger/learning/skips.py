"""Predict scene skip probability from tile and season to prioritize scenes likely to finish."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.scenes import is_source_scene
from scene_ledger.functions.times import timestamp_literal
from scene_ledger.learning import models
from scene_ledger.operators.ordering import with_row_numbers
from scene_ledger.operators.scene_rows import dated_scenes, with_scene
from scene_ledger.plans.queue import Listing, default_listing
from scene_ledger.runtime.scratch import materialize
from scene_ledger.sources.store import Replace, Store, Version
from scene_ledger.sources.tables import CATALOG, LEDGER, WORK_CATALOG, Table

MODEL = "scene_skips"
DEFAULT_SKIP_PROBABILITY = 0.5

# Shrinks rare tiles' coefficients towards zero: 5 is a prior std dev of about 0.45 in log-odds.
PRIOR_PRECISION = 5.0

SKIP_SCORES = Table(
    "skip_scores",
    {
        "job_id": "bigint",
        "skipped": "boolean",
        "probability": "double",
        "baseline": "double",
    },
)


def build_examples(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return finished and skipped jobs with their `skipped` label, tile and acquisition time."""
    labelled_jobs = ledger.filter(F.col("status").isin("finished", "skipped")).dropna(
        subset="start_time"
    )
    return dated_scenes(with_scene(labelled_jobs, catalog)).selectExpr(
        "id AS job_id",
        "start_time",
        "status = 'skipped' AS skipped",
        "tile",
        "acquired",
    )


def score(model: PipelineModel | None, scenes: DataFrame) -> DataFrame:
    """Add the `probability` of a skip to rows with `tile` and `acquired`."""
    if model is None:
        return scenes.withColumn("probability", F.lit(DEFAULT_SKIP_PROBABILITY))
    scored = model.transform(scenes.select("*", _build_features(F.month("acquired"))))
    return scored.select(
        *scenes.columns, vector_to_array("probability")[1].alias("probability")
    )


def build_skip_probability_listing(model: PipelineModel | None) -> Listing:
    """Build a `Policy.listings` entry that ranks available scenes by ascending skip probability."""

    def list_scenes(work_catalog: DataFrame, ledger: DataFrame) -> DataFrame:
        scored = score(model, default_listing(work_catalog, ledger))
        return scored.withColumn("rank", F.struct("probability", "rank"))

    return list_scenes


def rank_scenes_by_skip_probability(version: Version) -> DataFrame:
    """Rank available source scenes using `build_skip_probability_listing` and the stored model."""
    source_scenes = version.read(WORK_CATALOG).filter(is_source_scene("uri_body"))
    listing = build_skip_probability_listing(models.load_model(version, MODEL))
    ranked = listing(source_scenes, version.read(LEDGER)).drop("uri_body")
    return with_row_numbers(ranked, "queue_position", [], ["rank", "id"]).selectExpr(
        "id", "queue_position", "tile", "acquired", "probability AS skip_probability"
    )


def train_skip_model(store: Store, holdout_start: date) -> DataFrame:
    """Train on jobs started before `holdout_start`, save the model, and score the holdout set.

    The error is recorded in `model_errors`, along with that of a monthly skip rate baseline.
    """

    def train(version: Version) -> Version:
        examples = materialize(
            build_examples(version.read(LEDGER), version.read(CATALOG))
        )
        is_holdout = F.col("start_time") >= timestamp_literal(holdout_start)
        training = examples.filter(~is_holdout).withColumn("month", F.month("acquired"))
        grouped = training.groupBy("tile", "month", "skipped")
        job_counts = materialize(grouped.agg(F.count("*").alias("jobs")))
        staged = models.stage_model(version, MODEL, _fit(job_counts))

        scored = score(models.load_model(staged, MODEL), examples.filter(is_holdout))
        with_baseline = scored.withColumn("baseline", _monthly_skip_rate(job_counts))
        staged = staged.stage(Replace(SKIP_SCORES, with_baseline))
        return models.stage_error_metrics(
            staged,
            MODEL,
            staged.read(SKIP_SCORES),
            truth="skipped",
            prediction="probability",
            metric="mean_squared_error",
        )

    return store.update(train).read(SKIP_SCORES)


def _build_features(month: Column) -> Column:
    return models.traits(
        month=month, latitude_band=F.substring("tile", 3, 1), tile=F.col("tile")
    )


def _fit(job_counts: DataFrame) -> PipelineModel | None:
    """Fit on weighted aggregates, so input size is bounded by the tile grid, not the job count."""
    total_jobs = job_counts.agg(F.sum("jobs")).first()[0]
    if not total_jobs:
        return None
    regression = LogisticRegression(
        family="binomial",
        weightCol="jobs",
        regParam=PRIOR_PRECISION / total_jobs,
        standardization=False,
        tol=1e-4,
    )
    label = F.col("skipped").cast("double").alias("label")
    return models.fit_on_features(
        job_counts.select(_build_features(F.col("month")), label, "jobs"), regression
    )


def _monthly_skip_rate(job_counts: DataFrame) -> Column:
    skip_rate = F.sum(F.col("skipped").cast("int") * F.col("jobs")) / F.sum("jobs")
    rates = dict(job_counts.rollup("month").agg(skip_rate).collect())
    overall_rate = rates.get(None, DEFAULT_SKIP_PROBABILITY)
    monthly_rates = F.lit([rates.get(month, overall_rate) for month in range(1, 13)])
    return F.element_at(monthly_rates, F.month("acquired"))
