"""Shared model utilities: categorical feature encoding, persistence and error metrics."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.errors import InputError
from scene_ledger.runtime.files import ManagedFolder
from scene_ledger.sources.store import Upsert, Version
from scene_ledger.sources.tables import Table

# Model weights must fit on one machine. Exceeding this limit raises instead of dropping features.
MAX_TRAITS = 1 << 22

LOSSES = {
    "mean_absolute_error": F.abs,
    "mean_squared_error": lambda residual: residual * residual,
}

MODEL_ERRORS = Table(
    "model_errors",
    {
        "model": "string",
        "metric": "string",
        "examples": "bigint",
        "model_error": "double",
        "baseline_error": "double",
    },
    key=("model",),
    required=("model",),
)


def traits(**values: Column) -> Column:
    """Encode the non-null feature values as an array of `name=value` strings."""
    tokens = (
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in values.items()
    )
    return F.array_compact(F.array(*tokens)).alias("traits")


def fit_on_features(training_df: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit the estimator on one-hot encoded features. Unseen categories add nothing to a score."""
    columns = {"inputCol": "traits", "outputCol": "features"}
    vectorizer = CountVectorizer(**columns, binary=True, vocabSize=MAX_TRAITS + 1).fit(
        training_df
    )
    features_field = vectorizer.transform(training_df).schema["features"]
    if features_field.metadata["ml_attr"]["num_attrs"] > MAX_TRAITS:
        raise InputError(
            f"there are over {MAX_TRAITS} traits; do worker ids begin with a pool?"
        )
    return Pipeline(stages=[vectorizer, estimator]).fit(training_df)


def stage_model(version: Version, name: str, model: PipelineModel | None) -> Version:
    """Save a model to its own folder and return a draft that registers it under `name`."""
    if model is None:
        return version.mark(f"model:{name}", "")
    folder = ManagedFolder(version.spark, f"{version.root}/_models", name).path
    model.save(folder)
    return version.mark(f"model:{name}", folder.removeprefix(version.root))


def load_model(version: Version, name: str) -> PipelineModel | None:
    """Load the named model from the version, or return None if there was no training data."""
    folder = version.marks.get(f"model:{name}")
    return PipelineModel.load(version.root + folder) if folder else None


def stage_error_metrics(
    version: Version,
    name: str,
    scores: DataFrame,
    truth: str,
    prediction: str,
    metric: str,
) -> Version:
    """Stage the errors of the predictions and the `baseline` column against the ground truth."""

    def mean_error(column: str) -> Column:
        return F.avg(LOSSES[metric](F.col(column) - F.col(truth).cast("double")))

    report = scores.agg(
        F.lit(name).alias("model"),
        F.lit(metric).alias("metric"),
        F.count("*").alias("examples"),
        mean_error(prediction).alias("model_error"),
        mean_error("baseline").alias("baseline_error"),
    )
    return version.stage(Upsert(MODEL_ERRORS, report))
