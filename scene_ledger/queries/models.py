"""Queries backed by models trained on the ledger and job log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scene_ledger.learning import failure_causes, run_time, skips, tile_groups
from scene_ledger.queries import defaults
from scene_ledger.sources.folders import read_tables, trial_store
from scene_ledger.sources.tables import LEDGER, LOG


def predict_scene_skips(
    spark: SparkSession, folder: str, held_out_from: date = defaults.LAST_MONTH
) -> DataFrame:
    """Predict each recent job's skip probability using a model trained on earlier jobs.

    The model is a logistic regression on month, latitude band and tile, all known before a scene
    is fetched. `skipped` is the actual outcome, which is held out from training.
    """
    return skips.train_skip_model(trial_store(spark, folder), held_out_from).drop(
        "baseline"
    )


def queue_by_skip_chance(
    spark: SparkSession, folder: str, held_out_from: date = defaults.LAST_MONTH
) -> DataFrame:
    """Rank queued scenes by ascending skip probability.

    This prioritizes scenes that are likely to produce an output. Use
    `learning.skips.build_skip_probability_listing` to dispatch jobs in this order.
    """
    store = trial_store(spark, folder)
    skips.train_skip_model(store, held_out_from)
    return skips.rank_scenes_by_skip_probability(store.latest())


def predict_run_time(
    spark: SparkSession, folder: str, held_out_from: date = defaults.LAST_MONTH
) -> DataFrame:
    """Predict each recent job's run time using a model trained on earlier jobs.

    The model is a regression on processor, worker pool and tile, used to estimate how long a
    backlog will take. Only jobs that finished on their first attempt are included.
    """
    return run_time.train_run_time_model(
        trial_store(spark, folder), held_out_from
    ).drop("baseline")


def cluster_tiles_by_cover(
    spark: SparkSession, folder: str, groups: int = 4
) -> DataFrame:
    """Cluster tiles by their mean data, water, snow and cloud cover.

    Coasts, mountains and plains need different skip thresholds, which are easier to tune per
    cluster than per tile.
    """
    return tile_groups.store_tile_clusters(trial_store(spark, folder), groups)


def group_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each failed job a cause by grouping similar error messages.

    Full messages are grouped by their rare terms and the failed step. `cause` is the group's most
    common message, and `cause_jobs` is its job count.
    """
    return failure_causes.group_failure_causes(*read_tables(spark, folder, LEDGER, LOG))
