"""Test that the models beat their baselines on held-out jobs without data leakage."""

import re
from datetime import date, datetime

import numpy as np
import pytest

from scene_ledger.errors import InputError
from scene_ledger.jobs.dispatch import serve_requests
from scene_ledger.learning import failure_causes, models, run_time, skips, tile_groups
from scene_ledger.plans.claims import ANSWERS, Policy
from scene_ledger.queries import ledger as ledger_queries
from scene_ledger.queries import models as model_queries
from scene_ledger.queries.reference_sql import expand
from scene_ledger.sources.folders import trial_store
from scene_ledger.sources.tables import CATALOG, LEDGER, LOG, REQUESTS, WORK_CATALOG
from tests import build
from tests.awkward import generate_edge_case_tables
from tests.build import (
    make_address,
    at,
    make_df,
    job,
    make_log_line,
    make_location,
    seed_store,
    values,
    write_input_tables,
)
from tests.compare import assert_same_rows, connect_duckdb

CUTOFF_DATE = date(2024, 12, 1)
DECEMBER = datetime(2024, 12, 2)
SCENES = [
    make_location(scene_id, make_address(f"33VV{scene_id % 3}"))
    for scene_id in range(12)
]


@pytest.fixture
def largest(samples):
    return str(samples / "sf0.1")


def test_skip_model_beats_monthly_skip_rate_baseline(spark, largest):
    statement = """
        SELECT job.id, status = 'skipped' AS skipped, month($acquired) AS season,
               start_time < '2024-12-01' AS training
        FROM process_executions job JOIN dataset_location scene ON scene.id = src_product_id
        WHERE status IN ('finished', 'skipped') AND start_time IS NOT NULL
          AND season IS NOT NULL AND $tile IS NOT NULL ORDER BY job.id"""
    jobs = connect_duckdb(largest).sql(expand(statement)).df()
    training = jobs[jobs.training]
    held_out = jobs[~jobs.training]
    skip_rates = held_out.season.map(training.groupby("season").skipped.mean())
    baseline_mse = np.mean((skip_rates - held_out.skipped) ** 2)

    store = trial_store(spark, largest)
    ids, skipped, probabilities = zip(
        *values(skips.train_skip_model(store, CUTOFF_DATE).drop("baseline"))
    )
    assert (list(ids), list(skipped)) == (list(held_out.id), list(held_out.skipped))
    model_mse = np.mean((np.array(probabilities) - skipped) ** 2)
    assert model_mse < baseline_mse
    stored_errors = values(
        store.latest().read(models.MODEL_ERRORS), "model_error", "baseline_error"
    )
    assert stored_errors == [pytest.approx((model_mse, baseline_mse))]


def test_run_time_model_beats_processor_median_baseline(spark, largest):
    statement = """
        SELECT id, processor_id, finished_time < '2024-12-01' AS training,
               (epoch_us(finished_time) - epoch_us(start_time)) // 1000000 AS took
        FROM process_executions
        WHERE status = 'finished' AND action = 'process' AND attempts = 1
          AND finished_time > start_time AND src_product_id IN (SELECT id FROM dataset_location)
        ORDER BY id"""
    jobs = connect_duckdb(largest).sql(statement).df()
    training = jobs[jobs.training]
    held_out = jobs[~jobs.training]
    medians = held_out.processor_id.map(training.groupby("processor_id").took.median())
    baseline_mae = np.mean(np.abs(medians - held_out.took))

    store = trial_store(spark, largest)
    predictions_df = run_time.train_run_time_model(store, CUTOFF_DATE).drop("baseline")
    ids, actual, predicted = zip(*values(predictions_df))
    assert (list(ids), list(actual)) == (list(held_out.id), list(held_out.took))
    model_mae = np.mean(np.abs(np.array(predicted) - actual))
    assert model_mae < 0.8 * baseline_mae
    stored_errors = values(
        store.latest().read(models.MODEL_ERRORS), "model_error", "baseline_error"
    )
    assert stored_errors == [pytest.approx((model_mae, baseline_mae), rel=0.01)]


def test_held_out_outcomes_do_not_influence_predictions(store):
    def train_and_predict(status, finished_time):
        training_jobs = [job(n, "finished", finished_time=at(60 + n)) for n in range(6)]
        held_out_job = job(10, status, start_time=DECEMBER, attempts=2)
        unseen_processor_job = job(
            11, "finished", processor_id=7, worker_id=None, start_time=DECEMBER
        )
        jobs = [
            *training_jobs,
            job(6, "skipped"),
            held_out_job,
            unseen_processor_job | {"finished_time": finished_time},
        ]
        seed_store(store, {CATALOG: SCENES, LEDGER: jobs})
        probabilities = values(
            skips.train_skip_model(store, CUTOFF_DATE), "probability"
        )
        return probabilities + values(
            run_time.train_run_time_model(store, CUTOFF_DATE), "predicted_seconds"
        )

    predictions = train_and_predict("skipped", datetime(2024, 12, 3))
    assert predictions == pytest.approx(
        train_and_predict("finished", datetime(2024, 12, 30))
    )
    assert len(predictions) == 3 and 55 < predictions[-1] < 70


@pytest.mark.parametrize(
    ("training", "chance", "seconds"),
    [([], 0.5, 0.0), ([job(1, "finished", finished_time=at(60))], 0.0, 60.0)],
    ids=["none", "one"],
)
def test_predictions_with_zero_or_one_training_example(
    store, training, chance, seconds
):
    held_out_job = job(
        2, "finished", start_time=DECEMBER, finished_time=datetime(2024, 12, 3)
    )
    seed_store(store, {CATALOG: SCENES, LEDGER: [*training, held_out_job]})
    assert values(skips.train_skip_model(store, CUTOFF_DATE), "probability") == [chance]
    predicted = values(
        run_time.train_run_time_model(store, CUTOFF_DATE), "predicted_seconds"
    )
    assert predicted == [pytest.approx(seconds)]


def test_queue_is_ordered_by_skip_probability_then_default_position(
    spark, tmp_path, as_if_large
):
    folder = write_input_tables(tmp_path, generate_edge_case_tables(seed=6))
    default_positions = dict(
        values(ledger_queries.unprocessed_scenes(spark, folder), "id", "queue_position")
    )
    queue = model_queries.queue_by_skip_chance(spark, folder).collect()
    queue.sort(key=lambda row: (row.skip_probability, default_positions[row.id]))
    assert [row.queue_position for row in queue] == list(
        range(1, len(default_positions) + 1)
    )
    assert 0 <= queue[0].skip_probability < queue[-1].skip_probability <= 1


def test_listing_dispatches_lowest_skip_probability_first(store):
    acquisition_times = ("20240101T101010", "20230701T101010")
    scenes = [
        make_location(scene_id, make_address(time=acquisition_times[scene_id % 2]))
        for scene_id in range(12)
    ]
    jobs = [
        job(job_id, "finished" if job_id % 2 else "skipped") for job_id in range(10)
    ]
    seed_store(store, {CATALOG: scenes, WORK_CATALOG: scenes, LEDGER: jobs})
    skips.train_skip_model(store, CUTOFF_DATE)
    listing = skips.build_skip_probability_listing(
        models.load_model(store.latest(), skips.MODEL)
    )
    requests = make_df(REQUESTS, [build.make_request(1), build.make_request(2)])
    answers = serve_requests(
        store, requests, Policy(listings={"default": listing})
    ).read(ANSWERS)
    assert values(answers, "request_id", "src_product_id") == [(1, 11), (2, 10)]


def test_tile_clusters_have_lower_inertia_than_quartile_splits(spark, largest):
    def compute_inertia(labels):
        return sum(
            points[labels == n].var(axis=0).sum() * np.sum(labels == n)
            for n in set(labels)
        )

    statement = """
        SELECT $tile AS tile, avg(dc), avg(wc), avg(sc), avg(cc) FROM $cover_lines
        WHERE dc + wc + sc + cc IS NOT NULL AND tile IS NOT NULL GROUP BY tile"""
    store = trial_store(spark, largest)
    rows = values(tile_groups.store_tile_clusters(store))
    assert_same_rows(
        [row[:5] for row in rows],
        connect_duckdb(largest).sql(expand(statement)).fetchall(),
    )
    points = np.array([row[1:5] for row in rows])
    cluster_ids = np.array([row[5] for row in rows])
    for feature in points.T:
        assert compute_inertia(cluster_ids) < compute_inertia(
            4 * feature.argsort(kind="stable").argsort() // len(rows)
        )
    cluster_sizes = values(
        store.latest().read(tile_groups.CLUSTER_CENTROIDS), "cluster_id", "tile_count"
    )
    assert cluster_sizes == list(enumerate(np.bincount(cluster_ids)))


def test_failures_with_same_cause_are_grouped_despite_different_messages(spark):
    # Synthetic error messages, one list per cause.
    errors_by_cause = [
        [
            "TimeoutError,no answer from host-1 after 30 s",
            "TimeoutError,host-22 did not answer in 5 s",
        ],
        [
            "RuntimeError,fit gave up after 7 tries",
            "RuntimeError,Fit  gave up, 12 tries\n  at line 3",
        ],
        [
            "RuntimeError,solver left with code 5",
            "RuntimeError,solver left with code 10",
        ],
        ["OSError,volume 7 is full", None],
        ["", ""],
    ]
    errors = [message for messages in errors_by_cause for message in messages]
    jobs = [
        job(job_id, "failed", err_msg=message) for job_id, message in enumerate(errors)
    ]
    steps = [
        "Fetch",
        "Fetch",
        "Correct",
        "Correct",
        "Correct",
        "Correct",
        "Pack",
        "Pack",
    ]
    template = "Step '{}' failed after 1.00 seconds. Reason: OSError,volume 1 is full"
    log = [make_log_line(i, i, template.format(step)) for i, step in enumerate(steps)]
    ledger = make_df(LEDGER, [*jobs, job(99, "finished", err_msg=errors[0])])
    causes_df = failure_causes.group_failure_causes(ledger, make_df(LOG, log))
    causes = [cause for _, cause in values(causes_df, "job_id", "cause")]
    assert causes[::2] == causes[1::2] and len(set(causes)) == len(errors_by_cause)
    assert values(causes_df, "cause_jobs") == [2] * len(errors)


def test_tracebacks_are_grouped_by_last_line(spark):
    # Synthetic traceback template.
    template = 'Traceback (most recent call last):\n  File "worker.py", line 7, in run\n    {}()\n{}'
    failures = [
        ("load", "MemoryError"),
        ("load", "PermissionError"),
        ("store", "MemoryError"),
    ]
    jobs = [
        job(n, "failed", err_msg=template.format(*failure))
        for n, failure in enumerate(failures)
    ]
    causes_df = failure_causes.group_failure_causes(
        make_df(LEDGER, jobs), make_df(LOG, [])
    )
    assert values(causes_df, "job_id", "cause_jobs") == [(0, 2), (1, 1), (2, 2)]


def test_too_many_features_raises_instead_of_truncating(store, monkeypatch):
    monkeypatch.setattr(models, "MAX_TRAITS", 2)
    seed_store(
        store, {CATALOG: SCENES, LEDGER: [job(1, "finished", finished_time=at(60))]}
    )
    with pytest.raises(InputError, match="traits"):
        run_time.train_run_time_model(store, CUTOFF_DATE)


def test_failure_causes_do_not_merge_different_error_types(spark, largest):
    rows = model_queries.group_failure_causes(spark, largest).collect()
    failed_jobs = connect_duckdb(largest).sql(
        "SELECT id FROM process_executions WHERE status = 'failed'"
    )
    assert sorted((row.job_id,) for row in rows) == sorted(failed_jobs.fetchall())
    error_types_per_row = (
        {re.split("[,\n]", text)[0] for text in row[2:4]} for row in rows
    )
    assert all(
        len(signature_and_cause_types) == 1
        for signature_and_cause_types in error_types_per_row
    )
    assert (
        len({row.cause for row in rows if row.signature.startswith("timeouterror")})
        == 1
    )


def test_models_handle_edge_case_rows(spark, tmp_path, as_if_large):
    folder = write_input_tables(tmp_path, generate_edge_case_tables(seed=6))
    probabilities = values(
        model_queries.predict_scene_skips(spark, folder), "probability"
    )
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)
    seconds = values(model_queries.predict_run_time(spark, folder), "predicted_seconds")
    assert all(0 <= value < np.inf for value in seconds)
    cluster_ids = values(
        model_queries.cluster_tiles_by_cover(spark, folder), "cluster_id"
    )
    assert cluster_ids and set(cluster_ids) <= {0, 1, 2, 3}
    assert None not in values(
        model_queries.group_failure_causes(spark, folder), "cause"
    )
