"""Test that job dispatch writes the expected rows and never assigns the same work twice."""

from collections import Counter, defaultdict
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from scene_ledger.errors import ConstraintError, UnknownNameError
from scene_ledger.jobs import dispatch, power
from scene_ledger.plans import queue
from scene_ledger.plans.claims import ANSWERS, Policy
from scene_ledger.queries import ledger as ledger_queries
from scene_ledger.queries.reference_sql import expand
from scene_ledger.runtime import scratch
from scene_ledger.sources.store import Store
from scene_ledger.sources.tables import LEDGER, LOG, REQUESTS, SETTINGS, WORK_CATALOG
from tests.awkward import generate_edge_case_tables
from tests.build import (
    POWER_ON,
    make_address,
    at,
    make_df,
    job,
    make_location,
    make_change_request,
    make_request,
    seed_store,
    values,
    write_input_tables,
)
from tests.compare import connect_duckdb
from tests.large import paths_of_large_data
from tests.laws import assert_fair_allocation, matches_pattern

SCENES = [
    make_location(scene_id, make_address(f"33VV{scene_id}")) for scene_id in range(1, 8)
]
ENDED_JOB_FIELDS = {
    "dst_path": "s3://out/old",
    "err_msg": "why",
    "finished_time": at(-5),
}


def serve(store, *requests, **policy):
    return dispatch.serve_requests(store, make_df(REQUESTS, requests), Policy(**policy))


def test_each_action_updates_ledger_and_log_atomically(store, stop_at_commit):
    jobs = [
        job(1, "failed", attempts=None, **ENDED_JOB_FIELDS),
        job(2, "finished", **ENDED_JOB_FIELDS),
    ]
    seed_store(
        store,
        {
            WORK_CATALOG: SCENES,
            LEDGER: [*jobs, job(3, processor_id=2, **ENDED_JOB_FIELDS)],
        },
    )
    requests = [
        make_request(1, "retry"),
        make_change_request(2, "update", 1, 2),
        make_change_request(3, "delete", 2, 3),
        make_request(4),
    ]
    requests += [make_request(5, "retry"), make_request(6, "cancel"), make_request(4)]
    with stop_at_commit():
        serve(store, *requests)
    assert store.latest().number == 1

    version = serve(store, *requests)
    assert values(version.read(LEDGER)) == [
        (
            1,
            1,
            "w1",
            "process",
            1,
            "s3://out/old",
            "running",
            1,
            at(0),
            at(-5),
            at(1),
            "why",
        ),
        (
            2,
            2,
            "w2",
            "update",
            2,
            "s3://out/old",
            "running",
            1,
            at(0),
            at(-5),
            at(2),
            "why",
        ),
        (
            3,
            3,
            "w3",
            "delete",
            3,
            "s3://out/old",
            "running",
            1,
            at(0),
            at(-5),
            at(3),
            "why",
        ),
        (4, 1, "w4", "process", 4, None, "running", 1, at(4), None, at(4), None),
    ]
    assert values(version.read(LOG), "job_id", "ts", "message") == [
        (1, at(1), "Retrying job. Old worker ID: old, new worker ID: w1, attempt: 1"),
        (2, at(2), "Update started from 1 to 2"),
        (3, at(3), "Update started from 2 to 3"),
    ]
    assert len(set(values(version.read(LOG), "id"))) == 3
    outcomes = [
        outcome for _, outcome in values(version.read(ANSWERS), "request_id", "outcome")
    ]
    assert outcomes == ["served"] * 4 + ["no_candidate", "invalid_action"]
    assert serve(store, *requests).number == version.number


def test_two_jobs_for_same_scene_cannot_move_to_same_processor(store):
    jobs = [
        job(10 * p + s, processor_id=p, src_product_id=s)
        for p in (1, 2)
        for s in (1, 2, 3)
    ]
    seed_store(store, {WORK_CATALOG: SCENES, LEDGER: jobs})
    version = serve(
        store,
        make_change_request(1, "delete", 1, 3),
        *(make_change_request(n, "delete", 2, 3) for n in (2, 3, 4)),
    )
    expected = [(1, 11), (2, 22), (3, 23), (4, None)]
    assert values(version.read(ANSWERS), "request_id", "job_id") == expected
    assert version.number == 2


def test_two_jobs_for_same_scene_can_move_to_different_processors(store):
    seed_store(
        store,
        {
            WORK_CATALOG: SCENES,
            LEDGER: [job(1), job(2, processor_id=2, src_product_id=1)],
        },
    )
    requests = (
        make_change_request(1, "update", 1, 3),
        make_change_request(2, "update", 2, 4),
        make_change_request(3, "update", 1, 4),
    )
    answers = serve(store, *requests).read(ANSWERS)
    assert values(answers, "request_id", "job_id") == [(1, 1), (2, 2), (3, None)]


def test_scene_assignment_is_independent_of_data_size(spark, tmp_path):
    patterns = enumerate(["T33VV1", "T33VV", "T33VV2"], 1)
    requests = [
        make_request(request_id, src_pattern=pattern)
        for request_id, pattern in patterns
    ]
    tables = {WORK_CATALOG: SCENES[:2], REQUESTS: requests, SETTINGS: POWER_ON}
    folder = write_input_tables(tmp_path, tables)
    answers = []
    for size_context in (nullcontext(), paths_of_large_data(spark)):
        with size_context:
            answers.append(values(ledger_queries.claim_jobs_by_pattern(spark, folder)))
    assert answers[0] == answers[1] and answers[0][0] == (1, "T33VV1", 1)


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (ledger_queries.next_candidates, 200 * 5),
        (ledger_queries.claim_jobs_by_pattern, 200 * 200),
    ],
)
def test_broad_patterns_do_not_materialize_cross_join(
    spark, tmp_path, monkeypatch, query, most
):
    def record_write(*args, **aggregates):
        write_metrics.append(original_write(*args, **aggregates))
        return write_metrics[-1]

    patterns = [f"{'_' * (n % 10)}MSIL1C{'_' * (n // 10)}" for n in range(200)]
    requests = [
        make_request(request_id, src_pattern=pattern)
        for request_id, pattern in enumerate(patterns)
    ]
    scenes = [make_location(scene_id, make_address()) for scene_id in range(1000)]
    folder = write_input_tables(
        tmp_path, {WORK_CATALOG: scenes, REQUESTS: requests, SETTINGS: POWER_ON}
    )
    write_metrics = []
    original_write = scratch.write_observed
    monkeypatch.setattr(scratch, "write_observed", record_write)
    assert set(values(query(spark, folder).dropna(), "pattern")) == set(patterns)
    assert max(metrics["rows"] for metrics in write_metrics) <= most
    assert len(write_metrics) < 40


def test_persisted_power_off_blocks_only_new_scenes(store):
    seed_store(store, {WORK_CATALOG: SCENES, LEDGER: [job(1, "failed")]})
    power.shut_down(store)
    serve(Store(store.spark, store.root), make_request(1), make_request(2, "retry"))
    power.start_up(store)
    answers = serve(store, make_request(3)).read(ANSWERS)
    expected = [(1, "power_off"), (2, "served"), (3, "served")]
    assert values(answers, "request_id", "outcome") == expected


def test_policy_limits_retries_and_moves(store):
    jobs = [job(1, "failed", attempts=3), job(2), job(3, "finished")]
    seed_store(store, {WORK_CATALOG: SCENES, LEDGER: jobs})
    requests = make_request(1, "retry"), make_change_request(2, "update", 1, 2)
    version = serve(store, *requests, retry_limit=3, movable_statuses=["finished"])
    assert values(version.read(ANSWERS), "request_id", "job_id") == [(1, None), (2, 3)]


def test_listings_are_restricted_to_allowlist(store):
    def reverse_listing(work, ledger):
        return queue.unclaimed_scenes(work, ledger).withColumn("rank", -F.col("id"))

    version = seed_store(store, {WORK_CATALOG: SCENES})
    requests = (
        make_request(1),
        make_request(2, listing="backwards"),
        make_request(3, listing="other"),
    )
    served_version = serve(
        store, *requests, listings={**queue.LISTINGS, "backwards": reverse_listing}
    )
    assert values(
        served_version.read(ANSWERS),
        "request_id",
        "job_id",
        "src_product_id",
        "outcome",
    ) == [
        (1, 1, 1, "served"),
        (2, 2, 7, "served"),
        (3, None, None, "unknown_listing"),
    ]
    with pytest.raises(UnknownNameError):
        queue.next_candidates(
            *map(version.read, (REQUESTS, WORK_CATALOG, LEDGER)), listing="other"
        )


def test_listing_with_claimed_scene_fails_without_committing(store):
    def list_all_scenes(work, ledger):
        return work.selectExpr("*", "id AS rank")

    seed_store(store, {WORK_CATALOG: SCENES, LEDGER: [job(1)]})
    with pytest.raises(ConstraintError):
        serve(store, make_request(1), listings={"default": list_all_scenes})
    assert store.latest().number == 1


def test_unclaimed_scenes_can_be_scoped_to_processor(spark):
    work = make_df(WORK_CATALOG, SCENES[:3])
    ledger = make_df(LEDGER, [job(1), job(2, processor_id=2)])
    assert values(queue.unclaimed_scenes(work, ledger), "id") == [3]
    assert values(queue.unclaimed_scenes(work, ledger, processor_id=2), "id") == [1, 3]
    assert values(queue.independent_listing(2)(work, ledger), "id") == [1, 3]


def test_routed_requests_are_deduplicated_and_partitioned_by_action(store):
    seed_store(store, {})
    requests = [
        make_request(1),
        make_request(1),
        make_request(2, "retry"),
        make_request(3, None),
    ]
    dispatch.store_routed_requests(store, make_df(REQUESTS, requests))
    version = dispatch.store_routed_requests(
        store, make_df(REQUESTS, [*requests, make_request(4)])
    )
    accepted = version.read(dispatch.ACCEPTED_REQUESTS)
    assert values(accepted, "request_id") == [1, 2, 4]
    assert {file.split("/")[-2] for file in accepted.inputFiles()} == {
        "action=process",
        "action=retry",
    }
    rejected = version.read(dispatch.REJECTED_REQUESTS)
    assert values(rejected, "request_id", "verdict") == [(3, "invalid_action")]


def get_valid_request_lanes(folder):
    """Map each valid request ID to its lane, the key of requests that share a candidate list."""
    lanes = {}
    for row in (
        connect_duckdb(folder).sql("SELECT DISTINCT * FROM job_requests").fetchall()
    ):
        (
            request_id,
            action,
            _,
            processor,
            pattern,
            listing,
            old_processor,
            new_processor,
            _,
        ) = row
        if (
            action == "process"
            and processor is not None
            and listing in (None, "default")
        ):
            lanes[request_id] = ("process", "MSIL1C" if pattern is None else pattern)
        elif action == "retry" and processor is not None:
            lanes[request_id] = ("retry", processor)
        elif action in ("update", "delete") and None not in (
            old_processor,
            new_processor,
        ):
            lanes[request_id] = ("move", old_processor, new_processor)
    return lanes


def get_lane_candidates(folder, lane, arrivals):
    """Return a lane's ordered candidates, excluding moves that duplicate a (processor, scene) key."""
    if lane[0] == "process":
        order = "$tile NULLS LAST, $acquired DESC NULLS LAST, id"
        unclaimed = connect_duckdb(folder).sql(
            expand(f"SELECT id, uri_body FROM $free_scenes ORDER BY {order}")
        )
        return [
            ("scene", scene_id)
            for scene_id, uri_body in unclaimed.fetchall()
            if matches_pattern(uri_body, lane[1])
        ]
    statement = """
        SELECT id, processor_id, src_product_id, status FROM process_executions
        WHERE src_product_id IN (SELECT id FROM work_location) ORDER BY attempts NULLS LAST, id"""
    jobs = connect_duckdb(folder).sql(statement).fetchall()
    processor_jobs = [
        (job_id, scene_id, status)
        for job_id, processor, scene_id, status in jobs
        if processor == lane[1]
    ]
    if lane[0] == "retry":
        return [
            ("job", job_id)
            for job_id, _, status in processor_jobs
            if status == "failed"
        ]
    existing_jobs = {
        (processor, scene_id): job_id for job_id, processor, scene_id, _ in jobs
    }
    return [
        ("job", job_id)
        for job_id, scene_id, _ in sorted(processor_jobs)
        if (lane[2], scene_id) not in existing_jobs
        and arrivals.get((lane[2], scene_id), job_id) == job_id
    ]


def assert_answers_are_fair(folder, lanes, answers, arrivals):
    assert sorted(request_id for request_id, _ in answers) == sorted(lanes)
    assigned_by_lane = defaultdict(list)
    for request_id, candidate in answers:
        lane = lanes[request_id]
        if candidate is not None:
            assigned_by_lane[lane].append(
                ("scene" if lane[0] == "process" else "job", candidate)
            )
    demand = Counter(lanes.values())
    candidates_by_lane = {
        lane: get_lane_candidates(folder, lane, arrivals) for lane in demand
    }
    assert_fair_allocation(assigned_by_lane, candidates_by_lane, demand)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, spark, samples, tmp_path):
    if request.param == "sample":
        return str(samples / "sf0.01")
    request.getfixturevalue("as_if_large")
    return write_input_tables(tmp_path, generate_edge_case_tables(seed=3))


def test_allocation_is_fair_for_overlapping_patterns(spark, folder):
    lanes = {
        key: lane
        for key, lane in get_valid_request_lanes(folder).items()
        if lane[0] == "process"
    }
    rows = ledger_queries.claim_jobs_by_pattern(spark, folder).collect()
    assert all(lanes[row.request_id] == ("process", row.pattern) for row in rows)
    answers = [(row.request_id, row.src_product_id) for row in rows]
    assert_answers_are_fair(folder, lanes, answers, arrivals={})


def test_allocation_is_fair_for_mixed_action_batch(spark, folder):
    answers = ledger_queries.serve_job_requests(spark, folder)
    moved_jobs = answers.filter(
        "outcome = 'served' AND action IN ('update', 'delete')"
    ).collect()
    arrivals = {
        (row.processor_id, row.src_product_id): row.job_id for row in moved_jobs
    }
    assert len(arrivals) == len(moved_jobs)
    eligible_df = answers.filter("outcome IN ('served', 'no_candidate')")
    assignments_df = eligible_df.selectExpr(
        "request_id", "if(action = 'process', src_product_id, job_id)"
    )
    assert_answers_are_fair(
        folder, get_valid_request_lanes(folder), assignments_df.collect(), arrivals
    )
