"""Test applying job status reports, both alone and interleaved with requests."""

from scene_ledger.jobs import dispatch, outcomes
from scene_ledger.jobs.release import release_stale_jobs
from scene_ledger.plans.claims import ANSWERS
from scene_ledger.reports.logs import ledger_log_audit
from scene_ledger.sources.tables import LEDGER, LOG, REPORTS, REQUESTS, WORK_CATALOG
from tests.build import (
    make_address,
    at,
    make_df,
    job,
    make_log_line,
    make_location,
    make_change_request,
    make_report,
    make_request,
    seed_store,
    values,
)
from tests.laws import SequentialLedger

SCENES = [
    make_location(scene_id, make_address(f"33VV{scene_id}")) for scene_id in range(1, 6)
]


def apply(store, *reports):
    return outcomes.apply_reports(store, make_df(REPORTS, reports))


def test_reports_are_applied_or_quarantined_exactly_once(store, stop_at_commit):
    seed_store(
        store, {LEDGER: [job(1), job(2, action="delete"), job(3, "canceled"), job(4)]}
    )
    reports = [
        make_report(1, 1, "finished", 9),
        make_report(2, 1, "failed", 5),
        make_report(2, 1, "failed", 5),
        make_report(3, 2, "finished"),
        make_report(4, 3, "finished"),
        make_report(5, 4, "finished", processor_id=None),
        make_report(6, 4, "Finished"),
        make_report(7, None, "failed"),
    ]
    with stop_at_commit():
        apply(store, *reports)
    version = apply(store, *reports)
    assert values(version.read(LEDGER), "id", "status", "err_msg") == [
        (1, "failed", "why 2"),
        (3, "canceled", None),
        (4, "running", None),
    ]
    assert values(version.read(LOG), "job_id", "ts", "message") == [
        (1, at(5), "Final status set to FAILED"),
        (2, at(0), "Final status set to FINISHED"),
    ]
    assert values(
        outcomes.read_quarantined_reports(version), "seq", "reason", "winning_seq"
    ) == [
        (1, "superseded", 2),
        (4, "not_running", None),
        (5, "wrong_processor", None),
        (6, "invalid_status", None),
        (7, "unknown_job", None),
    ]
    assert apply(store, *reports).number == version.number == 2


def test_requests_and_reports_without_id_or_timestamp_are_rejected(store):
    seed_store(store, {LEDGER: [job(1)], WORK_CATALOG: SCENES})
    requests = [make_request(1, ts=None), make_request(2, request_id=None)]
    responses_df = dispatch.serve_requests(store, make_df(REQUESTS, requests)).read(
        ANSWERS
    )
    assert values(responses_df, "outcome") == ["incomplete"] * 2
    reports = (
        make_report(1, 1, "failed", None),
        make_report(None, 1, "failed"),
        make_report(3, 1, "skipped", 9),
    )
    version = apply(store, *reports)
    assert (
        values(outcomes.read_quarantined_reports(version), "reason")
        == ["incomplete"] * 2
    )
    assert values(version.read(LEDGER), "id", "status") == [(1, "skipped")]


def test_redelivered_report_does_not_end_next_attempt(store):
    seed_store(store, {LEDGER: [job(1)], WORK_CATALOG: SCENES})
    apply(store, make_report(1, 1, "failed"))
    dispatch.claim_retries(store, make_df(REQUESTS, [make_request(1, "retry")]))
    version = apply(store, make_report(1, 1, "failed"))
    assert values(version.read(LEDGER), "status", "attempts") == [("running", 2)]
    assert len(set(values(version.read(LOG), "id"))) == 2


def test_stale_job_is_released_once_and_can_be_retried(store):
    jobs = [job(1), job(2), job(3), job(4, "canceled")]
    seed_store(
        store,
        {
            LEDGER: jobs,
            WORK_CATALOG: SCENES,
            LOG: [make_log_line(1, 2, "still at it", 3600)],
        },
    )
    for _ in range(2):
        version = release_stale_jobs(
            store, make_df(REPORTS, [make_report(1, 3, "finished")]), at(7200)
        )
    assert version.number == 2
    failed_jobs = values(
        version.read(LEDGER).filter("status = 'failed'"), "id", "err_msg"
    )
    assert failed_jobs == [(1, "Released after 7200 seconds of silence")]
    assert ledger_log_audit(version.read(LEDGER), version.read(LOG)).isEmpty()
    retry_version = dispatch.claim_retries(
        store, make_df(REQUESTS, [make_request(1, "retry")])
    )
    assert values(retry_version.read(ANSWERS), "job_id", "attempts") == [(1, 2)]


def test_job_lifecycles_match_sequential_model(store):
    jobs = [job(1, processor_id=5)]
    requests = [
        make_request(10),
        make_request(20, "retry"),
        make_change_request(30, "delete", 1, 2),
        make_request(40),
    ]
    reports = [
        make_report(1, 1, "skipped", 1),
        make_report(2, 2, "finished", 9),
        make_report(3, 2, "failed", 10),
        make_report(4, 2, "finished", 19),
        make_report(5, 2, "finished", 25),
        make_report(6, 2, "finished", 31),
        make_report(7, 2, "finished", 35, processor_id=2),
        make_report(8, 3, "finished", 99),
    ]
    seed_store(store, {LEDGER: jobs, WORK_CATALOG: SCENES})
    for request in requests:
        apply(store, *(report for report in reports if report["ts"] < request["ts"]))
        dispatch.serve_requests(store, make_df(REQUESTS, [request]))
    version = apply(store, *reports)
    expected = SequentialLedger(jobs, SCENES)
    expected.take(requests, reports)
    assert values(version.read(LEDGER)) == expected.rows()
    assert values(version.read(LOG), "job_id", "ts", "message") == sorted(
        expected.lines
    )
    assert values(version.read(outcomes.VALIDATED_REPORTS), "seq") == [
        r["seq"] for r in reports
    ]
    # The deleted job's scene can be claimed again, but its job ID is not reused.
    assert values(version.read(LEDGER), "id", "src_product_id") == [(1, 1), (3, 2)]
