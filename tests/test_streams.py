"""Streaming jobs produce the same tables regardless of batch boundaries, arrival order and restarts."""

import os
import random

import pytest

from scene_ledger.errors import InputError
from scene_ledger.jobs import dispatch, outcomes
from scene_ledger.jobs.ledger import write_ledger
from scene_ledger.plans.claims import ANSWERS
from scene_ledger.queries.reference_sql import reference_statements
from scene_ledger.sources.formats import read_feed
from scene_ledger.sources.tables import (
    CATALOG,
    LEDGER,
    LOG,
    REPORTS,
    REQUESTS,
    WORK_CATALOG,
)
from scene_ledger.streaming import catalog, failures, ledger, log
from scene_ledger.streaming.backfill import backfill
from tests import build
from tests.build import (
    make_address,
    make_df,
    job,
    make_log_line,
    make_location,
    make_report,
    seed_store,
    values,
)
from tests.compare import assert_matches_sql

ORDER_DEPENDENT_STREAMS = ("stream_apply_reports", "stream_claim_jobs")


def append_feed_file(feed_dir, table, rows):
    """Add a Parquet file to the feed with a later modification time than all existing files."""
    file_index = len(list(feed_dir.glob("*.parquet")))
    os.utime(
        build.write_rows(feed_dir / f"{file_index}.parquet", table, rows),
        (file_index + 1, file_index + 1),
    )
    return str(feed_dir)


def test_interrupted_backfill_resumes_and_live_stream_continues(
    store, tmp_path, stop_at_commit
):
    archive_df = make_df(LOG, [make_log_line(i, 1, "archived", i) for i in range(6)])
    with stop_at_commit(3):
        backfill(store, log.PROGRESS_STREAM, archive_df)
    assert values(log.job_progress(store.latest()), "line_count") == [2]
    backfilled_version = backfill(store, log.PROGRESS_STREAM, archive_df)
    assert (
        backfill(store, log.PROGRESS_STREAM, archive_df).number
        == backfilled_version.number
    )
    feed_path = append_feed_file(
        tmp_path / "feed", LOG, [make_log_line(6, 1, "live", 9)]
    )
    progress_df = log.job_progress(log.PROGRESS_STREAM.drain(store, feed_path))
    assert values(progress_df, "line_count", "execution_seconds", "last_message") == [
        (7, 9, "live")
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_backfill_handles_single_batch_and_empty_batches(store, batches):
    archive_df = make_df(LOG, [make_log_line(i, 1, "archived", i) for i in range(2)])
    backfilled_version = backfill(
        store, log.PROGRESS_STREAM, archive_df, batches=batches
    )
    assert values(log.job_progress(backfilled_version), "line_count") == [2]


def test_backfill_rejects_stream_that_has_already_run(store, tmp_path):
    lines = [make_log_line(1, 1, "live")]
    log.PROGRESS_STREAM.drain(store, append_feed_file(tmp_path / "feed", LOG, lines))
    with pytest.raises(InputError, match="twice"):
        backfill(store, log.PROGRESS_STREAM, make_df(LOG, lines))


def test_late_report_updates_flagged_failure(store, tmp_path):
    def process_batch(lines, reports):
        feeds = append_feed_file(tmp_path / "log", LOG, lines), append_feed_file(
            tmp_path / "calls", REPORTS, reports
        )
        failures_df = failures.get_unreported_failures(
            failures.FAILURE_STREAM.drain(store, *feeds)
        )
        return values(failures_df, "log_id", "report_seq")

    failure_msg = "Step 'Fetch' failed after 1.00 seconds."
    out_of_window_reports = [
        make_report(1, 1, "failed", 29.999999),
        make_report(2, 1, "failed", 90.000001),
    ]
    assert process_batch(
        [make_log_line(1, 1, failure_msg, 30)], out_of_window_reports
    ) == [(1, None)]
    assert process_batch([], [make_report(9, 1, "failed", 90)]) == [(1, 9)]
    assert process_batch(
        [make_log_line(2, 1, failure_msg, 31)], [make_report(5, 1, "failed", 30)]
    ) == [(1, 5), (2, 2)]


def test_report_stream_updates_log_quarantine_and_status_counts(store, tmp_path):
    seed_store(store, {LEDGER: [job(1), job(2)]})
    append_feed_file(
        tmp_path / "feed",
        REPORTS,
        [make_report(1, 1, "failed", 9), make_report(2, 1, "finished", 1)],
    )
    feed_path = append_feed_file(
        tmp_path / "feed",
        REPORTS,
        [make_report(1, 1, "failed", 9), make_report(3, 7, "failed")],
    )
    version = ledger.REPORT_STREAM.drain(store, feed_path, max_files=1)
    assert values(version.read(LOG), "message") == ["Final status set to FAILED"]
    assert values(outcomes.read_quarantined_reports(version), "seq") == [2, 3]
    counts = values(version.read(ledger.STATUS_COUNTS), "status", "job_count")
    assert counts == [("failed", 1), ("running", 1)]


def test_status_counts_update_after_each_batch_for_large_ledger(
    store, tmp_path, as_if_large
):
    def process_batch(*reports):
        version = ledger.REPORT_STREAM.drain(
            store, append_feed_file(tmp_path / "feed", REPORTS, reports)
        )
        return dict(values(version.read(ledger.STATUS_COUNTS), "status", "job_count"))

    jobs = [job(1), job(2, action="delete"), job(3)]
    seed_store(store, {LEDGER: jobs, WORK_CATALOG: [make_location(1, make_address())]})
    assert process_batch(make_report(1, 1, "failed")) == {"running": 2, "failed": 1}
    assert process_batch(
        make_report(2, 2, "finished"), make_report(3, 3, "skipped")
    ) == {"failed": 1, "skipped": 1}
    dispatch.claim_retries(store, make_df(REQUESTS, [build.make_request(1, "retry")]))
    assert process_batch(make_report(3, 3, "skipped")) == {"running": 1, "skipped": 1}


@pytest.mark.parametrize("large", [False, True])
def test_persisted_queue_reflects_writes_from_other_jobs(
    request, store, tmp_path, large
):
    def claim_scene(request_seq):
        feed_path = append_feed_file(
            tmp_path / "feed", REQUESTS, [build.make_request(request_seq)]
        )
        version = ledger.CLAIM_STREAM.drain(store, feed_path)
        return values(version.last_appended(ANSWERS), "src_product_id")

    if large:
        request.getfixturevalue("as_if_large")
    scenes = [make_location(i, make_address(f"3{i}VVH")) for i in range(1, 6)]
    seed_store(store, {WORK_CATALOG: scenes, LEDGER: [job(1, action="delete")]})
    assert claim_scene(1) == [2]
    dispatch.claim_scenes(store, make_df(REQUESTS, [build.make_request(2)]))
    assert claim_scene(3) == [4]
    outcomes.apply_reports(store, make_df(REPORTS, [make_report(1, 1, "finished")]))
    assert claim_scene(4) == [1]
    # Overwrite the ledger with the same number of jobs, but for different scenes.
    write_ledger(
        store, make_df(LEDGER, [job(job_id, processor_id=2) for job_id in (1, 2, 4, 5)])
    )
    seed_store(
        store,
        {
            WORK_CATALOG: [
                *scenes[:2],
                make_location(3, make_address("60VVH")),
                *scenes[3:],
            ]
        },
    )
    assert claim_scene(5) == [3]
    assert values(store.latest().read(ledger.FREE_SCENES), "uri_body") == [
        make_address("60VVH")
    ]


def test_log_line_for_old_job_reads_and_rewrites_only_its_partition(
    store, tmp_path, as_if_large
):
    def process_batch(first_log_id, job_ids):
        lines = [
            make_log_line(log_id, job_id, "x")
            for log_id, job_id in enumerate(job_ids, first_log_id)
        ]
        return log.PROGRESS_STREAM.drain(
            store, append_feed_file(tmp_path / "feed", LOG, lines)
        )

    oldest_job_id, middle_job_id, newest_job_id = (
        block * log.JOB_PROGRESS.block_size for block in range(3)
    )
    version_before = process_batch(0, [oldest_job_id, middle_job_id, newest_job_id])
    # Deliberately corrupt the middle partition so the next batch fails if it reads it.
    for file in (tmp_path / "store").glob("job_progress/*/id_block=1/*.parquet"):
        file.write_bytes(b"spoilt")
    version_after = process_batch(3, [oldest_job_id, newest_job_id])
    rewritten_rows = values(
        version_after.beyond(version_before, log.JOB_PROGRESS), "job_id", "line_count"
    )
    assert rewritten_rows == [(oldest_job_id, 2), (newest_job_id, 2)]


def test_backlog_reflects_claims_made_between_batches(store, tmp_path):
    def process_batch(product_id):
        feed_path = append_feed_file(
            tmp_path / "feed", CATALOG, [make_location(product_id, make_address())]
        )
        backlog_df = catalog.INTAKE_STREAM.drain(store, feed_path).read(
            catalog.TILE_BACKLOG
        )
        return values(backlog_df, "scene_count", "inserted_count", "backlog")

    seed_store(store, {WORK_CATALOG: [make_location(1, make_address())]})
    assert process_batch(2) == [(2, 1, 2)]
    dispatch.claim_scenes(store, make_df(REQUESTS, [build.make_request(1)]))
    assert process_batch(3) == [(3, 2, 2)]


def test_concurrent_streams_write_to_shared_store(spark, store, tmp_path):
    seed_store(
        store, {LEDGER: [job(1)], WORK_CATALOG: [make_location(2, make_address())]}
    )
    rows_by_stream = {
        ledger.REQUEST_STREAM: [build.make_request(1)],
        ledger.REPORT_STREAM: [make_report(1, 1, "skipped")],
        log.LOG_STREAM: [make_log_line(1, 1, "working")],
    }
    active_queries = []
    for stream_job, rows in rows_by_stream.items():
        (table,) = stream_job.feeds
        feed_df = read_feed(
            spark, append_feed_file(tmp_path / table.name, table, rows), table
        )
        active_queries.append(stream_job.start(store, feed_df, every="1 second"))
    for query in active_queries:
        query.processAllAvailable()
        query.stop()
    version = store.latest()
    assert values(version.read(LEDGER), "id", "status") == [
        (1, "skipped"),
        (2, "running"),
    ]
    assert values(version.read(LOG), "message") == [
        "Final status set to SKIPPED",
        "working",
    ]
    assert values(version.read(ANSWERS), "job_id") == [2]
