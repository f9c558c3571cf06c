"""Test the stored output and idempotency of the load, append, fill, delete and publish jobs."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from scene_ledger.errors import ConstraintError, InputError, UnknownNameError
from scene_ledger.jobs import archive, index, outcomes, publish, relink, work_catalog
from scene_ledger.jobs.load import load_job_store
from scene_ledger.jobs.log import append_log
from scene_ledger.jobs.quarantine import QUARANTINE
from scene_ledger.queries.dashboard import products_overview
from scene_ledger.sources import tables
from scene_ledger.sources.store import Store
from scene_ledger.sources.tables import (
    CATALOG,
    LEDGER,
    LOG,
    PRODUCTS,
    REPORTS,
    WORK_CATALOG,
)
from tests.build import (
    make_address,
    at,
    make_df,
    job,
    make_log_line,
    make_location,
    make_report,
    seed_store,
    values,
    write_input_tables,
    write_rows,
)

SECONDS_PER_DAY = 86_400
INPUTS = {
    CATALOG: [
        make_location(1, make_address()),
        make_location(2, None),
        make_location(3, ""),
    ],
    LEDGER: [job(1), job(2), job(9)],
    LOG: [
        make_log_line(1, 1, "kept"),
        make_log_line(2, 9, "kept too"),
        make_log_line(3, 8, "no job", 0.000001),
    ],
}
EXTENT = {"time_earliest": at(0), "time_latest": at(1), "footprint": "{}"}
INDEX_TABLES = {
    PRODUCTS: [
        {"id": 1, "name": "old", "derived_product_refs": [2, None, 2, 1], **EXTENT},
        {"id": 2, "name": "new", "source_product_refs": [1], **EXTENT},
    ],
    tables.DATASETS: [
        ("a", 1, at(0)),
        ("b", 2, at(SECONDS_PER_DAY / 2)),
        ("c", 1, None),
    ],
    CATALOG: [
        make_location(n, "x", dataset_ref=ref) for n, ref in enumerate(["a", "b", None])
    ],
    tables.LINEAGE: [("b", "a"), ("c", "b"), ("c", "a"), ("c", "a")],
    tables.SPATIAL_CACHE: [("a", 2, at(7), "r"), ("b", 1, at(8), "r")],
}


def test_load_quarantines_invalid_rows_and_is_idempotent(
    store, tmp_path, stop_at_commit
):
    input_dir = write_input_tables(tmp_path / "in", INPUTS)
    with stop_at_commit():
        load_job_store(store, input_dir)
    summary = values(load_job_store(store, input_dir))
    version = store.latest()
    loaded_ids = [values(version.read(table), "id") for table in (CATALOG, LEDGER, LOG)]
    assert loaded_ids == [[1, 3], [1, 2], [1, 2]]
    quarantined = dict(values(version.read(QUARANTINE), "reason", "content"))
    assert quarantined.keys() == {"no_address", "unknown_scene", "unknown_job"}
    assert json.loads(quarantined["unknown_job"])["ts"] == "2024-11-01T12:00:00.000001"

    outcomes.apply_reports(store, make_df(REPORTS, [make_report(1, 1, "failed")]))
    assert values(load_job_store(store, input_dir)) == summary
    assert store.latest().number == 2
    with pytest.raises(InputError, match="other data"):
        load_job_store(store, write_input_tables(tmp_path / "other", INPUTS))


@pytest.mark.parametrize(
    ("columns", "rows", "error", "complaint"),
    [
        ({"id": "bigint", "job_id": "bigint"}, [], InputError, "message is missing"),
        ({**LOG.columns, "job_id": "string"}, [], InputError, "job_id is string"),
        (
            LOG.columns,
            [make_log_line(1, 1, "a"), make_log_line(1, 1, "b")],
            ConstraintError,
            "repeats a key",
        ),
        (LOG.columns, [make_log_line(1, 1, None)], ConstraintError, "without message"),
    ],
)
def test_load_rejects_schema_and_constraint_violations(
    store, tmp_path, columns, rows, error, complaint
):
    input_dir = write_input_tables(tmp_path, INPUTS)
    write_rows(tmp_path / "job_log.parquet", replace(LOG, columns=columns), rows)
    with pytest.raises(error, match=complaint):
        load_job_store(store, input_dir)
    assert store.latest().number == 0


@pytest.mark.parametrize("large", [False, True])
def test_append_log_deduplicates_and_partitions_by_date(request, store, large):
    if large:
        request.getfixturevalue("as_if_large")
    first_batch = [
        make_log_line(1, 1, "å\nb"),
        make_log_line(1, 1, "å\nb"),
        make_log_line(2, 7, "", SECONDS_PER_DAY),
        make_log_line(3, None, "no job"),
    ]
    second_batch = [
        *first_batch,
        make_log_line(4, 1, "å\nb"),
        make_log_line(5, 1, "untimed", None),
        make_log_line(6, 1, None),
    ]
    for batch in (first_batch, second_batch, first_batch):
        version = append_log(
            store, make_df(LOG, batch), default_time=datetime(2025, 1, 1)
        )
    log_df = version.read(LOG)
    assert version.number == 2
    assert values(log_df, "id", "log_date", "message") == [
        (1, date(2024, 11, 1), "å\nb"),
        (2, date(2024, 11, 2), ""),
        (4, date(2024, 11, 1), "å\nb"),
        (5, date(2025, 1, 1), "untimed"),
    ]
    assert all("/log_date=202" in file for file in log_df.inputFiles())
    assert values(version.read(QUARANTINE), "reason") == ["no_job_id", "no_message"]


def test_generated_log_ids_do_not_collide_with_later_batches(store):
    seed_store(store, {LEDGER: [job(1)], LOG: [make_log_line(1, 1, "first")]})
    outcomes.apply_reports(store, make_df(REPORTS, [make_report(1, 1, "failed")]))
    version = append_log(
        store,
        make_df(LOG, [make_log_line(log_id, 1, "later") for log_id in range(2, 30)]),
    )
    assert version.read(LOG).count() == 30


def test_archiving_preserves_execution_time_and_log_lookups(
    spark, store, stop_at_commit
):
    log_lines = [
        make_log_line(1, 1, "a"),
        make_log_line(2, 1, "b", 65),
        make_log_line(3, 1, "untimed", None),
        make_log_line(4, 2, "why"),
    ]
    jobs = [job(1, "finished"), job(2, "failed")]
    seed_store(store, {CATALOG: INPUTS[CATALOG], LEDGER: jobs, LOG: log_lines})
    with stop_at_commit():
        archive.archive_log(store, at(SECONDS_PER_DAY))
    archive.archive_log(store, at(SECONDS_PER_DAY))
    append_log(store, make_df(LOG, log_lines))
    version = archive.archive_log(store, at(SECONDS_PER_DAY))
    assert (version.number, values(version.read(LOG), "id")) == (2, [4])
    assert values(version.read(archive.ARCHIVED_JOBS)) == [(1, 3, at(0), at(65))]
    assert values(archive.read_full_job_log(version, 1), "log_id") == [1, 2, 3]
    assert values(products_overview(spark, store.root), "execution_seconds") == [0, 65]


def test_relink_updates_orphaned_jobs_and_is_idempotent(store, stop_at_commit):
    work_scenes = [
        make_location(1, "a"),
        make_location(2, "a"),
        make_location(3, "b"),
        make_location(4, None),
    ]
    jobs = [job(job_id) for job_id in (1, 2, 3, 4)]
    jobs += [job(9, processor_id=2), job(6, processor_id=2, src_product_id=1)]
    seed_store(
        store,
        {
            CATALOG: [make_location(9, "a"), make_location(10, "a")],
            WORK_CATALOG: work_scenes,
            LEDGER: jobs,
        },
    )
    with stop_at_commit():
        relink.relink_jobs(store)
    version = relink.relink_jobs(store)
    expected_verdicts = {
        1: "relinked",
        2: "conflict",
        3: "not_indexed",
        4: "no_address",
        6: "conflict",
    }
    assert (
        dict(values(version.read(relink.ORPHANED_JOBS), "job_id", "verdict"))
        == expected_verdicts
    )
    assert values(version.read(LEDGER), "id", "src_product_id")[:2] == [(1, 9), (2, 2)]
    assert values(version.read(WORK_CATALOG), "id") == [1, 2, 3, 4, 9]
    rerun_version = relink.relink_jobs(store)
    assert rerun_version.fingerprint(LEDGER, WORK_CATALOG) == version.fingerprint(
        LEDGER, WORK_CATALOG
    )


def test_work_catalog_jobs_are_idempotent(store):
    catalog = [
        make_location(1, make_address()),
        make_location(2, make_address()),
        make_location(3, make_address("34VCK")),
    ]
    seed_store(
        store,
        {
            CATALOG: catalog,
            WORK_CATALOG: [make_location(1, "outdated"), make_location(9, "gone")],
        },
    )
    for _ in range(2):
        version = work_catalog.fill_by_tiles(store, ["33vvh"], date(2024, 5, 31))
    assert version.number == 2
    assert values(version.read(WORK_CATALOG), "uri_body") == [
        make_address(),
        "gone",
        "outdated",
    ]

    names = ["T34VCK", "34V%K", "nowhere"]
    for outcome in ("inserted", "present"):
        actual = values(work_catalog.seed_by_names(store, names), "name", "outcome")
        assert actual == [
            ("34V%K", outcome),
            ("T34VCK", outcome),
            ("nowhere", "not_found"),
        ]
    assert values(store.latest().read(WORK_CATALOG), "id") == [1, 2, 3, 9]

    assert values(work_catalog.sync_with_catalog(store), "drift") == ["changed", "gone"]
    assert work_catalog.sync_with_catalog(store).isEmpty()
    assert values(store.latest().read(WORK_CATALOG)) == values(
        store.latest().read(CATALOG)
    )


def assert_only_dataset_b_removed(version):
    assert values(version.read(tables.DATASETS), "id") == ["a", "c"]
    assert values(version.read(CATALOG), "id") == [0, 2]
    assert values(version.read(tables.LINEAGE)) == [("c", "a"), ("c", "a")]
    assert ("dataset_source", 4, 2, 2) in values(version.read(index.REMOVAL_SUMMARY))


def test_delete_datasets_since_is_atomic(store, stop_at_commit):
    seed_store(store, INDEX_TABLES)
    with stop_at_commit():
        index.delete_datasets_since(store, date(2024, 11, 2))
    assert store.latest().read(tables.LINEAGE).count() == 4

    version = index.delete_datasets_since(store, date(2024, 11, 2))
    assert_only_dataset_b_removed(version)
    assert values(version.read(tables.SPATIAL_CACHE), "id") == ["a"]
    extents = values(version.read(PRODUCTS), "id", *EXTENT)
    assert extents == [(1, *EXTENT.values()), (2, None, None, None)]
    assert (
        index.delete_datasets_since(store, date(2024, 11, 2))
        .read(index.AFFECTED_ROWS)
        .isEmpty()
    )


def test_purge_removes_references_from_other_products(store):
    seed_store(store, INDEX_TABLES)
    with pytest.raises(UnknownNameError):
        index.purge_product(store, "NEW")
    version = index.purge_product(store, "new")
    assert version.number == 2
    assert_only_dataset_b_removed(version)
    assert values(version.read(tables.SPATIAL_CACHE), "id") == ["b"]
    assert values(version.read(PRODUCTS)) == [
        (1, "old", *EXTENT.values(), [None, 1], None, None)
    ]


def test_refresh_extents_updates_only_time_columns(store):
    before_df = seed_store(store, INDEX_TABLES).read(PRODUCTS)
    assert values(index.refresh_product_extents(store), "changed") == [True, True]
    assert values(index.refresh_product_extents(store), "changed") == [False, False]
    after_df = store.latest().read(PRODUCTS)
    time_columns = ("time_earliest", "time_latest")
    assert values(after_df, *time_columns) == [(at(7), at(7)), (at(8), at(8))]
    assert values(after_df.drop(*time_columns)) == values(before_df.drop(*time_columns))


def test_enriched_catalog_is_partitioned_by_level_and_overwritten(store):
    seed_store(store, {CATALOG: INPUTS[CATALOG]})
    for _ in range(2):
        enriched_df = index.store_enriched_catalog(store).read(index.ENRICHED_CATALOG)
    assert values(enriched_df, "id", "scene_level") == [
        (1, "L1C"),
        (2, None),
        (3, None),
    ]
    assert any("/scene_level=L1C/" in file for file in enriched_df.inputFiles())


def test_publish_dashboard_is_atomic(store, tmp_path, stop_at_commit):
    def read_pages():
        published_version = target_store.latest()
        statuses = [
            values(published_version.read(page), "status") for page in status_pages
        ]
        return statuses, published_version.read(publish.LOGS_PAGE).count()

    target_store = Store(store.spark, str(tmp_path / "dashboard"))
    status_pages = (publish.STATUS_PAGE, publish.PRODUCTS_PAGE)
    publish.publish_dashboard(
        seed_store(store, {**INPUTS, LEDGER: [job(1)]}), target_store
    )
    new_version = outcomes.apply_reports(
        store, make_df(REPORTS, [make_report(1, 1, "failed")])
    )
    with stop_at_commit():
        publish.publish_dashboard(new_version, target_store)
    assert read_pages() == ([["running"], ["running"]], 3)
    publish.publish_dashboard(new_version, target_store)
    assert read_pages() == ([["failed"], ["failed"]], 4)
