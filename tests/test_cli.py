"""End-to-end CLI tests, from the initial load to publishing the dashboard."""

import json

import pytest

from scene_ledger.cli import main
from scene_ledger.jobs.ledger import require_valid_ledger
from scene_ledger.sources.tables import LEDGER, TILE_GRID
from scene_ledger.streaming.log import JOB_PROGRESS
from tests.build import values


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_end_to_end_workflow(run, store, samples, tmp_path):
    inputs, root = samples / "sf0.001", store.root
    requests = inputs / "job_requests.parquet"
    reports = inputs / "job_reports.parquet"
    (tmp_path / "tiles.json").write_text(
        json.dumps([{"name": "33VVH", "geometry": None}])
    )
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "1.json").write_text(
        '{"id": 0, "job_id": -7, "message": "hello"}'
    )

    assert "process_executions" in run("load", root, inputs, "--with-datasets")
    assert "version 2" in run("load-tiles", root, tmp_path / "tiles.json")
    run("fill", root, "--tiles", "33VVH", "33VVJ", "--after", "2024-05-01")
    assert "not_found" in run("seed", root, "nowhere")
    assert "missing" in run("sync", root, "--rows", 200)
    run("power", root, "off")
    assert "false" in run("sql", root, "SELECT power_is_on()")
    assert "true" in run("sql", root, "SELECT power_is_on()", "--version", 1)
    run("power", root, "on")
    run("route", root, requests)
    run("serve", root, requests, "--action", "retry", "--retry-limit", 3)
    run("report", root, reports)
    run("serve", root, requests, "--pattern", "MSIL1C")
    run("release", root, "--minutes", 30)
    run("append-log", root, inputs / "job_log.parquet")
    run("backfill", root, "job_progress", inputs / "job_log.parquet", "--batches", 1)
    run("stream", root, "job_progress", tmp_path / "feed", "--format", "json")
    run("enrich", root)
    run("summarize", root)
    assert "mean_squared_error" in run("train", root, "2024-12-01")
    assert "rows_deleted" in run("delete-since", root, "2024-12-01")
    assert "rows_deleted" in run("purge", root, "msi_l2a")
    assert "no product" in run("purge", root, "msi_l2a", status=1)
    assert "verdict" in run("relink", root)
    run("archive-log", root, "2024-12-01")
    assert "msi_l1c" in run("refresh-extents", root)
    assert "dataset_count" in run("refresh-overviews", root)
    assert "cloud_skips" in run("publish", root, tmp_path / "dashboard")

    require_valid_ledger(store.latest().read(LEDGER))
    assert values(store.latest().read(TILE_GRID), "name") == ["33VVH"]
    assert values(store.latest().read(JOB_PROGRESS), "job_id")[:2] == [-7, 1]


def test_query_on_store_is_dry_run(run, spark, store, samples, tmp_path):
    run("load", store.root, samples / "sf0.001")
    settings = ("--set", "tiles=33VVH,33VVJ", "--set", "after=2023-01-01")
    run(
        "query",
        store.root,
        "fill_work_catalog",
        *settings,
        "--output",
        tmp_path / "result"
    )
    assert not spark.read.parquet(str(tmp_path / "result")).filter("inserted").isEmpty()
    assert store.latest().number == 1
    for name in ("lineage_families", "delete_datasets_since", "dangling_references"):
        assert "has not been loaded" in run("query", store.root, name, status=1)


def test_usage_errors_print_helpful_messages(run, samples, tmp_path):
    inputs = samples / "sf0.001"
    assert "status_summary" in run("queries")
    assert "run `load` first" in run("sync", tmp_path, status=1)
    assert "no parameter" in run(
        "query", inputs, "status_summary", "--set", "x=1", status=1
    )
    assert "cannot read" in run(
        "query", inputs, "scenes_in_area", "--set", "area=1", status=1
    )
