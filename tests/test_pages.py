"""Test dashboard page filters and lookups through the Python and SQL APIs."""

import re

import numpy as np
import pytest

from scene_ledger import sql_access
from scene_ledger.functions import paths, scenes
from scene_ledger.jobs import publish
from scene_ledger.reports import clouds, dashboard, logs, outputs
from scene_ledger.sources.folders import open_folder
from scene_ledger.sources.tables import CATALOG, LEDGER, LOG, SETTINGS, WORK_CATALOG
from tests.awkward import ADDRESSES
from tests.build import (
    POWER_ON,
    make_address,
    at,
    make_df,
    job,
    make_log_line,
    make_location,
    values,
    write_input_tables,
)
from tests.large import session_settings

TILES = {1: "33VVH", 2: "33VVH", 3: "34VCK", 4: "35VLJ"}
SCENES = [
    make_location(scene_id, make_address(tile)) for scene_id, tile in TILES.items()
]
SCENES += [
    make_location(5, make_address(time="20230101T000000")),
    make_location(6, make_address()),
]
PRODUCT = "s3:" + make_address().replace(".stac.json", ".SAFE")


@pytest.fixture(scope="module")
def state(spark, tmp_path_factory):
    jobs = [
        job(1, "failed", worker_id="a", dst_path=""),
        job(2, "finished", worker_id="a", dst_path="s3://out/2", updated_at=at(5)),
        job(3, "failed", worker_id=""),
    ]
    log_lines = [
        make_log_line(1, 1, "Skip cc: 5%", 2),
        make_log_line(2, 1, "late", 1),
        make_log_line(3, 2, ""),
        make_log_line(4, 3, "Skip dc: 1%"),
    ]
    tables = {
        CATALOG: SCENES,
        WORK_CATALOG: SCENES,
        LEDGER: jobs,
        LOG: log_lines,
        SETTINGS: POWER_ON,
    }
    return open_folder(
        spark, write_input_tables(tmp_path_factory.mktemp("pages"), tables)
    )


@pytest.mark.parametrize(
    ("worker", "only_failed", "expected"),
    [
        (None, False, [1, 2, 3]),
        ("", True, [1, 3]),
        ("a", False, [1, 2]),
        ("a", True, [1]),
    ],
)
def test_products_summary_combines_filters(state, worker, only_failed, expected):
    input_dfs = map(state.read, (LEDGER, CATALOG, LOG))
    assert (
        values(dashboard.products_summary(*input_dfs, worker, only_failed), "job_id")
        == expected
    )


@pytest.mark.parametrize(
    ("tiles", "expected"),
    [(["34VCK"], [4]), (["34VCK", "all"], [1, 4]), ([], [1, 4]), (["x"], [])],
)
def test_cloud_series_filters_by_tile(state, tiles, expected):
    skips_df = clouds.cloud_skips(*map(state.read, (LOG, LEDGER, WORK_CATALOG)))
    assert values(clouds.cloud_series(skips_df, tiles), "log_id") == expected


def test_lookups_by_job(state):
    assert [row.log_id for row in logs.logs_for_job(state.read(LOG), 1).collect()] == [
        2,
        1,
    ]
    assert logs.logs_for_job(state.read(LOG), 9).isEmpty()
    output_paths = [
        outputs.output_of_job(state.read(LEDGER), job_id) for job_id in (1, 2, 9)
    ]
    assert output_paths == [None, "s3://out/2", None]


def test_lookups_in_published_dashboard(state, store):
    publish.publish_dashboard(state, store)
    assert [
        row.log_id for row in publish.read_published_log(store.latest(), 1).collect()
    ] == [2, 1]
    series_df = publish.read_published_cloud_series(store.latest(), ["34VCK"])
    assert values(series_df, "log_id", "statistic", "cover_percent") == [(4, "dc", 1.0)]
    workers_df = store.latest().read(publish.WORKERS_PAGE)
    assert values(workers_df, "worker_rank", "worker_id") == [(1, "a"), (2, "")]


def test_lookups_by_worker_and_product(state):
    ledger_df, catalog_df, log_df = map(state.read, (LEDGER, CATALOG, LOG))
    history = dashboard.worker_history(ledger_df, catalog_df, "a").collect()
    assert [row.job_id for row in history] == [2, 1]
    finished_df = dashboard.worker_history(
        ledger_df, catalog_df, "a", only_finished=True
    )
    assert values(finished_df, "job_id") == [2]
    log_lines = logs.logs_for_product(PRODUCT, ledger_df, catalog_df, log_df).collect()
    assert [row.log_id for row in log_lines] == [3, 2, 1]
    assert logs.logs_for_product("", ledger_df, catalog_df, log_df).isEmpty()


@pytest.mark.parametrize("seconds", [[0, 0], [90], [0, 1, 99, 100, 7, 7, 50]])
def test_histogram_matches_numpy(spark, seconds):
    rows = [("finished", value) for value in [*seconds, None]] + [("failed", None)]
    overview_df = make_df("status string, execution_seconds long", rows)
    actual = dashboard.execution_time_histogram(overview_df).orderBy("bin").collect()
    counts, edges = np.histogram(seconds, bins=50)
    assert [row.job_count for row in actual] == list(counts)
    assert [row.lower_edge for row in actual] + [
        actual[-1].upper_edge
    ] == pytest.approx(edges)
    assert {(row.scope, row.missing_jobs) for row in actual} == {("all", 2)}


def test_sql_parsers_match_column_functions(spark):
    sql_access.register_parsers(spark)
    parsers_by_sql_name = {
        "scene_baseline": scenes.baseline,
        "scene_tile": scenes.tile,
        "scene_acquired": scenes.acquired,
        "product_uri": paths.product_uri,
        "product_name": paths.product_name,
    }
    df = make_df("text string", [(text,) for text in ADDRESSES])
    actual_df = df.selectExpr(
        "text", *(f"{name}(text)" for name in parsers_by_sql_name)
    )
    expected_df = df.select(
        "text", *(parse("text") for parse in parsers_by_sql_name.values())
    )
    assert values(actual_df) == values(expected_df)


def test_cloud_skips_view_uses_salted_join_on_large_data(
    spark, state, as_if_large, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sql_access.register(state)
        skips_df = spark.sql("SELECT tile, cc FROM cloud_skips_view")
        skips_df.explain()
        assert re.search(
            r"hashpartitioning\(job_id#\w+, _salt", capsys.readouterr().out
        )
        assert values(skips_df) == [("33VVH", 5.0), ("34VCK", None)]


def test_sql_lookups_and_views(spark, state):
    sql_access.register(state)
    sql_access.register(state)
    expected = {
        "SELECT * FROM status_counts()": [("failed", 2), ("finished", 1)],
        "SELECT job_id, product_rank FROM products_by_worker('a')": [(1, 2), (2, 1)],
        "SELECT log_id FROM logs_by_job(1)": [(1,), (2,)],
        f"SELECT log_id FROM logs_by_product('{PRODUCT}')": [(1,), (2,), (3,)],
        "SELECT id, tile FROM free_scenes('T35V__')": [(4, "35VLJ")],
        r"SELECT id, queue_position FROM free_scenes(r'\T3')": [(4, 3), (5, 2), (6, 1)],
        "SELECT length(product_of_job(3)), product_of_job(9), power_is_on()": [
            (60, None, True)
        ],
        "SELECT total_execution_time FROM products_view WHERE job_id = 1": [("00:01",)],
        "SELECT worker_id, total_jobs, worker_rank FROM workers_view": [
            ("", 1, 2),
            ("a", 2, 1),
        ],
        "SELECT tile, cc FROM cloud_skips_view": [("33VVH", 5.0), ("34VCK", None)],
    }
    assert {
        statement: values(spark.sql(statement)) for statement in expected
    } == expected
