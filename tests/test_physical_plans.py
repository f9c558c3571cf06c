"""Test the physical plans of reports on large data: what they scan and which operators they avoid."""

import re

import pytest

from scene_ledger.jobs.index import read_index
from scene_ledger.plans.removal import plan_purge
from scene_ledger.queries import defaults
from scene_ledger.queries.registry import QUERIES
from scene_ledger.sources import stored_table
from scene_ledger.sources.folders import open_folder
from scene_ledger.sources.tables import LINEAGE
from tests.large import session_settings

UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|SinglePartition|RoundRobin|Python"
)


@pytest.fixture
def folder(spark, samples):
    """Yield the sample data path with automatic broadcast joins disabled to mimic large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield str(samples / "sf0.01")


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_lineage_deletion_uses_equi_joins_for_both_endpoints(spark, folder, explain):
    removal_plan = plan_purge(read_index(open_folder(spark, folder)), defaults.PRODUCT)
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, explain(removal_plan[LINEAGE]))


def test_purge_runs_each_join_once(spark, folder, explain, monkeypatch):
    def spy_write(df, *args, **aggregates):
        written_dfs.append(df)
        return original_write(df, *args, **aggregates)

    written_dfs = []
    original_write = stored_table.write_observed
    monkeypatch.setattr(stored_table, "write_observed", spy_write)
    QUERIES["purge_product"](spark, folder)
    joins = (re.findall(r"\(\d+\) \w+Join", explain(df)) for df in written_dfs)
    assert sum(map(len, joins)) == 3


def test_tile_filter_is_applied_before_joins(spark, folder, explain):
    plan_nodes = explain(QUERIES["cloud_series"](spark, folder)).split("\n\n")
    (tile_filter,) = (node for node in plan_nodes if defaults.FOCUS_TILES[0] in node)
    assert re.search(r"Filter\s+Input \[2\]: \[id#\w+, uri_body#\w+\]", tile_filter)


def test_log_is_filtered_by_semi_join_before_aggregation(spark, folder, explain):
    plan_tree = explain(QUERIES["failed_products_summary"](spark, folder)).split(
        "\n\n"
    )[0]
    assert re.search(r"HashAggregate.*\n.*LeftSemi", plan_tree)


@pytest.mark.parametrize(
    "name", ["products_overview", "workers_overview", "stale_running_jobs"]
)
def test_timestamp_aggregation_prunes_message_column(spark, folder, explain, name):
    plan = explain(QUERIES[name](spark, folder))
    assert "ReadSchema: struct<job_id:bigint,ts:timestamp_ntz>" in plan
    assert "partial_max(ts" in plan
    assert "message" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("cloud_skips", "StringContains(message,Skip)"),
        ("failure_signatures", "EqualTo(status,failed)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, folder, explain, name, pushed):
    assert pushed in explain(QUERIES[name](spark, folder))
