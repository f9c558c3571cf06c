"""Test queries against their reference SQL on sample, edge-case, empty and unconfigured data."""

import pytest

from scene_ledger.queries.reference_sql import reference_statements
from scene_ledger.queries.registry import QUERIES
from scene_ledger.sources.tables import PRODUCTS, SETTINGS
from tests.awkward import generate_edge_case_tables
from tests.build import write_input_tables
from tests.compare import QueryResults
from tests.large import paths_of_large_data

STATEMENTS = reference_statements()
SETTINGS_OR_PRODUCT_QUERIES = [
    name
    for name, sql in STATEMENTS.items()
    if "global_settings" in sql or "msi_l2a" in sql
]


@pytest.fixture(scope="module")
def on_samples(request, spark, samples):
    return QueryResults(request, spark, QUERIES, samples / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward(request, spark, tmp_path_factory):
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )
    with paths_of_large_data(spark):
        return QueryResults(request, spark, QUERIES, input_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return QueryResults(
        request,
        spark,
        QUERIES,
        write_input_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="module")
def on_unset(request, spark, tmp_path_factory):
    """Run queries with no power setting, no products, and non-list values in list settings."""
    settings = [
        {"variable_name": "processors", "value": '{"id": 1, "enabled": true}'},
        {"variable_name": "wanted_scenes", "value": '"MSIL1C"'},
    ]
    tables = {**generate_edge_case_tables(seed=2), SETTINGS: settings, PRODUCTS: []}
    return QueryResults(
        request,
        spark,
        QUERIES,
        write_input_tables(tmp_path_factory.mktemp("unset"), tables),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_sample_tables(on_samples, name):
    on_samples.assert_matches_sql(name, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_edge_case_tables_on_large_data_code_paths(on_awkward, name):
    on_awkward.assert_matches_sql(name, STATEMENTS[name])


@pytest.mark.parametrize("name", SETTINGS_OR_PRODUCT_QUERIES)
def test_missing_settings_and_products(on_unset, name):
    on_unset.assert_matches_sql(name, STATEMENTS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty, name):
    if name in STATEMENTS:
        on_empty.assert_matches_sql(name, STATEMENTS[name])
    else:
        assert on_empty.rows(name) == []
