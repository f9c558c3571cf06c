"""Shared pytest fixtures for the Spark session and test data."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from scene_ledger.session import get_session
from scene_ledger.sources.store import Store
from tests.large import paths_of_large_data

pytest.register_assert_rewrite("tests.compare", "tests.laws")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with DST, to expose any time zone dependence."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return an empty store in a temporary directory."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths (sliced windows and salted joins) on small inputs."""
    with paths_of_large_data(spark):
        yield


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that simulates a crash just before or after the n-th commit."""

    @contextmanager
    def inject_failure(number: int = 1, committed: bool = False):
        original_commit = Store.commit
        call_counter = itertools.count(1)

        def commit_or_fail(store, draft):
            if next(call_counter) < number:
                return original_commit(store, draft)
            if committed:
                original_commit(store, draft)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Store, "commit", commit_or_fail)
            yield

    return inject_failure
