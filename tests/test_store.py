"""Test store versioning, block partitioning, concurrent writes and the scratch directory."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scene_ledger.errors import (
    ConcurrentCommitError,
    ConstraintError,
    InputError,
    UnknownNameError,
)
from scene_ledger.jobs.ledger import write_ledger
from scene_ledger.runtime import scratch
from scene_ledger.sources.store import Append, Replace, Store, Upsert
from scene_ledger.sources.stored_table import MAX_BLOCKS
from scene_ledger.sources.tables import LEDGER, Table
from tests.build import make_df, job, values

PAIRS = Table("pairs", {"id": "bigint", "text": "string"}, key=("id",), sequence="id")
BLOCK_PARTITIONED_PAIRS = replace(PAIRS, block_by="id", block_size=3)


def commit(store, *changes):
    return store.update(lambda version: version.stage(*changes))


def test_old_versions_stay_readable(store):
    for version_number in range(1, 6):
        commit(store, Replace(PAIRS, make_df(PAIRS, [(version_number, "x")])))
        assert Store(store.spark, store.root).latest().number == version_number
    assert values(store.version(2).read(PAIRS), "id") == [2]
    with pytest.raises(UnknownNameError):
        store.version(6)


def test_partial_write_is_not_visible_to_readers(spark, store):
    write_ledger(store, make_df(LEDGER, [job(1)]))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "id", "if(id < 3, 'x', raise_error('lost')) text"
    )
    with pytest.raises(Exception, match="lost"):
        commit(
            store,
            Replace(LEDGER, make_df(LEDGER, [job(2)])),
            Replace(PAIRS, failing_df),
        )
    assert store.latest().number == 1
    assert values(store.latest().read(LEDGER), "id") == [1]
    assert values(
        write_ledger(store, make_df(LEDGER, [job(2)])).read(LEDGER), "id"
    ) == [2]


@pytest.mark.parametrize(
    "rows",
    [
        [job(1), job(1, src_product_id=2)],
        [job(1), job(2, src_product_id=1)],
        [job(1, "done")],
        [job(1, action="retry")],
        [job(1, updated_at=None)],
    ],
)
def test_ledger_constraint_violation_aborts_commit(store, rows):
    with pytest.raises(ConstraintError):
        write_ledger(store, make_df(LEDGER, rows))
    assert store.latest().number == 0


@pytest.mark.parametrize(
    "table", [PAIRS, BLOCK_PARTITIONED_PAIRS], ids=["whole", "in blocks"]
)
def test_upserts_match_dict_model(store, table):
    rng = random.Random(6)
    keys = [None, -(2**63), 2**63 - 1, *range(-2, 8)]
    expected = dict.fromkeys(keys, "first")
    commit(store, Replace(table, make_df(table, expected.items())))
    for step in range(6):
        *upserted_keys, deleted_key = rng.sample(keys, 4)
        changes_df = make_df(
            table, [(key, str(step)) for key in upserted_keys] + [(deleted_key, None)]
        )
        version = commit(store, Upsert(table, changes_df, removed=F.isnull("text")))
        expected |= dict.fromkeys(upserted_keys, str(step))
        expected.pop(deleted_key, None)
        actual = version.read(table).collect()
        assert len(actual) == len(expected) and dict(actual) == expected
    matched_df = version.lookup(
        table, make_df("id long", [(None,), (1,), (1,), (2,), (-9,)])
    )
    assert dict(matched_df.collect()) == {
        key: expected[key] for key in (None, 1, 2) if key in expected
    }


def test_upsert_and_lookup_prune_blocks_by_key(store, as_if_large):
    def list_input_blocks(df):
        return sorted(
            {file.split("/")[-2] for file in df.inputFiles() if "/pairs/" in file}
        )

    ids = [*range(12), 3 * MAX_BLOCKS]
    old_version = commit(
        store,
        Replace(BLOCK_PARTITIONED_PAIRS, make_df(PAIRS, [(key, "old") for key in ids])),
    )
    new_version = commit(
        store,
        Upsert(BLOCK_PARTITIONED_PAIRS, make_df(PAIRS, [(0, "new"), (11, "new")])),
    )
    assert values(new_version.beyond(old_version, BLOCK_PARTITIONED_PAIRS), "id") == [
        0,
        1,
        2,
        9,
        10,
        11,
        3 * MAX_BLOCKS,
    ]
    matched_df = new_version.lookup(
        BLOCK_PARTITIONED_PAIRS, make_df("id long", [(0,), (10,)])
    )
    assert values(matched_df) == [(0, "new"), (10, "old")]
    assert (
        list_input_blocks(matched_df)
        == list_input_blocks(old_version.beyond(new_version, BLOCK_PARTITIONED_PAIRS))
        == ["id_block=0", "id_block=3"]
    )


def test_appends_accumulate_rows(store):
    for row_id in range(3):
        version = commit(store, Append(PAIRS, make_df(PAIRS, [(row_id, "x")])))
        assert values(version.last_appended(PAIRS), "id") == [row_id]
    assert values(version.read(PAIRS), "id") == [0, 1, 2]


def test_large_table_lookup_pushes_down_id_range(store, as_if_large, capsys):
    version = commit(store, Replace(LEDGER, make_df(LEDGER, map(job, range(100)))))
    matched_df = version.lookup(
        LEDGER, make_df("id long", [(7,), (7,), (12,), (None,)])
    )
    assert values(matched_df, "id") == [7, 12]
    matched_df.explain("formatted")
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,12)" in capsys.readouterr().out
    assert version.lookup(LEDGER, make_df("id long", [])).isEmpty()


def test_copied_store_reads_its_own_files(store, tmp_path):
    commit(store, Append(PAIRS, make_df(PAIRS, [(1, "x")])))
    copied_store = Store(
        store.spark, shutil.copytree(tmp_path / "store", tmp_path / "copy")
    )
    df = copied_store.latest().read(PAIRS)
    assert values(df) == [(1, "x")]
    assert all("/copy/" in file for file in df.inputFiles())


def test_id_high_water_mark_is_kept_after_row_deletion(store):
    assert store.latest().last_id(PAIRS) == 0
    commit(store, Append(PAIRS, make_df(PAIRS, [(2**40, "x")])))
    commit(store, Replace(PAIRS, make_df(PAIRS, [(1, "x")])))
    assert store.latest().last_id(PAIRS) == 2**40


def test_empty_append_or_upsert_creates_no_version(store):
    commit(store, Append(PAIRS, make_df(PAIRS, [(1, "x")])))
    assert commit(store, Append(PAIRS, make_df(PAIRS, []))).number == 1
    assert commit(store, Upsert(PAIRS, make_df(PAIRS, []))).number == 1


def test_concurrent_commit_aborts_update(store):
    def stage_after_concurrent_commit(version):
        store.commit(version.mark("by", "another application"))
        return version.stage(Append(PAIRS, make_df(PAIRS, [(1, "slow")])))

    with pytest.raises(ConcurrentCommitError):
        store.update(stage_after_concurrent_commit)
    assert store.latest().number == 1 and store.latest().read(PAIRS).isEmpty()


def test_updates_within_one_application_are_serialized(store):
    def increment_total(_):
        thread_store = Store(store.spark, store.root)
        thread_store.update(
            lambda version: version.mark("total", version.marks.get("total", 0) + 1)
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(increment_total, range(12)))
    assert store.latest().marks["total"] == store.latest().number == 12


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        scoped_df = scratch.materialize(spark.range(3))
        assert all(str(checkpoint_dir) in file for file in scoped_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
