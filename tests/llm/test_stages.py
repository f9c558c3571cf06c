"""Tests for interrupting and resuming a run of pipeline stages."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from scene_ledger.llm.checkpoints import checkpoint, shuffles_freed
from scene_ledger.llm.stages import run_stages
from tests.llm.corpus import make_documents_df


def make_filter_stage(condition: str):
    return lambda spark, docs, folder: docs.filter(condition)


EVEN = ("even", make_filter_stage("doc_id % 2 = 0"))
LOW = ("low", make_filter_stage("doc_id < 4"))
FAILING_STAGE = make_filter_stage("raise_error('stopped by the test') IS NULL")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(spark, [(doc_id, "text") for doc_id in range(6)])
    docs.write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_interrupted_run_resumes_after_last_completed_stage(spark, folder, tmp_path):
    with pytest.raises(Exception, match="stopped by the test"):
        run_stages(spark, [EVEN, ("low", FAILING_STAGE)], folder, str(tmp_path))
    results = run_stages(
        spark, [("even", FAILING_STAGE), LOW], f"{folder}/", str(tmp_path)
    )
    assert [result.rows for result in results.values()] == [3, 2]
    output_df = spark.read.parquet(results["low"].path)
    assert sorted(row.doc_id for row in output_df.collect()) == [0, 2]
    with pytest.raises(ValueError, match="new output folder"):
        run_stages(spark, [LOW, EVEN], folder, str(tmp_path))


def test_checkpoints_are_deleted_after_stage_is_written(spark, folder, tmp_path):
    def checkpointing_stage(spark, docs, folder):
        checkpointed_df = checkpoint(docs)
        checkpoint_files.extend(
            Path(urlparse(file).path) for file in checkpointed_df.inputFiles()
        )
        return checkpointed_df

    checkpoint_files = []
    assert (
        run_stages(spark, [("all", checkpointing_stage)], folder, str(tmp_path))[
            "all"
        ].rows
        == 6
    )
    assert checkpoint_files and not any(file.exists() for file in checkpoint_files)


def test_cli_prints_row_count_per_stage(spark, folder, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("none", make_filter_stage("doc_id < 0")), LOW]
    )
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    corpus_pipeline.main([folder, str(tmp_path)])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split("\t")[:2] for line in lines] == [["none", "0"], ["low", "0"]]


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    first = shuffles_freed(spark)
    second = shuffles_freed(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
