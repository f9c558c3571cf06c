"""Corpus pipeline: filter, deduplicate, decontaminate, mask secrets and tokenize documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve the input schema. See `scene_ledger.llm.documents` for how edge-case rows are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scene_ledger.llm.decontamination import drop_contaminated
from scene_ledger.llm.near_dedup import drop_near_duplicates
from scene_ledger.llm.quality_rules import drop_low_quality
from scene_ledger.llm.queries import default_piece_model, read_corpus_table
from scene_ledger.llm.secret_scan import mask_secrets
from scene_ledger.llm.sentence_pieces import encode_pieces
from scene_ledger.llm.stages import run_stages
from scene_ledger.runtime.scratch import new_scratch_path
from scene_ledger.session import get_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy texts."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. All blank texts are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials. No rows are dropped, and null texts remain null."""
    return mask_secrets(docs)


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Add token ids and a flag for whether they round-trip. Null texts have no tokens."""
    return encode_pieces(docs, default_piece_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, writing each output to shared scratch storage."""
    *_, final_result = run_stages(
        spark, STAGES, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return spark.read.parquet(final_result.path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument(
        "output", help="gets each stage's result; stages found there are skipped"
    )
    args = parser.parse_args(argv)
    for name, result in run_stages(
        get_session(), STAGES, args.folder, args.output
    ).items():
        print(name, result.rows, result.path, sep="\t")


if __name__ == "__main__":
    main()
