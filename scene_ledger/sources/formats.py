"""Readers for Parquet, JSON Lines and CSV input that always apply the table's declared schema.

JSON Lines is the easiest format for workers to write. CSV follows database export conventions: a
header row, quotes escaped by doubling, `\\N` for null, and no array columns. In both formats, a
type mismatch fails the job instead of producing null. Values with line breaks need
`multiline-csv`, which is not splittable, so such exports should be spread over many files.
"""

from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scene_ledger.errors import InputError
from scene_ledger.runtime.files import file_mtime_and_size
from scene_ledger.sources.tables import Table

PARQUET = "parquet"
_CSV = {
    "mode": "FAILFAST",
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "nullValue": r"\N",
}
READ_OPTIONS = {
    PARQUET: {},
    "json": {"mode": "FAILFAST"},
    "csv": _CSV,
    "multiline-csv": {**_CSV, "multiLine": "true"},
}

# By default, a file stream ignores files more than a week older than the newest one.
FEED_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def file_type(file_format: str) -> str:
    """Return the format's Spark data source name, which is also its file extension."""
    return file_format.removeprefix("multiline-")


def read_validated(
    spark: SparkSession, path: str, table: Table, file_format: str = PARQUET
) -> DataFrame:
    """Read a file or directory, rejecting Parquet with missing columns or mismatched types.

    Without this check, Spark would fill a missing Parquet column with nulls.
    """
    options = _options(file_format)
    try:
        if file_format == PARQUET:
            _require_columns(_column_types(spark, path), table, path)
        return spark.read.load(path, file_type(file_format), table.ddl, **options)
    except AnalysisException as error:
        raise InputError(f"cannot read {table.name} from {path}") from error


def read_feed(
    spark: SparkSession,
    folder: str,
    table: Table,
    max_files: int | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Stream the files arriving in a folder, at most `max_files` per micro-batch."""
    options = {**_options(file_format), **FEED_OPTIONS}
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    return spark.readStream.load(folder, file_type(file_format), table.ddl, **options)


def _options(file_format: str) -> dict[str, str]:
    if file_format not in READ_OPTIONS:
        raise InputError(
            f"the format {file_format!r} is not one of {list(READ_OPTIONS)}"
        )
    return READ_OPTIONS[file_format]


def _column_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Return column types. Schema inference runs a job, so a file's are cached until it changes."""
    stamp = file_mtime_and_size(spark, path)
    return (
        _cached_column_types(spark, path, stamp)
        if stamp
        else dict(spark.read.parquet(path).dtypes)
    )


@lru_cache(maxsize=256)
def _cached_column_types(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> dict[str, str]:
    return dict(spark.read.parquet(path).dtypes)


def _require_columns(actual_types: dict[str, str], table: Table, path: str) -> None:
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {sql_type}"
        for name, sql_type in table.columns.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise InputError(f"{table.name} in {path}: {'; '.join(mismatches)}")
