"""A versioned Parquet store with atomic multi-table commits.

Each version is a small JSON manifest, such as `_versions/0000000007.json`, that lists every
table's data directories. A job writes new directories, then commits by creating the next manifest.
A job that stops before committing leaves only unreferenced directories, so readers never see
partial writes and retries are safe.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scene_ledger.errors import ConcurrentCommitError, InputError, UnknownNameError
from scene_ledger.runtime import files
from scene_ledger.runtime.scratch import scratch_scope
from scene_ledger.runtime.threads import run_concurrently
from scene_ledger.sources.stored_table import StoredTable, TableFiles
from scene_ledger.sources.tables import INPUT_TABLES, Table

# Replaces the store root in manifest paths, so that a store can be moved or copied.
_RELATIVE_PATH_PREFIX = "./"

# A store has a single writer application, whose jobs are serialized by a lock per store root.
_STORE_LOCKS: dict[str, threading.RLock] = {}


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append rows. Their keys must not already exist in the table.

    `flat` skips date partitioning and writes a single directory, which avoids small files when
    a few rows span many days.
    """

    table: Table
    rows: DataFrame
    flat: bool = False


@dataclass(frozen=True)
class Upsert:
    """Insert or overwrite rows by key.

    Attributes:
        removed: Condition marking the rows whose key should be deleted instead.
        merge: Optionally merges existing and incoming rows into one per key instead of overwriting.
    """

    table: Table
    rows: DataFrame
    removed: Column | bool = False
    merge: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class SplitOff:
    """In one write, append rows matching `leaving` to `target` and replace `table` with the rest."""

    table: Table
    rows: DataFrame
    leaving: Column
    target: Table


Change = Replace | Append | Upsert | SplitOff
MarkerValue = int | str | list[str]


@dataclass(frozen=True)
class Version:
    """A consistent snapshot of all tables, with job progress markers in `marks`.

    Versions are immutable. `stage` and `mark` return a draft that can be read and validated like
    any version, but is only visible to other readers after `Store.commit`.
    """

    spark: SparkSession
    root: str
    number: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    marks: Mapping[str, MarkerValue] = field(default_factory=dict)
    _last_input_ids: dict[str, int | None] = field(
        default_factory=dict, repr=False, compare=False
    )

    def files(self, table: Table) -> TableFiles:
        """Return a table's file listing, which is empty if the table was never written."""
        return self.tables.get(table.name, TableFiles())

    def read(self, table: Table) -> DataFrame:
        """Read a table. An unwritten output table is empty; a missing input raises InputError."""
        return self._stored(table).read()

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Semi-join a table with `keys` on all columns of `keys`."""
        return self._stored(table).lookup(keys)

    def last_appended(self, table: Table) -> DataFrame:
        """Read the rows from the latest append to an append-only table."""
        return self._stored(table).read(list(self.files(table).parts)[-1:])

    def beyond(self, other: Version, table: Table) -> DataFrame:
        """Read the table's directories that are in this version but not in `other`."""
        added_files = self.files(table).without(other.files(table).parts)
        return StoredTable(self.spark, self.root, table, added_files).read()

    def last_id(self, table: Table) -> int:
        """Return the high-water mark of the table's sequence column, or 0 if there is none."""
        last_id = self._last_id(table)
        return 0 if last_id is None else last_id

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash of the tables' data paths, which changes whenever one of the tables does."""
        paths = [
            path
            for table_files in map(self.files, tables)
            for path in table_files.parts
        ]
        return hashlib.sha256("\n".join(paths).encode()).hexdigest()

    def stage(self, *changes: Change) -> Version:
        """Write changes to different tables concurrently and return the resulting draft.

        Empty appends and upserts are skipped. If no changes remain, this version is returned.
        """
        names = [change.table.name for change in changes]
        if len(set(names)) < len(names):
            raise ValueError(f"one change per table at a time, got {names}")
        results = run_concurrently(
            self.spark, (partial(self._write, change) for change in changes)
        )
        changed = {
            name: table_files
            for result in results
            for name, table_files in result.items()
        }
        return replace(self, tables={**self.tables, **changed}) if changed else self

    def mark(self, name: str, value: MarkerValue) -> Version:
        """Return a draft with the given progress marker set."""
        return replace(self, marks={**self.marks, name: value})

    def _stored(self, table: Table) -> StoredTable:
        if table in INPUT_TABLES and table.name not in self.tables:
            raise InputError(f"the table {table.name} has not been loaded")
        return StoredTable(self.spark, self.root, table, self.files(table))

    def _last_id(self, table: Table) -> int | None:
        """Return the high-water mark. Each write records it, so only external inputs are scanned."""
        table_files = self.files(table)
        if table_files.last_id is not None or not (
            table.sequence and table_files.parts
        ):
            return table_files.last_id
        if table.name not in self._last_input_ids:
            max_id_df = self.read(table).agg(F.max(table.sequence))
            self._last_input_ids[table.name] = max_id_df.first()[0]
        return self._last_input_ids[table.name]

    def _write(self, change: Change) -> dict[str, TableFiles]:
        table = change.table
        current_files = replace(self.files(table), last_id=self._last_id(table))
        stored = StoredTable(self.spark, self.root, table, current_files)
        if isinstance(change, Replace):
            return {table.name: stored.replaced(change.rows)}
        if isinstance(change, SplitOff):
            retained_files, moved_parts = stored.split(change.rows, change.leaving)
            target_files = TableFiles(
                {**self.files(change.target).parts, **moved_parts}
            )
            return {table.name: retained_files, change.target.name: target_files}
        if isinstance(change, Append):
            updated_files = stored.appended(change.rows, change.flat)
        else:
            updated_files = stored.upserted(
                change.rows, F.lit(change.removed), change.merge
            )
        return {} if updated_files is current_files else {table.name: updated_files}


class Store:
    """A directory of versions, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.absolute(spark, str(root))
        self._turn = _STORE_LOCKS.setdefault(self.root, threading.RLock())

    def latest(self) -> Version:
        """Return the latest committed version, or the empty version 0 for a new store.

        Uses binary search because streaming creates too many versions to list on every call.
        """
        upper = 1
        while self._has(upper):
            upper *= 2
        numbers = range(1, upper)
        latest = bisect.bisect_left(
            numbers, True, lo=upper // 2, key=lambda n: not self._has(n)
        )
        return self._read_version(latest) if latest else Version(self.spark, self.root)

    def version(self, number: int) -> Version:
        """Return the version with the given number, however old (time travel)."""
        if not self._has(number):
            raise UnknownNameError(f"{self.root} has no version {number}")
        return self._read_version(number)

    def commit(self, draft: Version) -> Version:
        """Commit a draft as the next version. Raise ConcurrentCommitError if its base is stale."""
        number = draft.number + 1
        to_relative = partial(_replace_prefix, f"{self.root}/", _RELATIVE_PATH_PREFIX)
        tables = {
            name: asdict(entry.with_paths(to_relative))
            for name, entry in draft.tables.items()
        }
        manifest = json.dumps({"tables": tables, "marks": draft.marks}, indent=1)
        if not files.create_text_atomically(
            self.spark, self._version_file(number), manifest
        ):
            raise ConcurrentCommitError(
                f"version {number} of {self.root} exists already"
            )
        return replace(draft, number=number)

    def update(self, job: Callable[[Version], Version]) -> Version:
        """Run a job on the latest version and commit the draft that it returns.

        Nothing is committed if the job returns its input version.
        """
        with self._turn:
            base = self.latest()
            with scratch_scope(self.spark):
                draft = job(base)
            return base if draft is base else self.commit(draft)

    def _read_version(self, number: int) -> Version:
        manifest = json.loads(files.read_text(self.spark, self._version_file(number)))
        to_absolute = partial(_replace_prefix, _RELATIVE_PATH_PREFIX, f"{self.root}/")
        tables = {
            name: TableFiles(**entry).with_paths(to_absolute)
            for name, entry in manifest["tables"].items()
        }
        return Version(self.spark, self.root, number, tables, manifest["marks"])

    def _has(self, number: int) -> bool:
        return files.exists(self.spark, self._version_file(number))

    def _version_file(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"


def _replace_prefix(old: str, new: str, path: str) -> str:
    return new + path.removeprefix(old) if path.startswith(old) else path
