"""A single table in a store, backed by immutable Parquet directories.

    job_log/part=.../log_date=2024-10-01/*.parquet
    process_executions/blocks-.../id_block=17/*.parquet

A table is exactly the union of its directories. Appends add directories. Upserts are copy-on-write:
they rewrite the affected id blocks, and the next version references those instead of the old ones.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scene_ledger.runtime.files import ManagedFolder
from scene_ledger.runtime.scratch import materialize_observed
from scene_ledger.runtime.sizes import is_small
from scene_ledger.runtime.writing import write_observed
from scene_ledger.sources.formats import PARQUET, read_validated
from scene_ledger.sources.tables import LOG_DATE, Table

# Block numbers wrap around, which caps the partition count no matter how sparse the ids are.
MAX_BLOCKS = 1024

# Hive-style names let Spark read sibling directories in one scan, as partitions of their parent.
_PART = "part"
_BLOCK = "id_block"
_REMOVED = "_removed"


@dataclass(frozen=True)
class TableFiles:
    """A table's file listing in one version.

    Attributes:
        parts: Data directories, oldest first, mapped to their row counts if known.
        last_id: High-water mark of the table's sequence column, if known.
    """

    parts: Mapping[str, int | None] = field(default_factory=dict)
    last_id: int | None = None

    def with_paths(self, convert: Callable[[str], str]) -> TableFiles:
        """Return a copy with `convert` applied to every path."""
        return replace(
            self, parts={convert(path): count for path, count in self.parts.items()}
        )

    def without(self, paths: Iterable[str]) -> TableFiles:
        """Return a copy that excludes the given paths."""
        excluded = set(paths)
        return replace(
            self,
            parts={path: n for path, n in self.parts.items() if path not in excluded},
        )


@dataclass(frozen=True)
class StoredTable:
    """An immutable table snapshot. Writes return the file listing for the next snapshot."""

    spark: SparkSession
    root: str
    table: Table
    files: TableFiles

    def read(self, paths: Iterable[str] | None = None) -> DataFrame:
        """Read the given paths, or the whole table by default."""
        path_groups = defaultdict(list)
        for path in self.files.parts if paths is None else paths:
            parent, name = posixpath.split(path)
            base_path = parent if name.startswith(f"{_PART}=") else None
            path_groups[base_path, name.endswith(f".{PARQUET}")].append(path)
        scans = [self._scan(*layout, group) for layout, group in path_groups.items()]
        return reduce(
            DataFrame.union,
            scans or [self.table.with_day(self.table.empty(self.spark))],
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with `keys` on all columns of `keys`.

        Unless both sides are small, the keys are materialized first. This tells Spark whether they
        can be broadcast, and enables block pruning and row group skipping by key range.
        """
        df = self.read()
        if not (is_small(df) and is_small(keys)):
            id_cols = [
                c
                for c, dtype in keys.dtypes
                if dtype == "bigint" and c in self.table.required
            ]
            ranges = {
                f"range_{name}": F.array(F.min(name), F.max(name)) for name in id_cols
            }
            keys, metrics = materialize_observed(
                keys.distinct(), **ranges, **self._blocks_of(keys)
            )
            df = self.read(self._parts_with(metrics.get("blocks")))
            for name in id_cols:
                df = df.filter(F.col(name).between(*metrics[f"range_{name}"]))
        return self._join(df, keys, "semi")

    def replaced(self, rows: DataFrame) -> TableFiles:
        """Overwrite the table with `rows`."""
        return self._plus(self.files.without(self.files.parts), rows)

    def appended(self, rows: DataFrame, flat: bool = False) -> TableFiles:
        """Append `rows`. Their keys must not already exist in the table."""
        return self._plus(self.files, rows, flat)

    def upserted(
        self,
        rows: DataFrame,
        removed: Column,
        merge: Callable[[DataFrame], DataFrame] | None,
    ) -> TableFiles:
        """Upsert `rows` by key, using `merge` if given, and delete keys flagged by `removed`."""
        flagged = rows.withColumn(_REMOVED, removed)
        changes, metrics = materialize_observed(flagged, **self._blocks_of(rows))
        if not metrics["rows"]:
            return self.files
        touched = self._parts_with(metrics.get("blocks"))
        keys = changes.select(*self.table.key)
        old, new = map(
            self.table.conform, (self.read(touched), changes.filter(~F.col(_REMOVED)))
        )
        if merge:
            new = self.table.conform(merge(self._join(old, keys, "semi").union(new)))
        return self._plus(
            self.files.without(touched), self._join(old, keys, "anti").union(new)
        )

    def split(
        self, rows: DataFrame, should_move: Column
    ) -> tuple[TableFiles, dict[str, int]]:
        """Write `rows` and return the retained and moved parts. Not for block-partitioned tables."""
        part_col = F.when(should_move, "left").otherwise("stayed").alias(_PART)
        tagged = rows.select(*self.table.columns, part_col)
        moved_count = F.count_if(F.col(_PART) == "left")
        folder, metrics = self._write(tagged, "split", [_PART], left=moved_count)
        counts = {"stayed": metrics["rows"] - metrics["left"], "left": metrics["left"]}
        retained, moved = (
            {f"{folder}/{_PART}={name}": n} if n else {} for name, n in counts.items()
        )
        return TableFiles(retained, self.files.last_id), moved

    def _scan(
        self, base_path: str | None, is_input: bool, paths: Sequence[str]
    ) -> DataFrame:
        if is_input:
            return self.table.with_day(read_validated(self.spark, *paths, self.table))
        if not base_path:
            return self.table.with_day(
                self.spark.read.schema(self.table.ddl).parquet(*paths)
            )
        date_field = {LOG_DATE: "date"} if self.table.day_of else {}
        stored = replace(self.table, columns={**self.table.columns, **date_field})
        reader = self.spark.read.schema(stored.ddl).option("basePath", base_path)
        return reader.parquet(*paths).selectExpr(*stored.columns)

    def _join(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join on all columns of `other`, with null-safe equality where nullable."""
        conditions = (
            f"{name} {'=' if name in self.table.required else '<=>'} _other_{name}"
            for name in other.columns
        )
        renamed = other.toDF(*(f"_other_{name}" for name in other.columns))
        return rows.join(renamed, F.expr(" AND ".join(conditions)), how)

    def _block(self) -> Column:
        block_number = f"zeroifnull({self.table.block_by}) div {self.table.block_size}"
        return F.expr(f"pmod({block_number}, {MAX_BLOCKS})")

    def _blocks_of(self, rows: DataFrame) -> dict[str, Column]:
        has_block_col = self.table.block_by in rows.columns
        return {"blocks": F.collect_set(self._block())} if has_block_col else {}

    def _parts_with(self, blocks: Iterable[int] | None) -> list[str]:
        """Return the paths that may contain these blocks, or all paths if `blocks` is None."""
        pruned_blocks = (
            () if blocks is None else set(range(MAX_BLOCKS)).difference(blocks)
        )
        pruned_dirs = {f"{_BLOCK}={block}" for block in pruned_blocks}
        return [
            path
            for path in self.files.parts
            if posixpath.basename(path) not in pruned_dirs
        ]

    def _plus(
        self, existing: TableFiles, rows: DataFrame, flat: bool = False
    ) -> TableFiles:
        rows = self.table.conform(rows)
        if self.table.block_by:
            with_block = rows.withColumn(_BLOCK, self._block())
            folder, metrics = self._write(
                with_block, "blocks", [_BLOCK], **self._blocks_of(rows)
            )
            new = dict.fromkeys(
                f"{folder}/{_BLOCK}={block}" for block in sorted(metrics["blocks"])
            )
        else:
            folder, metrics = self._write(
                rows, "flat" if flat else f"{_PART}=w", [], flat
            )
            new = {folder: metrics["rows"]}
        return (
            TableFiles({**existing.parts, **new}, metrics.get("last_id"))
            if metrics["rows"]
            else existing
        )

    def _write(
        self,
        rows: DataFrame,
        label: str,
        outer_cols: Sequence[str],
        flat: bool = False,
        **metric_exprs,
    ) -> tuple[str, dict]:
        """Write to a new directory, deleting it if empty, and return its path and write metrics."""
        folder = ManagedFolder(self.spark, f"{self.root}/{self.table.name}", label)
        partition_cols = [*outer_cols, *self.table.partition_by]
        # Rebalance to write few files per date or block while still splitting skewed partitions.
        if self.table.day_of and not flat:
            partition_cols.append(LOG_DATE)
            rows = self.table.with_day(rows).hint("rebalance", *partition_cols)
        elif _BLOCK in partition_cols and not is_small(rows):
            rows = rows.hint("rebalance", _BLOCK)
        if self.table.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.table.sort_by)
        if self.table.sequence:
            metric_exprs["last_id"] = F.greatest(
                F.max(self.table.sequence), F.lit(self.files.last_id)
            )
        metrics = write_observed(rows, folder.path, partition_cols, **metric_exprs)
        if not metrics["rows"]:
            folder.remove()
        return folder.path, metrics
