"""Insert-if-absent helpers that keep writes idempotent when data is redelivered."""

from pyspark.sql import DataFrame

from scene_ledger.runtime.scratch import materialize_counted
from scene_ledger.runtime.sizes import is_small
from scene_ledger.sources.constraints import find_duplicate_keys
from scene_ledger.sources.store import Version
from scene_ledger.sources.tables import Table


def deduplicate_by_key(table: Table, df: DataFrame) -> DataFrame:
    """Deduplicate on the table key. Duplicates are rare, and checking first shuffles only keys."""
    if is_small(df) or find_duplicate_keys(df, table.key).count():
        return df.dropDuplicates(list(table.key))
    return df


def filter_new_rows(version: Version, table: Table, df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the stored table. Keys in `df` must be unique.

    This usually avoids shuffling either `df` or a large stored table. IDs increase over time, so
    the key lookup reads only the few row groups in range and finds few or no matches.
    """
    if not version.files(table).parts:
        return df
    existing = version.read(table)
    if not is_small(existing):
        matched_keys = version.lookup(table, df.select(*table.key)).select(*table.key)
        existing, match_count = materialize_counted(matched_keys)
        if not match_count:
            return df
    return df.join(existing, list(table.key), "anti").select(*df.columns)
