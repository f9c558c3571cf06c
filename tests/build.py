"""Builders for small test tables. All rows, names and addresses in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scene_ledger.sources.store import Replace, Store, Version
from scene_ledger.sources.stored_table import TableFiles
from scene_ledger.sources.tables import INPUT_TABLES, SETTINGS, Table

START = datetime(2024, 11, 1, 12)
POWER_ON = [{"variable_name": "power", "value": '"on"'}]


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after `START`."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_scene_name(
    tile="33VVH", time="20240601T101010", baseline="0510", level="L1C"
) -> str:
    """Build a well-formed scene name."""
    return f"S2A_MSI{level}_{time}_N{baseline}_R065_T{tile}_20241231T000000"


def make_address(*fields: str, **kwargs: str) -> str:
    """Build a scene's catalog address, forwarding the arguments to `make_scene_name`."""
    return f"//tenant:bucket/6/1/{make_scene_name(*fields, **kwargs)}.stac.json"


def make_location(number: int, uri_body: str | None, **fields) -> dict:
    """Build a catalog row."""
    return {
        "id": number,
        "uri_scheme": "s3",
        "uri_body": uri_body,
        "added": START,
        **fields,
    }


def job(number: int, status: str = "running", **fields) -> dict:
    """Build a ledger row. Defaults to processor 1 and the scene with the same ID as the job."""
    defaults = {
        "processor_id": 1,
        "worker_id": "old",
        "action": "process",
        "attempts": 1,
    }
    times = {"start_time": START, "updated_at": START}
    return {
        "id": number,
        "src_product_id": number,
        "status": status,
        **defaults,
        **times,
        **fields,
    }


def make_log_line(
    number: int | None, job_id: int | None, message: str | None, seconds=0.0
) -> dict:
    """Build a log row."""
    return {"id": number, "job_id": job_id, "message": message, "ts": at(seconds)}


def make_report(
    seq: int, job_id: int | None, status: str | None, seconds=0.0, **fields
) -> dict:
    """Build a report feed row."""
    defaults = {
        "processor_id": 1,
        "message": f"why {seq}",
        "dst_path": f"s3://out/{seq}",
    }
    return {
        "seq": seq,
        "job_id": job_id,
        "status": status,
        "ts": at(seconds),
        **defaults,
        **fields,
    }


def make_request(number: int, action: str | None = "process", **fields) -> dict:
    """Build a request feed row. Defaults to processor 1, at `number` seconds after `START`."""
    defaults = {"worker_id": f"w{number}", "processor_id": 1, "ts": at(number)}
    return {"request_id": number, "action": action, **defaults, **fields}


def make_change_request(
    number: int, action: str, old_id: int | None, new_id: int | None, **fields
) -> dict:
    """Build an update or delete request."""
    processor_ids = {
        "processor_id": None,
        "old_processor_id": old_id,
        "new_processor_id": new_id,
    }
    return make_request(number, action, **processor_ids, **fields)


def _to_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(schema: Table | str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame with the schema of a table or DDL string. Missing values are null."""
    ddl = schema.ddl if isinstance(schema, Table) else schema
    return SparkSession.active().createDataFrame(_to_arrow_table(ddl, rows), ddl)


def write_rows(path: Path, table: Table, rows: Iterable[dict]) -> str:
    """Write one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.ddl, rows), path)
    return str(path)


def write_input_tables(folder: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    """Write all input tables to a folder. Tables that are not provided are written empty."""
    for table in INPUT_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table, []))
    return str(folder)


def seed_store(store: Store, tables: Mapping[Table, Iterable[dict]]) -> Version:
    """Commit tables to a store. Missing input tables start empty, and `power` defaults to on."""
    seed_data = {SETTINGS: POWER_ON, **tables}
    changes = [
        Replace(table, make_df(table, rows).coalesce(1))
        for table, rows in seed_data.items()
    ]
    empty_tables = {table.name: TableFiles() for table in INPUT_TABLES}
    return store.update(
        lambda version: replace(version, tables=empty_tables | version.tables).stage(
            *changes
        )
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted values if a single column is given."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows
