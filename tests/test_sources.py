"""Test the readers for input batches, the tile file and settings."""

import json
from dataclasses import replace
from datetime import datetime
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from scene_ledger.errors import InputError, UnknownNameError
from scene_ledger.sources import settings
from scene_ledger.sources.folders import read_table
from scene_ledger.sources.formats import read_validated
from scene_ledger.sources.tables import LOG, SETTINGS
from scene_ledger.sources.tile_file import (
    read_tile_file,
    get_tile_bounding_boxes,
    get_tile_geometry,
)
from tests.awkward import GEOMETRIES, MESSAGES, REGISTRY, TIMES
from tests.build import make_df, values, write_rows
from tests.large import session_settings

POINT = {"type": "Point", "coordinates": [1, 2]}


def as_json(rows):
    lines = (
        json.dumps(dict(zip(LOG.columns, row)), default=datetime.isoformat)
        for row in rows
    )
    return "\n".join(lines)


def as_csv(rows):
    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return r"\N" if value is None else str(value)

    return "\n".join(
        [",".join(LOG.columns), *(",".join(map(format_field, row)) for row in rows)]
    )


@pytest.mark.parametrize(
    ("file_format", "write"), [("json", as_json), ("multiline-csv", as_csv)]
)
def test_text_formats_round_trip_and_fail_on_malformed_records(
    spark, tmp_path, file_format, write
):
    def round_trip(rows):
        path = tmp_path / f"{len(rows)}.{file_format}"
        path.write_bytes(write(rows).encode())
        return values(read_validated(spark, str(path), LOG, file_format))

    log_entries = zip([*MESSAGES, None, ' a, "b" \\ ', "c\r\nd"], cycle([None, *TIMES]))
    rows = [
        (log_id, 2**40, message, ts) for log_id, (message, ts) in enumerate(log_entries)
    ]
    assert round_trip(rows) == rows
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        round_trip([(1, "not a number", "x", None)])


def test_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    rows = [(log_id, 1, 'a, "b"', None) for log_id in range(200)]
    (tmp_path / "log.csv").write_text(as_csv(rows))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        log_df = read_validated(spark, str(tmp_path / "log.csv"), LOG, "csv")
        assert log_df.select(F.spark_partition_id()).distinct().count() > 1
        assert values(log_df) == rows


def test_read_table_rejects_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(InputError, match="cannot read job_log"):
        read_table(spark, str(tmp_path), LOG)
    write_rows(tmp_path / "job_log.parquet", LOG, [])
    assert read_table(spark, str(tmp_path), LOG).isEmpty()
    write_rows(tmp_path / "job_log.parquet", replace(LOG, columns={"id": "bigint"}), [])
    with pytest.raises(InputError, match="message is missing"):
        read_table(spark, str(tmp_path), LOG)


def test_tile_bounding_boxes_use_last_entry_per_name(spark, tmp_path):
    entries = [
        {"name": str(index), "geometry": geometry}
        for index, geometry in enumerate(GEOMETRIES)
    ]
    earlier_entries = [
        {"name": name, "geometry": json.dumps(POINT)}
        for name in ("4", "6", "once", None)
    ]
    (tmp_path / "tiles.json").write_text(
        json.dumps(earlier_entries + entries, indent=2)
    )
    tiles_df = read_tile_file(spark, str(tmp_path / "tiles.json"))
    assert values(get_tile_bounding_boxes(tiles_df)) == [
        *((str(index), None, None, None, None) for index in range(6)),
        ("6", 16.5, 62, 16.5, 62),
        ("7", -0.00001, 59.5, 13, 61),
        ("8", -180, 1, 180, 60),
        ("9", 14, 60, 15, 61),
        ("once", 1, 2, 1, 2),
    ]
    assert get_tile_geometry(tiles_df, "once") == POINT
    with pytest.raises(UnknownNameError):
        get_tile_geometry(tiles_df, "ONCE")
    with pytest.raises(InputError):
        get_tile_geometry(tiles_df, "4")


# Intentionally malformed file contents; None means the file does not exist.
@pytest.mark.parametrize(
    "text", [None, "", '[{"name": "a", "geometry": ', "[1, 2]", "tiles", "{}"]
)
def test_missing_or_malformed_tile_file_raises_input_error(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "tiles.json").write_text(text)
    with pytest.raises(InputError, match="tiles.json"):
        read_tile_file(spark, str(tmp_path / "tiles.json"))


def test_processor_registry_keeps_parseable_fields(spark):
    settings_df = make_df(SETTINGS, [("processors", json.dumps(REGISTRY))])
    registry_df = settings.processors(settings_df)
    assert dict(registry_df.dtypes) == settings.REGISTRY_FIELDS
    assert values(
        registry_df, "id", "enabled", "parameters", "required_bands", "updated_at"
    ) == [
        (1, False, {"cloud_threshold": 0.2, "mode": None}, None, None),
        (2, True, None, ["B02", "B01"], datetime(2024, 3, 10, 2, 30)),
        (7, None, None, None, None),
        (11, None, None, None, None),
    ]
    assert set(values(registry_df, "processor_name", "baseline")) == {(None, None)}
    assert settings.enabled_processor_ids(settings_df) == [1, 2]


@pytest.mark.parametrize(
    ("name", "value", "expected"),
    [("power", '"on"', True), ("power", '"ON"', False), ("Power", '"on"', False)],
)
def test_power_setting_is_case_sensitive(spark, name, value, expected):
    assert settings.power_is_on(make_df(SETTINGS, [(name, value)])) is expected
