"""Test column functions against hand-checked values. Inputs are synthetic, some deliberately malformed."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scene_ledger.functions import messages, paths, scenes, times
from tests.build import make_address, make_df, make_scene_name

NAME = "S2B_MSIL1C_20230507T112346_N0509_R061_T32VRH_20230507T131133"
L2A = make_scene_name(level="L2A")

TEXT_PARSING_CASES = {
    scenes.mission: {NAME: "S2B", NAME.lower(): None, None: None},
    scenes.level: {NAME: "L1C", f"{NAME}/{L2A}": "L2A", "MSIL1C": None},
    scenes.baseline: {
        NAME: 509,
        f"_N9999_/\n{NAME}": 509,
        "_N0001_N0002_": 2,
        "_N051_": None,
    },
    scenes.orbit: {NAME: 61, "": None},
    scenes.tile: {NAME: "32VRH", f"{NAME}/x_TABCDEF": "ABCDE", "_T32vrh": None},
    scenes.acquired: {
        NAME: datetime(2023, 5, 7, 11, 23, 46),
        make_address(time="20240310T023000"): datetime(2024, 3, 10, 2, 30),
        make_address(time="20230229T000000"): None,
        make_address(time="20240229T235960"): None,
        make_address(time="00000101T000000"): None,
        f"{NAME}/MSIL1C_20241399T000000": None,
        L2A: None,
    },
    scenes.acquired_day: {
        make_address(time="20240229T999999"): date(2024, 2, 29),
        L2A: None,
    },
    scenes.all_source_names: {f"{NAME}/{NAME}/{L2A}": [NAME], NAME[:-1]: []},
    paths.product_uri: {
        "//b/a.stac.json": "s3://b/a.SAFE",
        "//b/a.stac_item.json": "s3://b/a.SAFE",
        "//b/a/stac_item.json": "s3://b/a/stac_item.json.SAFE",
        "//b/a.stac.json\n": "s3://b/a.stac.json\n.SAFE",
        None: None,
    },
    paths.product_name: {
        "//b/a.stac.json": "a",
        "a.stac_item.json": "a.stac_item.json",
        "b/": "",
    },
    paths.product_label: {
        f"s3://b/{NAME}.SAFE/item.json": NAME,
        "s3://b/other": "s3://b/other",
    },
    paths.overview_path: {"s3://b/": "s3://b//overview.jpg", "": None},
    paths.quicklook_path: {
        f"//g-cog-01-2024/{L2A}.SAFE.COG/stac_item.json": f"s3://g-2024/{L2A}.SAFE/{L2A}-ql.jpg"
    },
    paths.s3_bucket: {"s3://t:b/x/y": "t:b", "s3://b": "b", "file:///b": None},
    paths.s3_key: {"s3://t:b/x/y": "x/y", "s3://b": "", "S3://b/x": None},
    times.parse_duration: {
        "04:9.": 249,
        " \t120:05\n": 7205,
        "1.0:.7": 607,
        "0:99": 99,
        "N/A": None,
        "1:2:3": None,
        "-1:00": None,
        "1 :00": None,
        "1:2\n.": None,
        "9" * 18 + ":00": None,
    },
    messages.final_status: {
        "Final status set to FAILED": "failed",
        "Final status set to X": None,
    },
    messages.template: {"Read 76 files, 4.2 MB\nmore": "Read # files, #.# MB", "": ""},
    messages.failure_signature: {
        " Disk  7\tFULL Å\r\nline 2": "disk # full Å",
        None: "",
    },
}


def apply(function, sql_type, inputs):
    df = make_df(f"value {sql_type}", [(value,) for value in inputs])
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize(
    "function", TEXT_PARSING_CASES, ids=lambda function: function.__name__
)
def test_text_functions(spark, function):
    assert (
        apply(function, "string", TEXT_PARSING_CASES[function])
        == TEXT_PARSING_CASES[function]
    )


def test_durations_are_formatted_in_total_minutes(spark):
    expected_texts = {0: "00:00", 65: "01:05", 7205: "120:05", None: "N/A"}
    assert apply(times.duration_text, "bigint", expected_texts) == expected_texts
    expected_labels = {65: "1:05", None: None}
    assert apply(times.duration_label, "bigint", expected_labels) == expected_labels


def test_formatted_durations_round_trip(spark):
    parsed = times.parse_duration(times.duration_text("id"))
    assert spark.range(0, 400_000, 7).filter(~parsed.eqNullSafe(F.col("id"))).isEmpty()


def test_time_arithmetic_ignores_dst_transitions(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 7)
    df = make_df(
        "a timestamp_ntz, b timestamp_ntz", [(dst_gap_time, datetime(2024, 3, 10, 4))]
    )
    actual = df.select(
        times.seconds_between("a", "b"),
        times.epoch_micros("a"),
        times.hour_start("a"),
        times.week_start("a"),
    ).first()
    assert actual == (
        5399,
        1_710_037_800_000_007,
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
    )
