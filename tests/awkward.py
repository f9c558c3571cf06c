"""Small tables of edge-case rows. All are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import datetime, timedelta

from scene_ledger.sources import tables
from scene_ledger.sources.tables import Table
from tests.build import make_address, make_scene_name

ADDRESSES = [
    None,
    "",
    make_address(),
    make_address(baseline="0511"),
    make_address(baseline="0509"),
    make_address("33VVJ", "20240310T023000"),
    make_address("33VVJ", "20240501T235959"),
    make_address("33VVJ", "20240502T000000"),
    make_address("33VVJ", "20240720T000000"),
    make_address("33VWH", "20240631T101010"),
    make_address("33VWH", "20240630T241010"),
    make_address("33VWH", "20240630T101060"),
    make_address("33vwj", "20240801T101010"),
    make_address("34VCK").lower(),
    make_address("34VCK") + "\n",
    make_address("34VCK") + "?version=2",
    make_address("34VCK").replace(".stac.", ".stac_item."),
    make_address("34VCL").replace(".stac.json", "xstacxjson"),
    f"//b/x_T99ZZZ_N9999_R999_/line\nbreak/å東😀/{make_scene_name('01VCF')}.SAFE/stac_item.json",
    f"//b/a.stac.json.d/{make_scene_name('34VCM')}/{make_scene_name('33VVH')}.stac.json",
    f"//b/{make_scene_name('35VLJ')}/MSIL1C_20241399T000000_x",
    f"//t:g-cog-01-2024/{make_scene_name(level='L2A')}.SAFE.COG/stac_item.json",
    f"//t:G-cog-01-2024/{make_scene_name(level='L2A')}.stac.json",
    "//b/S2B_MSIL1C_2024",
    "//b/100%_sure/MSIL1C",
    "no-slash.stac.json",
]
MESSAGES = [
    "",
    "Step 'Fetch' succeeded in 1.25 seconds.",
    "Step 'Fetch' succeeded in 10.50 seconds. Reason: none,really",
    "Step 'fetch' succeeded in 003.0 seconds.\nand more",
    "Step 'Fetch' succeeded in 3 seconds.",
    "Step 'Operator's ' mask' skipped after 0.00 seconds.",
    "Step 'Räkna 東😀\r' failed after 2.00 seconds. Reason: ValueError,höjd, saknas\n  line 2",
    "Step 'Fetch' failed after 2.00 seconds. Reason: Timeout,",
    "Step 'Fetch' failed after 4.00 seconds. Reason: Unknown error\nno comma",
    "Step 'Fetch' failed after 4.00 seconds. Reason: ",
    "Step 'Fetch' failed after 4.00 seconds. Reason: ,only text",
    "Step 'Fetch' failed after 5.00 seconds.",
    "Step 'Fetch' failed after a while",
    "Step 'a' failed after x' failed after 1.00 seconds. Reason: A,b' failed after 2.00 seconds.",
    "Step 'two\nlines' succeeded in 1.00 seconds.",
    "Step '' succeeded in 1.00 seconds.",
    "note: Step 'Fetch' succeeded in 1.00 seconds.",
    "Final status set to FINISHED",
    "Final status set to FAILED",
    "Final status set to SKIPPED",
    "Final status set to FINISHED\n",
    "Update started from 1 to 2",
    "Update started from 99999999999999999999 to 3",
    "Update started from here",
    "Retrying job. Old worker ID: , new worker ID: b, attempt: 1, attempt: 99999999999",
    "Retrying job. Old worker ID:  a , new worker ID: , attempt: 2",
    "Retrying job.",
    "Skipping this scene, dc: 73.3% wc: 16.7% sc: 15.2% cc: 68.8%",
    "Skip: cc:\n\t20%, dc:.5%, wc: 5.%",
    "Skipping, dc: 9.1.4% dc: 7% cc: .% sc: -1%",
    "Skip asked for by the operator",
    "scene skipped, dc: 1% wc: 2% sc: 3% cc: 4%",
]
OUTPUTS = [
    None,
    "",
    "s3://",
    "s3:/",
    "s3://out",
    "s3://out/",
    "S3://out/a",
    "s3://acct7q:out//a\nb",
    "/local/a_b_c",
    f"s3://out_put/{make_scene_name(level='L2A')}.COG",
]
GEOMETRIES = [
    None,
    "",
    "null",
    '{"type": "Polygon", "coordinates": []}',
    '{"type": "Polygon", "coordinates": [[[14, 60], [15, 6',
    '{"type": "Feature", "coordinates": [14, 60]}',
    '{"type": "Point", "coordinates": [16.5, 62, 1000], "bbox": [0, 0, 99, 99]}',
    '{"coordinates": [[1.3e1, 59.5], [-0.00001, 61]],\n "type": "LineString"}',
    '{"type": "MultiPolygon", "coordinates": [[[[179, 1], [180, 2]]], [[[-180, 60], [-179, 2]]]]}',
    '{"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [14, 60, 9]},'
    ' {"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [15, 61]}]}]}',
]
PATTERNS = [
    None,
    None,
    "MSIL1C",
    "",
    "%",
    "T33V__",
    "MSIL1C%_T34",
    "msil1c",
    "100\\%\\_",
    "\\T34",
]
WORKERS = [
    None,
    "",
    "std-resident-0",
    "std-resident-0",
    "STD-resident-0",
    " spot-1",
    "spot-1",
]

# Timestamps around the DST transitions of the test session's time zone and the cutoff times.
TIMES = [
    datetime(2024, 3, 10, 1, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 0, 0, 500000),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 0, 59),
    datetime(2024, 11, 3, 1),
    datetime(2024, 11, 3, 1, 0, 0, 1),
    datetime(2024, 11, 3, 2, 30),
    datetime(2024, 11, 30, 23, 59, 59, 999999),
    datetime(2024, 12, 1),
    datetime(2024, 12, 31, 23),
    datetime(2025, 1, 2),
]
REGISTRY = [
    {"id": 1, "enabled": False, "parameters": {"cloud_threshold": 0.2, "mode": "fast"}},
    {"id": 1, "enabled": True, "processor_name": "second entry"},
    {
        "id": 2,
        "enabled": True,
        "required_bands": ["B02", "B01"],
        "updated_at": "2024-03-10T02:30",
    },
    {
        "id": 7,
        "enabled": "yes",
        "retry_limit": "many",
        "updated_at": "soon",
        "parameters": 3,
    },
    {"id": 11, "processor_name": {"a": 1}, "baseline": ["05"]},
    '{"id": 12, "enabled": true}',
    {"id": "8", "enabled": True},
    {"id": 9.5, "enabled": True},
    {"enabled": True},
    None,
    5,
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Sample the edge-case values into tables that satisfy only the input data contract."""
    choice = random.Random(seed).choice
    refs = [*"abcdefghijklmnopqrstuvwxyzAÅ", "a>b", "b>c", ""]
    nullable_times = [None, *TIMES]

    def make_rows(table: Table, keys, **pools) -> list[dict]:
        sampled_rows = (
            {name: choice(pool) for name, pool in pools.items()} for _ in keys
        )
        return [
            {next(iter(table.columns)): key, **row}
            for key, row in zip(keys, sampled_rows)
        ]

    location_pools = {
        "dataset_ref": [None, *refs],
        "uri_scheme": [None, "", *["s3"] * 6],
    }
    catalog = make_rows(
        tables.CATALOG,
        range(-2, 110),
        uri_body=ADDRESSES,
        added=nullable_times,
        **location_pools,
    )
    mismatched_rows = make_rows(
        tables.CATALOG,
        range(100, 116),
        uri_body=ADDRESSES,
        added=nullable_times,
        **location_pools,
    )
    jobs = make_rows(
        tables.LEDGER,
        range(-1, 110),
        processor_id=[1, 1, 2, 3, 2**40],
        worker_id=WORKERS,
        action=[None, "process", *tables.JOB_ACTIONS],
        src_product_id=range(-4, 55),
        dst_path=OUTPUTS,
        status=["finished", "running", *tables.STATUSES],
        attempts=[None, 0, 1, 1, 3],
        start_time=nullable_times,
        finished_time=nullable_times,
        updated_at=TIMES,
        err_msg=[
            None,
            "",
            " Disk  7\tfull\r\nline 2",
            "disk 12 full",
            "Å 1",
            "å 1",
            "\nx",
        ],
    )
    reports = make_rows(
        tables.REPORTS,
        range(250),
        job_id=[None, 2**50, *range(112), *[5] * 30],
        processor_id=[None, 1, 1, 2, 3],
        status=[None, "FINISHED", "running", "failed", *tables.FINAL_STATUSES * 2],
        message=[None, "", "why"],
        dst_path=OUTPUTS,
        ts=TIMES,
    )
    requests = make_rows(
        tables.REQUESTS,
        range(160),
        action=[None, "Process", *["process"] * 4, *["retry", "update", "delete"] * 2],
        worker_id=WORKERS,
        processor_id=[None, 1, 1, 2, 4],
        src_pattern=PATTERNS,
        listing=[None, None, "default", "DEFAULT"],
        old_processor_id=[None, 1, 1, 2, 2],
        new_processor_id=[None, 2, 2, 3, 3],
        ts=[TIMES[-2] + timedelta(minutes=minutes) for minutes in range(20)],
    )
    product_ref_lists = [None, [], [2], [2, None, 3, 3, 4, 1]]
    products = [
        {
            "id": index,
            "name": name,
            "time_earliest": choice(nullable_times),
            "derived_product_refs": product_ref_lists[index % 4],
            "source_product_refs": choice(product_ref_lists),
            "cache_rows": choice(
                [None, [], [{"cache_name": "region", "entry_key": "x"}, None]]
            ),
        }
        for index, name in enumerate(
            ["void", "l1c", "msi_l2a", "MSI_L2A", "msi_l2a", "", "rest"]
        )
    ]
    wanted_scenes = [
        make_scene_name(),
        make_scene_name(),
        f"{make_scene_name()} ",
        "MSIL2A%COG",
        "T34VC_",
        "",
        None,
        7,
    ]
    settings = {
        "power": "on",
        "Power": "off",
        "processors": REGISTRY,
        "wanted_scenes": wanted_scenes,
    }
    log_job_ids = [*range(112), *[5] * 50]
    tile_names = [None, "33VVH", "33VVJ", "33VWH", "34VCK", "34VCL", "35VLJ", "33vvh"]
    return {
        tables.CATALOG: catalog,
        tables.WORK_CATALOG: catalog[5:90] + mismatched_rows,
        tables.LEDGER: list(
            {(j["processor_id"], j["src_product_id"]): j for j in jobs}.values()
        ),
        tables.LOG: make_rows(
            tables.LOG,
            range(450),
            job_id=log_job_ids,
            message=MESSAGES,
            ts=nullable_times,
        ),
        tables.REPORTS: reports + reports[::7],
        tables.REQUESTS: requests + requests[::7],
        tables.DATASETS: make_rows(
            tables.DATASETS,
            refs[3:],
            dataset_type_ref=[1, 1, 2, 3, 4, 99],
            added=nullable_times,
        ),
        tables.LINEAGE: make_rows(
            tables.LINEAGE, refs[:24] + refs[:8], source_dataset_ref=refs
        )
        * 2,
        tables.SPATIAL_CACHE: make_rows(
            tables.SPATIAL_CACHE,
            refs[:25],
            dataset_type_ref=[1, 2, 3],
            center_time=nullable_times,
            region_code=[None, "", "a", "A"],
        ),
        tables.PRODUCTS: products,
        tables.TILE_GRID: make_rows(
            tables.TILE_GRID, range(20), name=tile_names, geometry=GEOMETRIES
        ),
        tables.SETTINGS: [
            {"variable_name": name, "value": json.dumps(value)}
            for name, value in settings.items()
        ],
    }
