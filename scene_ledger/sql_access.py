"""Register tables, address parsers, lookup functions and dashboard views in Spark SQL."""

import re

from pyspark.sql import SparkSession

from scene_ledger.functions import paths, scenes
from scene_ledger.functions.text import LIKE_ESCAPES, last_match_pattern
from scene_ledger.jobs.archive import ARCHIVED_LOG, read_log_timestamps
from scene_ledger.reports import clouds, dashboard
from scene_ledger.sources.store import Version
from scene_ledger.sources.tables import (
    CATALOG,
    LEDGER,
    LOG,
    SETTINGS,
    WORK_CATALOG,
    Table,
)

# Plain SQL cannot sample for skewed keys, so its joins salt every key across this many buckets.
NUM_SALT_BUCKETS = 256


def _extract_field_sql(pattern: str) -> str:
    return f"nullif(regexp_extract(address, r'{last_match_pattern(pattern)}', 1), '')"


def _strip_suffix_sql(expr: str, *suffixes: str) -> str:
    return rf"regexp_replace({expr}, r'({'|'.join(map(re.escape, suffixes))})\z', '')"


def _product_name_sql(address: str) -> str:
    return _strip_suffix_sql(
        f"substring_index({address}, '/', -1)", paths.METADATA_SUFFIX
    )


def _row_number_sql(
    query: str, alias: str, bucket_by: str, order_by: str, group: str = ""
) -> str:
    """Build a query that numbers rows from 1, within each `group` if one is given.

    A view must not trigger Spark jobs, so it cannot sample range boundaries. Instead, `bucket_by`
    defines coarse buckets, such as days, that ascend with the sort order. Each bucket is sorted in
    its own task, and its row numbers are offset by the row count of the preceding buckets.
    """
    keys = f"{group}, step" if group else "step"
    bucketed = f"(SELECT *, struct({bucket_by}) AS step FROM ({query}))"
    running_count = (
        f"sum(count(*)) OVER ({group and f'PARTITION BY {group}'} ORDER BY step)"
    )
    return f"""
        SELECT * EXCEPT (step, earlier),
               earlier + row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS {alias}
        FROM {bucketed}
        JOIN (SELECT {keys}, {running_count} - count(*) AS earlier FROM {bucketed} GROUP BY {keys})
        USING ({keys})"""


def _age_sql(ts: str, unit: str) -> str:
    return f"(TIMESTAMP_NTZ '1970-01-01' - {ts}) div INTERVAL 1 {unit}"


# Reuse the patterns of the column functions so that SQL users get the same values.
PARSER_FUNCTIONS = {
    "scene_baseline(address STRING) RETURNS INT": f"CAST({_extract_field_sql(scenes.BASELINE)} AS INT)",
    "scene_tile(address STRING) RETURNS STRING": _extract_field_sql(scenes.TILE),
    "scene_acquired(address STRING) RETURNS TIMESTAMP_NTZ": f"""
        try_cast(
            regexp_replace({_extract_field_sql(scenes.ACQUIRED)}, r'{scenes.COMPACT_TIME}', '{scenes.ISO_TIME}')
            AS TIMESTAMP_NTZ)""",
    "product_uri(address STRING) RETURNS STRING": f"""
        's3:' || {_strip_suffix_sql("address", paths.METADATA_SUFFIX, paths.ITEM_METADATA_SUFFIX)}
        || '{paths.PRODUCT_SUFFIX}'""",
    "product_name(address STRING) RETURNS STRING": _product_name_sql("address"),
}

RANKED_VIEWS = {
    "workers_view": _row_number_sql(
        "TABLE worker_totals",
        "worker_rank",
        _age_sql("last_seen", "MINUTE"),
        "last_seen DESC, worker_id",
    ),
    "worker_products_view": _row_number_sql(
        """
        SELECT worker_id, job.id AS job_id, concat(uri_scheme, ':', uri_body) AS l1c_source,
               updated_at, status
        FROM process_executions job JOIN dataset_location scene ON scene.id = job.src_product_id""",
        "product_rank",
        _age_sql("updated_at", "MINUTE"),
        "updated_at DESC, job_id",
        group="worker_id",
    ),
}

LOOKUP_FUNCTIONS = {
    "status_counts() RETURNS TABLE": """
        SELECT status, count(*) AS job_count FROM process_executions GROUP BY status""",
    "products_by_worker(worker STRING) RETURNS TABLE": """
        SELECT job_id, l1c_source, updated_at, product_rank
        FROM worker_products_view WHERE worker_id = worker""",
    "logs_by_job(job BIGINT) RETURNS TABLE": """
        SELECT id AS log_id, ts, message FROM whole_log WHERE job_id = job""",
    "logs_by_product(src_uri STRING) RETURNS TABLE": f"""
        SELECT line.id AS log_id, job_id, ts, message
        FROM whole_log line
        JOIN (
            SELECT job.id, explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS salt
            FROM process_executions job JOIN dataset_location scene ON scene.id = job.src_product_id
            WHERE product_uri(uri_body) = src_uri
        ) job ON job.id = line.job_id AND salt = pmod(hash(line.id), {NUM_SALT_BUCKETS})""",
    "free_scenes(pattern STRING) RETURNS TABLE": _row_number_sql(
        f"""
        SELECT id, scene_tile(uri_body) AS tile, scene_acquired(uri_body) AS acquired,
               product_uri(uri_body) AS src_uri
        FROM work_location scene ANTI JOIN process_executions ON src_product_id = scene.id
        WHERE uri_body LIKE
            regexp_replace('%' || pattern || '%', r'{LIKE_ESCAPES[0]}', '{LIKE_ESCAPES[1]}')""",
        "queue_position",
        f"tile IS NULL, tile, acquired IS NULL, nvl({_age_sql('acquired', 'DAY')}, id div 1000000)",
        "acquired DESC, id",
    ),
    "product_of_job(wanted BIGINT) RETURNS STRING": f"""
        SELECT max({_product_name_sql("uri_body")})
        FROM process_executions job JOIN dataset_location scene ON scene.id = job.src_product_id
        WHERE job.id = wanted""",
    "power_is_on() RETURNS BOOLEAN": """
        SELECT count(*) > 0 FROM global_settings
        WHERE variable_name = 'power' AND btrim(value, '"') = 'on'""",
}

SQL_TABLES: tuple[Table, ...] = (CATALOG, WORK_CATALOG, LEDGER, LOG, SETTINGS)


def register_parsers(spark: SparkSession) -> None:
    """Register `PARSER_FUNCTIONS`. Spark inlines them into queries like built-in functions."""
    _register_functions(spark, PARSER_FUNCTIONS)


def register(version: Version) -> None:
    """Register a version's tables and all functions and views, replacing any previous ones."""
    tables = {table: version.read(table) for table in SQL_TABLES}
    ledger = tables[LEDGER]
    log = tables[LOG]
    log_times = read_log_timestamps(version)
    views = {
        **{table.name: df for table, df in tables.items()},
        "whole_log": log.union(version.read(ARCHIVED_LOG)),
        "products_view": dashboard.products_overview(
            ledger, tables[CATALOG], log_times
        ),
        "worker_totals": dashboard.workers_overview(ledger, log_times),
        "cloud_skips_view": clouds.cloud_skips(
            log, ledger, tables[WORK_CATALOG], lazy=True
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, query in RANKED_VIEWS.items():
        version.spark.sql(query).createOrReplaceTempView(name)
    register_parsers(version.spark)
    _register_functions(version.spark, LOOKUP_FUNCTIONS)


def _register_functions(spark: SparkSession, functions: dict[str, str]) -> None:
    for signature, body in functions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
