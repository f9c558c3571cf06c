"""Declared schemas of the input tables. All timestamps are timezone-naive and represent UTC."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Job statuses in dashboard display order, and the supported job actions.
STATUSES = ("running", "canceled", "failed", "finished", "skipped")
FINAL_STATUSES = ("finished", "failed", "skipped")
JOB_ACTIONS = ("process", "update", "delete")

LOG_DATE = "log_date"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    Attributes:
        columns: SQL types by column name.
        key: Primary key columns.
        other_keys: Additional unique keys.
        required: Non-nullable columns.
        allowed: Allowed non-null values for each restricted column.
        sequence: Column whose high-water mark the store tracks, so that values are never reused.
        partition_by: Low-cardinality partition columns.
        day_of: Timestamp column from which the `log_date` partition column is derived.
        block_by: Integer column partitioned into ranges of `block_size`, so that lookups and
            upserts touch only the relevant blocks.
        sort_by: Sort order within each file, which lets lookups skip row groups.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    other_keys: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    sequence: str | None = None
    partition_by: tuple[str, ...] = ()
    day_of: str | None = None
    block_by: str | None = None
    block_size: int = 1 << 20
    sort_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def conform(self, df: DataFrame, fill: bool = False) -> DataFrame:
        """Select and cast columns to match the schema. With `fill`, add missing columns as null."""
        missing_cols = set(self.columns) - set(df.columns) if fill else ()
        return df.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_cols else name} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )

    def is_complete(self) -> Column:
        """Return a condition that is true when all required columns are non-null."""
        return F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in self.required) or "true"
        )

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add `log_date` if the table is partitioned by date."""
        return df.withColumn(LOG_DATE, F.to_date(self.day_of)) if self.day_of else df

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.conform(spark.range(1).select(), fill=True).limit(0)


# The catalog: one row per dataset location.
CATALOG = Table(
    "dataset_location",
    {
        "id": "bigint",
        "dataset_ref": "string",
        "uri_scheme": "string",
        "uri_body": "string",
        "added": "timestamp_ntz",
    },
    key=("id",),
    required=("id",),
    sort_by=("id",),
)

# The subset of the catalog from which jobs are assigned. Rows keep their catalog ids.
WORK_CATALOG = replace(CATALOG, name="work_location", block_by="id")

# A processor has at most one job per scene.
PROCESSOR_SCENE_KEY = ("processor_id", "src_product_id")

# The ledger: the current state of every job. `src_product_id` is a foreign key to the catalog.
LEDGER = Table(
    "process_executions",
    {
        "id": "bigint",
        "processor_id": "bigint",
        "worker_id": "string",
        "action": "string",
        "src_product_id": "bigint",
        "dst_path": "string",
        "status": "string",
        "attempts": "int",
        "start_time": "timestamp_ntz",
        "finished_time": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "err_msg": "string",
    },
    key=("id",),
    other_keys=(PROCESSOR_SCENE_KEY,),
    required=("id", "processor_id", "src_product_id", "status", "updated_at"),
    allowed={"status": STATUSES, "action": JOB_ACTIONS},
    sequence="id",
    block_by="id",
    sort_by=("id",),
)

# Job log messages from workers and the ledger. Ids are assigned in arrival order.
LOG = Table(
    "job_log",
    {"id": "bigint", "job_id": "bigint", "message": "string", "ts": "timestamp_ntz"},
    key=("id",),
    required=("id", "job_id", "message"),
    sequence="id",
    day_of="ts",
    sort_by=("id",),
)

# Job completion reports from workers. A report may be delivered more than once.
REPORTS = Table(
    "job_reports",
    {
        "seq": "bigint",
        "job_id": "bigint",
        "processor_id": "bigint",
        "status": "string",
        "message": "string",
        "dst_path": "string",
        "ts": "timestamp_ntz",
    },
    key=("seq",),
    required=("seq", "ts"),
)

# Worker requests for the next job. A request may be delivered more than once.
REQUESTS = Table(
    "job_requests",
    {
        "request_id": "bigint",
        "action": "string",
        "worker_id": "string",
        "processor_id": "bigint",
        "src_pattern": "string",
        "listing": "string",
        "old_processor_id": "bigint",
        "new_processor_id": "bigint",
        "ts": "timestamp_ntz",
    },
    key=("request_id",),
    required=("request_id", "ts"),
)

# Every indexed dataset, with the product that it belongs to.
DATASETS = Table(
    "datasets",
    {"id": "string", "dataset_type_ref": "bigint", "added": "timestamp_ntz"},
    key=("id",),
    required=("id", "dataset_type_ref"),
)

# Lineage edges from each derived dataset to its source datasets.
LINEAGE = Table(
    "dataset_source",
    {"dataset_ref": "string", "source_dataset_ref": "string"},
    required=("dataset_ref", "source_dataset_ref"),
)

# The catalog browser's cache of each dataset's time and tile.
SPATIAL_CACHE = Table(
    "dataset_spatial",
    {
        "id": "string",
        "dataset_type_ref": "bigint",
        "center_time": "timestamp_ntz",
        "region_code": "string",
    },
    key=("id",),
    required=("id", "dataset_type_ref"),
)

# Small dimension table of products, with their cached extent, related products and cache entries.
PRODUCTS = Table(
    "dataset_type",
    {
        "id": "bigint",
        "name": "string",
        "time_earliest": "timestamp_ntz",
        "time_latest": "timestamp_ntz",
        "footprint": "string",
        "derived_product_refs": "array<bigint>",
        "source_product_refs": "array<bigint>",
        "cache_rows": "array<struct<cache_name:string,entry_key:string>>",
    },
    key=("id",),
    required=("id", "name"),
)

# The entries of the tile file, with their geometry as GeoJSON text.
TILE_GRID = Table(
    "tile_grid",
    {"entry_no": "bigint", "name": "string", "geometry": "string"},
    key=("entry_no",),
    required=("entry_no",),
)

# Flags and constants, stored as JSON text.
SETTINGS = Table(
    "global_settings",
    {"variable_name": "string", "value": "string"},
    key=("variable_name",),
    required=("variable_name", "value"),
)

INPUT_TABLES = (
    CATALOG,
    WORK_CATALOG,
    LEDGER,
    LOG,
    REPORTS,
    REQUESTS,
    DATASETS,
    LINEAGE,
    SPATIAL_CACHE,
    PRODUCTS,
    TILE_GRID,
    SETTINGS,
)
