"""Quarantine for rejected input rows, so that none are silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.text import MICROSECOND_JSON_OPTIONS
from scene_ledger.sources.tables import Table

QUARANTINE = Table(
    "quarantine",
    {"table_name": "string", "content": "string", "reason": "string"},
    key=("table_name", "content"),
    required=("table_name", "content", "reason"),
)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection `reason`."""
    return validated.filter(F.col("reason").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a rejection `reason`."""
    return validated.filter(F.col("reason").isNotNull())


def to_quarantine_rows(table: Table, validated: DataFrame) -> DataFrame:
    """Convert a table's rejected rows to the `QUARANTINE` schema, serializing each as JSON."""
    content = F.to_json(F.struct(*table.columns), MICROSECOND_JSON_OPTIONS).alias(
        "content"
    )
    return filter_rejected(validated).select(
        F.lit(table.name).alias("table_name"), content, "reason"
    )
