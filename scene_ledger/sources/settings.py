"""Typed access to the JSON values of the settings table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.functions.text import strip_quotes

POWER = "power"
WANTED_SCENES = "wanted_scenes"
PROCESSORS = "processors"

# Schema of a processor registry entry.
REGISTRY_FIELDS = {
    "id": "bigint",
    "processor_name": "string",
    "source_product_name": "string",
    "target_product_name": "string",
    "sensor_name": "string",
    "baseline": "string",
    "priority": "int",
    "parameters": "map<string,double>",
    "required_bands": "array<string>",
    "retry_limit": "int",
    "error_handling_policy": "string",
    "output_format": "string",
    "output_bucket": "string",
    "description": "string",
    "processor_version": "string",
    "l2a_schema_version": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "enabled": "boolean",
}

# For each scalar SQL type, a regex matching the variant types that may be cast to it.
_JSON_KINDS = {
    "string": "^STRING",
    "timestamp_ntz": "^STRING",
    "boolean": "^BOOLEAN",
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def get_setting(settings: DataFrame, name: str) -> DataFrame:
    """Return the settings row with exactly this name, if any."""
    return settings.filter(F.col("variable_name") == name)


def power_is_on(settings: DataFrame) -> bool:
    """Return whether new scenes may be assigned. A missing `power` setting is treated as off."""
    return (
        not get_setting(settings, POWER).filter(strip_quotes("value") == "on").isEmpty()
    )


def describe_settings(settings: DataFrame) -> DataFrame:
    """Return the settings for the control page, with `claims_open` derived from `power`."""
    return settings.select(
        "variable_name",
        "value",
        strip_quotes("value").alias("plain_value"),
        F.lit(power_is_on(settings)).alias("claims_open"),
    )


def wanted_scenes(settings: DataFrame) -> DataFrame:
    """Return the distinct scene names to include in the working catalog, as column `name`."""
    return (
        get_setting(settings, WANTED_SCENES)
        .select(F.explode(_parse_json_array()).alias("element"))
        .filter(F.schema_of_variant("element") == "STRING")
        .select(F.col("element").cast("string").alias("name"))
        .distinct()
    )


def registry_entries(settings: DataFrame) -> DataFrame:
    """Parse the registry entries with an integer id into typed rows with their array `position`.

    A value of the wrong type becomes null without affecting other values.
    """
    fields = (
        _cast_variant(
            F.try_variant_get("entry", f"$.{name}", "variant"), sql_type
        ).alias(name)
        for name, sql_type in REGISTRY_FIELDS.items()
    )
    entries = get_setting(settings, PROCESSORS).select(
        F.posexplode(_parse_json_array())
    )
    return (
        entries.toDF("position", "entry")
        .select("position", *fields)
        .dropna(subset="id")
    )


def processors(settings: DataFrame) -> DataFrame:
    """Return the processor registry deduplicated by id, keeping the first entry."""
    first_position = F.min("position").over(Window.partitionBy("id"))
    entries = registry_entries(settings).withColumn("first", first_position)
    return entries.filter(F.col("position") == F.col("first")).select(*REGISTRY_FIELDS)


def enabled_processor_ids(settings: DataFrame) -> list[int]:
    """Return the ids with an enabled entry. Safe to collect, as they come from a single setting."""
    return sorted(
        registry_entries(settings).filter("enabled").agg(F.collect_set("id")).first()[0]
    )


def _parse_json_array() -> Column:
    return F.try_variant_get(F.try_parse_json("value"), "$", "array<variant>")


def _cast_variant(value: Column, sql_type: str) -> Column:
    if sql_type == "array<string>":
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(elements, lambda element: _cast_variant(element, "string"))
    if sql_type == "map<string,double>":
        entries = F.try_variant_get(value, "$", "map<string,variant>")
        return F.transform_values(
            entries, lambda _, entry: _cast_variant(entry, "double")
        )
    is_compatible = F.schema_of_variant(value).rlike(_JSON_KINDS[sql_type])
    return F.when(is_compatible, F.try_variant_get(value, "$", sql_type))
