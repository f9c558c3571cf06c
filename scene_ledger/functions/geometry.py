"""Bounding boxes of GeoJSON geometries."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from scene_ledger.functions.text import ColumnOrName

# The GeoJSON geometry types that have coordinates (RFC 7946).
GEOMETRY_TYPES = (
    "Point",
    "MultiPoint",
    "LineString",
    "MultiLineString",
    "Polygon",
    "MultiPolygon",
)

# Nested values declared as strings are returned as raw JSON.
_GEOMETRY_SCHEMA = "type string, coordinates string, geometries string"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MEMBER_COORDINATES = r'"coordinates"\s*:\s*(\[[^"{}]*)'
_POSITION = r"\[\s*(-?[0-9][0-9.Ee+-]*)\s*,\s*(-?[0-9][0-9.Ee+-]*)"


class Box(NamedTuple):
    """A bounding box in longitude (x) and latitude (y)."""

    min_x: float
    min_y: float
    max_x: float
    max_y: float


def extract_coordinates(geometry: ColumnOrName) -> Column:
    """Extract a geometry's coordinate arrays as text, including GeometryCollection members."""
    parsed = F.from_json(geometry, _GEOMETRY_SCHEMA, _STRICT_JSON)
    member_coords = F.regexp_extract_all(
        parsed["geometries"], F.lit(_MEMBER_COORDINATES), 1
    )
    coords = F.when(parsed["type"].isin(*GEOMETRY_TYPES), parsed["coordinates"])
    return coords.when(
        parsed["type"] == "GeometryCollection", F.array_join(member_coords, "")
    )


def bounds(coordinate_text: ColumnOrName) -> dict[str, Column]:
    """Compute the `Box` fields from `extract_coordinates` output; null if it has no positions."""
    xs, ys = (
        F.regexp_extract_all(coordinate_text, F.lit(_POSITION), axis).try_cast(
            "array<double>"
        )
        for axis in (1, 2)
    )
    return {
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }
