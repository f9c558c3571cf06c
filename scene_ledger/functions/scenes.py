"""Parse scene name fields from a catalog URI.

A name such as `S2B_MSIL1C_20230507T112346_N0509_R061_T32VRH_20230507T131133` encodes mission,
level, acquisition time, baseline, orbit, tile and generation time. Directory names can match the
same patterns, so each field is extracted from its last match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scene_ledger.functions.text import (
    ColumnOrName,
    as_column,
    regexp_extract_or_null,
    last_match_pattern,
)

SOURCE_LEVEL = "MSIL1C"

# Regex patterns for scene name fields.
MISSION = r"(S2[A-Z])_MSIL"
LEVEL = r"MSI(L1C|L2A)_"
ACQUIRED = r"MSIL1C_([0-9]{8}T[0-9]{6})"
ACQUIRED_DAY = r"MSIL1C_([0-9]{8})T"
L2A_ACQUIRED = r"MSIL2A_([0-9]{8}T[0-9]{6})"
BASELINE = r"_N([0-9]{4})_"
ORBIT = r"_R([0-9]{3})_"
TILE = r"_T([0-9A-Z]{5})"
SOURCE_NAME = r"(S2[A-Z]_MSIL1C_[0-9]{8}T[0-9]{6}_N[0-9]{4}_R[0-9]{3}_T[0-9A-Z]{5}_[0-9]{8}T[0-9]{6})"

# Compact timestamps are rewritten to ISO format and cast, which rejects invalid values and
# ignores the session time zone. Year 0000 is treated as invalid.
COMPACT_TIME = r"^(?!0000)(....)(..)(..)T(..)(..)(..)"
ISO_TIME = "$1-$2-$3 $4:$5:$6"


def _extract_field(address: ColumnOrName, pattern: str) -> Column:
    return regexp_extract_or_null(address, last_match_pattern(pattern))


def _parse_compact_time(text: Column) -> Column:
    return F.regexp_replace(text, COMPACT_TIME, ISO_TIME).try_cast("timestamp_ntz")


def is_source_scene(address: ColumnOrName) -> Column:
    """Check whether the URI refers to L1C, the level that processors take as input."""
    return as_column(address).contains(SOURCE_LEVEL)


def mission(address: ColumnOrName) -> Column:
    """Extract the satellite identifier, such as `S2B`."""
    return _extract_field(address, MISSION)


def level(address: ColumnOrName) -> Column:
    """Extract the processing level, `L1C` or `L2A`."""
    return _extract_field(address, LEVEL)


def acquired(address: ColumnOrName) -> Column:
    """Parse a source scene's acquisition timestamp; null for other levels or invalid values."""
    return _parse_compact_time(_extract_field(address, ACQUIRED))


def acquired_day(address: ColumnOrName) -> Column:
    """Parse a source scene's acquisition date, even if the time component is invalid."""
    return _parse_compact_time(
        F.concat(_extract_field(address, ACQUIRED_DAY), F.lit("T000000"))
    ).cast("date")


def extract_l2a_time_string(address: ColumnOrName) -> Column:
    """Extract an L2A scene's acquisition time as an unparsed string."""
    return _extract_field(address, L2A_ACQUIRED)


def baseline(address: ColumnOrName) -> Column:
    """Extract the processing baseline: 511 for `N0511`."""
    return _extract_field(address, BASELINE).cast("int")


def orbit(address: ColumnOrName) -> Column:
    """Extract the relative orbit: 61 for `R061`."""
    return _extract_field(address, ORBIT).cast("int")


def tile(address: ColumnOrName) -> Column:
    """Extract the tile name: `32VRH` for `T32VRH`."""
    return _extract_field(address, TILE)


def extract_source_name(address: ColumnOrName) -> Column:
    """Extract the last complete source scene name."""
    return _extract_field(address, SOURCE_NAME)


def all_source_names(address: ColumnOrName) -> Column:
    """Extract all distinct complete source scene names."""
    return F.array_distinct(F.regexp_extract_all(address, F.lit(SOURCE_NAME), 1))
