"""URIs, paths and names of scenes and outputs, as used by workers and the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scene_ledger.functions.text import (
    ColumnOrName,
    as_column,
    regexp_extract_or_null,
    last_segment,
    null_if_blank,
    strip_suffix,
)

# Suffixes of the metadata files referenced by the catalog, and of the sibling product directory.
METADATA_SUFFIX = ".stac.json"
ITEM_METADATA_SUFFIX = ".stac_item.json"
PRODUCT_SUFFIX = ".SAFE"

_LAST_SCENE_SEGMENT = r"(?s)^(?:.*/)?([^/]*MSIL1C_[^/]*)"
_S3_URI = r"(?s)^s3://([^/]*)/?(.*)"


def location_uri(scheme: ColumnOrName, body: ColumnOrName) -> Column:
    """Build the full URI of a catalog row."""
    return F.concat(scheme, F.lit(":"), body)


def source_path(scheme: ColumnOrName, body: ColumnOrName) -> Column:
    """Build the scene URI shown on the dashboard."""
    return location_uri(
        scheme, F.replace(body, F.lit(METADATA_SUFFIX), F.lit(PRODUCT_SUFFIX))
    )


def product_uri(body: ColumnOrName) -> Column:
    """Build the URI of the directory that a worker downloads a scene from."""
    stem = strip_suffix(body, METADATA_SUFFIX, ITEM_METADATA_SUFFIX)
    return F.concat(F.lit("s3:"), stem, F.lit(PRODUCT_SUFFIX))


def product_name(body: ColumnOrName) -> Column:
    """Extract the product name used as the title of a job's log page."""
    return strip_suffix(last_segment(body), METADATA_SUFFIX)


def product_label(path: ColumnOrName) -> Column:
    """Extract the source scene name from a path, falling back to the full path."""
    return F.coalesce(
        F.replace(
            regexp_extract_or_null(path, _LAST_SCENE_SEGMENT), F.lit(PRODUCT_SUFFIX)
        ),
        path,
    )


def overview_path(output: ColumnOrName) -> Column:
    """Build the overview image path for an output directory; null if there is no output."""
    return F.concat(null_if_blank(output), F.lit("/overview.jpg"))


def quicklook_path(l2a_body: ColumnOrName) -> Column:
    """Build the path to the quicklook in the original product of a cloud-optimized L2A scene."""
    original_body = F.replace(F.substring_index(l2a_body, ".COG", 1), F.lit("-cog-01"))
    product_dir = F.concat(F.lit("s3:"), original_body)
    name = F.replace(last_segment(product_dir), F.lit(PRODUCT_SUFFIX))
    return F.concat(product_dir, F.lit("/"), name, F.lit("-ql.jpg"))


def is_s3(uri: ColumnOrName) -> Column:
    """Check whether the URI uses the `s3://` scheme."""
    return as_column(uri).startswith("s3://")


def s3_bucket(uri: ColumnOrName) -> Column:
    """Extract the bucket from an S3 URI; null for other URIs."""
    return F.when(is_s3(uri), F.regexp_extract(uri, _S3_URI, 1))


def s3_key(uri: ColumnOrName) -> Column:
    """Extract the object key from an S3 URI; null for other URIs."""
    return F.when(is_s3(uri), F.regexp_extract(uri, _S3_URI, 2))


def qualified_bucket(bucket: ColumnOrName, tenant: str) -> Column:
    """Qualify a bucket name for multi-tenant object storage: `tenant:bucket`."""
    bucket = as_column(bucket)
    return F.when(bucket.contains(tenant), bucket).otherwise(
        F.concat(F.lit(f"{tenant}:"), bucket)
    )
