"""Document keys and helpers for joining annotations back to documents.

Operators take a DataFrame with an integer `doc_id` and a string `text`, and follow these rules:

- A null text is treated as an empty string. Texts are never truncated.
- A document is identified by its id and text. Rows equal in both are one document, not duplicates,
  and all get the same result. Rows that share only the id are distinct documents, ordered
  deterministically.
- Documents with a null id sort last.
- Other columns pass through, unless a result column of the same name overwrites them.
- An empty input produces an empty result with the usual schema.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.llm.checkpoints import checkpoint

KEY = ("id", "tie")
KEY_SCHEMA = "id long, tie int"

_ID_UPPER_BOUND = 1 << 62


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Return the non-null `KEY` columns that identify and order documents."""
    text = text_or_empty(text_column)
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text), 2) + _ID_UPPER_BOUND
    doc_id = F.coalesce(F.col(id_column).cast("long"), surrogate_id)
    return [doc_id.alias("id"), F.hash(text).alias("tie")]


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    output_column: str,
    key: list[Column] | None = None,
) -> DataFrame:
    """Left join `annotations` (one row per `KEY`) as a struct column, null where unmatched.

    The annotations are checkpointed first. Spark then knows when they are small enough to broadcast,
    which avoids shuffling the documents, and can otherwise split a join skewed by duplicate rows.
    """
    annotations = checkpoint(annotations)
    left_keys = [temp_column_name() for _ in KEY]
    right_keys = [temp_column_name() for _ in KEY]
    values = F.struct(*(column for column in annotations.columns if column not in KEY))
    keyed = docs.drop(output_column).withColumns(
        dict(zip(left_keys, key or document_key()))
    )
    join_condition = [
        F.col(left) == F.col(right) for left, right in zip(left_keys, right_keys)
    ]
    joined = keyed.join(
        annotations.select(*KEY, values).toDF(*right_keys, output_column),
        join_condition,
        "left",
    )
    return joined.drop(*left_keys, *right_keys)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_column = temp_column_name()
    packed = df.withColumn(temp_column, struct)
    fields = packed.schema[temp_column].dataType.names
    return packed.drop(*fields).select("*", f"{temp_column}.*").drop(temp_column)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text and, if `n_chars` exists, update it for rows whose text changed."""
    # Inside a lambda, Spark may resolve `text` to the new column in the same projection.
    temp_column = temp_column_name()
    new_text = F.col(temp_column)
    updates = {"text": new_text}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(new_text != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return docs.withColumn(temp_column, text).withColumns(updates).drop(temp_column)
