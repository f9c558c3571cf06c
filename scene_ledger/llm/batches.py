"""Run Python functions over Arrow batches with bounded memory per task."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20
OUTPUT_ROWS = 1 << 15

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Parquet reader and Arrow batches for jobs that run inside this context.

    Spark's default batches hold thousands of texts. Each is copied several times into off-heap
    buffers that outlive the task. Sizes already set on the session are not overridden.
    """
    unset_keys = [key for key in _SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(_SMALL_BATCH_CONF[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def iter_slices(values, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Split an Arrow array or batch into slices of at most `max_bytes`, or one oversized row."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from iter_slices(values.slice(0, len(values) // 2), max_bytes)
        yield from iter_slices(values.slice(len(values) // 2), max_bytes)
    elif len(values):
        yield values


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples of Python values."""
    for batch in batches:
        for batch_slice in iter_slices(batch):
            yield from zip(*(column.to_pylist() for column in batch_slice.columns))


def iter_chunks(
    values: Iterable, size_func: Callable[..., int], min_size: int
) -> Iterator[list]:
    """Group values into lists, yielding each at a total size of `min_size` or at end of input."""
    chunk, size = [], 0
    for value in values:
        chunk.append(value)
        size += size_func(value)
        if size >= min_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def release_freed_memory() -> None:
    """Release this process's freed memory to the operating system.

    Python workers outlive their tasks, and both Arrow and the C allocator retain freed memory for
    reuse. A worker would otherwise stay at its peak memory usage through all later jobs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def apply_row_udf(func: Callable, return_type: str, *inputs: Column) -> Column:
    """Apply `func` to each row's inputs as an Arrow UDF with the SQL type `return_type`."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        results = [
            pa.array([func(*row) for row in iter_rows([batch_slice])], arrow_type)
            for batch_slice in iter_slices(batch)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)(*inputs)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema: str,
    row_bytes: int = 1,
) -> DataFrame:
    """Apply `func` to the rows of each partition.

    `func` yields chunks of rows in columnar form. The first column must be a list or array;
    any other may also be a numeric scalar, which is repeated for every row in the chunk.
    For wide rows, pass their size as `row_bytes` to keep each batch near `SLICE_BYTES`.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    batch_rows = min(OUTPUT_ROWS, SLICE_BYTES // row_bytes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in iter_chunks(
            func(iter_rows(batches)), lambda chunk: len(chunk[0]) + 1, batch_rows
        ):
            yield _to_record_batch(chunks, arrow_schema)

    return df.mapInArrow(apply, schema)


def _to_record_batch(chunks: list[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    row_counts = [len(chunk[0]) for chunk in chunks]

    def concat_column(parts: Sequence):
        if isinstance(parts[0], np.ndarray):
            return np.concatenate(parts)
        if isinstance(parts[0], list):
            return [value for part in parts for value in part]
        return np.repeat(parts, row_counts)

    columns = [
        pa.array(concat_column(parts), field.type)
        for parts, field in zip(zip(*chunks), schema)
    ]
    return pa.record_batch(columns, schema=schema)
