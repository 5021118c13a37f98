"""Helpers that limit memory usage and initialisation overhead in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))


def release_freed_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` bounds of consecutive slices totalling about ``limit`` each.

    A slice may exceed ``limit``, but by less than the size of its last item.
    """
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about a megabyte of data in ``column``."""
    for batch in batches:
        for start, end in slice_bounds(byte_lengths(batch[column])):
            yield batch[start:end]
    release_freed_memory()


def make_sliced_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on slices with about a megabyte in the first column."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        bounds = slice_bounds(byte_lengths(columns[0]))
        results = [
            func(*[column[start:end] for column in columns]) for start, end in bounds
        ]
        release_freed_memory()
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(apply_to_slices, from_arrow_type(return_type))


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that lazily calls ``factory`` and caches the result across a worker's tasks."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def split_bytes(data: bytes | np.ndarray | pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def concat_binary_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate binary values between consecutive ``group_offsets``. The array must be unsliced."""
    return split_bytes(
        values.buffers()[2] or b"", offsets(byte_lengths(values))[group_offsets]
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
