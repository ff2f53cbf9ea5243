"""Utilities for running NumPy code on Arrow batches, in slices sized independently of the table."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

# Intermediate arrays use about 50 bytes of memory per byte of a slice.
SLICE_LENGTH = 1 << 18

_ROW_OVERHEAD = 16

# Each task holds several off-heap copies of a batch, so Spark's 64 MB default is too large.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def make_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_length: int = SLICE_LENGTH,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of its input (see `iter_slices`).

    ``func`` and any model it captures are broadcast. Each task deserializes its own copy.
    """
    broadcast_func = spark.sparkContext.broadcast(cloudpickle.dumps(func))

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_func = cloudpickle.loads(broadcast_func.value)
        for batch in _iter_with_memory_release(batches):
            yield from map(task_func, iter_slices(batch, slice_length))

    _set_default_batch_size(spark)
    return F.arrow_udf(apply_to_slices, return_type)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with batches of a few megabytes."""
    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: transform(_iter_with_memory_release(batches)), schema
    )


def _iter_with_memory_release(batches: Iterator[Value]) -> Iterator[Value]:
    """Release unused Arrow and NumPy memory after each batch, since Python workers are reused."""
    for batch in batches:
        yield batch
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size if unset. It is not restored, since plans run lazily."""
    if not spark.conf.get(_BATCH_BYTES_SETTING, None):
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_slices(values: Value, length: int = SLICE_LENGTH) -> Iterator[Value]:
    """Yield slices of about ``length`` string bytes or list items, never splitting a value.

    Structs and record batches are sized by their first column.
    """
    sizing_array = values.column(0) if isinstance(values, pa.RecordBatch) else values
    if pa.types.is_struct(sizing_array.type):
        sizing_array = sizing_array.field(0)
    size_of = (
        pc.list_value_length
        if pa.types.is_list(sizing_array.type)
        else pc.binary_length
    )
    ends = np.cumsum(
        size_of(sizing_array).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    slice_starts = np.flatnonzero(np.diff(ends // length, prepend=-1)).tolist()
    for start, end in zip(slice_starts, [*slice_starts[1:], len(values)]):
        yield values.slice(start, end - start)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def to_list_array(items: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive ``items`` into lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(items)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values from ``starts[i]``, in increments of ``step``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def utf8_bytes(texts: pa.Array, suffix: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Append ``suffix`` to each text and return the concatenated bytes and per-text offsets."""
    joined = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", suffix)
    offsets = counts_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1]), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def word_hashes(
    texts: pa.Array, translation_table: bytes, stem_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and the word count of each text.

    Texts are split on spaces after mapping each byte through ``translation_table``. If
    ``stem_bytes`` is set, only that many leading bytes of each word are hashed.
    """
    raw_bytes, offsets = utf8_bytes(texts, suffix=b" ")
    data = raw_bytes.tobytes().translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)

    # Read words in 8-byte blocks, shifting out any bytes past the end of the word.
    block_view = np.ndarray(len(raw_bytes), "<u8", data, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_starts = concat_ranges(starts, block_counts, step=8)
    remaining_bytes = np.repeat(ends, block_counts) - block_starts
    blocks = block_view[block_starts] << (
        8 * np.maximum(8 - remaining_bytes, 0)
    ).astype(np.uint64)
    block_hashes = mix64(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes = np.add.reduceat(block_hashes, counts_to_offsets(block_counts)[:-1])
    return hashes, np.diff(np.searchsorted(starts, offsets))
