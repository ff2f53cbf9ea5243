"""Word shingling and a lossless prefilter that drops texts that cannot have a near-duplicate."""

import hashlib
import itertools
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.llm.batches import (
    GOLDEN_RATIO_64,
    make_batch_udf,
    to_list_array,
    map_batches,
    counts_to_offsets,
    concat_ranges,
    mix64,
    iter_slices,
    to_struct_array,
    word_hashes,
)
from skyfurrow.llm.columns import with_struct_fields
from skyfurrow.settings import get_shuffle_partitions

_LOWER_CASE_AND_SPACES = bytes.maketrans(
    (string.ascii_uppercase + "\t\n\v\f\r").encode(),
    (string.ascii_lowercase + " " * 5).encode(),
)

# Maximum bytes of text whose shingles a task sorts at once, when bucketing or comparing them.
_TEXT_AT_ONCE = 8 << 20
_BUCKETS_PER_TALLY = 4

# Each bucket gets its own task, up to this many tasks per configured shuffle partition.
_TASKS_PER_PARTITION = 16

# Sentinel that replaces a shingle already known to be shared on the map side.
_KNOWN_SHARED = 0

# Per-text header in a packed row: the text key, its shingle set size and a shingle count.
_SENDER = np.dtype([("text_key", "<i8"), ("size", "<i4"), ("count", "<i4")])
_PARCEL = "bucket int, senders binary, shingles binary"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the set sizes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width``
    words yields one shingle, and a text with no words yields none.
    """
    words, n_words = word_hashes(texts, _LOWER_CASE_AND_SPACES)
    starts = counts_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64 + padded[i : i + len(rolling_hashes)]
        )
    counts = np.maximum(n_words - (width - 1), np.minimum(n_words, 1))
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])

    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], np.diff(np.cumsum(is_first)[offsets])


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its shingle set ``size``, a 128-bit ``set_key`` and its ``shingles``.

    The ``shingles`` array is populated only where ``wanted`` is true, and is empty otherwise.
    """

    def shingle_batch(rows: pa.StructArray) -> pa.Array:
        hashes, sizes = shingle_sets(rows.field("text"), width)
        hash_sets = np.split(hashes, np.cumsum(sizes)[:-1])
        wanted = rows.field("wanted").fill_null(False).to_numpy(zero_copy_only=False)
        return to_struct_array(
            size=sizes,
            set_key=[
                hashlib.blake2b(hash_set, digest_size=16).digest()
                for hash_set in hash_sets
            ],
            shingles=to_list_array(
                hashes[np.repeat(wanted, sizes)].view(np.int64), sizes * wanted
            ),
        )

    result_type = "size bigint, set_key binary, shingles array<bigint>"
    shingle_udf = make_batch_udf(texts.sparkSession, shingle_batch, result_type)
    return with_struct_fields(texts, shingle_udf(F.struct("text", "wanted"))).drop(
        "text", "wanted"
    )


def find_overlapping_texts(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ``text_key`` of each ``text`` that shares at least ``percent`` of its shingles.

    Any other text has only unshared shingles in its prefix, so it has no candidate pairs.
    Shingles are bucketed by the high 32 bits of their hash, and only the low 32 bits are shuffled,
    in packed rows. A collision makes a shingle look shared, so it cannot cause a false negative.
    The shared-shingle counts are also packed and shuffled, once for all duplicates of a text. The
    bucket count scales with the input to keep buckets small, and a task loads one at a time.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(text_bytes / _TEXT_AT_ONCE),
        get_shuffle_partitions(texts.sparkSession),
    )
    n_agg_buckets = math.ceil(n_buckets / _BUCKETS_PER_TALLY)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch, _TEXT_AT_ONCE):
                yield _bucket_shingles(chunk, width, n_buckets)

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for headers, shingles in _unpack_buckets(batches):
            counts = _count_shared_shingles(headers, shingles)
            counts = counts[np.argsort(counts["text_key"] % n_agg_buckets)]
            yield _pack_buckets(
                counts["text_key"] % n_agg_buckets, counts, np.empty(0, np.uint32)
            )

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts, _ in _unpack_buckets(batches):
            yield pa.record_batch([_filter_by_overlap(counts, percent)], ["text_key"])

    # Sort so that a retried task emits identical packed rows.
    sorted_texts = texts.select("text", "text_key").sortWithinPartitions("text_key")
    bucketed = _shuffle_by_bucket(
        map_batches(sorted_texts, emit_shingles, _PARCEL), n_buckets
    )
    partial_counts = _shuffle_by_bucket(
        map_batches(bucketed, count_shared, _PARCEL), n_agg_buckets
    )
    return map_batches(partial_counts, select_candidates, "text_key bigint")


def _shuffle_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition packed rows by bucket, sorting only if partitions hold multiple buckets."""
    n_partitions = min(
        n_buckets, _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    shuffled = df.repartitionById(n_partitions, F.col("bucket") % n_partitions)
    return (
        shuffled
        if n_partitions == n_buckets
        else shuffled.sortWithinPartitions("bucket")
    )


def _bucket_shingles(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> pa.RecordBatch:
    """Shingle the distinct texts in a batch and pack the shingles by bucket."""
    text_keys, first_indices = np.unique(
        batch["text_key"].to_numpy(), return_index=True
    )
    sets = (
        shingle_sets(texts, width)
        for texts in iter_slices(batch["text"].take(first_indices))
    )
    hashes, sizes = map(np.concatenate, zip(*sets))
    order = np.argsort(hashes)
    hashes = hashes[order]
    text_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )
    low_bits = hashes.astype(np.uint32)

    # Two texts prove that a shingle is shared. To avoid skew, replace further occurrences with
    # the sentinel and bucket them by text key.
    excess = 2 + np.flatnonzero(hashes[2:] == hashes[:-2])
    low_bits[excess], bucket[excess] = (
        _KNOWN_SHARED,
        text_keys[text_idx[excess]] % n_buckets,
    )

    composite_keys = bucket * len(sizes) + text_idx
    unique_keys, counts = np.unique(composite_keys, return_counts=True)
    bucket, text_idx = np.divmod(unique_keys, len(sizes))
    headers = np.rec.fromarrays(
        [text_keys[text_idx], sizes[text_idx], counts], dtype=_SENDER
    )
    return _pack_buckets(bucket, headers, low_bits[np.argsort(composite_keys)])


def _count_shared_shingles(headers: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return the texts in a bucket that share shingles with another text, with their shared counts.

    Duplicates of a text can come from multiple tasks; only the one with the highest count is kept.
    """
    order = np.argsort(shingles)
    shingles = shingles[order]
    header_idx = np.repeat(np.arange(len(headers)), headers["count"])[order]
    text_keys = headers["text_key"][header_idx]
    same_as_prev = shingles[1:] == shingles[:-1]
    run_ids = counts_to_offsets(~same_as_prev)[: len(shingles)]
    is_shared_run = np.zeros(len(shingles), bool)
    is_shared_run[run_ids[1:][same_as_prev & (text_keys[1:] != text_keys[:-1])]] = True
    is_shared = is_shared_run[run_ids] | (shingles == _KNOWN_SHARED)
    matched_idx, counts = np.unique(header_idx[is_shared], return_counts=True)
    overlaps = headers[matched_idx]
    overlaps["count"] = counts
    overlaps = overlaps[np.argsort(-counts)]
    return overlaps[np.unique(overlaps["text_key"], return_index=True)[1]]


def _filter_by_overlap(overlaps: np.ndarray, percent: int) -> np.ndarray:
    """Return the text keys whose shared count across buckets reaches ``percent`` of the set size."""
    keys, first_idx, inverse = np.unique(
        overlaps["text_key"], return_index=True, return_inverse=True
    )
    n_shared = np.bincount(inverse, overlaps["count"])
    return keys[100 * n_shared >= float(percent) * overlaps["size"][first_idx]]


def _pack_buckets(
    bucket: np.ndarray, headers: np.ndarray, shingles: np.ndarray
) -> pa.RecordBatch:
    """Serialize headers and their shingles, already sorted by bucket, into one row per bucket."""
    bucket_ids, starts = np.unique(bucket, return_index=True)

    def serialize(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [part.tobytes() for part in np.split(values, offsets)[1:]], pa.binary()
        )

    blobs = serialize(headers, starts), serialize(
        shingles, counts_to_offsets(headers["count"])[starts]
    )
    return pa.record_batch(
        [bucket_ids.astype(np.int32), *blobs], ["bucket", "senders", "shingles"]
    )


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the headers and shingles of each bucket in the output of `_shuffle_by_bucket`."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, bucket_rows in itertools.groupby(rows, lambda row: row["bucket"]):
        headers, shingles = bytearray(), bytearray()
        for row in bucket_rows:
            headers += row["senders"]
            shingles += row["shingles"]
        yield np.frombuffer(headers, _SENDER), np.frombuffer(shingles, np.uint32)
