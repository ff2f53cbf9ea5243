"""Bottom-k sketches, which approximate a text's shingle set by its k smallest hashes.

Resemblance and containment follow Broder (1997); the distinct count follows Beyer et al. (2007).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName, column
from skyfurrow.llm.columns import (
    ROW_COL,
    bind_once,
    index_range,
    unpack_columns,
    with_struct_fields,
    extract_words,
)

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


@dataclass(frozen=True)
class BottomK:
    """Sketches of at most ``k`` hashes of ``width``-word shingles, as ascending arrays of longs.

    Case and whitespace differences are ignored. A text with fewer than ``width`` words forms one
    shingle, and a text that is null or has no words gives an empty sketch. A sketch with fewer than
    ``k`` hashes contains the full set, so estimates between such sketches are exact. Otherwise the
    standard error is about ``1 / sqrt(k)`` or less. Estimates from a null sketch are null.
    """

    k: int = 128
    width: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.width < 1:
            raise ValueError(
                "A sketch needs at least two hashes, and a shingle one word"
            )

    def fingerprint(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the ``sketch`` and estimated ``distinct_shingles`` of each row's full text.

        Existing columns with those names are replaced. Empty input gives empty output.
        """
        sketched = with_struct_fields(
            docs, F.struct(self.sketch(text_col).alias("sketch"))
        )
        return sketched.withColumn("distinct_shingles", self.distinct_count("sketch"))

    def sketch(self, text: ColumnOrName) -> Column:
        """Compute the bottom-k sketch of a text."""

        def hash_shingles(tokens: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                shingle = F.slice(tokens, start + 1, self.width)
                return F.shiftrightunsigned(F.xxhash64(shingle), 1)

            count = F.greatest(
                F.size(tokens) - (self.width - 1), F.least(F.size(tokens), F.lit(1))
            )
            return F.transform(index_range(count), hash_shingle_at)

        return self._smallest(bind_once(extract_words(F.lower(text)), hash_shingles))

    def merge(self, *sketches: ColumnOrName) -> Column:
        """Merge sketches into the sketch of the union of their sets.

        Merging chunks of a text that overlap by ``width - 1`` words gives the full text's sketch.
        """
        return self._smallest(F.concat(*sketches))

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Return one row per group, with its keys and merged ``sketch``.

        Null is a valid grouping key, and null sketches are treated as empty. Each task emits only
        its k smallest hashes per group, so groups can be arbitrarily large.
        """
        hashes = df.select(
            F.struct(*keys).alias(ROW_COL), F.explode_outer(sketch_col).alias("hash")
        )
        rank = F.row_number().over(
            Window.partitionBy(ROW_COL).orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct().withColumn("place", rank).filter(F.col("place") <= self.k)
        )
        merged = bottom_k.groupBy(ROW_COL).agg(
            F.sort_array(F.collect_list("hash")).alias("sketch")
        )
        return unpack_columns(merged, "sketch")

    def distinct_count(self, sketch: ColumnOrName) -> Column:
        """Estimate the number of distinct shingles."""
        sample_rate = F.try_element_at(sketch, F.lit(self.k)) / float(_MAX_HASH)
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), sample_rate), F.array_size(sketch)
        )

    def resemblance(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity of two sets, defined as 1 if both are empty."""
        union = F.array_union(left, right)
        return self._share_in_both(union, left, right)

    def containment(self, query: ColumnOrName, reference: ColumnOrName) -> Column:
        """Estimate the fraction of ``query`` contained in ``reference``; 1 if ``query`` is empty.

        Returns null if ``reference`` is so much larger that no ``query`` hash is in its range.
        """
        return self._share_in_both(column(query), query, reference)

    def _share_in_both(
        self, hashes: Column, left: ColumnOrName, right: ColumnOrName
    ) -> Column:
        """Estimate the fraction of ``hashes`` present in both sets.

        Only the hash range covered by both sketches is compared, which gives a uniform sample.
        """
        kth_hashes = (
            F.try_element_at(sketch, F.lit(self.k)) for sketch in (left, right)
        )
        sample_size = bind_once(
            F.least(*kth_hashes, F.lit(_MAX_HASH)),
            lambda threshold: F.array_size(
                F.filter(hashes, lambda value: value <= threshold)
            ),
        )
        intersection_size = F.array_size(F.array_intersect(left, right))
        is_empty = (F.array_size(hashes) == 0) & intersection_size.isNotNull()
        return F.when(is_empty, 1.0).otherwise(
            F.try_divide(intersection_size, sample_size)
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)


def to_hex(sketch: ColumnOrName) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    digits = F.transform(sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0"))
    return F.lower(F.array_join(digits, ""))


def from_hex(text: ColumnOrName) -> Column:
    """Parse a sketch serialized by `to_hex`."""
    digits = F.regexp_extract_all(text, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(digits, lambda value: F.conv(value, 16, 10).cast("bigint"))
