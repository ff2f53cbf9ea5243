"""Explode large ranges and arrays across multiple tasks to avoid skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.settings import get_hot_group_threshold, get_shuffle_partitions

CHUNK_NO = "chunk_no"

_CHUNK_BYTES = 256 << 10


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Requires ``first <= last``. Long ranges are split into subranges, and only those are shuffled.
    """
    spark = df.sparkSession
    step = get_hot_group_threshold(spark)
    ranges = df.withColumns(
        {"_first": first.cast("bigint"), "_last": last.cast("bigint")}
    )
    is_long = F.col("_last") - F.col("_first") >= step
    subranges = (
        ranges.filter(is_long)
        .withColumn("_first", F.explode(F.sequence("_first", "_last", F.lit(step))))
        .withColumn("_last", F.least("_last", F.col("_first") + (step - 1)))
        .repartition(get_shuffle_partitions(spark), *ranges.columns)
    )
    short_ranges = ranges.filter(~is_long).unionByName(subranges)
    return short_ranges.select(
        *df.columns, F.explode(F.sequence("_first", "_last")).alias(output_col)
    )


def chunk_indices(content_col: str) -> Column:
    """Return an array of zero-based chunk indices based on the byte length of ``content_col``."""
    last_index = F.floor(
        F.coalesce(F.octet_length(content_col), F.lit(0)) / _CHUNK_BYTES
    )
    return F.sequence(F.lit(0), last_index.cast("int"))


def split_into_chunks(df: DataFrame, array_col: str, indices_col: str) -> DataFrame:
    """Split ``array_col`` into equal slices, with one row per `CHUNK_NO` in ``indices_col``.

    Repartitioning by chunk number then distributes the lines of a large file across many tasks.
    """
    chunk_size = F.ceil(F.size(array_col) / F.size(indices_col)).cast("int")

    def build_chunk(index: Column) -> Column:
        start = index * chunk_size
        content = F.slice(array_col, start + 1, chunk_size)
        return F.struct(
            index.alias(CHUNK_NO), start.alias("_start"), content.alias("_chunk")
        )

    return df.select("*", F.inline(F.transform(indices_col, build_chunk))).drop(
        array_col, indices_col
    )


def explode_chunks(chunks: DataFrame, position: str, item: str) -> DataFrame:
    """Explode `split_into_chunks` output, with each element's zero-based index in the original array."""
    elements = chunks.select("*", F.posexplode("_chunk").alias(position, item))
    reindexed = elements.withColumn(
        position, F.col("_start").cast("bigint") + F.col(position)
    )
    return reindexed.drop(CHUNK_NO, "_start", "_chunk")
