"""Column expressions and DataFrame helpers shared by the corpus operators. All run in the JVM."""

import string
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName, column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_COL = "row"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column(text), F.lit(""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty(text))


def extract_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words returned by `extract_words`."""
    return F.size(extract_words(text)).cast("bigint")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def count_leading(
    items: Column, length: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading items that satisfy ``predicate``, by binary search over ``length`` items.

    All matching items must precede all non-matching items.
    """
    steps = F.lit([2**bit for bit in reversed(range(max(length, 1).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(predicate(F.get(items, acc + step - 1)), acc + step).otherwise(
            acc
        )

    return F.aggregate(steps, F.lit(0), advance)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names.

    The struct is expanded by a generator so that later filters and projections do not recompute it.
    """
    aliases = _temp_column_aliases(df.select(struct).schema[0].dataType.names)
    return _restore_column_names(
        df.select("*", F.inline(F.array(struct)).alias(*aliases)), aliases
    )


def pack_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into the `ROW_COL` struct and add ``extra_cols`` alongside it.

    This prevents name collisions between input and intermediate columns.
    """
    aliased_cols = (value.alias(name) for name, value in extra_cols.items())
    return df.select(F.struct("*").alias(ROW_COL), *aliased_cols)


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `pack_columns`, keeping ``result_cols`` in place of any columns with the same names."""
    aliases = _temp_column_aliases(result_cols)
    aliased_cols = (F.col(name).alias(alias) for alias, name in aliases.items())
    return _restore_column_names(df.select(f"{ROW_COL}.*", *aliased_cols), aliases)


def temp_column_name(prefix: str) -> str:
    """Generate a column name with a random suffix to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def _temp_column_aliases(names: Sequence[str]) -> dict[str, str]:
    return {temp_column_name(name): name for name in names}


def _restore_column_names(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    return df.drop(*aliases.values()).withColumnsRenamed(aliases)
