"""Per-row text statistics used by the quality rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName
from skyfurrow.llm.columns import (
    WORD_PATTERN,
    bind_once,
    index_range,
    text_or_empty,
    extract_words,
)

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as by this be are at from or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur pas au
    el y los se del las por con no una su para es al
""".split()

_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^a-z\x20\x09-\x0D\p{L}\p{M}]",
    "n_sentence_ends": r"[.!?…。！？](?![\p{L}\p{N}.!?#*$%&|<>])",
}


def text_signals(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text, all 0 for null or empty text.

    ``n_words`` and ``word_chars``: words and their total length in code points
    ``n_symbols``: characters in ``#*$%&|<>``
    ``n_capitals``, ``n_non_letters`` (excluding whitespace) and ``n_sentence_ends``
    ``n_lines`` and ``n_dup_lines``: lines containing a word, and those duplicating an earlier one
    ``n_repeat_words``: words covered by any occurrence of a repeated word 8-gram
    ``n_distinct_words`` and ``n_function_words``
    """
    content = text_or_empty(text)

    def build_signals(tokens: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            **{
                name: F.regexp_count(content, F.lit(pattern))
                for name, pattern in _PATTERNS.items()
            },
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_function_words": F.size(
                F.filter(tokens, lambda word: word.isin(FUNCTION_WORDS))
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in signals.items())
        )

    lines_with_words = F.filter(
        F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_words(content),
        lambda tokens: bind_once(
            lines_with_words, lambda lines: build_signals(tokens, lines)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash, and sorted only if the text contains a duplicate.
    """

    def hash_ngrams(hashes: Column) -> Column:
        starts = index_range(F.size(hashes) - (REPEAT_WINDOW - 1))
        return F.transform(
            starts, lambda i: F.xxhash64(F.slice(hashes, i + 1, REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeated(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = bind_once(
            bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            n_covered
        )

    return bind_once(
        bind_once(F.transform(tokens, lambda word: F.xxhash64(word)), hash_ngrams),
        count_repeated,
    )
