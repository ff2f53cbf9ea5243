"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Characters are hashed to 15-bit symbols, and each n-gram is bit-packed with its last symbol in the
lowest bits. A shift then gives its context and a mask gives its suffixes, in both Spark and NumPy.
"""

import functools
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfurrow.llm.batches import utf8_bytes
from skyfurrow.sources.scratch import materialize, scratch_scope

ORDER = 4

# Within a window of this many symbols, each distinct n-gram is counted or scored only once.
SYMBOLS_AT_ONCE = 1 << 20

_BITS = 15
_SYMBOLS = 1 << _BITS
_GAP = 0
_IS_LETTER = _SYMBOLS
_USUAL_DISCOUNT = 0.75


@functools.cache
def symbol_table() -> np.ndarray:
    """Map code points to symbols, flagging letters. All but letters and marks are separators."""
    table = np.full(sys.maxunicode + 1, _GAP, np.uint16)
    for code_point in range(len(table)):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            symbol = 1 + ord(chr(code_point).lower()[0]) % (_SYMBOLS - 1)
            table[code_point] = symbol + _IS_LETTER * (category == "L")
    return table


class SymbolBatch:
    """A batch of texts as lowercase symbols, with separators after each word collapsed into one."""

    def __init__(self, texts: pa.Array, table: np.ndarray) -> None:
        code_points = (
            utf8_bytes(texts, suffix=b" ")[0].tobytes().decode().encode("utf-32-le")
        )
        symbols = table[np.frombuffer(code_points, np.uint32)]
        sizes = pc.utf8_length(texts).to_numpy() + 1
        text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        keep_mask = symbols != _GAP
        keep_mask[1:] |= symbols[:-1] != _GAP
        self._symbols = symbols[keep_mask] & (_SYMBOLS - 1)
        self._owner = text_ids[keep_mask]
        self.lengths = np.bincount(self._owner, minlength=len(texts))
        self.has_letter = (
            np.bincount(text_ids[symbols >= _IS_LETTER], minlength=len(texts)) > 0
        )

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram ending at each symbol and its text index, in windows of bounded size."""
        for start in range(0, len(self._symbols), SYMBOLS_AT_ONCE):
            overlap = min(start, ORDER - 1)
            window = slice(start - overlap, start + SYMBOLS_AT_ONCE)
            symbols = self._symbols[window]
            text_ids = self._owner[window]
            grams = symbols.astype(np.int64)
            for lag in range(1, ORDER):
                lagged_symbols = symbols[:-lag] * (text_ids[:-lag] == text_ids[lag:])
                grams[lag:] |= lagged_symbols.astype(np.int64) << (_BITS * lag)
            yield grams[overlap:], text_ids[overlap:]


@dataclass(frozen=True)
class Level:
    """The n-grams and contexts of one order, stored as sorted hashes with parallel value arrays."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, discounted: np.ndarray) -> "Level":
        """Build a level, using the mass removed by discounting and pruning as backoff weights."""
        sort_indices = np.argsort(grams)
        contexts, starts = np.unique(grams[sort_indices] >> _BITS, return_index=True)
        backoff_weights = 1 - np.add.reduceat(discounted[sort_indices], starts)
        return cls(
            grams[sort_indices], discounted[sort_indices], contexts, backoff_weights
        )


@dataclass(frozen=True)
class CharacterModel:
    """A model of one language, with a `Level` for each available n-gram order."""

    levels: dict[int, Level]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
        probability = np.full(len(grams), 1 / _SYMBOLS)
        for length, level in sorted(self.levels.items()):
            suffixes = grams & ((1 << _BITS * length) - 1)
            probability *= _lookup_sorted(
                level.contexts, level.left_over, suffixes >> _BITS, missing=1.0
            )
            probability += _lookup_sorted(
                level.grams, level.discounted, suffixes, missing=0.0
            )
        return -np.log2(probability)


def cross_entropies(symbols: SymbolBatch, models: list[CharacterModel]) -> np.ndarray:
    """Return cross-entropies in bits per symbol, with one row per text and one column per model."""
    totals = np.zeros((len(symbols.lengths), len(models)))
    for grams, text_ids in symbols.ngrams():
        gram_dict = pc.dictionary_encode(grams)
        distinct, inverse = np.unique(
            gram_dict.dictionary.to_numpy(), return_inverse=True
        )
        indices = inverse[gram_dict.indices.to_numpy()]
        starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        for i, model in enumerate(models):
            totals[text_ids[starts], i] += np.add.reduceat(
                model.bits(distinct)[indices], starts
            )
    return totals / np.maximum(symbols.lengths, 1)[:, None]


def estimate_models(counts: DataFrame, max_ngrams: int) -> dict[str, CharacterModel]:
    """Estimate a model per language from one ``count`` row per ``language`` and ``gram``.

    Spark computes continuation counts, context totals and discounts from all rows. The rarest
    n-grams are then pruned if needed, so at most ``max_ngrams`` are collected to the driver.
    """
    level_keys = ["language", "length"]
    exploded = counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1)))
    )
    extensions = exploded.select(
        *level_keys, _ngram_suffix(F.col("length") + 1)
    ).distinct()
    continuations = extensions.groupBy(
        *level_keys, _ngram_suffix(F.col("length"))
    ).count()
    grams = counts.withColumn("length", F.lit(ORDER)).unionByName(continuations)
    # Window partitions are bounded: a context has at most one row per symbol.
    context_window = Window.partitionBy(*level_keys, F.shiftright("gram", _BITS))
    with scratch_scope():
        grams = materialize(
            grams.withColumn("total", F.sum("count").over(context_window))
        )
        params = _discounts_and_prune_thresholds(grams, max_ngrams)
        if params is None:
            return {}
        retained = grams.join(F.broadcast(params), level_keys).where(
            F.col("count") > F.col("floor")
        )
        discounted = ((F.col("count") - F.col("discount")) / F.col("total")).alias(
            "discounted"
        )
        table = retained.select(*level_keys, "gram", discounted).toArrow()
    levels = defaultdict(dict)
    grams_pdf = table.to_pandas(strings_to_categorical=True)
    for (language, length), group in grams_pdf.groupby(level_keys, observed=True):
        levels[language][int(length)] = Level.of(
            group.gram.to_numpy(), group.discounted.to_numpy()
        )
    return {language: CharacterModel(levels[language]) for language in sorted(levels)}


def _discounts_and_prune_thresholds(
    grams: DataFrame, max_ngrams: int
) -> DataFrame | None:
    """Compute each level's discount and the highest count to prune to fit its n-gram quota."""
    count_bucket = F.pow(F.lit(2), F.ceil(F.log2("count"))).cast("bigint")
    histograms = defaultdict(dict)
    bucket_sizes = grams.groupBy("language", "length", count_bucket).count()
    for language, length, upper_bound, n in bucket_sizes.collect():
        histograms[language, length][upper_bound] = n
    params, remaining_budget = [], max_ngrams
    # Process the smallest levels first so that their unused quota goes to larger levels.
    for level, histogram in sorted(
        histograms.items(), key=lambda h: (sum(h[1].values()), h[0])
    ):
        n1, n2 = histogram.get(1, 0), histogram.get(2, 0)
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else _USUAL_DISCOUNT
        quota = remaining_budget // (len(histograms) - len(params))
        threshold = 0
        while sum(histogram.values()) > quota:
            threshold = min(histogram)
            del histogram[threshold]
        remaining_budget -= sum(histogram.values())
        params.append(
            dict(zip(("language", "length"), level), discount=discount, floor=threshold)
        )
    return (
        grams.sparkSession.createDataFrame(pa.Table.from_pylist(params))
        if params
        else None
    )


def _ngram_suffix(length: Column) -> Column:
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), length * _BITS) - 1
    return F.col("gram").bitwiseAND(mask).alias("gram")


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, missing: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], missing)
