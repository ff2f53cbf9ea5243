"""Language identification by lowest character-model cross-entropy, with outlier rejection."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.llm.batches import (
    make_batch_udf,
    map_batches,
    iter_slices,
    to_struct_array,
)
from skyfurrow.llm.columns import to_valid_utf8, with_struct_fields
from skyfurrow.llm.kneser_ney import (
    SYMBOLS_AT_ONCE,
    CharacterModel,
    SymbolBatch,
    cross_entropies,
    estimate_models,
    symbol_table,
)
from skyfurrow.sources.scratch import materialize, scratch_scope

# Maps each language to its median cross-entropy and the rejection threshold on the excess over it.
Calibration = dict[str, tuple[float, float]]

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_CALIBRATION_FOLDS = 10

# Cross-entropy variance decreases with text length, but levels off beyond this many symbols.
_REFERENCE_LENGTH = 200

# Small samples underestimate the tail, so thresholds have a minimum (in bits per symbol), and
# languages with too few calibration documents get no threshold.
_MIN_REJECTION_THRESHOLD = 1.0
_MIN_CALIBRATION_DOCS = 3

# Texts with excess entropy above this multiple of the upper quartile are treated as mislabelled.
# Even with an exponential tail, fewer than 1 in 100,000 correctly labelled texts would exceed it.
_OUTLIER_FENCE_MULTIPLIER = 16


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with rejection thresholds for the languages that could be calibrated."""

    models: dict[str, CharacterModel]
    calibration: Calibration = field(default_factory=dict)

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score``, ``rejected``, ``cross_entropy`` and ``scored_length``.

        Predicts the language with the lowest cross-entropy over the full text, breaking ties by
        name. The prediction is rejected if its excess entropy is above that language's threshold.
        The score (0 to 1) is the confidence relative to other languages, halved at the threshold.

        Texts that are null or have no letters are `UNDETERMINED`, score 0 and are rejected. If no
        models were trained, other texts are also undetermined, but not rejected. Rows are scored
        independently, including duplicates, and existing columns with the same names are replaced.
        """
        table = symbol_table()
        models = self.models
        calibration = self.calibration
        predict_udf = make_batch_udf(
            docs.sparkSession,
            lambda texts: _predict_languages(
                SymbolBatch(texts, table), models, calibration
            ),
            "lang_pred string, score double, rejected boolean, "
            "cross_entropy double, scored_length bigint",
            SYMBOLS_AT_ONCE,
        )
        return with_struct_fields(docs, predict_udf(to_valid_utf8(text_col)))


def train_identifier(
    docs: DataFrame,
    *,
    false_rejections: float = 0.001,
    max_ngrams: int = 2_000_000,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageIdentifier:
    """Train one language model per label from the n-gram counts of all labelled texts.

    For calibration, 10% of the texts are also scored by models trained without them. Each
    language's threshold rejects at most the fraction ``false_rejections`` of these held-out texts.
    Extreme outliers are excluded first so that label noise does not inflate the threshold. The
    models hold up to ``max_ngrams`` n-grams in total, bounding the broadcast at 32 bytes each.

    Rows with no label or no letters are ignored. Duplicate rows each count, but identical texts
    always fall on the same side of the calibration split.
    """
    labelled = docs.where(F.col(label_col).isNotNull()).select(
        to_valid_utf8(text_col).alias("text"),
        F.col(label_col).cast("string").alias("language"),
        (F.pmod(F.xxhash64(text_col), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
            "calibrates"
        ),
    )
    with scratch_scope():
        counts = materialize(_count_ngrams(labelled))
        if counts.select("language").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"Column {label_col} names over {MAX_LANGUAGES} languages")
        models = estimate_models(counts.drop("count_without"), max_ngrams)
        train_counts = counts.select(
            "language", "gram", F.col("count_without").alias("count")
        ).dropna()
        calibration_identifier = LanguageIdentifier(
            estimate_models(train_counts, max_ngrams)
        )
    held_out = calibration_identifier.identify(labelled.where("calibrates"))
    return LanguageIdentifier(models, _fit_calibration(held_out, false_rejections))


def _predict_languages(
    symbols: SymbolBatch,
    trained_models: dict[str, CharacterModel],
    calibration: Calibration,
) -> pa.Array:
    models = trained_models or {UNDETERMINED: CharacterModel({})}
    entropies = cross_entropies(symbols, list(models.values()))
    best = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    median, threshold = np.array(
        [calibration.get(name, (0, math.inf)) for name in models]
    )[best].T
    outlier_score = (
        np.maximum(_excess_entropy(min_entropy, median, symbols.lengths), 0) / threshold
    )
    margins = (entropies - min_entropy[:, None]) * np.sqrt(symbols.lengths)[:, None]
    score = np.exp2(-(outlier_score**2)) / np.exp2(-margins).sum(axis=1)
    has_no_letters = ~symbols.has_letter
    return to_struct_array(
        lang_pred=pc.if_else(
            has_no_letters, UNDETERMINED, pa.array(list(models)).take(best)
        ),
        score=np.where(has_no_letters | (not trained_models), 0.0, score),
        rejected=has_no_letters | (outlier_score > 1),
        cross_entropy=pa.array(min_entropy, mask=has_no_letters),
        scored_length=symbols.lengths,
    )


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count n-grams per language, both with and without the calibration texts."""
    table = symbol_table()

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.drop_columns("text").to_pandas()
            for (language, is_held_out), row_indices in keys.groupby(
                list(keys)
            ).indices.items():
                for texts in iter_slices(
                    batch["text"].take(row_indices), SYMBOLS_AT_ONCE
                ):
                    for grams, _ in SymbolBatch(texts, table).ngrams():
                        distinct, counts = np.unique(grams, return_counts=True)
                        group = (
                            pa.repeat(k, len(counts))
                            for k in (language, bool(is_held_out))
                        )
                        yield pa.record_batch(
                            [*group, distinct, counts], [*keys, "gram", "count"]
                        )

    schema = "language string, calibrates boolean, gram bigint, count bigint"
    return (
        map_batches(labelled, count_batch_ngrams, schema)
        .groupBy("language", "gram")
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.when(~F.col("calibrates"), F.col("count"))).alias("count_without"),
        )
    )


def _fit_calibration(held_out: DataFrame, false_rejections: float) -> Calibration:
    """Estimate medians and thresholds from a fixed-size histogram of cross-entropy and length."""
    correct_predictions = held_out.where(
        F.col("lang_pred") == F.col("language")
    ).dropna()
    bin_cols = (
        F.round("cross_entropy", 2).alias("entropy"),
        F.pow(F.lit(2), F.round(F.log2("scored_length"))).alias("length"),
    )
    histogram = (
        correct_predictions.groupBy("language", *bin_cols).count().toArrow().to_pandas()
    )
    calibration = {}
    for language, bins in histogram.groupby("language"):
        entropy, length, count = (
            bins[name].to_numpy() for name in ("entropy", "length", "count")
        )
        if count.sum() >= _MIN_CALIBRATION_DOCS:
            median = _weighted_quantile(entropy, count, 0.5)
            excess = _excess_entropy(entropy, median, length)
            fence = max(
                _OUTLIER_FENCE_MULTIPLIER * _weighted_quantile(excess, count, 0.75),
                _MIN_REJECTION_THRESHOLD,
            )
            inliers = excess <= fence
            threshold = _weighted_quantile(
                excess[inliers], count[inliers], 1 - false_rejections
            )
            calibration[language] = median, max(threshold, _MIN_REJECTION_THRESHOLD)
    return calibration


def _excess_entropy(
    entropy: np.ndarray, median: np.ndarray | float, length: np.ndarray
) -> np.ndarray:
    """Return the bits per symbol above the median, scaled down for short texts."""
    return (entropy - median) * np.sqrt(length / (length + _REFERENCE_LENGTH))


def _weighted_quantile(
    values: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    order = np.argsort(values)
    return float(
        values[order][
            np.searchsorted(np.cumsum(counts[order]), quantile * counts.sum())
        ]
    )
