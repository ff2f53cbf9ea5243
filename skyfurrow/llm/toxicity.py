"""Toxicity severity scoring using ordinal regression on bag-of-words features."""

import string
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import null_to_zero
from skyfurrow.llm.batches import (
    make_batch_udf,
    to_list_array,
    to_struct_array,
    word_hashes,
)
from skyfurrow.llm.columns import to_valid_utf8, with_struct_fields
from skyfurrow.llm.ordinal import exceedance_probabilities, fit_cumulative_link
from skyfurrow.sources.scratch import materialize, scratch_scope

MAX_GRADES = 100

_FEATURE_BITS = 31
_STEM_BYTES = 6
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_SEPARATOR_TO_SPACE_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0x20 for byte in range(256)
)

# The G statistic at which a word's strength, which ranges from 0 to 1, equals 0.5.
_EVIDENCE_SCALE = 15.0

# Prior standard deviation of the weight of a word with strength 1.
_MAX_PRIOR_SCALE = 15.0


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending ``grades``, their ``thresholds`` and sorted ``words`` hashes.

    Features are indicators for the vocabulary words in a text, divided by one plus the sum of their
    squared ``strengths``. Two strong words thus score nearly as high as twenty, at any text length.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    words: np.ndarray
    strengths: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the expected ``severity``, the median ``grade``, ``p_toxic`` and ``toxic``.

        A text is toxic if P(grade > 0) exceeds 0.5. Each word counts once, regardless of position.
        Null and empty texts are scored like texts with no vocabulary words. Rows are scored
        independently, including duplicates. Existing columns with the same names are overwritten.
        """
        grades, thresholds, words, strengths, weights = astuple(self)

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, features = _lookup_known_words(texts, words)
            terms = _feature_values(rows, strengths[features]) * weights[features]
            scores = np.bincount(rows, terms, len(texts))
            exceedance_probs = exceedance_probabilities(scores, thresholds)
            grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
            p_toxic = grade_probs @ (grades > 0)
            return to_struct_array(
                severity=grade_probs @ grades,
                grade=grades[(exceedance_probs > 0.5).sum(axis=1)],
                p_toxic=p_toxic,
                toxic=p_toxic > 0.5,
            )

        result_type = "severity double, grade int, p_toxic double, toxic boolean"
        score_udf = make_batch_udf(docs.sparkSession, score_batch, result_type)
        return with_struct_fields(docs, score_udf(to_valid_utf8(text_col)))


def train_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    *,
    max_training_rows: int = 20_000,
    max_words: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SeverityModel:
    """Fit a model to integer ``grade`` labels, with one weight per word shared by all thresholds.

    Training uses at most ``max_training_rows`` labeled documents, sampled by hash. Spark selects the
    ``max_words`` most informative words, and only their occurrences are collected to the driver for
    fitting. Words with weaker evidence are regularized more strongly.

    Labels with a null grade, a null ID or no matching document are ignored. An ID with multiple
    labels takes the highest grade, and examples are deduplicated by text and grade. If the training
    data has only one grade, the model always predicts it; with no data, it always predicts 0.
    """
    labels = grades.select(
        F.col(id_col).alias("id"), F.col("grade").cast("int")
    ).dropna()
    labels = labels.groupBy("id").agg(F.max("grade").alias("grade"))
    sampled_labels = labels.orderBy(F.xxhash64("id")).limit(max_training_rows)
    texts = docs.select(
        F.col(id_col).alias("id"), to_valid_utf8(text_col).alias("text")
    )
    with scratch_scope():
        sample = materialize(
            texts.join(F.broadcast(sampled_labels), "id").drop("id").distinct()
        )
        sample = _limit_sample(sample, max_training_rows)
        grade_counts = dict(sample.groupBy("grade").count().collect())
        grade_levels = np.array(sorted(grade_counts) or [0], np.int32)
        if len(grade_levels) > MAX_GRADES:
            raise ValueError(
                f"At most {MAX_GRADES} grades can be fitted, not {len(grade_levels)}"
            )
        if len(grade_levels) == 1:
            return SeverityModel(grade_levels, *[np.empty(0, np.int64)] * 4)
        words, g_stats = _select_informative_words(sample, grade_counts, max_words)
        matrix = sample.select(
            "grade", _encode_words(sample, words).alias("features")
        ).toArrow()

    encoded = matrix["features"].combine_chunks()
    rows = pc.list_parent_indices(encoded).to_numpy()
    features = encoded.flatten().to_numpy()
    strengths = g_stats**2 / (g_stats**2 + _EVIDENCE_SCALE**2)
    weights, thresholds = fit_cumulative_link(
        rows,
        features,
        _feature_values(rows, strengths[features]),
        np.searchsorted(grade_levels, matrix["grade"].to_numpy()),
        _MAX_PRIOR_SCALE * strengths,
    )
    return SeverityModel(grade_levels, thresholds, words, strengths, weights)


def _feature_values(rows: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.bincount(rows, strengths**2))[rows]


def _limit_sample(sample: DataFrame, max_rows: int) -> DataFrame:
    """Enforce the sample size limit even when many distinct texts share a labeled ID."""
    row_hash = F.xxhash64("text", "grade")
    lowest_hashes = (
        sample.select(row_hash.alias("draw")).orderBy("draw").limit(max_rows)
    )
    return sample.filter(row_hash <= lowest_hashes.agg(F.max("draw")).first()[0])


def _select_informative_words(
    sample: DataFrame, grade_counts: dict[int, int], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words most associated with grades above the lowest, and their G statistics."""
    total = sum(grade_counts.values())
    n_positive = total - grade_counts[min(grade_counts)]
    occurrences = sample.select(
        "grade", F.explode(_encode_words(sample, None)).alias("word")
    )
    n = F.count("*")
    k = F.count_if(F.col("grade") > min(grade_counts))

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            null_to_zero(c * F.log(F.try_divide(c, trials)))
            for c in (hits, trials - hits)
        )

    split_log_likelihood = log_likelihood(k, n) + log_likelihood(
        n_positive - k, total - n
    )
    g_stat = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_positive), F.lit(total))
    )
    word_stats = occurrences.groupBy("word").agg(
        g_stat.alias("evidence"), (k / n).alias("share")
    )
    candidates = word_stats.filter(F.col("share") > n_positive / total)
    table = (
        candidates.orderBy(F.desc("evidence"), "word")
        .limit(limit)
        .toArrow()
        .sort_by("word")
    )
    return table["word"].to_numpy(), table["evidence"].to_numpy()


def _encode_words(sample: DataFrame, vocab: np.ndarray | None) -> Column:
    """Encode each text's distinct words as indices into ``vocab``, or as hashes if it is None."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        rows, ids = (
            _distinct_word_hashes(texts)
            if vocab is None
            else _lookup_known_words(texts, vocab)
        )
        return to_list_array(
            ids.astype(np.int32), np.bincount(rows, minlength=len(texts))
        )

    return make_batch_udf(sample.sparkSession, encode_batch, "array<int>")(
        F.col("text")
    )


def _lookup_known_words(
    texts: pa.Array, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, words = _distinct_word_hashes(texts)
    indices = pc.index_in(words, pa.array(vocab, pa.int64())).fill_null(-1).to_numpy()
    return rows[indices >= 0], indices[indices >= 0]


def _distinct_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, hash) pairs for each text's words and word stems.

    Words are case-insensitive runs of letters and digits. Stems give inflections a shared feature.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )

    def pack_pairs(stem_bytes: int | None) -> np.ndarray:
        hashes, counts = word_hashes(normalized, _SEPARATOR_TO_SPACE_TABLE, stem_bytes)
        words = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
        return np.repeat(np.arange(len(texts)), counts) << _FEATURE_BITS | words

    pairs = np.sort(np.concatenate([pack_pairs(None), pack_pairs(_STEM_BYTES)]))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << _FEATURE_BITS)
