"""Quality scoring by weak supervision: labeling rules vote or abstain, weighted by accuracy.

The label model follows data programming (Ratner et al., 2016). Rules are independent given the
true quality, and each has one accuracy. Expectation-maximisation estimates the accuracies from rule
agreement alone, so no labels are needed, and one failed rule need not reject a document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import null_to_zero
from skyfurrow.llm.columns import with_struct_fields
from skyfurrow.llm.text_signals import text_signals
from skyfurrow.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting needs one count per vote pattern, and there are at most 3 ** rules patterns.
MAX_RULES = 12

# The prior for every estimate, and its weight as a pseudo-count of documents.
_PRIOR_ACCURACY = 0.7
_PRIOR_WEIGHT = 10
_TOLERANCE = 1e-7


def labeling_rule(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Build a rule that votes `BAD` if ``bad`` holds, else `GOOD` if ``good``, else `ABSTAIN`."""
    return F.when(F.lit(bad), BAD).when(F.lit(good), GOOD).otherwise(ABSTAIN)


def prose_rules() -> dict[str, Column]:
    """Return labeling rules for prose in European languages, using the `text_signals` columns."""
    n_words = F.col("n_words")
    function_word_ratio = F.try_divide("n_function_words", n_words)
    sentence_length = n_words / F.greatest("n_sentence_ends", F.lit(1))
    is_punctuated = F.try_divide("n_sentence_ends", "n_non_letters") >= 0.2
    word_length = F.try_divide("word_chars", n_words)
    non_lower_ratio = F.try_divide(
        F.col("n_capitals") + F.col("n_non_letters"), "word_chars"
    )
    return {
        "length": labeling_rule(bad=n_words < 20),
        "function_words": labeling_rule(
            function_word_ratio >= 0.1, (function_word_ratio < 0.03) & (n_words >= 50)
        ),
        "sentences": labeling_rule(
            sentence_length.between(4, 40) & is_punctuated,
            ~sentence_length.between(2, 100),
        ),
        "plain_letters": labeling_rule(
            non_lower_ratio.between(0.005, 0.12), non_lower_ratio > 0.25
        ),
        "word_length": labeling_rule(bad=~word_length.between(2.5, 12)),
        "symbols": labeling_rule(bad=F.try_divide("n_symbols", n_words) > 0.1),
        "non_letters": labeling_rule(bad=F.try_divide("n_non_letters", n_words) > 0.5),
        "capitals": labeling_rule(bad=F.try_divide("n_capitals", "word_chars") > 0.3),
        "repeated_lines": labeling_rule(
            bad=F.try_divide("n_dup_lines", "n_lines") > 0.3
        ),
        "repeated_runs": labeling_rule(
            bad=F.try_divide("n_repeat_words", n_words) > 0.3
        ),
        "vocabulary": labeling_rule(
            bad=F.col("n_distinct_words") < 2 * F.sqrt(n_words)
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: Mapping[str, float]

    def probability(self, rules: Mapping[str, Column]) -> Column:
        """Return the posterior probability of good quality, or the prior if all rules abstain."""
        evidence = (
            _normalize_vote(rules[name]) * _logit(p)
            for name, p in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(_logit(self.good_share)))))


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add the `text_signals` columns, ``objections`` (failed rules), ``quality`` and ``passed``.

    The model is fitted on all of ``docs``, and a document passes if its posterior is at least
    ``threshold``. Signals are computed once and materialized, without the text column if
    ``keep_text`` is false. ``rules`` defaults to `prose_rules`, which reject null and empty texts.
    A null vote is an abstention. Duplicate rows each count in the fit and get the same result.
    Empty input returns no rows, and the new columns overwrite existing columns with the same names.
    """
    rules = prose_rules() if rules is None else rules
    with_signals = with_struct_fields(docs, text_signals(text_col))
    with_signals = materialize(
        with_signals if keep_text else with_signals.drop(text_col)
    )
    quality = fit_label_model(with_signals, rules).probability(rules)
    failure_exprs = (
        F.when(_normalize_vote(rule) == BAD, name) for name, rule in rules.items()
    )
    failed_rules = F.array_compact(F.array(*failure_exprs))
    return with_signals.withColumns(
        {"objections": failed_rules, "quality": quality, "passed": quality >= threshold}
    )


def fit_label_model(df: DataFrame, rules: Mapping[str, Column]) -> LabelModel:
    """Count each vote pattern across all rows and fit the model to the counts."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(
            f"A label model takes 1 to {MAX_RULES} rules, not {len(rules)}"
        )
    votes = df.select(F.array(*map(_normalize_vote, rules.values())).alias("votes"))
    pattern_counts = sorted(votes.groupBy("votes").count().collect())
    estimates = [_PRIOR_ACCURACY] * (1 + len(rules))
    while True:
        previous = estimates
        estimates = _em_step(pattern_counts, *estimates)
        if math.dist(previous, estimates) < _TOLERANCE:
            return LabelModel(estimates[0], dict(zip(rules, estimates[1:])))


def _em_step(
    pattern_counts: Sequence[tuple[Sequence[int], int]],
    class_prior: float,
    *accuracies: float,
) -> list[float]:
    """Run one EM step, flooring accuracies at 0.5 so that no rule's votes are inverted."""
    weights = [_logit(accuracy) for accuracy in accuracies]
    # Estimate the class prior as the accuracy of an extra rule that always votes GOOD.
    n_correct = [_PRIOR_ACCURACY * _PRIOR_WEIGHT] * (1 + len(weights))
    n_votes = [_PRIOR_WEIGHT] * (1 + len(weights))
    for votes, count in pattern_counts:
        log_odds = _logit(class_prior) + sum(
            v * weight for v, weight in zip(votes, weights)
        )
        p_good = 1 / (1 + math.exp(-log_odds))
        for rule_idx, vote in enumerate([GOOD, *votes]):
            if vote != ABSTAIN:
                n_correct[rule_idx] += count * (p_good if vote == GOOD else 1 - p_good)
                n_votes[rule_idx] += count
    new_prior, *new_accuracies = (
        correct / total for correct, total in zip(n_correct, n_votes)
    )
    return [new_prior, *(max(accuracy, 0.5) for accuracy in new_accuracies)]


def _normalize_vote(rule: Column) -> Column:
    return null_to_zero(F.signum(rule).cast("int"))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
