"""Randomness tests that distinguish generated keys from words, identifiers and paths.

Each token is tested against a uniform distribution over the smallest encoding alphabet that
contains it, and Fisher's method combines the p-values into one statistic measuring structure. For
random keys, the statistic has the same chi-squared distribution at every length. For ordinary
tokens it grows with length, so a low value is strong evidence of randomness only in long tokens.
"""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets of common encodings, smallest first, each split into character classes.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# Assumed increase in the Fisher statistic per character of an ordinary token. Deliberately low:
# camelCase identifiers typically add twice as much, and plain words three times as much.
_STRUCTURE_PER_CHARACTER = 1.0


def find_random_tokens(tokens: Sequence[str], fdr: float) -> list[int]:
    """Return the indices of tokens flagged as random by the Benjamini-Hochberg procedure."""
    p_values = {
        i: p for i, p in enumerate(map(chance_if_ordinary, tokens)) if p is not None
    }
    ranked = sorted(p_values, key=p_values.get)
    significant_ranks = (
        k for k, i in enumerate(ranked, 1) if p_values[i] <= fdr * k / len(ranked)
    )
    return ranked[: max(significant_ranks, default=0)]


def chance_if_ordinary(token: str) -> float | None:
    """Return the probability that an ordinary token of this length looks at least this random.

    Return None if no encoding is inferred, since such a token is not a candidate.
    """
    encoding = infer_encoding(token)
    if encoding is None:
        return None
    p_values = battery(token, ENCODINGS[encoding]).values()
    fisher_statistic = -2 * sum(math.log(max(p, 1e-300)) for p in p_values)
    noncentrality = _STRUCTURE_PER_CHARACTER * len(token)
    return 1 - _chi_squared_tail(fisher_statistic, 2 * len(p_values), noncentrality)


def infer_encoding(token: str) -> str | None:
    """Return the smallest matching encoding if the token uses multiple classes of its alphabet."""
    chars = set(token)
    for name, classes in ENCODINGS.items():
        if chars.issubset("".join(classes)):
            return (
                name
                if sum(not chars.isdisjoint(members) for members in classes) > 1
                else None
            )
    return None


def battery(token: str, classes: Sequence[str]) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis of uniform draws from the alphabet."""
    alphabet = "".join(classes)
    class_by_char = {char: i for i, members in enumerate(classes) for char in members}
    char_ids = [alphabet.index(c) for c in token]
    class_ids = [class_by_char[c] for c in token]
    class_probs = [len(members) / len(alphabet) for members in classes]
    return {
        "character uniformity": _goodness_of_fit_p_value(
            char_ids, [1 / len(alphabet)] * len(alphabet)
        ),
        "class uniformity": _goodness_of_fit_p_value(class_ids, class_probs),
        "runs": _runs_p_value(class_ids, class_probs),
        "serial correlation": _serial_correlation_p_value(char_ids),
    }


def _goodness_of_fit_p_value(samples: Sequence[int], probs: Sequence[float]) -> float:
    n = len(samples)
    statistic = (
        sum(count**2 / (n * probs[value]) for value, count in Counter(samples).items())
        - n
    )
    return _chi_squared_tail(statistic, len(probs) - 1)


def _runs_p_value(class_ids: Sequence[int], class_probs: Sequence[float]) -> float:
    """Test whether the number of class transitions is consistent with independent draws."""
    n_pairs = len(class_ids) - 1
    p_same2, p_same3 = (sum(p**power for p in class_probs) for power in (2, 3))
    variance = n_pairs * p_same2 * (1 - p_same2) + 2 * (n_pairs - 1) * (
        p_same3 - p_same2**2
    )
    transitions = sum(a != b for a, b in pairwise(class_ids))
    return _two_sided_p_value(
        (transitions - n_pairs * (1 - p_same2)) / math.sqrt(variance)
    )


def _serial_correlation_p_value(values: Sequence[int]) -> float:
    n = len(values)
    mean = sum(values) / n
    centred = [value - mean for value in values]
    correlation = sum(a * b for a, b in pairwise(centred)) / sum(c * c for c in centred)
    # The Fisher z-transform keeps highly correlated input, such as "123456", from being underweighted.
    return _two_sided_p_value((math.atanh(correlation) + 1 / n) * math.sqrt(n))


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(statistic: float, dof: int, noncentrality: float = 0.0) -> float:
    """Return the upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    mean = dof + noncentrality
    variance = 2 * (dof + 2 * noncentrality) / (9 * mean**2)
    z = ((max(statistic, 0.0) / mean) ** (1 / 3) - (1 - variance)) / math.sqrt(variance)
    return math.erfc(z / math.sqrt(2)) / 2
