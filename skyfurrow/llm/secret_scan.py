"""Secret detection using regexes for known formats and randomness tests for unknown ones."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName
from skyfurrow.llm.batches import make_batch_udf, to_struct_array
from skyfurrow.llm.columns import (
    pack_columns,
    to_valid_utf8,
    unpack_columns,
    with_struct_fields,
)
from skyfurrow.llm.randomness import find_random_tokens

Span = tuple[str, int, int]

RANDOM_KIND = "random"
MIN_TOKEN_LENGTH = 20

# Maps each known kind to (regex whose capture group is the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_TOKEN_PATTERN = f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"

# Words in a path or identifier can mask an embedded key, so token parts are also tested.
_TOKEN_PART_PATTERN = f"[A-Za-z0-9]{{{MIN_TOKEN_LENGTH},}}"

# Prefilter: every secret is an assigned value or within a long token, so other texts are skipped.
_CANDIDATE_PATTERN = f"{SECRET_PATTERNS['assign'][0]}|{_TOKEN_PATTERN}"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def scan_secrets(
    docs: DataFrame,
    *,
    text_col: str = "text",
    fdr: float = 0.01,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the (``kind``, ``start``, ``end``) of every secret in the text.

    Each regex in `SECRET_PATTERNS` is matched left to right without overlap, and matches below the
    minimum length are then dropped. Long tokens and their long separator-delimited parts also go
    through the `randomness` tests, with ``fdr`` as the per-document false discovery rate. Those
    flagged are reported as `RANDOM_KIND` unless another span covers them. An assignment's span
    covers its value, or runs from the keyword to the end of the value if ``whole_matches`` is set.

    Offsets are zero-based, end-exclusive and measured in code points. Spans of different kinds may
    overlap, and are ordered by start, then kind. Null and empty texts have no spans. Rows are
    scanned independently, including duplicates. An existing ``secrets`` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = (spans for _, spans in _scanned(texts, fdr, whole_matches))
        return to_struct_array(secrets=pa.array(spans_per_text, _SPANS_TYPE))

    result_type = "secrets array<struct<kind: string, start: int, end: int>>"
    scan_udf = make_batch_udf(docs.sparkSession, scan_batch, result_type)
    return with_struct_fields(docs, scan_udf(to_valid_utf8(text_col)))


def redact_secrets(
    docs: DataFrame,
    *,
    text_col: str = "text",
    fdr: float = 0.01,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace `scan_secrets` spans with ``placeholder`` and add the span count as ``n_secrets``.

    Overlapping spans share one placeholder. Texts without secrets, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        results = list(_scanned(texts, fdr, whole_matches=False))
        cleaned = [
            _redact_spans(text, spans, placeholder) if spans else None
            for text, spans in results
        ]
        counts = [len(spans) for _, spans in results]
        return to_struct_array(cleaned=pa.array(cleaned, pa.string()), n_secrets=counts)

    redact_udf = make_batch_udf(
        docs.sparkSession, redact_batch, "cleaned string, n_secrets bigint"
    )
    scanned = with_struct_fields(
        pack_columns(docs, given=F.col(text_col)), redact_udf(to_valid_utf8("given"))
    )
    redacted = scanned.withColumn(text_col, F.coalesce("cleaned", "given"))
    return unpack_columns(redacted, text_col, "n_secrets")


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _scanned(
    texts: pa.Array, fdr: float, whole_matches: bool
) -> Iterator[tuple[str, list[Span]]]:
    for value, is_candidate in zip(
        texts, pc.match_substring_regex(texts, _CANDIDATE_PATTERN).to_pylist()
    ):
        text = value.as_py() if is_candidate else ""
        yield text, _find_secret_spans(text, fdr, whole_matches) if text else []


def _find_secret_spans(text: str, fdr: float, whole_matches: bool) -> list[Span]:
    regex_spans = [
        (kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    spans, max_end = [], 0
    for kind, start, end in sorted(
        regex_spans + _find_random_spans(text, fdr), key=lambda span: span[1]
    ):
        if kind != RANDOM_KIND or end > max_end:
            spans.append((kind, start, end))
        max_end = max(max_end, end)
    return spans


def _find_random_spans(text: str, fdr: float) -> list[Span]:
    """Return spans of random-looking tokens and token parts, with each token before its parts."""
    matches = (
        match
        for pattern in (_TOKEN_PATTERN, _TOKEN_PART_PATTERN)
        for match in re.finditer(pattern, text)
    )
    candidate_spans = list(dict.fromkeys(match.span() for match in matches))
    random_indices = find_random_tokens(
        [text[start:end] for start, end in candidate_spans], fdr
    )
    return [(RANDOM_KIND, *candidate_spans[i]) for i in sorted(random_indices)]


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
