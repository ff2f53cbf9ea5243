r"""Vectorized pre-tokenization: split batches of text into words for a byte-level tokenizer.

Words are the matches of this pattern, computed from the classes of adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import functools
import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyfurrow.llm.batches import counts_to_offsets, utf8_bytes

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@functools.cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = pa.array(
        list(code_points.tobytes().decode("utf-32-le", errors="replace"))
    )
    masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, r"[\t-\r\x{85}\pZ]"),
    }
    return np.select(
        [np.asarray(m) for m in masks.values()], list(masks), _OTHER
    ).astype(np.uint8)


def split_words(
    texts: pa.Array, class_table: np.ndarray, special_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as bytes and the word count per text. Each special token is one word."""
    data, _ = utf8_bytes(texts)
    joined = data.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    text_starts = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    special_spans = _find_special_token_spans(joined, text_starts, special_tokens)

    # Words cannot cross the boundary of a text or a special token.
    hard_boundary = np.zeros(len(code_points) + 1, bool)
    hard_boundary[text_starts] = hard_boundary[
        np.array(special_spans, np.int64).ravel()
    ] = True
    char_class = class_table[code_points]
    is_start = hard_boundary.copy()
    is_start[1:-1] |= char_class[1:] != char_class[:-1]

    # Split off the last whitespace character before a word. If it is a space, it joins that word.
    precedes_word = (
        (char_class[:-1] == _SPACE) & (char_class[1:] != _SPACE) & ~hard_boundary[1:-1]
    )
    is_start[:-2] |= precedes_word
    is_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        pos = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            pos = pos[~hard_boundary[pos + offset]]
            pos = pos[code_points[pos + offset] == ord(letter)]
        is_start[pos + 1], is_start[pos + 1 + len(suffix)] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False

    char_offsets = np.flatnonzero(is_start)
    byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))[char_offsets]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(char_offsets) - 1, buffers)
    return words, np.diff(np.searchsorted(char_offsets, text_starts))


def _find_special_token_spans(
    joined: str, starts: np.ndarray, special_tokens: Iterable[str]
) -> list[tuple[int, int]]:
    present = sorted(
        (token for token in special_tokens if token in joined), key=len, reverse=True
    )
    if not present:
        return []
    pattern = re.compile("|".join(map(re.escape, present)))
    return [
        m.span()
        for bounds in pairwise(starts)
        for m in pattern.finditer(joined, *bounds)
    ]
