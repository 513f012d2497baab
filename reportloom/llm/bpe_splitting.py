"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied.

A word is an English contraction suffix, a run of letters, digits or other symbols with at most one leading space,
or a run of whitespace. The last character of a whitespace run is split off when more text follows it.
"""

import re
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers import Regex, normalizers

from reportloom.llm.words import Texts

_SIGN, _LETTER, _DIGIT, _SPACE = range(4)
# Contraction suffixes, without the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def build_character_classes() -> np.ndarray:
    """Map each code point to its class using ``tokenizers``, whose Unicode version may differ from Python's."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<i4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    classes = np.full(sys.maxunicode + 1, _SIGN, np.int8)
    for class_id, complement in {
        _LETTER: r"\P{L}+",
        _DIGIT: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        classes[
            _code_points(
                normalizers.Replace(Regex(complement), "").normalize_str(all_chars)
            )
        ] = class_id
    return classes


def split_words(
    texts: Texts, classes: np.ndarray, special_tokens: Sequence[bytes]
) -> Texts:
    """Return the same bytes with offsets at word boundaries.

    ``special_tokens`` are matched first and kept intact, with both ends treated as text boundaries.
    """
    raw = texts.data.tobytes()
    code_points = _code_points(raw.decode())
    class_ids = classes[code_points]
    byte_offsets = np.append(np.flatnonzero(~texts.continues_character()), len(raw))
    special_spans = byte_offsets.searchsorted(
        _find_word_spans(special_tokens, raw, texts.bounds)
    )
    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[byte_offsets.searchsorted(texts.bounds)] = is_boundary[
        special_spans
    ] = True

    is_split = is_boundary.copy()
    class_changes = class_ids[1:] != class_ids[:-1]
    is_split[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_split[:-2] |= class_changes & (class_ids[:-1] == _SPACE) & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
    for start, end in special_spans:
        is_split[start + 1 : end] = False
    return Texts(texts.data, byte_offsets[is_split])


def _find_word_spans(
    words: Sequence[bytes], raw: bytes, offsets: np.ndarray
) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(words, key=len, reverse=True)))
    )
    matches = (
        match
        for span in pairwise(offsets.tolist())
        if words
        for match in pattern.finditer(raw, *span)
    )
    return np.array([match.span() for match in matches], np.int64)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)
