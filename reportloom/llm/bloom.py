"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to its bit length, or *level*, and the key is inserted once per level from 1 up to that value.
A lookup probes successive levels until one is absent. Levels are therefore never underestimated, and are overestimated
by ``k`` with a probability of about ``0.013 ** k``. All bits of an entry are stored in the same 64-bit word.

The filter is range-partitioned by key into segments, so each task can build one sized to its own data. A key's
high 32 bits select the segment. Within a segment, only its low 32 bits, the *fingerprint*, are used.
"""

import math

import numpy as np

from reportloom.llm.arrays import mix64

BITS_PER_ENTRY = 12
_NUM_HASHES = 5


def get_segment_indices(keys: np.ndarray, segments: int) -> np.ndarray:
    """Map unsigned keys to segment indices, preserving key order."""
    return ((keys >> 32) * np.uint64(segments) >> 32).view(np.int64)


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a segment's 64-bit words from distinct keys and their positive counts."""
    levels = np.frexp(counts)[1]
    words = np.zeros(math.ceil(levels.sum() * BITS_PER_ENTRY / 64), np.uint64)
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_word_indices_and_masks(keys, level, len(words)))
    return words


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def read_levels(
    words: np.ndarray, offsets: np.ndarray, keys: np.ndarray, segment_count: int = 1
) -> np.ndarray:
    """Return each key's level, or 0 if absent. The ragged array ``words`` must hold all segments up to the last key's."""
    segment_indices = get_segment_indices(keys, segment_count)
    segment_starts = offsets[segment_indices]
    segment_sizes = np.diff(offsets)[segment_indices]
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.flatnonzero(segment_sizes)
    level = 1
    while len(active_indices):
        word_indices, masks = _word_indices_and_masks(
            keys[active_indices], level, segment_sizes[active_indices]
        )
        active_indices = active_indices[
            words[segment_starts[active_indices] + word_indices] & masks == masks
        ]
        levels[active_indices] = level
        level += 1
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the midpoint of each level's count range."""
    return np.array(
        [0, *((3 * 2.0 ** (level - 1) - 1) / 2 for level in range(1, 128))]
    )[levels]


def _word_indices_and_masks(
    keys: np.ndarray, level: int, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(compute_fingerprints(keys) | np.uint64(level << 32))
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _NUM_HASHES, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return (hashes >> 32).view(np.int64) * num_words >> 32, masks
