"""Vectorized word tokenization and 64-bit hashing of shingles and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reportloom.llm.arrays import sizes_to_offsets, offsets_to_row_indices, mix64

# Sentinel tokens for the start and end of a text. They contain a space, so they cannot match a real word.
BEGIN = xxh3_64_intdigest(b" begin")
END = xxh3_64_intdigest(b" end")

# An n-gram's key is the key of its context, rotated left by this many bits, XORed with the hash of its last word.
CONTEXT_ROTATION = 13


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a ragged array of UTF-8 bytes."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def between(self, low: int, high: int) -> np.ndarray:
        """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
        return self.data - np.uint8(low) <= high - low

    def is_space(self) -> np.ndarray:
        return (self.data == 0x20) | self.between(0x09, 0x0D)

    def continues_character(self) -> np.ndarray:
        return self.between(0x80, 0xBF)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of true values in ``mask``, split at text boundaries."""
        is_boundary = np.zeros(len(mask) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[self.bounds] = True
        return (
            np.flatnonzero(is_boundary[:-1] & mask),
            np.flatnonzero(is_boundary[1:] & mask) + 1,
        )

    def in_characters(
        self, positions: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within the texts at ``row_indices``."""
        continuations = np.flatnonzero(self.continues_character())
        starts = self.bounds[row_indices]
        return (
            positions
            - starts
            - continuations.searchsorted(positions)
            + continuations.searchsorted(starts)
        ).astype(np.int32)


@dataclass(frozen=True)
class Words:
    """Tokenized, ASCII-lowercased texts, stored as a ragged array of ``codes`` that index a ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        """Tokenize each text on ASCII whitespace."""
        texts = Texts.of(column)
        return cls.at(texts, *texts.runs(~texts.is_space()))

    @classmethod
    def at(cls, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> "Words":
        lowercased = texts.data | texts.between(ord("A"), ord("Z")).view(
            np.uint8
        ) * np.uint8(0x20)
        offsets = np.zeros(2 * len(starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = starts, ends
        gaps_and_words = Texts(lowercased, offsets).to_arrow()
        encoded = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            np.asarray(encoded.indices),
            starts.searchsorted(texts.bounds),
        )

    def hashes(self) -> np.ndarray:
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def marked(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the token hashes and bounds, with each text wrapped in ``BEGIN`` and ``END`` sentinels."""
        bounds = self.bounds + 2 * np.arange(len(self.bounds))
        tokens = np.full(bounds[-1], END, np.uint64)
        tokens[bounds[:-1]] = BEGIN
        tokens[
            np.arange(len(self.codes)) + 2 * offsets_to_row_indices(self.bounds) + 1
        ] = self.hashes()
        return tokens, bounds

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and bounds of all ``width``-word shingles. Shorter texts yield one; empty texts, none."""
        hashes = self.hashes()
        sizes = np.diff(self.bounds)
        positions = np.arange(len(hashes)) - np.repeat(self.bounds[:-1], sizes)
        shingle_hashes = hashes
        for _ in range(width - 1):
            shingle_hashes = hashes + mix64(np.roll(shingle_hashes, 1)) * (
                positions > 0
            )
        num_partial = np.clip(sizes - 1, 0, width - 1)
        return shingle_hashes[
            positions >= np.repeat(num_partial, sizes)
        ], sizes_to_offsets(sizes - num_partial)


def ngram_keys(tokens: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Return a matrix whose row ``n - 1`` holds the key of the n-gram ending at each token, padded with ``BEGIN``."""
    keys = np.empty((order, len(tokens)), np.uint64)
    keys[0] = tokens
    for n in range(1, order):
        context = previous_token_values(keys[n - 1], bounds)
        keys[n] = (
            context << np.uint64(CONTEXT_ROTATION)
            | context >> np.uint64(64 - CONTEXT_ROTATION)
        ) ^ tokens
    return keys


def previous_token_values(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one token within each sentinel-wrapped text. ``BEGIN`` keeps its own value."""
    lagged = np.roll(values, 1)
    lagged[bounds[:-1]] = values[bounds[:-1]]
    return lagged
