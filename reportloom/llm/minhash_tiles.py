"""Executor-side logic for the MinHash join: compute text sketches and merge the posting lists within a tile."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from reportloom.llm.arrays import (
    list_array_to_ragged,
    slice_batches,
    offsets_to_row_indices,
    mix64,
    ragged_to_list_array,
)
from reportloom.llm.words import Words

# A token is a signature value with its coordinate index stored in these bits.
_COORDINATE_BITS = 0xFF
_SHINGLES_PER_BATCH = 512
_MISSES_BEFORE_DEFERRING = 16


@dataclass(frozen=True)
class MinHash:
    """Matches sets of ``width``-word shingles whose Jaccard similarity is at least ``similarity``.

    ``coordinates`` is the signature length. ``miss_chance`` bounds the false negative probability for a pair exactly
    at the threshold. That probability drops sharply as similarity increases.
    """

    similarity: float = 0.75
    width: int = 5
    coordinates: int = 96
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            0 < self.similarity <= 1
            and 0 < self.coordinates <= _COORDINATE_BITS + 1
            and self.min_matches
        ):
            raise ValueError(
                "needs a similarity in (0, 1], and up to 256 coordinates, enough for the miss chance"
            )

    @property
    def min_matches(self) -> int:
        """Minimum number of matching signature coordinates required to compare two shingle sets."""
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's ``key`` and shingle set size, plus the digest and signature tokens of non-empty sets."""
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        permutations = mix64(coordinates)[:, None] | np.uint64(1)
        for batch in slice_batches(batches):
            shingles, offsets = Words.of(batch["text"]).shingles(self.width)
            shingle_sets = [
                _sorted_unique(doc_shingles)
                for doc_shingles in np.split(mix64(shingles), offsets[1:-1])
            ]
            sizes = np.array(list(map(len, shingle_sets)))
            min_hashes = np.array(
                [
                    _compute_signature(hashes, permutations)
                    for hashes in shingle_sets
                    if len(hashes)
                ],
                np.uint64,
            )
            tokens = (
                min_hashes.reshape(-1, self.coordinates) & ~np.uint64(_COORDINATE_BITS)
                | coordinates
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": sizes,
                    "digest": pa.array(
                        list(map(xxh3_128_digest, shingle_sets)),
                        pa.binary(),
                        mask=sizes == 0,
                    ),
                    "signature": ragged_to_list_array(
                        tokens.ravel(),
                        np.append(0, np.cumsum(sizes > 0)) * self.coordinates,
                    ),
                }
            )

    def signatures(
        self, nodes: pa.Array | pa.ChunkedArray, shared: pa.Array | pa.ChunkedArray
    ) -> np.ndarray:
        """Build one signature row per node from its ``shared`` tokens, filling gaps with node-specific placeholders."""
        tokens, offsets = list_array_to_ragged(shared)
        signatures = mix64(
            mix64(np.asarray(nodes)).view(np.int64)[:, None]
            + np.arange(self.coordinates)
        )
        signatures[offsets_to_row_indices(offsets), tokens & _COORDINATE_BITS] = (
            tokens.view(np.uint64)
        )
        return signatures

    def are_similar(
        self, intersection_size: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check the Jaccard threshold for two sets, given their intersection size and the sum of their sizes."""
        return (
            intersection_size * self._ratio.denominator
            >= (total_size - intersection_size) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator()

    def shingle_set(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(min(self.width, len(words))))),
            )
        )


class Tile:
    """A subset of one bundle's documents that are compared with each other.

    Each document merges the posting lists of its ``listed`` prefix tokens to find candidates, and is then added to
    those lists. Its other, longer posting lists are skipped: collisions are counted by checking its ``tokens`` against
    the candidates' signatures. Documents already in its component are also skipped, so a tile of mutual near-duplicates
    costs one comparison per document. Posting lists and components are stored as bitsets over the tile's rows.

    If the tile covers only part of its bundle, ``minhash_strays`` rechecks all unconnected pairs at lower cost. In that
    case, a document whose best candidates fail verification defers its remaining candidates to that pass.
    """

    def __init__(self, rows: pa.Table, minhash: MinHash, min_matches: int) -> None:
        self.rows = rows
        self.minhash = minhash
        self.min_matches = min_matches
        self.signatures = minhash.signatures(rows["node"], rows["tokens"])
        self.is_whole_bundle = rows["is_whole_bundle"][0].as_py()
        self.sets: dict[int, set[bytes]] = {}
        self.roots = rows["node"].to_pylist()
        self.merged_into: dict[int, int] = {}
        self.members: dict[int, int] = defaultdict(int)
        for row, root in enumerate(self.roots):
            self.members[root] |= 1 << row

    def links(self) -> pa.Table:
        """Return verified edges between component roots that form a spanning forest of the tile's similar pairs."""
        postings: dict[int, int] = defaultdict(int)
        for row, prefix_tokens in enumerate(self.rows["listed"].to_pylist()):
            self._link(
                row,
                reduce(or_, map(postings.__getitem__, prefix_tokens))
                & ~self.members[self._root(row)],
            )
            for token in prefix_tokens:
                postings[token] |= 1 << row
        edge_columns = {
            "node": self.merged_into.keys(),
            "other": self.merged_into.values(),
        }
        return pa.table(
            {
                name: pa.array(list(roots), pa.int64())
                for name, roots in edge_columns.items()
            }
        )

    def _link(self, row: int, collision_bitset: int) -> None:
        if not collision_bitset:
            return
        packed_bits = np.frombuffer(
            collision_bitset.to_bytes(collision_bitset.bit_length() // 8 + 1, "little"),
            np.uint8,
        )
        colliding_rows = np.flatnonzero(np.unpackbits(packed_bits, bitorder="little"))
        match_counts = (self.signatures[colliding_rows] == self.signatures[row]).sum(
            axis=1
        )
        candidates = colliding_rows[
            np.argsort(-match_counts)[: (match_counts >= self.min_matches).sum()]
        ]
        misses = 0
        for candidate in candidates.tolist():
            root = self._root(row)
            candidate_root = self._root(candidate)
            if root == candidate_root:
                continue
            if self._are_similar(row, candidate):
                self.merged_into[root] = candidate_root
                self.members[candidate_root] |= self.members.pop(root)
            elif (
                not self.is_whole_bundle
                and (misses := misses + 1) == _MISSES_BEFORE_DEFERRING
            ):
                return

    def _root(self, row: int) -> int:
        while self.roots[row] in self.merged_into:
            self.roots[row] = self.merged_into[self.roots[row]]
        return self.roots[row]

    def _are_similar(self, *pair: int) -> bool:
        for row in pair:
            if row not in self.sets:
                self.sets[row] = self.minhash.shingle_set(
                    self.rows["text"][row].as_py()
                )
        left, right = map(self.sets.get, pair)
        return self.minhash.are_similar(len(left & right), len(left) + len(right))


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def _compute_signature(hashes: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    chunks = (
        hashes[start : start + _SHINGLES_PER_BATCH]
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
    )
    return reduce(np.minimum, ((permutations * chunk).min(axis=1) for chunk in chunks))
