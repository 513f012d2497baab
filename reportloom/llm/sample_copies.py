"""Detect passages repeated across near-duplicate documents in a bounded sample."""

from itertools import pairwise

import numpy as np
import pandas as pd

from reportloom.llm.arrays import mix64
from reportloom.llm.words import Words

SHINGLE_WORDS = 5
SIMILARITY = 0.75

# Bottom-k sketch size. For each hash in its sketch, a document is compared with the first whose sketch had that hash.
_SKETCH_SIZE = 4


def mark_duplicate_words(words: Words, classes: np.ndarray) -> np.ndarray:
    """Return a mask of words in shingles that also occur in an earlier document of the same near-duplicate cluster."""
    shingles, offsets = words.shingles(SHINGLE_WORDS)
    cluster_ids = _cluster_near_duplicates(shingles, offsets, classes)
    candidate_indices = np.flatnonzero(
        np.repeat(np.bincount(cluster_ids)[cluster_ids] > 1, np.diff(offsets))
    )
    doc_indices = offsets.searchsorted(candidate_indices, "right") - 1
    group_keys = shingles[candidate_indices] ^ mix64(cluster_ids)[doc_indices]
    is_duplicate_shingle = (
        pd.Series(doc_indices)
        .groupby(group_keys, sort=False)
        .transform("first")
        .to_numpy()
        != doc_indices
    )
    starts = candidate_indices[is_duplicate_shingle]
    duplicate_docs = doc_indices[is_duplicate_shingle]
    is_duplicate_word = np.zeros(len(words.codes), bool)
    for step in range(SHINGLE_WORDS):
        is_duplicate_word[
            np.minimum(
                starts - offsets[duplicate_docs] + words.bounds[duplicate_docs] + step,
                words.bounds[duplicate_docs + 1] - 1,
            )
        ] = True
    return is_duplicate_word


def _cluster_near_duplicates(
    shingles: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Cluster documents with earlier ones of the same class, verifying candidates by exact Jaccard similarity."""
    cluster_ids = np.arange(len(classes))
    shingle_sets = []
    first_doc_by_key = {}
    for doc_idx, (start, stop) in enumerate(pairwise(offsets)):
        shingle_sets.append(np.unique(shingles[start:stop]))
        sketch = (
            (classes[doc_idx], shingle)
            for shingle in shingle_sets[doc_idx][:_SKETCH_SIZE]
        )
        for candidate_idx in {
            first_doc_by_key.setdefault(key, doc_idx) for key in sketch
        } - {doc_idx}:
            overlap = len(
                np.intersect1d(
                    shingle_sets[doc_idx],
                    shingle_sets[candidate_idx],
                    assume_unique=True,
                )
            )
            if overlap >= SIMILARITY * (
                len(shingle_sets[doc_idx]) + len(shingle_sets[candidate_idx]) - overlap
            ):
                cluster_ids[doc_idx] = min(
                    cluster_ids[doc_idx], cluster_ids[candidate_idx]
                )
    return cluster_ids
