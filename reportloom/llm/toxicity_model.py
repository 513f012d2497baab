"""A CRF tagger for toxic words, with calibration from token marginals to a document-level score."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reportloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    iter_row_slices,
    ragged_row_sums,
    ragged_to_list_array,
)
from reportloom.llm.crf import Field, Posterior, fit_crf, minimise_lbfgs
from reportloom.llm.sample_copies import mark_duplicate_words
from reportloom.llm.words import Texts, Words

Span = tuple[int, int]

MODEL_SCHEMA = "features array<string>, weights array<double>, calibration array<double>, bias double, coupling double"

# Prefixes of these lengths are used as features alongside the whole word, to generalize to unseen forms of a stem.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# UTF-8 lead byte and encoded length for U+0080 to U+00BF, U+2000 to U+2FFF and U+10000 and up,
# the ranges that contain punctuation, symbols and emoji.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}
# A feature indicates toxicity if it is at least this many times as frequent in toxic texts as in clean ones.
_MIN_ENRICHMENT = 8
_WORDS_PER_CHUNK = 5_000
_L2_PENALTY = 0.3
_STEPS = 25
# Prior calibration weights, under which a single high-confidence span makes a text toxic.
_PRIOR_CALIBRATION = (-4.0, 6.0, 1.0, 0.0)
_TOKEN_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Tokens:
    """The alphanumeric tokens in a batch of texts, with their byte offsets."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    words: Words

    @classmethod
    def of(cls, column: pa.Array) -> "Tokens":
        texts = Texts.of(column)
        is_token_byte = (
            (texts.data >= 0x80)
            | texts.between(*b"az")
            | texts.between(*b"AZ")
            | texts.between(*b"09")
        )
        for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
            is_token_byte[
                np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(length)
            ] = False
        starts, ends = texts.runs(is_token_byte)
        return cls(texts, starts, ends, Words.at(texts, starts, ends))

    def features(self) -> pa.Array:
        """Return the features of every vocabulary word, grouped by feature type. Prefixes longer than the word are null."""
        words = pc.utf8_lower(self.words.vocabulary.cast(pa.string()))
        lengths = np.asarray(pc.utf8_length(words))
        stems = (
            pc.if_else(lengths >= n, pc.utf8_slice_codeunits(words, 0, n), None)
            for n in _STEM_LENGTHS
        )
        return pa.concat_arrays([pc.binary_join_element_wise(words, "$", ""), *stems])

    def within(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return a mask of the tokens that overlap a span in their text."""
        offsets = self.words.bounds
        starts, ends = self.texts.in_characters(
            np.stack([self.starts, self.ends]), offsets_to_row_indices(offsets)
        )
        tags = np.zeros(len(starts), bool)
        for token_slice, text_spans in zip(map(slice, offsets, offsets[1:]), spans):
            for start, end in text_spans:
                tags[token_slice] |= (starts[token_slice] < end) & (
                    ends[token_slice] > start
                )
        return tags

    def spans(self, tags: np.ndarray) -> pa.ListArray:
        """Return the ``start`` and ``end`` character offsets of each run of tagged tokens, grouped by text."""
        offsets = self.words.bounds
        run_starts, run_ends = Texts(tags, offsets).runs(tags)
        text_indices = offsets.searchsorted(run_starts, "right") - 1
        char_offsets = self.texts.in_characters(
            np.stack([self.starts[run_starts], self.ends[run_ends - 1]]), text_indices
        )
        return ragged_to_list_array(
            pa.StructArray.from_arrays(list(char_offsets), ["start", "end"]),
            run_starts.searchsorted(offsets),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF over the named ``features``, with logistic ``calibration`` weights that map its output to a score."""

    features: pa.Array
    field: Field
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
        spans: Sequence[Sequence[Span]] | None = None,
    ) -> "ToxicityModel":
        """Fit the model to texts weighted by ``sample_weights``, using their toxic ``spans`` if provided."""
        tokens = Tokens.of(texts)
        words = tokens.words
        encoded_features = tokens.features().dictionary_encode()
        features = _to_word_feature_matrix(encoded_features.indices)
        in_toxic_text = np.repeat(is_toxic, np.diff(words.bounds))
        candidate_tags = (
            _find_cue_words(words, features, is_toxic)[words.codes]
            if spans is None
            else tokens.within(spans)
        )
        tags = candidate_tags & in_toxic_text

        # Only features of tagged words get a weight; everything else falls back to the bias.
        active_features = np.setdiff1d(features[:, words.codes[tags]], [-1])
        features = _to_word_feature_matrix(
            pc.index_in(encoded_features.indices, pa.array(active_features))
        )
        # Exclude toxic texts with no tagged tokens, since their toxic words would be learned as clean.
        is_training_text = ~is_toxic | (ragged_row_sums(tags, words.bounds) > 0)
        is_training_token = np.repeat(is_training_text, np.diff(words.bounds))
        sizes = np.diff(words.bounds)[is_training_text]
        crf = fit_crf(
            features,
            words.codes[is_training_token],
            sizes_to_offsets(sizes),
            tags[is_training_token],
            _L2_PENALTY,
            _STEPS,
        )

        scores = crf.scores(features)
        doc_features = np.zeros((len(is_toxic), len(_PRIOR_CALIBRATION)))
        for row_slice in iter_row_slices(words.bounds, _TOKEN_BATCH_SIZE):
            offsets = words.bounds[row_slice.start : row_slice.stop + 1]
            batch_offsets = offsets - offsets[0]
            doc_features[row_slice] = _calibration_features(
                crf.posterior(
                    scores[words.codes[offsets[0] : offsets[-1]]], batch_offsets
                ),
                batch_offsets,
            )
        return cls(
            encoded_features.dictionary.take(active_features),
            crf,
            _fit_calibration(doc_features, is_toxic, sample_weights),
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the model to a single ``MODEL_SCHEMA`` row for transfer or storage."""
        arrays = {
            "features": self.features,
            "weights": self.field.weights,
            "calibration": self.calibration,
        }
        row = {
            name: ragged_to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
        return pa.record_batch(
            row | {"bias": [self.field.bias], "coupling": [self.field.coupling]}
        )

    @classmethod
    def from_row(cls, row: pa.RecordBatch | pa.Table) -> "ToxicityModel":
        features, weights, calibration, bias, coupling = (
            column[0].as_py() for column in row.columns
        )
        return cls(
            pa.array(features, pa.string()),
            Field(np.array(weights), bias, coupling),
            np.array(calibration),
        )

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and the ``spans`` of words with a toxicity probability above 0.5."""
        tokens = Tokens.of(texts)
        word_scores = self.field.scores(
            _to_word_feature_matrix(pc.index_in(tokens.features(), self.features))
        )
        posterior = self.field.posterior(
            word_scores[tokens.words.codes], tokens.words.bounds
        )
        doc_scores = _sigmoid(
            _calibration_features(posterior, tokens.words.bounds) @ self.calibration
        )
        return pa.StructArray.from_arrays(
            [doc_scores, tokens.spans(posterior.marginals > 0.5)], ["score", "spans"]
        )


def _to_word_feature_matrix(feature_indices: pa.Array) -> np.ndarray:
    return np.asarray(feature_indices.fill_null(-1)).reshape(1 + len(_STEM_LENGTHS), -1)


def _find_cue_words(
    words: Words, features: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the vocabulary words with a feature that is significantly enriched in toxic texts.

    A word is counted once per text, or once per chunk of a long text. Repeats in near-duplicates are skipped, as they
    would otherwise turn every word of a text into a cue. The likelihood ratio must exceed the number of features
    tested. Since a toxic text is known to contain a toxic word, the threshold for its highest-scoring word is only the
    text's distinct word count, which is reachable with just a few labels.
    """
    vocab_size = len(words.vocabulary)
    text_indices = offsets_to_row_indices(words.bounds)
    positions = np.arange(len(text_indices))
    chunk_starts = (
        positions - (positions - words.bounds[text_indices]) % _WORDS_PER_CHUNK
    )
    chunk_ids, word_ids = np.divmod(
        pd.unique(
            (chunk_starts * vocab_size + words.codes)[
                ~mark_duplicate_words(words, is_toxic)
            ]
        ),
        max(vocab_size, 1),
    )
    in_toxic_text = is_toxic[text_indices[chunk_ids]]
    if in_toxic_text.all() or not in_toxic_text.any():
        return np.zeros(vocab_size, bool)
    toxic_share = in_toxic_text.mean()
    toxic_counts, clean_counts = (
        np.bincount(
            features.ravel() + 1,
            np.tile(
                np.bincount(word_ids[class_mask], minlength=vocab_size), len(features)
            ),
        )
        for class_mask in (in_toxic_text, ~in_toxic_text)
    )
    total_counts = np.maximum(toxic_counts + clean_counts, 1)
    log_ratio = sum(
        n * np.log(np.maximum(n, 1) / (total_counts * p))
        for n, p in ((toxic_counts, toxic_share), (clean_counts, 1 - toxic_share))
    )
    is_enriched = toxic_counts / toxic_share >= _MIN_ENRICHMENT * clean_counts / (
        1 - toxic_share
    )
    word_scores = np.where(
        features >= 0, (log_ratio * is_enriched)[features + 1], 0
    ).max(axis=0)
    is_cue = word_scores >= math.log(len(total_counts))

    toxic_text_indices, word_ids = np.divmod(
        pd.unique((text_indices * vocab_size + words.codes)[is_toxic[text_indices]]),
        vocab_size,
    )
    text_thresholds = np.log(np.bincount(toxic_text_indices).clip(2))
    np.maximum.at(text_thresholds, toxic_text_indices, word_scores[word_ids])
    is_cue[word_ids[word_scores[word_ids] == text_thresholds[toxic_text_indices]]] = (
        True
    )
    return is_cue


def _calibration_features(posterior: Posterior, offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, probability of any toxic word, expected toxic word count and dilution."""
    prob_any_toxic = -np.expm1(-ragged_row_sums(posterior.log_partition, offsets))
    expected_counts = ragged_row_sums(posterior.marginals, offsets)
    dilution = prob_any_toxic * np.log1p(
        np.diff(offsets) / (100 * (expected_counts + 1))
    )
    return np.stack(
        [
            np.ones(len(expected_counts)),
            prob_any_toxic,
            np.log1p(expected_counts),
            dilution,
        ],
        axis=1,
    )


def _fit_calibration(
    doc_features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    prior = np.array(_PRIOR_CALIBRATION)

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = doc_features @ coefficients
        l2_gradient = _L2_PENALTY * (coefficients - prior)
        log_loss = sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
        return (
            log_loss + l2_gradient @ (coefficients - prior) / 2,
            (sample_weights * (_sigmoid(logits) - is_toxic)) @ doc_features
            + l2_gradient,
        )

    return minimise_lbfgs(
        loss_and_gradient,
        prior,
        sample_weights @ doc_features**2 + _L2_PENALTY,
        steps=100,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
