"""A linear-chain conditional random field (CRF) with two tags: inside and outside a span.

Any binary linear-chain CRF can be parameterized by a unary *score* for each inside token and a pairwise *coupling*
for each pair of adjacent inside tokens. The all-outside sequence then has weight 1, and the forward and backward
messages reduce to scalar odds.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reportloom.llm.arrays import iter_row_slices

_MAX_SCORE = 30
_TOKENS_PER_BATCH = 1 << 18
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Posterior:
    """Per-token results of the forward-backward algorithm.

    ``marginals`` is the probability that the token is inside a span, ``pairs`` the probability that both it and the
    previous token are, and ``log_partition`` its contribution to the log partition function.
    """

    marginals: np.ndarray
    pairs: np.ndarray
    log_partition: np.ndarray


@dataclass(frozen=True)
class Field:
    """CRF parameters. A token's score is ``bias`` plus its feature ``weights``. Feature -1 (absent) has weight 0."""

    weights: np.ndarray
    bias: float
    coupling: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute each word's unary score from its column of feature ids."""
        return np.clip(
            self.bias + np.append(self.weights, 0)[features].sum(axis=0),
            -_MAX_SCORE,
            _MAX_SCORE,
        )

    def posterior(self, scores: np.ndarray, offsets: np.ndarray) -> Posterior:
        """Run forward-backward over a ragged array of token scores, with one row per text."""
        emission = np.exp(scores)
        # Decouple each text's first token from its predecessor so that all texts can run as one chain.
        is_coupled = np.ones(len(scores) + 1, bool)
        is_coupled[offsets] = False
        transition = np.where(
            is_coupled, math.exp(np.clip(self.coupling, -_MAX_SCORE, _MAX_SCORE)), 1
        )
        alpha = _forward_odds(emission, transition[:-1])
        beta = _forward_odds(emission[::-1], transition[:0:-1])[::-1]
        odds = alpha * beta / emission
        prev_alpha = np.roll(alpha, 1)
        joint = prev_alpha * transition[:-1] * beta
        return Posterior(
            odds / (1 + odds),
            is_coupled[:-1] * joint / (1 + prev_alpha + beta + joint),
            np.log1p(alpha),
        )


def fit_crf(
    features: np.ndarray,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    tags: np.ndarray,
    penalty: float,
    steps: int,
) -> Field:
    """Fit a CRF to the ``tags`` of a ragged array of ``word_ids`` by maximum likelihood with an L2 ``penalty``.

    ``features`` has one column of feature ids per word.
    """
    num_features = features.max(initial=-1) + 1
    vocab_size = features.shape[1]

    def feature_counts(word_counts: np.ndarray, pair_count: float) -> np.ndarray:
        per_feature = np.bincount(
            features.ravel() + 1, np.tile(word_counts, len(features)), num_features + 1
        )[1:]
        return np.concatenate([per_feature, [word_counts.sum(), pair_count]])

    continues_span = np.append(tags & np.roll(tags, 1), False)
    continues_span[offsets] = False
    observed = feature_counts(
        np.bincount(word_ids, tags, vocab_size), continues_span.sum()
    )
    prior = np.append(
        np.zeros(num_features), [math.log((tags.sum() + 1e-6) / (len(tags) + 1e6)), 0]
    )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = Field(params[:-2], *params[-2:])
        scores = model.scores(features)
        counts = np.zeros(vocab_size)
        pair_count = 0.0
        log_z = 0.0
        for batch in iter_row_slices(offsets, _TOKENS_PER_BATCH):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            batch_ids = word_ids[batch_offsets[0] : batch_offsets[-1]]
            posterior = model.posterior(
                scores[batch_ids], batch_offsets - batch_offsets[0]
            )
            counts += np.bincount(batch_ids, posterior.marginals, vocab_size)
            pair_count += posterior.pairs.sum()
            log_z += posterior.log_partition.sum()
        l2_grad = penalty * (params - prior)
        gold_score = scores[word_ids[tags]].sum() + model.coupling * observed[-1]
        return (
            log_z - gold_score + l2_grad @ (params - prior) / 2,
            feature_counts(counts, pair_count) - observed + l2_grad,
        )

    best_params = minimise_lbfgs(loss, prior, observed + penalty, steps)
    return Field(best_params[:-2], *best_params[-2:])


def minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    hessian_diag: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a convex ``loss`` with L-BFGS, preconditioned by an estimate of the Hessian diagonal.

    ``loss`` must return both its value and its gradient.
    """
    x, (value, gradient) = x0, loss(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        step = step / hessian_diag
        if history:
            delta_x, delta_grad = history[-1]
            step *= delta_x @ delta_grad / (delta_grad @ (delta_grad / hessian_diag))
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))

        while (decrease := -gradient @ step) > 1e-9 and (trial := loss(x + step))[
            0
        ] > value - 1e-4 * decrease:
            step /= 2
        if decrease <= 1e-9:
            break
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def _forward_odds(emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Compute ``odds[t] = emission[t] * (1 + odds[t - 1] * transition[t]) / (1 + odds[t - 1])`` with a blocked scan.

    To avoid looping over every token, the chain is split into blocks and vectorized across them. Each block maps its
    input odds to its output odds as ``(a * x + b) / (c * x + d)``. The first pass computes these maps, which give
    each block's initial odds for the second pass.
    """
    block_size = math.isqrt(len(emission)) // 4 + 1
    padding = (0, block_size - len(emission) % block_size)
    padded = (np.pad(row, padding, constant_values=1) for row in (emission, transition))
    emissions, transitions = (row.reshape(-1, block_size).T.copy() for row in padded)

    inside, outside = np.eye(2)[:, :, None].repeat(emissions.shape[1], axis=2)
    for emission_t, transition_t in zip(emissions, transitions):
        scale = 1 / (outside[1] + inside[1])
        inside, outside = (outside + inside * transition_t) * (emission_t * scale), (
            outside + inside
        ) * scale

    initial_odds = [0.0]
    for a, b, c, d in zip(*inside.tolist(), *outside.tolist()):
        initial_odds.append((a * initial_odds[-1] + b) / (c * initial_odds[-1] + d))

    odds = np.array(initial_odds[:-1])
    for emission_t, transition_t in zip(emissions, transitions):
        emission_t *= (1 + odds * transition_t) / (1 + odds)
        odds = emission_t
    return emissions.T.ravel()[: len(emission)]
