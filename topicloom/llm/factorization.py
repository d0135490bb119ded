"""A second-order factorization machine over sparse binary features (Rendle 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 256
# Cap on a row's error times its feature count. All its factors update at once, so long rows overshoot.
_MAX_ROW_GRADIENT = 64


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as a bias plus feature weights plus pairwise inner products of factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def select(self, features: np.ndarray) -> "FactorizationMachine":
        """Return the model restricted to ``features``, reindexed in the given order."""
        factors = self.factors.T.take(features, axis=0).T.astype(float, order="C")
        return replace(self, weights=self.weights[features], factors=factors)

    def predict(
        self, row_idx: np.ndarray, feature_idx: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability of label 1 and factor sums, given features in COO format.

        The interaction term is (square of sum - sum of squares) / 2, so pairs are never enumerated.
        """
        linear_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        sums = np.array(
            [
                np.bincount(row_idx, f[feature_idx], n_rows)
                for f in (linear_terms, *self.factors)
            ]
        )
        log_odds = self.bias + sums[0] + (sums[1:] ** 2).sum(axis=0) / 2
        return (1 + np.tanh(log_odds / 2)) / 2, sums[1:]

    def gradients(
        self, row_idx: np.ndarray, feature_idx: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute the gradients of the mean logistic loss with respect to bias, weights and factors.

        Each row's contribution to the factor gradient is clipped.
        """
        probability, sums = self.predict(row_idx, feature_idx, len(labels))
        error = (probability - labels) / len(labels)
        n_features = len(self.weights)
        weight_grad = np.bincount(feature_idx, error[row_idx], n_features)
        factor_grad = self.factors
        if len(factor_grad):
            max_error = (
                _MAX_ROW_GRADIENT
                / len(labels)
                / np.bincount(row_idx, minlength=len(labels)).clip(1)
            )
            clipped = np.clip(error, -max_error, max_error)
            grad_terms = np.array(
                [
                    np.bincount(feature_idx, e[row_idx], n_features)
                    for e in (clipped, *(clipped * sums))
                ]
            )
            factor_grad = grad_terms[1:] - grad_terms[0] * factor_grad
        return {
            "bias": error.sum(keepdims=True),
            "weights": weight_grad,
            "factors": factor_grad,
        }


def fit_factorization_machine(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int = 500,
    l1_penalty: float = 0.5,
    factor_penalty: float = 0.003,
    dropout: float = 0.3,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimise the logistic loss on rows of distinct feature indices, all below ``n_features``.

    Linear weights are fitted first, with feature dropout at rate ``dropout``, so that a predictive
    feature does not rely on co-occurring ones. Factors are then fitted to what the weights cannot
    explain; left unconstrained, they would overfit the training rows.

    L1 penalties keep uninformative features at zero, so that they do not accumulate in a long text:
    ``l1_penalty`` is relative to the total loss over all rows, and ``factor_penalty`` applies per
    row that uses a factor. ``l1_penalty`` scales with the square root of a feature's row count, as
    its spurious correlation with the labels does. The minority class is oversampled by weighting
    each row by the inverse square root of its class frequency.
    """
    rng = np.random.default_rng(seed)
    sample_probs = np.bincount(labels)[labels] ** -0.5
    sample_probs /= sample_probs.sum()
    positive_rate = np.clip(sample_probs[labels == 1].sum(), 0.01, 0.99)
    bias = np.log([positive_rate / (1 - positive_rate)])
    model = FactorizationMachine(bias, np.zeros(n_features), np.zeros((0, n_features)))
    if not len(labels):
        return model
    cumulative_probs = np.cumsum(sample_probs[:-1])

    feature_counts, feature_probs = np.zeros((2, n_features))
    for features, row_prob in zip(rows, sample_probs):
        feature_counts[features] += 1
        feature_probs[features] += row_prob
    # A step only updates its batch's features, so scale penalties by inverse sampling probability.
    penalty = l1_penalty * np.sqrt(1 + feature_counts / 4) / len(labels)
    penalty /= np.maximum(feature_probs, sample_probs.min())

    def sample_gradients(
        drop_rate: float, is_active: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, dict]:
        """Sample a mini-batch; return its features, the fraction of rows with each, and gradients."""
        sampled_idx = np.searchsorted(cumulative_probs, rng.random(_BATCH_ROWS))
        batch_rows = [rows[i] for i in sampled_idx]
        if is_active is not None:
            # Skip rows whose factors are all zero, since their factor gradient is zero.
            batch_rows = [
                row if is_active.take(row).any() else row[:0] for row in batch_rows
            ]
        row_idx = np.repeat(np.arange(_BATCH_ROWS), [len(row) for row in batch_rows])
        feature_idx = np.concatenate(batch_rows, dtype=int)
        if drop_rate:
            keep_idx = np.flatnonzero(rng.random(len(row_idx), np.float32) >= drop_rate)
            row_idx = row_idx[keep_idx]
            feature_idx = feature_idx[keep_idx]
        batch_features, feature_idx = _reindex_features(feature_idx, n_features)
        gradients = model.select(batch_features).gradients(
            row_idx, feature_idx, labels[sampled_idx]
        )
        return (
            batch_features,
            np.bincount(feature_idx) / (_BATCH_ROWS * (1 - drop_rate)),
            gradients,
        )

    bias_optimizer = _RMSProp(bias, 0.3)
    weight_optimizer = _RMSProp(model.weights, 0.3)
    for lr_scale in np.linspace(1, 0, 2 * steps, endpoint=False):
        batch_features, batch_freqs, gradients = sample_gradients(dropout)
        bias_optimizer.step(np.zeros(1, int), gradients["bias"], lr_scale)
        weight_optimizer.step(
            batch_features,
            gradients["weights"],
            lr_scale,
            batch_freqs * penalty[batch_features],
        )

    model = replace(
        model, factors=0.01 * rng.standard_normal((n_features, rank), np.float32).T
    )
    factor_optimizer = _RMSProp(model.factors, 0.02)
    is_active = np.ones(n_features, bool)
    # A factor at zero has no gradient, so start with an unregularized warm-up. The penalty then
    # ramps up gradually, so that real interactions can displace spurious ones.
    for step in range(-(steps // 5), steps) if rank else ():
        penalty_scale, lr_scale = np.clip(
            [2 * step / steps, 2 - 2 * step / steps], 0, 1
        )
        batch_features, batch_freqs, gradients = sample_gradients(0.0, is_active)
        step_penalty = (
            penalty_scale * batch_freqs * (penalty[batch_features] + factor_penalty)
        )
        is_active[batch_features] = factor_optimizer.step(
            batch_features, gradients["factors"], lr_scale, step_penalty
        ).any(axis=0)
    return model


def _reindex_features(
    features: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct features and the index of each input feature among them."""
    is_present = np.zeros(n_features, bool)
    index_map = np.empty(n_features, np.int32)
    is_present[features] = True
    distinct_features = np.flatnonzero(is_present)
    index_map[distinct_features] = np.arange(len(distinct_features))
    return distinct_features, index_map[features].astype(int)


class _RMSProp:
    """Sparse, in-place RMSProp optimizer with L1 soft-thresholding after each update."""

    def __init__(self, values: np.ndarray, learning_rate: float) -> None:
        self._values, self._rate = values.T, learning_rate
        self._square, self._last_step = np.zeros((2, len(self._values)), np.float32)
        self._steps = 0

    def step(
        self,
        features: np.ndarray,
        gradient: np.ndarray,
        lr_scale: float,
        penalty: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Apply one gradient descent step to ``features`` and return their updated values."""
        self._steps += 1
        gradient = gradient.astype(np.float32)
        mean_square = self._square[features] * np.exp(
            0.01 * (self._last_step[features] - self._steps)
        )
        mean_square += 0.01 * np.atleast_2d(gradient**2).mean(axis=0)
        self._square[features], self._last_step[features] = mean_square, self._steps
        step_size = float(self._rate * lr_scale) / (
            np.sqrt(mean_square / (1 - 0.99**self._steps)) + 1e-3
        )
        threshold = step_size * np.float32(penalty)
        values = self._values.take(features, axis=0).T.copy()
        values -= step_size * gradient
        values -= np.minimum(np.maximum(values, -threshold), threshold)
        self._values[features] = values.T
        return values
