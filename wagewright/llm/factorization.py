"""A second-order factorization machine (Rendle, 2010) over binary features.

Each feature has a linear weight and a small latent factor vector. A feature pair contributes the dot product of its
factors, so the model can capture interactions between individually weak features, even for pairs unseen in training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wagewright.llm.tasks import expand_runs, counts_to_offsets

# A feature is predictive if it at least doubles or halves the odds and its G-test is significant at p = 0.01.
_MIN_ODDS_RATIO = 2
_G_TEST_CRITICAL_VALUE = 6.63
# Mean-center features present in at least this fraction of examples, or their shared drift would mask interactions.
_COMMON_SHARE = 0.1
_INITIAL_SPREAD = 3
_INITIAL_WEIGHT_EXCESS = 7
_MAX_PASSES = 4
# An example's factors all move in the same direction. These cap its effect on their sum, whatever its feature count.
_MAX_GROWTH = 2
_MAX_PULL = 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The penalties act as priors, so their influence decreases as the training set grows.

    Examples are partitioned into shards of about ``shard_rows``. Each of the ``merges`` rounds runs one epoch per
    shard before averaging, or a few epochs if one would give fewer than ``steps`` minibatches in total.
    """

    factors: int = 4
    merges: int = 6
    steps: int = 400
    shard_rows: int = 4096
    batch_rows: int = 64
    weight_rate: float = 1.0
    factor_rate: float = 0.15
    weight_penalty: float = 0.25
    factor_penalty: float = 0.8
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``weights`` has one entry per feature and ``factors`` has shape (num_factors, num_features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        counts: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        num_features: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorizationMachine:
        """Fit a model to in-memory examples by running ``ProximalAdaGrad`` on a single shard.

        ``features`` concatenates the feature indices of all examples, with ``counts[i]`` entries for example ``i``.
        """
        optimizer = ProximalAdaGrad(
            count_features_by_label(counts, features, labels, num_features), config
        )
        for merge_round in range(optimizer.merges):
            optimizer.merge(optimizer.descend(counts, features, labels, merge_round))
        return optimizer.machine()

    def predict(
        self, rows: np.ndarray, features: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Return the probability of label 1 for each row, given the distinct (row, feature) pairs that are present."""
        # The square-of-sums identity computes all pairwise interactions in time linear in the number of features.
        factors = self.factors[:, features]
        feature_terms = self.weights[features] - 0.5 * (factors**2).sum(axis=0)
        factor_sums = [np.bincount(rows, factor, row_count) for factor in factors]
        log_odds = (
            self.bias
            + np.bincount(rows, feature_terms, row_count)
            + 0.5 * sum(total**2 for total in factor_sums)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def count_features_by_label(
    counts: np.ndarray, features: np.ndarray, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Count the examples containing each feature, with one row per label (0, 1) and label totals in the last column."""
    feature_counts = np.bincount(
        np.repeat(labels, counts) * num_features + features, minlength=2 * num_features
    ).reshape(2, num_features)
    return np.column_stack([feature_counts, np.bincount(labels, minlength=2)])


class ProximalAdaGrad:
    """Minimizes logistic loss with Laplace priors (L1 regularization) using proximal AdaGrad on independent shards.

    Every shard trains from the same ``state``, and the results are averaged (McDonald, Hall and Mann, 2010).
    Each observed feature has a weight and factors. Their penalties scale with the standard deviation of its count,
    as gradient noise does. Only the weights of predictive features are exempt; the factor prior ignores the labels.
    """

    def __init__(self, feature_counts: np.ndarray, config: TrainingConfig) -> None:
        """``feature_counts`` is the sum of ``count_features_by_label`` over all shards."""
        label_totals = feature_counts[:, -1]
        self._size = feature_counts.shape[1] - 1
        self._training = config
        self._seen = np.flatnonzero(
            feature_counts[:, :-1].any(axis=0) & label_totals.all()
        )
        self.merges = config.merges if len(self._seen) else 0
        self._telling = _is_predictive(feature_counts[:, self._seen], label_totals)
        self._holders = feature_counts[:, self._seen].sum(axis=0).astype(np.float32)
        freqs = self._holders / max(int(label_totals.sum()), 1)
        self._spreads = np.sqrt(1 + self._holders * (1 - freqs))
        self._centres = freqs * (freqs >= _COMMON_SHARE)

        # Parameters and accumulated squared gradients: one row (weight, factors) per feature, plus one for the bias.
        self.state = np.zeros((2, len(self._seen) + 1, 1 + config.factors), np.float32)
        params, grad_squares = self.state
        scale = 0.5 * math.sqrt(label_totals.sum() / max(self._holders.sum(), 1))
        params[:-1, 1:] = np.random.default_rng(config.seed).normal(
            0, scale, (len(self._seen), config.factors)
        )
        params[-1, 0] = math.log((label_totals[1] + 0.5) / (label_totals[0] + 1))
        grad_squares[:, 0], grad_squares[:, 1:] = 1, 10

    def descend(
        self,
        counts: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        merge_round: int,
    ) -> np.ndarray:
        """Train on one shard and return its updated parameters and squared-gradient increments.

        Both are weighted by the shard's share of each feature's occurrences. A rare feature whose parameters end at
        zero keeps its learning rate, so the result is sparse and cheap to transfer.
        """
        config = self._training
        state = self.state.copy()
        merge_weights = np.zeros(len(self._seen) + 1, np.float32)
        batches = list(self._minibatches(counts, features, labels))
        num_epochs = min(
            max(round(config.steps / (self.merges * len(batches))), 1), _MAX_PASSES
        )
        for epoch in range(merge_round * num_epochs, (merge_round + 1) * num_epochs):
            penalties = (
                self._penalties(epoch / (self.merges * num_epochs))
                / self._holders[:, None]
            )
            for batch in batches:
                self._step(state, penalties, *batch)
        for state_indices, feature_counts, _, _ in batches:
            merge_weights[state_indices] += (
                feature_counts / self._holders[state_indices]
            )
        merge_weights[-1] = len(features) / self._holders.sum()
        merge_weights[:-1] *= (
            state[0, :-1].any(axis=1) | self._telling | (self._centres > 0)
        )
        state[1] -= self.state[1]
        state *= merge_weights[:, None]
        return state

    def merge(self, summed_updates: np.ndarray) -> None:
        """Update ``state`` from the sum of the ``descend`` results over all shards."""
        self.state[0] = summed_updates[0]
        self.state[1] += summed_updates[1]

    def machine(self) -> FactorizationMachine:
        """Build a model from the current ``state``, folding the mean-centering into its weights and bias."""
        params = self.state[0].astype(np.float64)
        centers = self._centres
        weights, factors = params[:-1, 0], params[:-1, 1:]
        mean = centers @ factors
        squared_norms = (factors**2).sum(axis=1)
        bias = (
            params[-1, 0]
            - centers @ weights
            + 0.5 * (mean @ mean - squared_norms @ centers**2)
        )
        coefs = np.zeros((params.shape[1], self._size), np.float32)
        coefs[0, self._seen], coefs[1:, self._seen] = (
            weights + squared_norms * centers - factors @ mean,
            factors.T,
        )
        return FactorizationMachine(float(bias), coefs[0], coefs[1:])

    def _penalties(self, progress: float) -> np.ndarray:
        """Return the L1 penalties for weights and factors at the given fraction of training.

        A factor's gradient depends on the other factors being nonzero, so their penalty warms up until halfway.
        The penalty on predictive weights starts high, so that frequent features are selected before many rare ones.
        """
        config, std_devs = self._training, self._spreads
        weight_decay_scale = _INITIAL_WEIGHT_EXCESS * max(1 - 2 * progress, 0) + 1
        weight_penalties = np.where(
            self._telling, config.weight_penalty * weight_decay_scale, std_devs
        )
        factor_warmup_scale = np.maximum(
            std_devs ** min(2 * progress, 1), np.minimum(std_devs, _INITIAL_SPREAD)
        )
        return np.column_stack(
            [
                weight_penalties,
                *[config.factor_penalty * factor_warmup_scale] * config.factors,
            ]
        )

    def _minibatches(
        self, counts: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (state indices, feature counts, flat indices of nonzero design matrix entries, labels) per minibatch."""
        offsets = counts_to_offsets(counts)
        feature_to_index = np.zeros(self._size, np.int32)
        feature_to_index[self._seen] = np.arange(len(self._seen))
        for rows in np.array_split(
            np.arange(len(labels)), -(-len(labels) // self._training.batch_rows)
        ):
            batch_features = features[offsets[rows[0]] : offsets[rows[-1] + 1]]
            distinct, columns, feature_counts = np.unique(
                batch_features, return_inverse=True, return_counts=True
            )
            nonzero_indices = expand_runs(counts[rows])[0] * len(distinct) + columns
            yield feature_to_index[distinct], feature_counts.astype(
                np.float32
            ), nonzero_indices.astype(np.uint32), labels[rows]

    def _step(
        self,
        state: np.ndarray,
        penalties: np.ndarray,
        state_indices: np.ndarray,
        feature_counts: np.ndarray,
        nonzero_indices: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        config = self._training
        centers = self._centres[state_indices]
        (params, grad_squares), bias = (
            state.take(state_indices, axis=1).swapaxes(1, 2).copy(),
            state[:, -1, 0],
        )
        design_matrix = np.zeros((len(labels), len(state_indices)), np.float32)
        design_matrix.ravel()[nonzero_indices] = 1
        squared_norms = (params[1:] ** 2).sum(axis=0)
        totals = (
            design_matrix @ np.vstack([params, squared_norms * (1 - 2 * centers)]).T
        )
        sums = totals[:, :-1] - params @ centers
        self_interactions = totals[:, -1] + squared_norms @ centers**2
        log_odds = (
            bias[0]
            + sums[:, 0]
            + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - self_interactions)
        )
        errors = (np.exp(-np.logaddexp(0, -log_odds.clip(-20, 20))) - labels).astype(
            np.float32
        )

        growth = np.abs(errors) * (
            design_matrix @ (config.factor_rate / np.sqrt(grad_squares[-1]))
        )
        damped_errors = errors / np.maximum(growth / _MAX_GROWTH, 1)
        example_grads = np.vstack(
            [
                errors,
                (damped_errors * sums[:, 1:].T).clip(-_MAX_PULL, _MAX_PULL),
                damped_errors,
            ]
        )
        feature_grads = example_grads @ design_matrix
        gradients = feature_grads[:-1] - np.outer(
            example_grads[:-1].sum(axis=1), centers
        )
        gradients[1:] -= params[1:] * (
            feature_grads[-1] * (1 - 2 * centers) + damped_errors.sum() * centers**2
        )

        grad_squares += gradients**2
        learning_rates = np.float32(
            [[config.weight_rate]] + [[config.factor_rate]] * config.factors
        ) / np.sqrt(grad_squares)
        params -= learning_rates * gradients
        shrinkage = (
            learning_rates * feature_counts * penalties.take(state_indices, axis=0).T
        )
        params -= np.maximum(np.minimum(params, shrinkage), -shrinkage)
        state[0, state_indices], state[1, state_indices] = params.T, grad_squares.T
        bias[1] += errors.sum() ** 2
        bias[0] -= config.weight_rate * errors.sum() / math.sqrt(bias[1])


def _is_predictive(feature_counts: np.ndarray, label_totals: np.ndarray) -> np.ndarray:
    """Return whether each feature occurs in at least two examples and passes the G-test and odds ratio thresholds."""
    g_statistic, log_odds = 0, []
    for observed in (feature_counts, label_totals[:, None] - feature_counts):
        expected = np.outer(
            label_totals / max(label_totals.sum(), 1), observed.sum(axis=0)
        )
        g_statistic += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-12))
        ).sum(axis=0)
        log_odds.append(np.log((observed[1] + 0.5) / (observed[0] + 0.5)))
    has_large_effect = np.abs(log_odds[0] - log_odds[1]) >= math.log(_MIN_ODDS_RATIO)
    return (
        (feature_counts.sum(axis=0) > 1)
        & (g_statistic >= _G_TEST_CRITICAL_VALUE)
        & has_large_effect
    )
