"""A linear-chain conditional random field with two labels (Lafferty et al., ICML 2001).

Sequences are concatenated row-wise in a feature matrix, with their offsets in ``bounds``.
Computation is vectorized across sequences, one position per step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from panelkit.llm.fitting import minimise


def _iter_position_rows(
    bounds: np.ndarray, backwards: bool = False
) -> Iterator[np.ndarray]:
    """Yield row indices for each position except the first, skipping sequences that end earlier."""
    starts, lengths = bounds[:-1], np.diff(bounds)
    steps = range(1, lengths.max(initial=0))
    return (
        starts[lengths > step] + step for step in (steps[::-1] if backwards else steps)
    )


def _normalise_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[:, :1] + pairs[:, 1:])


class LinearChainCRF(NamedTuple):
    """A CRF with emission weights per feature and label, and transition weights per label pair."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi decoding. Ties go to label 0."""
        scores = features @ self.emissions
        backpointers = np.zeros(scores.shape, np.int8)
        for rows in _iter_position_rows(bounds):
            path_scores = scores[rows - 1, :, None] + self.transitions
            backpointers[rows] = path_scores[:, 1] > path_scores[:, 0]
            scores[rows] += np.maximum(path_scores[:, 0], path_scores[:, 1])
        labels = scores.argmax(axis=1)
        for rows in _iter_position_rows(bounds, backwards=True):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def expectations(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-row label marginals and expected transition counts using forward-backward."""
        transition_potentials = np.exp(self.transitions)
        emission_probs = _normalise_pairs(np.exp(features @ self.emissions))
        forward = emission_probs.copy()
        backward = np.ones_like(emission_probs)
        transition_counts = np.zeros((2, 2))
        for rows in _iter_position_rows(bounds):
            forward[rows] = _normalise_pairs(
                forward[rows - 1] @ transition_potentials * emission_probs[rows]
            )
        for rows in _iter_position_rows(bounds, backwards=True):
            prev_forward = forward[rows - 1]
            weighted_backward = emission_probs[rows] * backward[rows]
            prev_backward = weighted_backward @ transition_potentials.T
            backward[rows - 1] = _normalise_pairs(prev_backward)
            transition_counts += transition_potentials * (
                (_normalise_pairs(prev_forward * prev_backward) / prev_backward).T
                @ weighted_backward
            )
        return _normalise_pairs(forward * backward), transition_counts


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with L2 regularization."""
    one_hot = np.eye(2)[labels]
    observed_transitions = sum(
        (one_hot[rows - 1].T @ one_hot[rows] for rows in _iter_position_rows(bounds)),
        np.zeros((2, 2)),
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        marginals, expected_transitions = LinearChainCRF(
            *np.split(weights, [-2])
        ).expectations(features, bounds)
        return (
            np.vstack(
                [
                    features.T @ (marginals - one_hot),
                    expected_transitions - observed_transitions,
                ]
            )
            + l2_penalty * weights
        )

    weights = minimise(
        compute_gradient, np.zeros((features.shape[1] + 2, 2)), steps=120, rate=0.3
    )
    return LinearChainCRF(*np.split(weights, [-2]))
