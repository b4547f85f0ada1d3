"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Each token has one active feature per template. Training and decoding are vectorised across all
sequences in a batch, one time step at a time, so every NumPy call covers thousands of tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from repo_pulse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Adam learning rate and decay rates for the first and second moments.
STEP, MEAN_DECAY, SQUARE_DECAY = 0.25, 0.8, 0.99


class PackedSequences:
    """Time-major token ordering for concatenated sequences, sorted by descending length.

    The sequences active at each time step are a prefix of those active at the previous one.
    ``steps`` holds the (previous, current) token slices for each time step after the first.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.order = starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + lengths_to_segment_ids(batch_sizes)
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, start), (_, end) in pairwise(
                pairwise(lengths_to_offsets(batch_sizes).tolist())
            )
        ]


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights (feature, label) and transition weights (label, next label)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most probable labels (Viterbi). ``features`` has shape (templates, tokens)."""
        packed = PackedSequences(lengths)
        scores = np.ascontiguousarray(
            self._scores(features).take(packed.order, axis=0).T
        )
        for prev, curr in packed.steps:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = scores.argmax(axis=0)
        for prev, curr in reversed(packed.steps):
            path[prev] = (scores[:, prev].T + self.transitions.T[path[curr]]).argmax(
                axis=1
            )
        labels = np.empty_like(path)
        labels[packed.order] = path
        return labels

    @classmethod
    def train(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        iterations: int = 80,
        l2: float = 0.3,
    ) -> Crf:
        """Maximise the L2-regularised likelihood of ``labels``. ``shape`` is (features, labels)."""
        feature_count, label_count = shape
        packed = PackedSequences(lengths)
        features = features[:, packed.order]
        targets = np.eye(label_count)[labels[packed.order]]
        observed_transitions = sum(
            targets[prev].T @ targets[curr] for prev, curr in packed.steps
        )
        weights, moment1, moment2 = np.zeros(
            (3, feature_count + label_count, label_count)
        )
        model = cls(weights[:feature_count], weights[feature_count:])
        feature_ids = features.ravel().astype(np.intp)
        for step in range(1, iterations + 1):
            label_probs, expected_transitions = model.marginals(features, packed)
            gradient = l2 * weights
            gradient[feature_count:] += expected_transitions - observed_transitions
            for label, errors in enumerate((label_probs - targets).T):
                errors = np.tile(errors, len(features))
                gradient[:feature_count, label] += np.bincount(
                    feature_ids, errors, feature_count
                )
            moment1 += (1 - MEAN_DECAY) * (gradient - moment1)
            moment2 += (1 - SQUARE_DECAY) * (gradient**2 - moment2)
            scale = np.sqrt(moment2 / (1 - SQUARE_DECAY**step)) + 1e-8
            weights -= STEP * moment1 / (1 - MEAN_DECAY**step) / scale
        return cls(
            model.emissions.astype(np.float32), model.transitions.astype(np.float32)
        )

    def marginals(
        self, features: np.ndarray, packed: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return label probabilities and expected transition counts using forward-backward.

        The tokens in ``features`` must already be in packed (time-major) order.
        """
        scores = self._scores(features)
        exp_transitions = np.exp(self.transitions)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        counts = np.zeros_like(exp_transitions)
        for prev, curr in packed.steps:
            forward[curr] = _normalise_rows(
                forward[prev] @ exp_transitions * exp_scores[curr]
            )
        for prev, curr in reversed(packed.steps):
            message = _normalise_rows(exp_scores[curr] * backward[curr])
            backward[prev] = message @ exp_transitions.T
            normaliser = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
            counts += (forward[prev] / normaliser).T @ message * exp_transitions
        return _normalise_rows(forward * backward), counts

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emissions.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.emissions.take(feature_ids, axis=0)
        return scores


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
