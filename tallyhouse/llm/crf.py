"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import concat_ranges

_TRAINING_STEPS = 80


class LinearChainCRF(NamedTuple):
    """A binary linear-chain CRF.

    A label sequence's score is the sum of the emission score ``features @ weights`` for each item
    labelled 1 and the transition score for each pair of adjacent labels.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, emissions: Sequence[float]) -> list[bool]:
        """Decode the most likely labels for a sequence, given each item's ``features @ weights``."""
        if not emissions:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_1 + trans_10, score_0 + trans_00),
                max(score_1 + trans_11, score_0 + trans_01) + emission,
            )
        labels = [score_1 > score_0]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]

    def expectations(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm over a ragged array of sequences.

        Returns each item's marginal probability of label 1 and the expected transition counts.
        """
        potentials = np.exp(np.clip(np.outer(emissions, [-0.5, 0.5]), -100, 100))
        transition_potentials = np.exp(self.transitions)
        starts, lengths = offsets[:-1], np.diff(offsets)
        indices_by_step = [
            starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
        ]
        forward = potentials.copy()
        backward = potentials.copy()
        for indices in indices_by_step:
            forward[indices] *= _normalise_rows(
                forward[indices - 1] @ transition_potentials
            )
        for indices in reversed(indices_by_step):
            backward[indices - 1] *= _normalise_rows(
                backward[indices] @ transition_potentials.T
            )
        successors = _indices_with_predecessor(offsets)
        pair_scores = (
            forward[successors - 1, :, None]
            * transition_potentials
            * backward[successors, None, :]
        )
        marginals = _normalise_rows(forward * backward / potentials)[:, 1]
        return marginals, _normalise_rows(pair_scores.reshape(-1, 4)).sum(axis=0)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF to ragged sequences by maximising the L2-regularised log-likelihood with Rprop."""
    successors = _indices_with_predecessor(offsets)
    observed_transitions = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    )
    parameters = np.zeros(features.shape[1] + 4)
    model = LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))
    step_sizes = np.full_like(parameters, 0.1)
    previous_signs = np.zeros_like(parameters)
    for _ in range(_TRAINING_STEPS):
        marginals, expected_transitions = model.expectations(
            features @ model.weights, offsets
        )
        gradient = np.append(
            (labels - marginals) @ features, observed_transitions - expected_transitions
        )
        signs = np.sign(gradient - l2_penalty * parameters)
        sign_changed = signs * previous_signs < 0
        step_sizes = np.minimum(
            step_sizes * np.where(sign_changed, 0.5, np.where(previous_signs, 1.2, 1)),
            1,
        )
        previous_signs = np.where(sign_changed, 0, signs)
        parameters += step_sizes * previous_signs
    return model


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _indices_with_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all items except the first in each sequence."""
    return concat_ranges(offsets[:-1] + 1, np.maximum(np.diff(offsets) - 1, 0))
