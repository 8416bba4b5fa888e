"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira 2001).

Sequences are concatenated into one chain, with a padding token fixed to label 0 before each and after the last.
With two labels, a message is a single number (the odds of label 1), so long sequences cannot cause underflow.
"""

from typing import NamedTuple

import numpy as np

from matinee.llm.arrays import lengths_to_segment_ids

LANE_TOKENS = 64
MAX_SCORE = 40.0
# The prior assumes that label 1 is rare.
PRIOR_TRANSITIONS = (0.0, -7.0, 0.0, -7.0)


class ForwardBackward:
    """Forward-backward messages computed from per-token scores for label 1 and the 2 x 2 transition scores."""

    def __init__(self, scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray):
        self._tokens = (
            np.arange(len(scores)) + lengths_to_segment_ids(np.diff(bounds)) + 1
        )
        self._odds = self.padded(np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE)))
        self._factors = np.exp(transitions)
        self._forward = _compute_messages(self._odds, self._factors)
        self._backward = _compute_messages(self._odds[::-1], self._factors.T)[::-1]

    def padded(self, values: np.ndarray) -> np.ndarray:
        """Pad per-token values with a zero before each sequence and after the last."""
        padded_values = np.zeros(
            self._tokens[-1] + 2 if len(values) else 1, dtype=values.dtype
        )
        padded_values[self._tokens] = values
        return padded_values

    def marginals(self) -> np.ndarray:
        """Return each token's marginal probability of label 1."""
        odds = (self._forward * self._odds * self._backward)[self._tokens]
        return odds / (1 + odds)

    def expected_transitions(self) -> np.ndarray:
        """Return the 2 x 2 matrix of expected label transition counts."""
        left = (self._forward * self._odds)[:-1]
        right = (self._backward * self._odds)[1:]
        joint = self._factors.reshape(4, 1) * np.stack(
            [np.ones_like(left), right, left, left * right]
        )
        return (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)


class CrfWeights(NamedTuple):
    """CRF parameters: per-feature weights for label 1 and the transition scores."""

    features: np.ndarray
    transitions: np.ndarray


def fit_weights(
    word_features: np.ndarray,
    words: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    l2_penalty: float,
    steps: int = 50,
) -> CrfWeights:
    """Maximise the label likelihood with Rprop, under a Gaussian prior of precision ``l2_penalty``.

    ``word_features`` has one row of feature ids per distinct word, and ``words`` maps each token to its row.
    """
    n_words, features_per_word = word_features.shape
    prior = np.concatenate(
        [np.zeros(word_features.max(initial=-1) + 1), PRIOR_TRANSITIONS]
    )
    weights = prior.copy()
    features = weights[:-4]
    transitions = weights[-4:].reshape(2, 2)
    step_sizes = np.full_like(weights, 0.3)
    prev_grad = np.zeros_like(weights)
    for _ in range(steps):
        chain = ForwardBackward(
            features[word_features].sum(axis=1)[words], bounds, transitions
        )
        path = chain.padded(labels.astype(np.int64))
        word_grad = np.bincount(words, labels - chain.marginals(), n_words)
        feature_grad = np.bincount(
            word_features.ravel(),
            np.repeat(word_grad, features_per_word),
            len(features),
        )
        transition_grad = (
            np.bincount(2 * path[:-1] + path[1:], minlength=4)
            - chain.expected_transitions().ravel()
        )
        grad = np.concatenate([feature_grad, transition_grad]) - l2_penalty * (
            weights - prior
        )
        sign_agreement = np.sign(grad * prev_grad)
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_grad = np.where(sign_agreement < 0, 0.0, grad)
        weights += np.sign(prev_grad) * step_sizes
    return CrfWeights(features, transitions)


def _compute_messages(odds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute each token's incoming message: the odds of label 1 given all preceding tokens.

    The chain is split into fixed-length lanes that are processed together as a vector. Each lane is then rerun from the
    final state of the previous lane until convergence. The influence of the initial state decays quickly, so two passes
    are usually enough.
    """
    lanes = (
        np.pad(odds, (0, -len(odds) % LANE_TOKENS)).reshape(-1, LANE_TOKENS).T.copy()
    )
    messages = np.empty_like(lanes)
    initial_state = np.zeros(lanes.shape[1])
    while True:
        state = initial_state
        for step in range(LANE_TOKENS):
            messages[step] = (factors[0, 1] + factors[1, 1] * state) / (
                factors[0, 0] + factors[1, 0] * state
            )
            state = messages[step] * lanes[step]
        next_initial_state = np.concatenate([[0.0], state[:-1]])
        if np.allclose(next_initial_state, initial_state, rtol=1e-12, atol=0):
            return messages.T.ravel()[: len(odds)]
        initial_state = next_initial_state
