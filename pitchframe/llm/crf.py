"""A linear-chain conditional random field with two tags, over concatenated sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001. ``features`` has one row of feature
indices per template and one column per token, and ``is_start`` marks the first token of each sequence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pitchframe.llm.optimise import dot, minimise

_MAX_LOG_POTENTIAL = 40.0


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: each feature's weight for tag 1, and the transition scores from tag ``i`` to tag ``j``.

    The first token of a sequence is treated as following tag 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        if not len(is_start):
            return np.zeros(0)
        forward, backward = _forward_backward(self._potentials(features, is_start))
        unnormalised = forward * backward
        return unnormalised[1] / unnormalised.sum(axis=0)

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for tag 1, the sum of its feature weights."""
        return sum(self.weights[template] for template in features)

    def marginals_in_chunks(self, chunks: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Compute the exact marginals of one sequence from the ``evidence`` of its consecutive non-empty chunks.

        Chunks are processed one at a time. Each needs only a forward and a backward message from its neighbours.
        """

        def chunk_potentials(
            evidence: np.ndarray, forward_message: np.ndarray
        ) -> np.ndarray:
            potentials = self._steps(evidence, np.zeros(len(evidence), dtype=bool))
            potentials[:, :, 0] *= forward_message[:, None]
            return potentials

        forward_messages = [np.array([1.0, 0.0])]
        backward_message = np.ones(2)
        marginals = []
        for evidence in chunks[:-1]:
            forward_messages.append(
                _forward_messages(chunk_potentials(evidence, forward_messages[-1]))[
                    :, -1
                ].copy()
            )
        for evidence, forward_message in reversed(list(zip(chunks, forward_messages))):
            potentials = chunk_potentials(evidence, np.ones(2))
            potentials[:, :, -1] *= backward_message
            first_potential = potentials[:, :, 0].copy()
            potentials[:, :, 0] *= forward_message[:, None]
            forward, backward = _forward_backward(potentials)
            marginals.append(
                forward[1] * backward[1] / (forward * backward).sum(axis=0)
            )
            backward_message = (first_potential * backward[:, 0]).sum(axis=1)
            backward_message /= backward_message.sum()
        return marginals[::-1]

    def _potentials(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        return self._steps(self.evidence(features), is_start)

    def _steps(self, evidence: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Build the potentials, where ``[i, j, t]`` is the weight of tag ``j`` at token ``t`` following tag ``i``."""
        transition_potentials = _bounded_exp(self.transitions)[:, :, None]
        potentials = np.where(
            is_start, transition_potentials[:1], transition_potentials
        )
        potentials[:, 1] *= _bounded_exp(evidence)
        return potentials


def fit_chain(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    penalty: float,
    iterations: int,
) -> ChainModel:
    """Fit a CRF to boolean ``tags`` by maximum likelihood, with L2 regularisation weighted by ``penalty / 2``."""
    active_features, feature_indices = np.unique(features, return_inverse=True)
    tags, positions = tags.astype(np.int64), np.arange(len(tags))
    prev_tags = np.where(is_start, 0, np.roll(tags, 1))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = ChainModel(
            parameters[4:], parameters[:4].reshape(2, 2)
        )._potentials(feature_indices, is_start)
        forward, backward = _forward_backward(potentials)
        pairwise_forward = (
            np.where(is_start, [[1.0], [0.0]], np.roll(forward, 1, axis=1))[:, None]
            * potentials
        )
        loss = np.log(
            pairwise_forward.sum(axis=(0, 1)) / potentials[prev_tags, tags, positions]
        ).sum()

        residuals = pairwise_forward * backward
        residuals /= residuals.sum(axis=(0, 1))
        residuals[prev_tags, tags, positions] -= 1
        token_grad = residuals[:, 1].sum(axis=0)
        feature_grad = sum(
            np.bincount(template, token_grad, len(active_features))
            for template in feature_indices
        )
        gradient = np.concatenate([residuals.sum(axis=2).ravel(), feature_grad])
        return (
            loss + penalty * dot(parameters, parameters) / 2,
            gradient + penalty * parameters,
        )

    solution = minimise(
        loss_and_gradient, np.zeros(4 + len(active_features)), iterations
    )
    weights = np.zeros(feature_count, dtype=np.float32)
    weights[active_features] = solution[4:]
    return ChainModel(weights, solution[:4].reshape(2, 2))


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    backward = np.ones(potentials.shape[1:])
    backward[:, :-1] = _forward_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[
        :, -2::-1
    ]
    return _forward_messages(potentials), backward


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the normalised forward weight of each tag at each token, summed over all paths that lead to it.

    Uses a parallel prefix scan: adjacent potentials are multiplied and the half-length chain is solved first. This
    computes the standard forward recursion in O(log n) array operations for a sequence of length n.
    """
    messages = np.empty(potentials.shape[1:])
    messages[:, 0] = potentials[:, :, 0].sum(axis=0)
    if potentials.shape[2] > 1:
        even = potentials[:, :, :-1:2]
        odd = potentials[:, :, 1::2]
        pair_products = even[:, :1] * odd[:1] + even[:, 1:] * odd[1:]
        messages[:, 1::2] = _forward_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        messages[:, 2::2] = (messages[:, None, 1:-1:2] * potentials[:, :, 2::2]).sum(
            axis=0
        )
    return messages / messages.sum(axis=0)


def _bounded_exp(values: np.ndarray) -> np.ndarray:
    return np.exp(
        np.clip(values, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL), dtype=np.float64
    )
