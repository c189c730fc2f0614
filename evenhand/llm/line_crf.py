"""A linear-chain conditional random field with the labels boilerplate (0) and content (1)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from evenhand.llm.descent import minimize


@dataclass(frozen=True)
class LineCrf:
    """A CRF that scores a labelling by its content lines' weighted features plus its transitions.

    ``transitions[a][b]`` is the score of label ``b`` following label ``a``.
    """

    weights: Sequence[float]
    transitions: Sequence[Sequence[float]]

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labelling of each sequence of lines, preferring content on ties."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        emissions = (features * self.weights).sum(axis=1).tolist()
        labels = np.zeros(len(emissions), bool)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            boilerplate_score = 0.0
            content_score = emissions[start]
            backpointers = [(False, False)]
            for emission in emissions[start + 1 : end]:
                to_boilerplate = boilerplate_score + trans_00, content_score + trans_10
                to_content = boilerplate_score + trans_01, content_score + trans_11
                backpointers.append(
                    (
                        to_boilerplate[1] >= to_boilerplate[0],
                        to_content[1] >= to_content[0],
                    )
                )
                boilerplate_score = max(to_boilerplate)
                content_score = max(to_content) + emission
            label = content_score >= boilerplate_score
            for line in range(end - 1, start - 1, -1):
                labels[line] = label
                label = backpointers[line - start][label]
        return labels

    def _parameters(self) -> np.ndarray:
        return np.concatenate([self.weights, np.ravel(self.transitions)])

    def refit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float,
    ) -> LineCrf:
        """Fit a new model to non-empty labelled sequences, with a Gaussian prior around this one.

        ``l2_penalty`` is the precision of the prior. With no sequences, the model is unchanged.
        """
        prior = self._parameters()

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = chain_loss(parameters, features, labels, offsets)
            delta = parameters - prior
            return nll + l2_penalty * delta @ delta / 2, gradient + l2_penalty * delta

        fitted = minimize(loss, prior)
        *weights, trans_00, trans_01, trans_10, trans_11 = fitted.tolist()
        return LineCrf(tuple(weights), ((trans_00, trans_01), (trans_10, trans_11)))


def chain_loss(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood and its gradient with batched forward-backward.

    ``parameters`` holds the feature weights, then the four transition scores in row-major order.
    """
    transitions = parameters[-4:].reshape(2, 2)
    emissions = np.outer(features @ parameters[:-4], [0, 1])
    lengths = np.diff(offsets)
    lines_by_step = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for lines in lines_by_step:
        prev_scores = forward[lines - 1]
        forward[lines] += np.logaddexp(
            prev_scores[:, :1] + transitions[0], prev_scores[:, 1:] + transitions[1]
        )
    for lines in reversed(lines_by_step):
        next_scores = emissions[lines] + backward[lines]
        backward[lines - 1] = np.logaddexp(
            next_scores[:, :1] + transitions[:, 0],
            next_scores[:, 1:] + transitions[:, 1],
        )

    log_partition = np.logaddexp(*forward[offsets[1:] - 1].T)
    backward -= np.repeat(log_partition, lengths)[:, None]
    successors = np.delete(np.arange(len(labels)), offsets[:-1])
    pair_log_probs = (
        forward[successors - 1, :, None]
        + transitions
        + (emissions + backward)[successors, None, :]
    )
    transition_counts = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    )
    nll = (
        log_partition.sum()
        - emissions[labels, 1].sum()
        - transition_counts @ parameters[-4:]
    )
    weight_gradient = (np.exp(forward + backward)[:, 1] - labels) @ features
    return nll, np.concatenate(
        [
            weight_gradient,
            np.exp(pair_log_probs).sum(axis=0).ravel() - transition_counts,
        ]
    )
