"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each item is represented by the names of its features. Positive feature weights favour label 1.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from cartwright.llm.support.fitting import minimise_lbfgs

Item = Iterable[str]
LabelledSequence = tuple[Sequence[Item], Sequence[bool]]


@dataclass(frozen=True)
class CRFModel:
    """Feature weights and transition scores. ``transitions[a][b]`` scores label ``b`` after ``a``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: Iterable[Item]) -> list[bool]:
        """Return the most likely labels by Viterbi. Unknown features are ignored; ties go to 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0 = score_1 = 0.0
        backpointers: list[tuple[bool, bool]] = []
        for item in items:
            emission = sum(map(self.weights.get, item, repeat(0.0)))
            paths_to_0, paths_to_1 = (0.0, 0.0), (0.0, 0.0)
            if backpointers:
                paths_to_0 = (score_0 + trans_00, score_1 + trans_10)
                paths_to_1 = (score_0 + trans_01, score_1 + trans_11)
            backpointers.append(
                (paths_to_0[1] > paths_to_0[0], paths_to_1[1] > paths_to_1[0])
            )
            score_0 = max(paths_to_0)
            score_1 = max(paths_to_1) + emission
        labels, label = [], score_1 > score_0
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


class CRFObjective:
    """The L2-regularised negative log-likelihood of labelled sequences, and its gradient.

    The parameter vector holds the feature weights, in the order of ``names``, then the four
    transition scores. Sequences are processed as one batch, padded to the longest, so they should
    be of similar length.
    """

    def __init__(self, chains: Sequence[LabelledSequence], penalty: float) -> None:
        items = [item for chain, _ in chains for item in chain]
        self.names = sorted({name for item in items for name in item})
        feature_ids = {name: feature_id for feature_id, name in enumerate(self.names)}
        occurrences = [
            (item_id, feature_ids[name])
            for item_id, item in enumerate(items)
            for name in item
        ]
        self._items, self._features = (
            np.array(occurrences, np.int64).reshape(-1, 2).T.copy()
        )
        lengths = np.array([len(labels) for _, labels in chains])
        self._is_item = np.arange(lengths.max()) < lengths[:, None]
        self._penalty = penalty

        labels = np.zeros(self._is_item.shape, np.int64)
        labels[self._is_item] = [label for _, chain in chains for label in chain]
        transition_ids = (2 * labels[:, :-1] + labels[:, 1:])[self._is_item[:, 1:]]
        self._observed = np.append(
            self._feature_sums(labels), np.bincount(transition_ids, minlength=4)
        )

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[-4:].reshape(2, 2)
        is_item = self._is_item
        emissions = np.zeros((*is_item.shape, 2))
        emissions[is_item, 1] = np.bincount(
            self._items, params[self._features], is_item.sum()
        )

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, is_item.shape[1]):
            incoming = np.logaddexp.reduce(
                forward[:, t - 1, :, None] + transitions, axis=1
            )
            forward[:, t] = np.where(
                is_item[:, t, None], incoming + emissions[:, t], forward[:, t - 1]
            )
        for t in range(is_item.shape[1] - 1, 0, -1):
            outgoing = transitions + (emissions[:, t] + backward[:, t])[:, None]
            backward[:, t - 1] = (
                np.logaddexp.reduce(outgoing, axis=2) * is_item[:, t, None]
            )

        log_z = np.logaddexp.reduce(forward[:, -1], axis=1)
        forward -= log_z[:, None, None]
        log_edge_marginals = (
            forward[:, :-1, :, None] + transitions + (emissions + backward)[:, 1:, None]
        )
        expected = np.append(
            self._feature_sums(np.exp(forward[..., 1] + backward[..., 1])),
            np.exp(log_edge_marginals[is_item[:, 1:]]).sum(axis=0),
        )
        loss = (
            log_z.sum() - params @ self._observed + self._penalty * params @ params / 2
        )
        return loss, expected - self._observed + self._penalty * params

    def _feature_sums(self, item_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._features, item_values[self._is_item][self._items], len(self.names)
        )


def fit_crf(chains: Sequence[LabelledSequence], penalty: float = 1.0) -> CRFModel:
    """Fit a CRF by maximum conditional likelihood. With no items, the model always predicts 0."""
    chains = [chain for chain in chains if len(chain[1])]
    if not chains:
        return CRFModel({}, [[0.0, 0.0], [0.0, 0.0]])
    objective = CRFObjective(chains, penalty)
    params = minimise_lbfgs(objective, len(objective.names) + 4, tolerance=1e-4)
    return CRFModel(
        dict(zip(objective.names, params.tolist())), params[-4:].reshape(2, 2).tolist()
    )
