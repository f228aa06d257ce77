"""A binary linear-chain conditional random field (CRF), vectorised over batches of sequences."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from faultmart.llm.texts import lengths_to_offsets

BAD, GOOD, UNKNOWN = 0, 1, -1

_FORBIDDEN_SCORE = -1e6


class Chains:
    """A batch of concatenated sequences with the given lengths, processed one step at a time."""

    def __init__(self, lengths: np.ndarray):
        lengths = lengths[lengths > 0]
        offsets = lengths_to_offsets(lengths)
        self._lasts = np.repeat(offsets[1:] - 1, lengths)
        self._ends = offsets[1:] - 1
        self._followers = np.delete(np.arange(offsets[-1]), offsets[:-1])
        self._longest_first = offsets[:-1][np.argsort(-lengths, kind="stable")]
        self._running = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))

    def _at(self, step: int) -> np.ndarray:
        return self._longest_first[: self._running[step]] + step

    def forward_backward(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed log partition functions, marginals and expected transition counts.

        Both arguments are log potentials. `emissions` has one row per item, and `transitions` has
        one row per source label.
        """
        steps = range(1, len(self._running) - 1)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in map(self._at, steps):
            scores = forward[indices - 1, :, None] + transitions
            forward[indices] += np.logaddexp(scores[:, BAD], scores[:, GOOD])
        for indices in map(self._at, reversed(steps)):
            scores = transitions + (emissions[indices] + backward[indices])[:, None, :]
            backward[indices - 1] = np.logaddexp(scores[..., BAD], scores[..., GOOD])

        log_z = np.logaddexp(forward[:, BAD], forward[:, GOOD])
        backward -= log_z[self._lasts, None]
        suffix = (emissions + backward)[self._followers, None, :]
        counts = np.exp(
            forward[self._followers - 1, :, None] + transitions + suffix
        ).sum(axis=0)
        return log_z[self._ends].sum(), np.exp(forward + backward), counts


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights for `GOOD` vs. `BAD`, and 2x2 transition log potentials."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, params: np.ndarray) -> "ChainModel":
        """Build a model from a flat vector of the weights followed by the transitions."""
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the log potential of each label for each item."""
        return np.column_stack(
            [np.zeros(len(features)), (features * self.weights).sum(axis=1)]
        )

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is `GOOD`, given its full sequence."""
        marginals = Chains(lengths).forward_backward(
            self.emissions(features), self.transitions
        )[1]
        return marginals[:, GOOD] / marginals.sum(axis=1)


def fit_chain(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainModel:
    """Fit a CRF by maximum likelihood, marginalising over `UNKNOWN` labels.

    The L2 regularisation term is `l2_penalty / 2` times the sum of squared parameters. All
    parameters are 0 for empty input.
    """
    chains = Chains(lengths)
    label_mask = _FORBIDDEN_SCORE * np.column_stack([labels == GOOD, labels == BAD])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = ChainModel.of(params)
        emissions = model.emissions(features)
        unclamped = chains.forward_backward(emissions, model.transitions)
        clamped = chains.forward_backward(emissions + label_mask, model.transitions)
        nll, d_emissions, d_transitions = (
            a - b for a, b in zip(unclamped, clamped, strict=True)
        )
        grad = np.append(d_emissions[:, GOOD] @ features, d_transitions)
        return nll + l2_penalty * (params @ params) / 2, grad + l2_penalty * params

    return ChainModel.of(minimise(loss, np.zeros(features.shape[1] + 4)))


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 80,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `loss` must return its value and gradient."""
    value, grad = loss(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        if history:
            s, y = history[-1]
            direction = direction * (s @ y) / (y @ y)
        else:
            direction = direction / max(np.linalg.norm(grad), 1)
        for s, y in history:
            direction = direction + (alphas.pop() - y @ direction / (s @ y)) * s

        while (trial := loss(params + direction))[0] > value + 1e-4 * (
            grad @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - grad) > 0:
            history.append((direction, trial[1] - grad))
        improvement, params, (value, grad) = value - trial[0], params + direction, trial
        if improvement <= tolerance * max(value, 1):
            break
    return params
