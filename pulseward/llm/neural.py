"""The pieces of the small networks that run inside tasks: a bidirectional GRU, its gradients, and Adam.

Gates and proposals use the softsign ``x / (1 + |x|)``, which NumPy computes four times as fast as ``tanh``.
"""

from typing import NamedTuple

import numpy as np

from pulseward.llm.texts import lengths_to_offsets, expand_run_indices

Weights = dict[str, np.ndarray]
MAX_GRADIENT_NORM = 1.0


class Windows(NamedTuple):
    """Stretches of sequences that lie end to end. Sequence ``i`` has the windows ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    size: int

    @classmethod
    def covering(cls, sequence_bounds: np.ndarray, size: int, stride: int) -> "Windows":
        """Windows that leave out no element. An empty sequence has one empty window."""
        counts = (
            1 + np.maximum(0, np.diff(sequence_bounds) - size + stride - 1) // stride
        )
        owners, numbers = expand_run_indices(counts)
        return cls(
            sequence_bounds[owners] + stride * numbers,
            sequence_bounds[owners + 1],
            lengths_to_offsets(counts),
            size,
        )

    def read(
        self, elements: np.ndarray, chosen: np.ndarray | slice, padding: int
    ) -> np.ndarray:
        """The chosen windows as the columns of a matrix, padded where their sequences end."""
        places = self.starts[chosen] + np.arange(self.size)[:, None]
        found = elements.take(places, mode="clip") if len(elements) else places
        return np.where(places < self.ends[chosen], found, np.intp(padding))

    def portions(self, size: int = 1024) -> list[slice]:
        """All windows, in groups that fit a processor's cache."""
        return [
            slice(start, start + size) for start in range(0, len(self.starts), size)
        ]


def init_weight_matrix(random: np.random.Generator, *shape: int) -> np.ndarray:
    """First weights for a layer whose inputs run along the last axis."""
    return (random.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


def init_gru_weights(
    random: np.random.Generator, n_inputs: int, n_hidden: int
) -> Weights:
    """For both directions, the first weights of update gate, reset gate and proposal."""
    return {
        "input": init_weight_matrix(random, 2, 3 * n_hidden, n_inputs),
        "recurrent": init_weight_matrix(random, 2, 3 * n_hidden, n_hidden),
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
    }


def run_gru(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """From inputs by position, window and feature to both directions' states by position, unit and window.

    A ``tape`` receives what ``gru_gradients`` needs.
    """
    (n_steps, n_windows, _), n = inputs.shape, weights["recurrent"].shape[2]
    states = np.empty((n_steps, 2 * n, n_windows), inputs.dtype)
    state = np.zeros((2, n, n_windows), inputs.dtype)
    for step in range(n_steps):
        driven = weights["input"] @ inputs.take([step, -1 - step], axis=0).mT
        driven += weights["bias"]
        recalled = weights["recurrent"] @ state
        gates = _softsign(driven[:, : 2 * n] + recalled[:, : 2 * n])
        gates += 1
        gates *= 0.5
        proposal = _softsign(driven[:, 2 * n :] + gates[:, n:] * recalled[:, 2 * n :])
        if tape is not None:
            tape.append((state, gates, proposal, recalled[:, 2 * n :]))
        state = state + gates[:, :n] * (proposal - state)
        states[step, :n], states[-1 - step, n:] = state
    return states


def gru_gradients(
    weights: Weights, inputs: np.ndarray, tape: list, d_states: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagation through time: from the gradient of the states to those of the weights and the inputs."""
    (n_steps, n_windows, _), n = inputs.shape, weights["recurrent"].shape[2]
    d_driven = np.empty((n_steps, 2, 3 * n, n_windows), inputs.dtype)
    d_recalled, d_state = np.empty_like(d_driven), 0
    from_above = np.stack((d_states[:, :n], d_states[::-1, n:]), axis=1)
    for step in reversed(range(n_steps)):
        previous, gates, proposal, recalled = tape[step]
        d_state = d_state + from_above[step]
        d_proposal = d_state * gates[:, :n] * (1 - np.abs(proposal)) ** 2
        d_gates = np.concatenate(
            (d_state * (proposal - previous), d_proposal * recalled), axis=1
        )
        d_gates *= 2 * np.minimum(gates, 1 - gates) ** 2
        np.concatenate((d_gates, d_proposal), axis=1, out=d_driven[step])
        np.concatenate(
            (d_gates, d_proposal * gates[:, n:]), axis=1, out=d_recalled[step]
        )
        d_state = (
            d_state * (1 - gates[:, :n]) + weights["recurrent"].mT @ d_recalled[step]
        )
    gradients = {
        "input": (d_driven @ np.stack((inputs, inputs[::-1]), axis=1)).sum(axis=0),
        "recurrent": (d_recalled @ np.stack([entry[0] for entry in tape]).mT).sum(
            axis=0
        ),
        "bias": d_driven.sum(axis=0).sum(axis=-1, keepdims=True),
    }
    d_inputs = d_driven.mT @ weights["input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Probabilities along the axis."""
    raised = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return raised / raised.sum(axis=axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The probabilities that log-odds stand for."""
    return np.exp(-np.logaddexp(0, -logits))


def _softsign(values: np.ndarray) -> np.ndarray:
    sizes = np.abs(values)
    sizes += 1
    return np.divide(values, sizes, out=sizes)


class Adam:
    """Updates weights in place, with clipped gradients and a rate that falls to 0 over the given steps."""

    def __init__(
        self, weights: Weights, rate: float, n_steps: int, decay: float = 0.0
    ) -> None:
        self._weights = weights
        self._rate = rate
        self._n_steps = n_steps
        self._decay = decay
        self._moments: dict[str, tuple] = {}
        self._taken = 0

    def step(self, gradients: Weights) -> None:
        norm = float(
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients.values()))
        )
        rate = self._rate * (1 - self._taken / self._n_steps)
        self._taken += 1
        rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            gradient = gradient / max(1.0, norm / MAX_GRADIENT_NORM)
            mean, square = self._moments.get(name, (0, 0))
            mean, square = self._moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.99 * square + 0.01 * gradient**2,
            )
            self._weights[name] -= rate * (
                mean / (np.sqrt(square) + 1e-8) + self._decay * self._weights[name]
            )
