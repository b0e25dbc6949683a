"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Inputs are byte windows of shape (time, window). Hidden states have shape (direction, unit, window), so each operation
is vectorized over long rows and both directions advance in the same call. The network has no biases beyond those that
the embedding learns, and the embedding of `PAD` stays zero. A zero state therefore passes through padding unchanged,
and the backward direction starts at the last non-padding byte of a short window.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256


class Weights(NamedTuple):
    """Model parameters. Rows of `inputs` and `recurrent` are stacked as reset gate, update gate and candidate state."""

    embedding: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    prior: np.ndarray


class _TimeStep(NamedTuple):
    embedded: np.ndarray
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(
    n_labels: int, units: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    weights = Weights(
        embedding=sample_normal(0.5, PAD + 1, embedding_dim),
        inputs=sample_normal(embedding_dim**-0.5, 2, 3 * units, embedding_dim),
        recurrent=sample_normal(units**-0.5, 2, 3 * units, units),
        output=sample_normal(units**-0.5, 2, n_labels, units),
        prior=sample_normal(0, n_labels, 1),
    )
    weights.embedding[PAD] = 0
    return weights


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1]], axis=1)


def _forward_steps(weights: Weights, windows: np.ndarray) -> Iterator[_TimeStep]:
    units = weights.recurrent.shape[2]
    state = np.zeros((2, units, windows.shape[1]), weights.recurrent.dtype)
    for symbols in _stack_bidirectional(windows):
        embedded = weights.embedding.take(symbols, axis=0)
        input_proj = weights.inputs @ embedded.mT
        hidden_proj = weights.recurrent @ state
        gates = input_proj[:, : 2 * units]
        candidate = input_proj[:, 2 * units :]
        # (1 + tanh(x)) / 2 equals sigmoid(2x), and is by far the fastest way to compute a sigmoid in NumPy.
        gates += hidden_proj[:, : 2 * units]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset = gates[:, :units]
        update = gates[:, units:]
        hidden_proj = hidden_proj[:, 2 * units :]
        candidate += reset * hidden_proj
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= update
        state += candidate
        yield _TimeStep(
            embedded, prev_state, reset, update, hidden_proj, candidate, state
        )


def _compute_probabilities(
    weights: Weights, steps: Iterable[_TimeStep], shape: tuple[int, int]
) -> np.ndarray:
    scores = np.empty((shape[0], len(weights.prior), shape[1]), weights.prior.dtype)
    scores[:] = weights.prior
    for time, step in enumerate(steps):
        forward, backward = weights.output @ step.state
        scores[time] += forward
        scores[-1 - time] += backward
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def predict_byte_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return per-byte label probabilities of shape (time, label, window), with zeros at padding positions."""
    probabilities = _compute_probabilities(
        weights, _forward_steps(weights, windows), windows.shape
    )
    probabilities *= (windows != PAD)[:, None]
    return probabilities


def loss_and_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy over all non-padding bytes and its gradient, given one label per window."""
    steps = list(_forward_steps(weights, windows))
    error = _compute_probabilities(weights, steps, windows.shape)
    loss_weights = ((windows != PAD) / np.count_nonzero(windows != PAD)).astype(
        error.dtype
    )
    target_idx = np.s_[:, labels, np.arange(len(labels))]
    loss = -float((np.log(error[target_idx] + 1e-30) * loss_weights).sum())
    error[target_idx] -= 1
    error *= loss_weights[:, None]

    gradient = Weights(*map(np.zeros_like, weights))
    gradient.prior[:, 0] = error.sum(axis=(0, 2))
    d_state = np.zeros_like(steps[0].state)
    d_embedded = []
    for step, d_score in zip(reversed(steps), _stack_bidirectional(error)[::-1]):
        d_state += weights.output.mT @ d_score
        d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
        d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
        d_update = (
            d_state
            * (step.before - step.candidate)
            * 2
            * step.update
            * (1 - step.update)
        )
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj = np.concatenate(
            [d_reset, d_update, d_candidate * step.reset], axis=1
        )
        gradient.output[:] += d_score @ step.state.mT
        gradient.inputs[:] += d_input_proj @ step.embedded
        gradient.recurrent[:] += d_hidden_proj @ step.before.mT
        d_embedded.append(d_input_proj.mT @ weights.inputs)
        d_state = d_state * step.update + weights.recurrent.mT @ d_hidden_proj

    symbols = _stack_bidirectional(windows)[::-1].ravel()
    for column, values in enumerate(np.reshape(d_embedded, (len(symbols), -1)).T):
        gradient.embedding[:PAD, column] = np.bincount(symbols, values, PAD + 1)[:PAD]
    return loss, gradient


def fit(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Train `weights` in place with Adam, gradient clipping and linear learning rate decay to zero over `n_steps`."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, n_steps + 1), batches):
        gradient = loss_and_gradient(weights, windows, labels)[1]
        clip_scale = 1 / max(
            float(np.sqrt(sum((grad**2).sum() for grad in gradient))), 1
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad * clip_scale - first_moment)
            second_moment += 0.01 * ((grad * clip_scale) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
