"""A NumPy implementation of a bidirectional GRU that classifies every byte of a segment.

Input is a time-major (position, segment) matrix of symbols, so each time step processes the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for short segments. It leaves the hidden state unchanged and is not classified.
PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """Model parameters. The first axis of every array except `bias` is the direction (forward, backward)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _StepCache(NamedTuple):
    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def init_weights(units: int, classes: int, rng: np.random.Generator) -> Weights:
    inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, units))
    # Initialize units with different memory timescales. Padding saturates the update gate to preserve the state.
    inputs[:, _UPDATE] += np.linspace(-0.5, 1.5, units)
    inputs[:, _UPDATE, PADDING] = 1000
    recurrent = rng.normal(0, 0.5 / np.sqrt(units), (2, 3, units, units))
    outputs = rng.normal(0, 0.1, (2, classes, units))
    return Weights(
        *(
            w.astype(np.float32)
            for w in (inputs, recurrent, outputs, np.zeros((classes, 1)))
        )
    )


def predict_position_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (position, class, segment). Padded positions are zero."""
    return _compute_probabilities(
        weights, symbols, [_read(weights, direction, symbols) for direction in (0, 1)]
    )


def compute_loss_and_gradient(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean per-byte cross-entropy against segment labels, and backpropagate it through time."""
    caches = [list(_read(weights, direction, symbols)) for direction in (0, 1)]
    errors = _compute_probabilities(weights, symbols, caches)
    is_byte = symbols != PADDING
    target_index = (slice(None), labels, np.arange(len(labels)))
    loss = -np.log(errors[target_index][is_byte] + 1e-30).mean()
    errors[target_index] -= is_byte
    errors /= int(is_byte.sum())

    gradient = Weights(*map(np.zeros_like, weights))
    gradient.bias[:, 0] = errors.sum(axis=(0, 2))
    for direction, (order, cache) in enumerate(zip(_DIRECTION_SLICES, caches)):
        states, prev_states, gates, recurrent_proj = map(np.stack, zip(*cache))
        update, reset, candidate = gates.swapaxes(0, 1)
        # Derivatives of the state with respect to each gate's pre-activation. Gates use (1 + tanh) / 2.
        d_candidate = (1 - update) * (1 - candidate**2)
        d_update = (prev_states - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * recurrent_proj * 2 * reset * (1 - reset)
        d_inputs = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_recurrent = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        state_grads = errors[order].swapaxes(1, 2) @ weights.outputs[direction]
        recurrent_t = weights.recurrent[direction].swapaxes(1, 2).copy()
        for t in range(len(states) - 1, 0, -1):
            state_grads[t - 1] += state_grads[t] * update[t] + (
                state_grads[t] * d_recurrent[t] @ recurrent_t
            ).sum(0)

        units = states.shape[-1]
        flat_indices = (
            symbols[order].astype(np.intp)[..., None] * units + np.arange(units)
        ).ravel()
        for gate in (_UPDATE, _RESET, _CANDIDATE):
            input_grads = np.bincount(
                flat_indices,
                (d_inputs[:, gate] * state_grads).ravel(),
                (PADDING + 1) * units,
            )
            gradient.inputs[direction, gate] = input_grads.reshape(-1, units)
            gate_grads = (d_recurrent[:, gate] * state_grads).reshape(-1, units)
            gradient.recurrent[direction, gate] = (
                prev_states.reshape(-1, units).T @ gate_grads
            )
        gradient.outputs[direction] = (errors[order] @ states).sum(axis=0)
    return float(loss), gradient


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train in place on (symbols, labels) batches, using Adam with gradient clipping and learning rate decay."""
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step, (symbols, labels) in zip(range(1, steps + 1), batches):
        _, gradient = compute_loss_and_gradient(weights, symbols, labels)
        norm = max(1.0, float(np.sqrt(sum((grad**2).sum() for grad in gradient))))
        lr = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for weight, grad, m, v in zip(weights, gradient, first_moments, second_moments):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * ((grad / norm) ** 2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _read(
    weights: Weights, direction: int, symbols: np.ndarray
) -> Iterator[_StepCache]:
    inputs = weights.inputs[direction]
    recurrent = weights.recurrent[direction]
    state = np.zeros((symbols.shape[1], inputs.shape[-1]), inputs.dtype)
    for step_symbols in symbols[_DIRECTION_SLICES[direction]]:
        gates = inputs.take(step_symbols, axis=1)
        recurrent_proj = state @ recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += recurrent_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * recurrent_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield _StepCache(state, prev_state, gates, recurrent_proj[_CANDIDATE])


def _compute_probabilities(
    weights: Weights, symbols: np.ndarray, caches: list[Iterable[_StepCache]]
) -> np.ndarray:
    scores = np.tile(weights.bias, (len(symbols), 1, symbols.shape[1]))
    for order, output_weights, cache in zip(_DIRECTION_SLICES, weights.outputs, caches):
        for step_scores, step in zip(scores[order], cache):
            step_scores += output_weights @ step.state.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (symbols != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores
