"""Forward and backward passes for a bidirectional GRU with attention pooling, in NumPy.

See Cho et al. (2014) for the GRU cell, and Yang et al., "Hierarchical attention networks for document
classification" (2016), for the pooling. Arrays have shape (step, feature, window), so every
operation is vectorized over a batch of windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kithbook.llm.examples import sigmoid

Weights = dict[str, np.ndarray]

# Time step order for the forward and reverse directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


class ForwardCache(NamedTuple):
    """Values from the forward pass that are needed for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[list[tuple[np.ndarray, ...]]]
    states: np.ndarray
    attention: np.ndarray


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. GRU rows are stacked as update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "state": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "offset": np.zeros((2, 3 * n_hidden, 1)),
        "query": rng.normal(0, 0.1, 2 * n_hidden),
        "output": rng.normal(0, 0.1, 2 * n_hidden),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, keep_steps: bool = False
) -> ForwardCache:
    """Run the forward pass, producing one logit per window."""
    seq_len, _, batch_size = inputs.shape
    n_hidden = weights["state"].shape[2]
    states = np.empty((seq_len, 2, n_hidden, batch_size), inputs.dtype)
    steps = [[], []]
    for direction, order in enumerate(_DIRECTIONS):
        state = np.zeros((n_hidden, batch_size), inputs.dtype)
        for step in range(seq_len)[order]:
            x_proj = (
                weights["input"][direction] @ inputs[step]
                + weights["offset"][direction]
            )
            h_proj = weights["state"][direction] @ state
            update, reset = sigmoid(x_proj[:-n_hidden] + h_proj[:-n_hidden]).reshape(
                2, n_hidden, batch_size
            )
            candidate = np.tanh(x_proj[-n_hidden:] + reset * h_proj[-n_hidden:])
            if keep_steps:
                steps[direction].append(
                    (step, state, update, reset, candidate, h_proj[-n_hidden:])
                )
            state = np.add(
                state, update * (candidate - state), out=states[step, direction]
            )
    states = states.reshape(seq_len, 2 * n_hidden, batch_size)
    attention = softmax(weights["query"] @ states)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights["bias"]
    return ForwardCache(logits, inputs, steps, states, attention)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight and input gradients."""
    seq_len, state_size, batch_size = cache.states.shape
    d_values = cache.attention * d_logits
    d_scores = d_values * (
        weights["output"] @ cache.states + weights["bias"] - cache.logits
    )
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["bias"] += d_logits.sum()
    gradients["output"] += (cache.states @ d_values[:, :, None]).sum(axis=(0, 2))
    gradients["query"] += (cache.states @ d_scores[:, :, None]).sum(axis=(0, 2))
    head_weights = np.stack([weights["output"], weights["query"]], axis=1)
    d_states = (head_weights @ np.stack([d_values, d_scores], axis=1)).reshape(
        seq_len, 2, -1, batch_size
    )

    d_inputs = np.zeros_like(cache.inputs)
    for direction, steps in enumerate(cache.steps):
        d_state = np.zeros((state_size // 2, batch_size), d_inputs.dtype)
        for step, prev_state, update, reset, candidate, h_proj in reversed(steps):
            d_state += d_states[step, direction]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj = np.concatenate([d_update, d_reset, d_candidate])
            d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
            gradients["input"][direction] += d_x_proj @ cache.inputs[step].T
            gradients["state"][direction] += d_h_proj @ prev_state.T
            gradients["offset"][direction] += d_x_proj.sum(axis=1, keepdims=True)
            d_inputs[step] += weights["input"][direction].T @ d_x_proj
            d_state = d_state * (1 - update) + weights["state"][direction].T @ d_h_proj
    return gradients, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def softmax(scores: np.ndarray) -> np.ndarray:
    """Compute the softmax along the first axis."""
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
