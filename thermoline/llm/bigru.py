"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (steps, features, windows). The two directions are stacked and share batched matrix multiplications.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for use in the backward pass."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "intercept": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Return one logit per window and the cache for the backward pass.

    `mask` has shape (steps, windows) and is false at padding positions, which are excluded from attention.
    """
    hidden_size = weights["recurrent"].shape[2]
    stacked_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    steps = []
    outputs = np.empty((len(inputs), *state.shape), inputs.dtype)
    for step, step_inputs in enumerate(stacked_inputs):
        input_proj = weights["input"] @ step_inputs + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        steps.append((state, reset, update, candidate, hidden_proj[:, :hidden_size]))
        outputs[step] = state = candidate + update * (state - candidate)

    states = np.concatenate([outputs[:, 0], outputs[::-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (states * attention[:, None]).sum(axis=0)
    return weights["output"] @ pooled + weights["intercept"], ForwardCache(
        stacked_inputs, steps, states, attention, pooled
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the gradients with respect to the weights and the inputs."""
    hidden_size = weights["recurrent"].shape[2]
    d_pooled = weights["output"][:, None] * d_logits
    d_scores = cache.attention * ((cache.states - cache.pooled) * d_pooled).sum(axis=1)
    d_states = (
        cache.attention[:, None] * d_pooled
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_outputs = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )

    d_state, d_recurrent, d_input_projs = 0, 0, []
    for (prev_state, reset, update, candidate, hidden_proj), d_output in zip(
        reversed(cache.steps), d_outputs[::-1]
    ):
        d_state = d_state + d_output
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_hidden_proj = np.concatenate([d_candidate * reset, d_reset, d_update], axis=1)
        d_input_projs.append(np.concatenate([d_candidate, d_reset, d_update], axis=1))
        d_recurrent = d_recurrent + d_hidden_proj @ prev_state.mT
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj

    d_input_projs = np.stack(d_input_projs[::-1])
    d_inputs = weights["input"].mT @ d_input_projs
    gradients = {
        "input": (d_input_projs @ cache.inputs.mT).sum(axis=0),
        "recurrent": d_recurrent,
        "bias": d_input_projs.sum(axis=(0, 3))[..., None],
        "attention": (cache.states * d_scores[:, None]).sum(axis=(0, 2)),
        "output": cache.pooled @ d_logits,
        "intercept": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW; Loshchilov and Hutter, 2019). Updates weights in place."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] *= 1 - learning_rate * self._decay
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
