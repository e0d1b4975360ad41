"""A bidirectional GRU network with attention pooling, including backpropagation.

The batch is the last axis of each array, which keeps each gate's values contiguous in memory.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for ``hidden_size`` units in each direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "key": sample_normal(hidden_size // 2, 2 * hidden_size),
        "query": sample_normal(hidden_size // 2),
        "output": sample_normal(2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool
) -> tuple[np.ndarray, BackwardFn]:
    """Run the forward pass and return one logit per sequence, plus a backward function.

    ``inputs`` has shape (steps, batch, features). ``mask`` is false for padding, which is excluded from attention.
    The backward function maps logit gradients to weight and input gradients. It requires ``learning=True``.
    """
    sequences = inputs.transpose(0, 2, 1)
    ltr_states, ltr_backward = _gru_forward(weights, 0, sequences, learning)
    rtl_states, rtl_backward = _gru_forward(weights, 1, sequences[::-1], learning)
    states = np.concatenate([ltr_states, rtl_states[::-1]], axis=1)

    keys = np.tanh(weights["key"] @ states)
    scores = np.where(mask, weights["query"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, states)
    logits = weights["output"] @ pooled + weights["offset"]

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = np.outer(weights["output"], d_logits)
        d_scores = attention * np.einsum("hb,thb->tb", d_pooled, states - pooled)
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - keys**2)
        d_ltr_states, d_rtl_states = np.split(
            attention[:, None] * d_pooled + weights["key"].T @ d_keys, 2, axis=1
        )
        ltr_gradients, d_ltr_inputs = ltr_backward(d_ltr_states)
        rtl_gradients, d_rtl_inputs = rtl_backward(d_rtl_states[::-1])
        gradients = {
            name: np.stack([ltr_gradients[name], rtl_gradients[name]])
            for name in ltr_gradients
        } | {
            "key": (d_keys @ states.mT).sum(axis=0),
            "query": np.einsum("tb,tkb->k", d_scores, keys),
            "output": pooled @ d_logits,
            "offset": d_logits.sum(keepdims=True),
        }
        return gradients, (d_ltr_inputs + d_rtl_inputs[::-1]).transpose(0, 2, 1)

    return logits, backward


def _gru_forward(
    weights: Weights, direction: int, inputs: np.ndarray, learning: bool
) -> tuple[np.ndarray, BackwardFn]:
    """Run the GRU in one direction and return the hidden state after each step, plus a backward function."""
    w_input, w_recurrent, bias = (
        weights[name][direction] for name in ("input", "recurrent", "bias")
    )
    hidden_size = w_recurrent.shape[1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype)
    activations = []
    for step, step_input in enumerate(inputs):
        input_proj = w_input @ step_input + bias
        hidden_proj = w_recurrent @ states[step]
        gates = sigmoid(input_proj[:-hidden_size] + hidden_proj[:-hidden_size])
        update, reset, recurrent_term = (
            gates[:hidden_size],
            gates[hidden_size:],
            hidden_proj[-hidden_size:],
        )
        candidate = np.tanh(input_proj[-hidden_size:] + reset * recurrent_term)
        states[step + 1] = states[step] + update * (candidate - states[step])
        if learning:
            activations.append((update, reset, recurrent_term, candidate))

    def backward(d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_input_proj, d_hidden_proj = np.zeros(
            (2, len(inputs), 3 * hidden_size, inputs.shape[2]), inputs.dtype
        )
        d_carry = 0
        for step, (update, reset, recurrent_term, candidate) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_states[step] + d_carry
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj[step] = np.concatenate([d_update, d_reset, d_candidate])
            d_hidden_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate * reset]
            )
            d_carry = d_state * (1 - update) + w_recurrent.T @ d_hidden_proj[step]
        gradients = {
            "input": (d_input_proj @ inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 2))[:, None],
        }
        return gradients, w_input.T @ d_input_proj

    return states[1:], backward


class Adam:
    """The Adam optimiser: gradient descent with momentum and per-weight step sizes (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights, learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step, updating the weights in place."""
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
