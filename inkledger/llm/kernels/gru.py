"""A bidirectional GRU (Cho et al., 2014) with attention pooling (Yang et al., 2016).

The batch dimension is the last axis, so each time step takes only a few large vectorized operations. Both
directions are computed together: the direction is axis 0 of their weights and axis 1 of their states.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. Each gate matrix stacks the reset, update and candidate state blocks."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "gate_bias": (2, 3 * hidden_size, 1),
        "attention": (1, 2 * hidden_size),
        "output": (1, 2 * hidden_size),
        "output_bias": (1,),
    }
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


class ForwardTrace(NamedTuple):
    """Activations cached by a forward pass, from ``inputs`` of shape (steps, features, batch) to ``logits``."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def forward(
    weights: Weights, inputs: np.ndarray, keep_steps: bool = False
) -> ForwardTrace:
    seq_len = len(inputs)
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    states = np.empty((seq_len, *state.shape), inputs.dtype)
    steps = []
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[[step, -1 - step]]
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        if keep_steps:
            steps.append(
                (state, reset, update, candidate, hidden_proj[:, -hidden_size:])
            )
        state = state + update * (candidate - state)
        states[step, 0], states[-1 - step, 1] = state
    states = states.reshape(seq_len, 2 * hidden_size, -1)
    scores = weights["attention"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention[:, 0], states)
    return ForwardTrace(
        inputs,
        steps,
        states,
        attention,
        pooled,
        (weights["output"] @ pooled)[0] + weights["output_bias"],
    )


def backward(
    weights: Weights, trace: ForwardTrace, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and the inputs."""
    grad_pooled = weights["output"].T * grad_logits
    grad_scores = trace.attention * ((trace.states - trace.pooled) * grad_pooled).sum(
        axis=1, keepdims=True
    )
    grad_states = trace.attention * grad_pooled + weights["attention"].T * grad_scores
    grad_states = grad_states.reshape(len(grad_states), 2, -1, len(grad_logits))
    gradients = {name: np.zeros_like(weight) for name, weight in weights.items()}
    gradients["output"] += trace.pooled @ grad_logits
    gradients["output_bias"] += grad_logits.sum()
    gradients["attention"] += (trace.states * grad_scores).sum(axis=(0, 2))

    grad_inputs = np.zeros_like(trace.inputs)
    grad_state = 0
    for step, (prev_state, reset, update, candidate, hidden_proj) in reversed(
        list(enumerate(trace.steps))
    ):
        positions = [step, -1 - step]
        grad_state = grad_state + grad_states[positions, [0, 1]]
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
        grad_input_proj = np.concatenate(
            [grad_reset, grad_update, grad_candidate], axis=1
        )
        grad_hidden_proj = np.concatenate(
            [grad_reset, grad_update, grad_candidate * reset], axis=1
        )
        gradients["input"] += grad_input_proj @ trace.inputs[positions].mT
        gradients["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += grad_hidden_proj @ prev_state.mT
        for position, gradient in zip(positions, weights["input"].mT @ grad_input_proj):
            grad_inputs[position] += gradient
        grad_state = (
            grad_state * (1 - update) + weights["recurrent"].mT @ grad_hidden_proj
        )
    return gradients, grad_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *weight.shape), weight.dtype)
            for name, weight in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
