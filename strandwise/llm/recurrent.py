"""A bidirectional GRU with attention pooling that maps a window of input vectors to a single logit.

Both directions are computed in the same loop. In the shapes below, the axis of size 3 indexes the reset gate, the
update gate and the candidate state, and the axis of size 2 indexes the directions.
"""

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The two ``heads`` project a hidden state to an attention score and a value."""
    shapes = {
        "input": (3, 2, input_size, hidden_size),
        "state": (3, 2, hidden_size, hidden_size),
        "heads": (2, hidden_size, 2),
    }
    weights = {
        name: rng.normal(0, shape[-2] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((3, 2, 1, hidden_size)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def project_gate_inputs(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Compute each input vector's contribution to the gates once, for reuse by every window that contains it."""
    return vectors @ weights["input"] + weights["gate_bias"]


def window_logits(
    weights: Weights, gate_inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return one logit per column of ``windows``, whose entries index the projected vectors in ``gate_inputs``."""
    head_outputs = np.stack(
        [
            state @ weights["heads"]
            for state, *_ in _forward_steps(weights, gate_inputs, windows)
        ]
    )
    attention, values = _compute_attention(head_outputs)
    return (attention * values).sum(axis=0) + weights["bias"]


def compute_gradients(
    weights: Weights, vectors: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the windows' mean logistic loss with respect to the weights and the input vectors."""
    gate_inputs = project_gate_inputs(weights, vectors)
    states, resets, updates, candidates, candidate_projs = map(
        np.stack, zip(*_forward_steps(weights, gate_inputs, windows))
    )
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    attention, values = _compute_attention(states @ weights["heads"])
    pooled = (attention * values).sum(axis=0)

    d_logits = (sigmoid(pooled + weights["bias"]) - labels) / len(labels)
    d_merged_outputs = (
        np.stack([attention * (values - pooled), attention], axis=-1)
        * d_logits[:, None]
    )
    d_head_outputs = np.stack([d_merged_outputs, d_merged_outputs[::-1]], axis=1)
    d_outputs = d_head_outputs @ weights["heads"].mT
    d_gates = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
    d_state, d_recurrent = 0, 0
    for step in reversed(range(len(windows))):
        reset = resets[step]
        update = updates[step]
        candidate = candidates[step]
        d_state = d_state + d_outputs[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_states[step] - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_projs[step] * reset * (1 - reset)
        d_gates[step] = d_reset, d_update, d_candidate
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
        d_recurrent = d_recurrent + prev_states[step].mT @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ weights["state"].mT).sum(axis=0)

    bidirectional_ids = np.stack([windows, windows[::-1]], axis=1)
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, bidirectional_ids, (d_gates @ weights["input"].mT).sum(axis=1))
    d_weights = {
        "input": (vectors[bidirectional_ids][:, None].mT @ d_gates).sum(axis=0),
        "state": d_recurrent,
        "heads": (states.mT @ d_head_outputs).sum(axis=0),
        "gate_bias": d_gates.sum(axis=0).sum(axis=2, keepdims=True),
        "bias": d_logits.sum(keepdims=True),
    }
    return d_weights, d_vectors


def _forward_steps(
    weights: Weights, gate_inputs: np.ndarray, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hidden state after each time step, followed by the intermediate values needed for backpropagation."""
    _, _, n_vectors, hidden_size = gate_inputs.shape
    gate_inputs = gate_inputs.reshape(3, 2 * n_vectors, hidden_size)
    state = np.zeros((2, windows.shape[1], hidden_size), gate_inputs.dtype)
    for forward_ids, backward_ids in zip(windows, windows[::-1]):
        input_proj = gate_inputs.take([forward_ids, backward_ids + n_vectors], axis=1)
        hidden_proj = state @ weights["state"]
        reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        state = candidate + update * (state - candidate)
        yield state, reset, update, candidate, hidden_proj[2]


def _compute_attention(head_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax attention weight and the value at each position of each window, combining both directions."""
    scores, values = np.moveaxis(head_outputs[:, 0] + head_outputs[::-1, 1], -1, 0)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), values
