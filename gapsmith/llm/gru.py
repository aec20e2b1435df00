"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) for byte-level sequence labeling.

Inputs have shape (steps, batch): text windows are batched to amortize the overhead of each NumPy call.
Activations use softsign, which costs a quarter as much as tanh and the logistic function.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PADDING = np.uint8(0xFF)
"""A byte that never occurs in UTF-8. It closes the update gate, leaving the hidden state unchanged."""

TRAINING_BATCH_SIZE = 96

_DIRECTIONS = (slice(None), slice(None, None, -1))
_RESET, _UPDATE, _CANDIDATE = range(3)
_ADAM_BETAS = (0.9, 0.99)


class GruNetwork(NamedTuple):
    inputs: np.ndarray
    """Input weights, including the gate biases, with shape (direction, gate, byte, unit)."""
    recurrent: np.ndarray
    """Recurrent weights with shape (direction, gate, unit, unit)."""
    output: np.ndarray
    """Output weights with shape (direction, label, unit)."""
    bias: np.ndarray
    """Output bias with shape (label, 1)."""


def init_network(n_labels: int, units: int, rng: np.random.Generator) -> GruNetwork:
    inputs = rng.normal(0, 0.3, (2, 3, 256, units))
    # Initialize the update gates nearly closed, so the hidden state retains about one word of context.
    inputs[:, _UPDATE] -= 2
    inputs[:, _UPDATE, PADDING] = -1e30
    recurrent = rng.normal(0, units**-0.5, (2, 3, units, units))
    output = rng.normal(0, units**-0.5, (2, n_labels, units))
    return GruNetwork(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, output, np.zeros((n_labels, 1)))
        )
    )


def predict(network: GruNetwork, tokens: np.ndarray) -> np.ndarray:
    """Return the probability of each label at each position, with shape (label, steps, batch)."""
    states = [
        _forward_pass(network, direction, tokens[order])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return _output_probabilities(network, states)


def compute_gradients(
    network: GruNetwork, tokens: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> GruNetwork:
    """Compute the gradients of the weighted cross-entropy over all positions by backpropagation through time."""
    caches = ([], [])
    states = [
        _forward_pass(network, direction, tokens[order], caches[direction])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    one_hot = np.arange(len(network.bias))[:, None, None] == labels
    d_logits = (_output_probabilities(network, states) - one_hot) * weights

    grads = GruNetwork(*map(np.zeros_like, network))
    grads.bias[:, 0] = d_logits.sum(axis=(1, 2))
    for direction, order in enumerate(_DIRECTIONS):
        grads.output[direction] = np.tensordot(
            d_logits[:, order], states[direction][1:], 2
        )
        d_output = np.tensordot(d_logits[:, order], network.output[direction], (0, 0))
        d_input, d_recurrent = _backward_pass(
            network.recurrent[direction], states[direction], caches[direction], d_output
        )
        grads.recurrent[direction] = np.einsum(
            "tlu,gtlv->guv", states[direction][:-1], d_recurrent, optimize=True
        )
        units = d_input.shape[-1]
        flat_indices = (
            tokens[order].astype(np.intp)[..., None] * units + np.arange(units)
        ).ravel()
        for gate, d_gate in enumerate(d_input):
            grads.inputs[direction, gate] = np.bincount(
                flat_indices, d_gate.ravel(), 256 * units
            ).reshape(256, units)
    return grads


def train(
    tokens: np.ndarray,
    labels: np.ndarray,
    units: int,
    n_updates: int,
    seed: int,
    learning_rate: float = 0.08,
) -> GruNetwork:
    """Train a network on one label per window, using Adam and class-balanced sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = init_network(len(class_counts), units, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in _ADAM_BETAS
    )
    batches = rng.choice(
        len(labels),
        (n_updates, TRAINING_BATCH_SIZE),
        p=1 / (np.count_nonzero(class_counts) * class_counts[labels]),
    )

    beta1, beta2 = _ADAM_BETAS
    for step, batch_indices in enumerate(batches, 1):
        is_text = tokens[:, batch_indices] != PADDING
        weights = (is_text / is_text.sum()).astype(np.float32)
        grads = compute_gradients(
            network, tokens[:, batch_indices], labels[batch_indices], weights
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_updates)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _softsign(values: np.ndarray) -> np.ndarray:
    """Compute x / (1 + |x|) in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _forward_pass(
    network: GruNetwork, direction: int, tokens: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden states for one direction, starting with the initial zero state."""
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    states = np.empty(
        (len(tokens) + 1, tokens.shape[1], inputs.shape[-1]), inputs.dtype
    )
    states[0] = 0
    for step_tokens, state, next_state in zip(tokens, states, states[1:]):
        activations = inputs.take(step_tokens, axis=1)
        recurrent_terms = state @ recurrent
        gates = activations[:_CANDIDATE]
        candidate = activations[_CANDIDATE]
        gates += recurrent_terms[:_CANDIDATE]
        _softsign(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[_RESET] * recurrent_terms[_CANDIDATE]
        np.subtract(_softsign(candidate), state, out=next_state)
        next_state *= gates[_UPDATE]
        next_state += state
        if cache is not None:
            cache.append((*activations, recurrent_terms[_CANDIDATE]))
    return states


def _backward_pass(
    recurrent: np.ndarray, states: np.ndarray, cache: list, d_output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the gates' input and recurrent terms, each with shape (gate, steps, batch, unit)."""
    reset, update, candidate, recurrent_term = map(np.stack, zip(*cache))

    def gate_derivative(gate: np.ndarray) -> np.ndarray:
        return (1 - np.abs(2 * gate - 1)) ** 2 / 2

    candidate_partial = update * (1 - np.abs(candidate)) ** 2
    gate_partials = [
        candidate_partial * recurrent_term * gate_derivative(reset),
        (candidate - states[:-1]) * gate_derivative(update),
    ]
    recurrent_partials = np.stack([*gate_partials, candidate_partial * reset])

    d_states = d_output.copy()
    carry_gate = 1 - update
    recurrent_transposed = recurrent.transpose(0, 2, 1).copy()
    for step in range(len(d_states) - 1, 0, -1):
        d_prev_state = (
            d_states[step] * recurrent_partials[:, step] @ recurrent_transposed
        ).sum(axis=0)
        d_states[step - 1] += d_states[step] * carry_gate[step] + d_prev_state
    return (
        d_states * np.stack([*gate_partials, candidate_partial]),
        d_states * recurrent_partials,
    )


def _output_probabilities(network: GruNetwork, states: list[np.ndarray]) -> np.ndarray:
    steps, batch_size, units = states[0][1:].shape
    forward, backward = (
        (output @ hidden[1:].reshape(-1, units).T).reshape(-1, steps, batch_size)
        for output, hidden in zip(network.output, states)
    )
    logits = forward + backward[:, ::-1]
    logits += network.bias[:, None]
    logits -= logits.max(axis=0)
    probs = np.exp(logits, out=logits)
    probs /= probs.sum(axis=0)
    return probs
