"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Both directions run as one stacked recurrence. Arrays hold one column per position in a
``PackedLayout``, so variable-length sequences share a batch without padding.
"""

import numpy as np

from musterbook.llm.arrays import PackedLayout, offsets
from musterbook.llm.training import Parameters


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_network(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights. ``heads`` holds the attention query and output weights for each direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size + 1),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "heads": (2, 2, hidden_size),
    }
    network = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return {**network, "bias": np.zeros(1, np.float32)}


class ForwardPass:
    """Compute ``logits`` for a batch of sequences. If ``training`` is set, cache activations for ``backward``."""

    def __init__(
        self,
        network: Parameters,
        inputs: np.ndarray,
        layout: PackedLayout,
        training: bool = False,
    ):
        self.network = network
        self.layout = layout
        self.tape = []
        self.mirror = _reverse_indices(layout)
        self.inputs = self._both_ways(
            np.vstack([inputs.T, np.ones(len(inputs), inputs.dtype)])
        )
        self.states = self._recur(training)
        heads = network["heads"] @ self.states
        energy, self.values = heads[0] + heads[1][:, self.mirror]
        weights = np.exp(energy.astype(np.float64))
        self.attention = (
            weights / np.bincount(layout.sequence, weights)[layout.sequence]
        )
        self.pooled = np.bincount(layout.sequence, self.attention * self.values)
        self.logits = self.pooled + network["bias"]

    def backward(self, grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate through time and return the gradients w.r.t. the weights and the inputs."""
        network = self.network
        sequence_ids = self.layout.sequence
        hidden_size = self.states.shape[1]
        grad_values = grad_logits[sequence_ids] * self.attention
        grad_energy = grad_values * (self.values - self.pooled[sequence_ids])
        grad_heads = self._both_ways(
            np.array([grad_energy, grad_values], self.states.dtype)
        )
        grad_states = network["heads"].mT @ grad_heads
        grad_input_proj = np.empty(
            (2, 3 * hidden_size, len(sequence_ids)), grad_states.dtype
        )
        grad_recurrent = np.zeros_like(network["recurrent"])
        grad_carry = grad_states[..., :0]
        for span, (prev_state, update, reset, candidate_proj, candidate) in zip(
            self.layout.spans[::-1], self.tape[::-1]
        ):
            grad_state = grad_states[..., span]
            grad_state[..., : grad_carry.shape[-1]] += grad_carry
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_input_proj[..., span] = grad_hidden_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1
            )
            grad_hidden_proj[:, 2 * hidden_size :] *= reset
            grad_recurrent += grad_hidden_proj @ prev_state.mT
            grad_carry = (
                grad_state * (1 - update) + network["recurrent"].mT @ grad_hidden_proj
            )
        grad_inputs = network["input"].mT @ grad_input_proj
        gradients = {
            "input": grad_input_proj @ self.inputs.mT,
            "recurrent": grad_recurrent,
            "heads": grad_heads @ self.states.mT,
            "bias": grad_logits.sum(keepdims=True),
        }
        return gradients, (grad_inputs[0] + grad_inputs[1][:, self.mirror])[:-1].T

    def _both_ways(self, columns: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.ascontiguousarray(columns), columns.take(self.mirror, axis=1)]
        )

    def _recur(self, training: bool) -> np.ndarray:
        hidden_size = self.network["recurrent"].shape[-1]
        states = np.empty((2, hidden_size, len(self.mirror)), self.inputs.dtype)
        state = np.zeros_like(states[..., self.layout.spans[0]])
        for span in self.layout.spans:
            prev_state = state[..., : span.stop - span.start]
            input_proj = self.network["input"] @ self.inputs[..., span]
            hidden_proj = self.network["recurrent"] @ prev_state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * candidate_proj
            )
            states[..., span] = state = prev_state + update * (candidate - prev_state)
            if training:
                self.tape.append((prev_state, update, reset, candidate_proj, candidate))
        return states


def _reverse_indices(layout: PackedLayout) -> np.ndarray:
    """Return the indices that reverse each sequence in the packed layout."""
    step_starts = offsets(np.bincount(layout.step))
    lengths = np.bincount(layout.sequence)
    batch_idx = np.arange(len(layout.step)) - step_starts[layout.step]
    return step_starts[lengths[layout.sequence] - 1 - layout.step] + batch_idx
