"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays have shape (step, feature, window). Inside the recurrence, an extra axis of size two after
the step axis holds the forward and backward directions, so a single loop computes both.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """Network weights or their gradients. Gate rows are ordered update, reset, candidate."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        """Create a randomly initialised network with ``hidden_size`` units per direction."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            init_weights(2, 3 * hidden_size, input_size),
            init_weights(2, 3 * hidden_size, hidden_size),
            np.zeros((2, 3 * hidden_size, 1), np.float32),
            init_weights(2 * hidden_size),
            init_weights(2 * hidden_size),
            np.zeros(1, np.float32),
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the logit for each window."""
        return self._pool(self._states(_stack_bidirectional(inputs), None))[0]

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[Network, np.ndarray]:
        """Return weighted cross-entropy gradients for the network parameters and ``inputs``."""
        bi_inputs = _stack_bidirectional(inputs)
        cache = []
        states = self._states(bi_inputs, cache)
        logits, attn_weights, pooled = self._pool(states)

        d_logits = (sigmoid(logits) - labels) * weights
        d_scores = (
            attn_weights * d_logits * (self.output @ states - self.output @ pooled)
        )
        d_states = (
            self.output[:, None] * (attn_weights * d_logits)[:, None]
            + self.attention[:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_gates, d_from_state = self._unroll(
            np.stack([d_forward, d_backward[::-1]], axis=1), cache
        )
        d_bi_inputs = self.from_input.mT @ d_gates
        gradients = Network(
            (d_gates @ bi_inputs.mT).sum(axis=0),
            d_from_state,
            d_gates.sum(axis=(0, 3))[..., None],
            np.einsum("tfw,tw->f", states, d_scores),
            pooled @ d_logits,
            d_logits.sum(keepdims=True),
        )
        return gradients, d_bi_inputs[:, 0] + d_bi_inputs[::-1, 1]

    def _states(self, bi_inputs: np.ndarray, cache: list | None) -> np.ndarray:
        """Return both directions' hidden states, filling ``cache`` for :meth:`_unroll` if given."""
        n_hidden = self.from_state.shape[2]
        state = np.zeros((2, n_hidden, bi_inputs.shape[3]), bi_inputs.dtype)
        states = np.empty(
            (len(bi_inputs), 2 * n_hidden, bi_inputs.shape[3]), bi_inputs.dtype
        )
        for t, x_t in enumerate(bi_inputs):
            input_proj = self.from_input @ x_t + self.gate_bias
            state_proj = self.from_state @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + state_proj[:, :-n_hidden])
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            candidate = np.tanh(
                input_proj[:, -n_hidden:] + reset * state_proj[:, -n_hidden:]
            )
            if cache is not None:
                cache.append(
                    (state, update, reset, candidate, state_proj[:, -n_hidden:])
                )
            state = candidate + update * (state - candidate)
            states[t, :n_hidden], states[-1 - t, n_hidden:] = state
        return states

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = self.attention @ states
        attn_weights = np.exp(scores - scores.max(axis=0))
        attn_weights /= attn_weights.sum(axis=0)
        pooled = np.einsum("tfw,tw->fw", states, attn_weights)
        return self.output @ pooled + self.output_bias, attn_weights, pooled

    def _unroll(
        self, d_states: np.ndarray, cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to each step's gate pre-activations and to ``from_state``."""
        d_gates = []
        d_from_state = np.zeros_like(self.from_state)
        d_state = 0
        for d_output in d_states[::-1]:
            state, update, reset, candidate, state_proj = cache.pop()
            d_state = d_state + d_output
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_gates.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_state_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_from_state += d_state_proj @ state.mT
            d_state = d_state * update + self.from_state.mT @ d_state_proj
        return np.stack(d_gates[::-1]), d_from_state


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the network's weights in place."""

    def __init__(self, network: Network, learning_rate: float) -> None:
        self._network = network
        self._rate = learning_rate
        self._steps = 0
        self._moments = [
            np.zeros((2, *weights.shape), weights.dtype) for weights in network
        ]

    def step(self, gradients: Network) -> None:
        """Apply one optimisation step using ``gradients``."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for weights, gradient, (mean, mean_sq) in zip(
            self._network, gradients, self._moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            weights -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _stack_bidirectional(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)
