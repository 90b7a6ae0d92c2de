"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling (Cho et al., 2014)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding symbol for window positions outside the text. It leaves the hidden state unchanged.
PAD = 256

# Row offset of each gate and direction in the flattened input embedding table.
_GATE_ROW_OFFSETS = np.arange(6).reshape(3, 2, 1) * (PAD + 1)


class ByteGru(NamedTuple):
    """GRU weights. Both directions and all three gates (update, reset, candidate) are stacked and computed together."""

    inputs: np.ndarray  # gate, direction, symbol, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1

    @classmethod
    def random(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> ByteGru:
        """Initialise small random weights, with update gates biased towards keeping state and saturated for `PAD`."""
        shapes = [
            (3, 2, PAD + 1, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, n_labels, hidden_size),
            (n_labels, 1),
        ]
        model = cls(*(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes))
        model.inputs[0] += 1
        model.inputs[0, :, PAD] = 1000
        return model

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (label, position, window) for symbols of shape (position, window)."""
        return self._softmax(self._states(windows)).reshape(-1, *windows.shape)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Backpropagate the mean per-byte cross-entropy through time. `labels` has the same shape as `windows`."""
        cache = []
        states = self._states(windows, cache)
        is_byte = (windows != PAD).ravel()
        d_logits = self._softmax(states)
        d_logits[labels.ravel(), np.arange(windows.size)] -= 1
        d_logits *= is_byte / is_byte.sum()
        d_states = (d_logits.T @ self.outputs).reshape(2, *windows.shape, -1)

        d_state = 0
        d_recurrent = np.zeros_like(self.recurrent)
        d_embeddings = []
        recurrent_t = self.recurrent.swapaxes(2, 3).copy()
        for step, (prev_state, update, reset, candidate, candidate_proj) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + np.stack([d_states[0, step], d_states[1, -1 - step]])
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_embeddings.append(np.stack([d_update, d_reset, d_candidate]))
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ recurrent_t).sum(axis=0)

        hidden_size = self.inputs.shape[-1]
        rows = np.stack([windows[::-1], windows], axis=1)[:, None] + _GATE_ROW_OFFSETS
        flat_indices = rows[..., None] * hidden_size + np.arange(hidden_size)
        d_inputs = np.bincount(
            flat_indices.ravel(), np.stack(d_embeddings).ravel(), self.inputs.size
        )
        return ByteGru(
            d_inputs.reshape(self.inputs.shape),
            d_recurrent,
            d_logits @ states,
            d_logits.sum(1)[:, None],
        )

    def _states(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states of shape (direction, position * window, unit).

        If `cache` is given, the activations needed for the backward pass are appended to it.
        """
        (seq_len, batch_size), hidden_size = windows.shape, self.inputs.shape[-1]
        embeddings = self.inputs.reshape(-1, hidden_size)
        state = np.zeros((2, batch_size, hidden_size), embeddings.dtype)
        states = np.empty((2, seq_len, batch_size, hidden_size), embeddings.dtype)
        for step, symbols in enumerate(np.stack([windows, windows[::-1]], axis=1)):
            gates = embeddings.take(symbols + _GATE_ROW_OFFSETS, axis=0)
            hidden_proj = state @ self.recurrent
            (update, reset, candidate), candidate_proj = gates, hidden_proj[2]
            _sigmoid_in_place(np.add(gates[:2], hidden_proj[:2], out=gates[:2]))
            np.tanh(
                np.add(candidate, reset * candidate_proj, out=candidate), out=candidate
            )
            if cache is not None:
                cache.append((state, update, reset, candidate, candidate_proj))
            state = state - candidate
            state *= update
            state += candidate
            states[0, step], states[1, -1 - step] = state
        return states.reshape(2, -1, hidden_size)

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        scores = self.outputs[0] @ states[0].T
        scores += self.outputs[1] @ states[1].T
        scores += self.bias
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        return np.multiply(scores, 1 / scores.sum(axis=0), out=scores)


def train_byte_gru(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    n_steps: int,
    batch_size: int,
    seed: int,
) -> ByteGru:
    """Train a GRU on windows with one label each, using Adam with gradient clipping and linear learning rate decay.

    Batches use class-balanced sampling. About half of the windows are spliced with another at a random position,
    which teaches the model to label each byte from its local context rather than from the whole window.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    model = ByteGru.random(hidden_size, len(class_counts), rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step, batch_idx in enumerate(
        rng.choice(
            len(labels),
            (n_steps, batch_size),
            p=1 / class_counts[labels] / len(class_counts),
        ),
        1,
    ):
        positions = np.arange(len(windows))[:, None]
        window_idx = np.where(
            positions < rng.integers(2 * len(windows), size=batch_size),
            batch_idx,
            np.roll(batch_idx, 1),
        )
        grads = model.gradient(windows[positions, window_idx], labels[window_idx])
        norm = max(1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        learning_rate = (
            0.06
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * (np.square(grad / norm) - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
