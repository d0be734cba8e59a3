"""A NumPy bidirectional LSTM for binary sequence labeling.

Variable-length sequences are batched without padding: timestep t processes item t of every sequence that is long
enough, and both directions share each matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from caderneta.llm.learning import Adam, Weights, sigmoid
from caderneta.llm.ragged import lengths_to_offsets, row_indices

_DIRECTIONS = np.arange(2)[:, None]


def _build_step_schedule(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the item processing order for each direction, and the slice of that order for each timestep."""
    sequence_ids = row_indices(offsets)
    timesteps = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    forward_order = np.lexsort((-np.diff(offsets)[sequence_ids], timesteps))
    backward_order = (offsets[sequence_ids + 1] - 1 - timesteps)[forward_order]
    steps = [
        slice(*bounds)
        for bounds in pairwise(lengths_to_offsets(np.bincount(timesteps)).tolist())
    ]
    return np.stack([forward_order, backward_order]), steps


@dataclass(frozen=True)
class _ForwardCache:
    """Forward pass values cached for backpropagation. All but `summary` and `logits` are in processing order."""

    order: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    summary: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """A dense layer, an LSTM in each direction, and a logistic output layer over their concatenated outputs."""

    weights: Weights

    @classmethod
    def untrained(
        cls, input_size: int, dense_size: int = 48, hidden_size: int = 16, seed: int = 1
    ) -> BiLstm:
        rng = np.random.default_rng(seed)
        shapes = {
            "dense": (input_size, dense_size),
            "input": (2, dense_size, 4 * hidden_size),
            "recurrent": (2, hidden_size, 4 * hidden_size),
        }
        weights = {
            name: rng.normal(0, shape[-2] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights["output"] = rng.normal(0, 0.1, dense_size + 2 * hidden_size)
        weights |= {"dense_bias": np.zeros(dense_size), "output_bias": np.zeros(1)}
        # Gate order is input, forget, output, candidate. A bias of 1 makes the forget gate start open.
        weights["gate_bias"] = np.tile(
            np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)
        )
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row; sequence i is features[offsets[i]:offsets[i + 1]]."""
        return self._forward(features, offsets).logits

    def _forward(self, features: np.ndarray, offsets: np.ndarray) -> _ForwardCache:
        weights, (order, steps) = self.weights, _build_step_schedule(offsets)
        n = weights["recurrent"].shape[1]
        dense = np.maximum(features @ weights["dense"] + weights["dense_bias"], 0)
        gates = dense[order] @ weights["input"] + weights["gate_bias"]
        cells, states, item_states = np.empty((3, 2, len(features), n), dense.dtype)
        cell = state = np.zeros((2, steps[0].stop, n), dense.dtype)
        for step in steps:
            gate = gates[:, step]
            batch_size = step.stop - step.start
            gate += state[:, :batch_size] @ weights["recurrent"]
            gate[..., : 3 * n], gate[..., 3 * n :] = sigmoid(
                gate[..., : 3 * n]
            ), np.tanh(gate[..., 3 * n :])
            cell = cells[:, step] = (
                gate[..., n : 2 * n] * cell[:, :batch_size]
                + gate[..., :n] * gate[..., 3 * n :]
            )
            state = states[:, step] = gate[..., 2 * n : 3 * n] * np.tanh(cell)
        item_states[_DIRECTIONS, order] = states
        summary = np.hstack([dense, *item_states])
        return _ForwardCache(
            order,
            steps,
            gates,
            cells,
            states,
            summary,
            summary @ weights["output"] + weights["output_bias"],
        )

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.weights
        cache = self._forward(features, offsets)
        dense_size = weights["dense"].shape[1]
        n = weights["recurrent"].shape[1]
        d_logits = (sigmoid(cache.logits) - labels) / len(labels)
        d_summary = np.outer(d_logits, weights["output"])
        d_states = d_summary[:, dense_size:].reshape(-1, 2, n)[cache.order, _DIRECTIONS]

        batch_sizes = [step.stop - step.start for step in cache.steps]
        prev_indices = np.arange(len(features)) - np.repeat(
            [0, *batch_sizes[:-1]], batch_sizes
        )
        prev_cells = cache.cells[:, prev_indices]
        prev_states = cache.states[:, prev_indices]
        prev_cells[:, : batch_sizes[0]] = prev_states[:, : batch_sizes[0]] = 0
        (input_gate, forget_gate, output_gate, candidate), tanh_cells = np.split(
            cache.gates, 4, axis=2
        ), np.tanh(cache.cells)
        local_grads = [
            candidate * input_gate * (1 - input_gate),
            prev_cells * forget_gate * (1 - forget_gate),
        ]
        local_grads += [
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(local_grads, axis=2)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        d_next_state, d_next_cell = np.zeros((2, 2, batch_sizes[0], n), d_gates.dtype)
        recurrent_t = weights["recurrent"].transpose(0, 2, 1).copy()
        for step, batch_size in zip(reversed(cache.steps), reversed(batch_sizes)):
            d_state = d_states[:, step] + d_next_state[:, :batch_size]
            d_cell = d_state * d_state_d_cell[:, step] + d_next_cell[:, :batch_size]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=2
            )
            d_next_state[:, :batch_size], d_next_cell[:, :batch_size] = (
                d_gates[:, step] @ recurrent_t,
                d_cell * forget_gate[:, step],
            )

        dense = cache.summary[:, :dense_size]
        d_dense = d_summary[:, :dense_size].copy()
        for order, d_inputs in zip(
            cache.order, d_gates @ weights["input"].transpose(0, 2, 1)
        ):
            d_dense[order] += d_inputs
        d_dense *= dense > 0
        return {
            "output": d_logits @ cache.summary,
            "output_bias": d_logits.sum(keepdims=True),
            "recurrent": prev_states.transpose(0, 2, 1) @ d_gates,
            "input": dense[cache.order].transpose(0, 2, 1) @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "dense": features.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
        }

    def fit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch: int = 32,
        seed: int = 1,
    ) -> BiLstm:
        """Train in place on `steps` mini-batches of randomly sampled sequences."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.weights)
        for step in range(steps):
            sequence_ids = rng.integers(len(offsets) - 1, size=batch)
            batch_offsets = lengths_to_offsets(np.diff(offsets)[sequence_ids])
            rows = np.arange(batch_offsets[-1]) + np.repeat(
                offsets[sequence_ids] - batch_offsets[:-1], np.diff(batch_offsets)
            )
            optimizer.step(
                self.gradients(features[rows], batch_offsets, labels[rows]),
                0.02 * min(1, 2 - 2 * step / steps),
            )
        return self
