"""Batched forward and backward passes for a single-layer LSTM with a linear output.

MLlib has no recurrent network. Weights are stored as a flat vector so tasks can sum gradients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Approximate number of samples whose activations fit in the CPU cache.
_CACHED_SAMPLES = 512


@dataclass(frozen=True)
class Lstm:
    """The network architecture. Sequences have shape (samples, steps, inputs).

    All arguments accept an extra leading axis to stack several series of the same shape. Each
    series gets exactly the same result as it would if processed separately.
    """

    inputs: int
    hidden: int

    @property
    def size(self) -> int:
        return (self.inputs + self.hidden + 1) * 4 * self.hidden + self.hidden + 1

    def initial_weights(self, seed: int) -> np.ndarray:
        limit = self.hidden**-0.5
        weights = (
            np.random.default_rng(seed)
            .uniform(-limit, limit, self.size)
            .astype(np.float32)
        )
        w_gates, _ = self._unpack(weights)
        # Zero the input weights, or inputs present in few series would keep their random values.
        w_gates[:, : self.inputs] = 0.0
        # A forget gate bias of 1 lets gradients reach early time steps from the start of training.
        w_gates[self.hidden : 2 * self.hidden, -1] = 1.0
        return weights

    def reading(self, input_indices: np.ndarray) -> tuple[Lstm, np.ndarray]:
        """Return the subnetwork active when all other inputs are 0, and its weight indices."""
        gate_indices, output_indices = self._unpack(np.arange(self.size))
        stack_shape = input_indices.shape[:-1]
        recurrent_cols = np.arange(self.inputs, gate_indices.shape[1])
        columns = np.concatenate(
            [input_indices, np.tile(recurrent_cols, (*stack_shape, 1))], -1
        )
        selected = np.moveaxis(gate_indices[:, columns], 0, -2).reshape(
            *stack_shape, -1
        )
        weight_indices = np.concatenate(
            [selected, np.tile(output_indices, (*stack_shape, 1))], -1
        )
        return Lstm(input_indices.shape[-1], self.hidden), weight_indices

    def predict(self, weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            sequences, sequences.shape[-3] // _CACHED_SAMPLES + 1, -3
        )
        return np.concatenate(
            [self._forward(weights, batch)[0] for batch in batches], -1
        )

    def loss_and_gradient(
        self, weights: np.ndarray, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the mean squared error and its gradient by backpropagation through time."""
        w_gates, w_output = self._unpack(weights)
        predictions, hidden, trace = self._forward(weights, sequences)
        d_gates = np.zeros(w_gates.shape, w_gates.dtype)
        w_recurrent = w_gates[..., self.inputs : -1].mT

        d_prediction = 2 * (predictions - labels) / labels.shape[-1]
        d_output = (hidden @ d_prediction[..., None])[..., 0], d_prediction.sum(
            -1, keepdims=True
        )
        d_hidden = w_output[..., :-1, None] * d_prediction[..., None, :]
        d_cell = 0.0
        for (
            step_input,
            (in_gate, forget_gate, out_gate),
            candidate,
            prev_cell,
            tanh_cell,
        ) in reversed(trace):
            d_cell = d_cell + d_hidden * out_gate * (1 - tanh_cell**2)
            d_logits = np.concatenate(
                [
                    d_cell * candidate * in_gate * (1 - in_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_hidden * tanh_cell * out_gate * (1 - out_gate),
                    d_cell * in_gate * (1 - candidate**2),
                ],
                -2,
            )
            d_gates += d_logits @ step_input.mT
            d_hidden = w_recurrent @ d_logits
            d_cell = d_cell * forget_gate
        gradient = np.concatenate(
            [d_gates.reshape(*weights.shape[:-1], -1), *d_output], -1
        )
        return np.mean((predictions - labels) ** 2, -1), gradient

    def _unpack(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the gate matrix and the output vector, each with its bias last."""
        w_gates = weights[..., : -self.hidden - 1]
        w_output = weights[..., -self.hidden - 1 :]
        return w_gates.reshape(*weights.shape[:-1], 4 * self.hidden, -1), w_output

    def _forward(
        self, weights: np.ndarray, sequences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        w_gates, w_output = self._unpack(weights)
        *stack_shape, n_samples, n_steps, _ = sequences.shape
        hidden = cell = np.zeros((*stack_shape, self.hidden, n_samples), weights.dtype)
        # The gate input at each step concatenates the features, the hidden state and a bias term.
        step_inputs = np.empty(
            (n_steps, *stack_shape, w_gates.shape[-1], n_samples), weights.dtype
        )
        trace = []
        step_inputs[..., : self.inputs, :], step_inputs[..., -1, :] = (
            np.moveaxis(sequences, -2, 0).mT,
            1,
        )
        for step_input in step_inputs:
            step_input[..., self.inputs : -1, :] = hidden
            logits = (
                (w_gates @ step_input)
                .reshape(*stack_shape, 4, self.hidden, n_samples)
                .swapaxes(0, -3)
            )
            gate_values = np.tanh(np.multiply(0.5, logits[:3], order="C"))
            gate_values *= 0.5
            gate_values += 0.5
            (in_gate, forget_gate, out_gate), candidate, prev_cell = (
                gate_values,
                np.tanh(logits[3]),
                cell,
            )
            cell = forget_gate * prev_cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = out_gate * tanh_cell
            trace.append((step_input, gate_values, candidate, prev_cell, tanh_cell))
        return (
            (w_output[..., None, :-1] @ hidden)[..., 0, :] + w_output[..., -1:],
            hidden,
            trace,
        )
