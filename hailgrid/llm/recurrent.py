"""A bidirectional GRU with attention pooling over word windows.

A batch of windows is a `(steps, windows)` matrix of row indices into a table of word inputs. Short
windows are padded with `PADDING`. Hidden states have shape `(steps, directions, windows, units)`,
with each direction stored in its own processing order. Gate tensors have an extra axis for reset,
update and candidate before the direction axis.
"""

from typing import NamedTuple

import numpy as np

from hailgrid.llm.training import Weights, random_weights, sigmoid

PADDING = -1
_RESET, _UPDATE, _CANDIDATE = range(3)
# Saturates the update gate so that padding leaves the hidden state unchanged.
_PADDING_GATE_BIAS = 1e4


class _StepCache(NamedTuple):
    previous: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class _PoolingOutput(NamedTuple):
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray
    logits: np.ndarray


class AttentiveGru:
    def __init__(self, n_inputs: int, n_units: int, rng: np.random.Generator):
        self.weights: Weights = {
            "input": random_weights(rng, 3, 2, n_inputs, n_units),
            "recurrent": 0.5 * random_weights(rng, 3, 2, n_units, n_units),
            "bias": np.zeros((3, 2, 1, n_units), np.float32),
            # Projects each direction's hidden state to a per-word attention score and logit.
            "readout": 0.1 * random_weights(rng, 2, n_units, 2),
            "output_bias": np.zeros(1, np.float32),
        }

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """Precompute each word's gate input projections for reuse across windows."""
        padded = np.vstack([inputs, np.zeros((1, inputs.shape[1]), inputs.dtype)])
        projections = padded @ self.weights["input"] + self.weights["bias"]
        projections[_UPDATE, :, PADDING] = _PADDING_GATE_BIAS
        return projections

    def logits(self, projections: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return self._pool(self._read(projections, windows), windows).logits

    def gradients(
        self, inputs: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the weights and word inputs."""
        steps: list[_StepCache] = []
        pooling = self._pool(self._read(self.project(inputs), windows, steps), windows)
        d_logits = (sigmoid(pooling.logits) - targets) / len(targets)
        d_word_logits = d_logits * pooling.attention
        d_scores = d_word_logits * (
            pooling.votes - (pooling.attention * pooling.votes).sum(axis=0)
        )
        d_readout = _stack_bidirectional(np.stack([d_scores, d_word_logits], axis=-1))
        d_states = d_readout @ self.weights["readout"].mT

        d_gates = np.empty((len(steps), 3, *d_states.shape[1:]), d_states.dtype)
        d_recurrent = np.zeros_like(self.weights["recurrent"])
        d_carry = 0
        for step, d_state, d_gate in zip(steps[::-1], d_states[::-1], d_gates[::-1]):
            d_state = d_state + d_carry
            d_candidate = d_state * (1 - step.update)
            d_gate[_CANDIDATE] = d_candidate * (1 - step.candidate**2)
            d_gate[_UPDATE] = (
                d_candidate * step.update * (step.previous - step.candidate)
            )
            d_gate[_RESET] = (
                d_gate[_CANDIDATE] * step.recalled * step.reset * (1 - step.reset)
            )
            d_hidden_proj = d_gate.copy()
            d_hidden_proj[_CANDIDATE] *= step.reset
            d_recurrent += step.previous.mT @ d_hidden_proj
            d_carry = d_state * step.update + (
                d_hidden_proj @ self.weights["recurrent"].mT
            ).sum(0)

        # Padding indexes the last word's row here, but its gradient is zero.
        rows = _stack_bidirectional(windows)
        d_inputs = np.zeros_like(inputs)
        np.add.at(d_inputs, rows, (d_gates @ self.weights["input"].mT).sum(axis=1))
        gradients = {
            "input": (inputs[rows].mT[:, None] @ d_gates).sum(axis=0),
            "recurrent": d_recurrent,
            "bias": d_gates.sum(axis=0).sum(axis=2, keepdims=True),
            "readout": (pooling.states.mT @ d_readout).sum(axis=0),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs

    def _read(
        self,
        projections: np.ndarray,
        windows: np.ndarray,
        steps: list[_StepCache] | None = None,
    ) -> np.ndarray:
        *_, n_rows, n_units = projections.shape
        flat = projections.reshape(3, 2 * n_rows, n_units)
        rows = _stack_bidirectional(windows % n_rows) + np.array([[0], [n_rows]])
        states = np.empty((*rows.shape, n_units), projections.dtype)
        state = np.zeros_like(states[0])
        for word_ids, new_state in zip(rows, states):
            input_proj = flat.take(word_ids, axis=1)
            hidden_proj = state @ self.weights["recurrent"]
            reset, update = sigmoid(input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE])
            candidate = np.tanh(
                input_proj[_CANDIDATE] + reset * hidden_proj[_CANDIDATE]
            )
            if steps is not None:
                steps.append(
                    _StepCache(state, reset, update, hidden_proj[_CANDIDATE], candidate)
                )
            state = np.add(candidate, update * (state - candidate), out=new_state)
        return states

    def _pool(self, states: np.ndarray, windows: np.ndarray) -> _PoolingOutput:
        """Apply attention pooling. The output layer is linear, so it can run before averaging."""
        readout = states @ self.weights["readout"]
        scores, word_logits = np.moveaxis(readout[:, 0] + readout[::-1, 1], -1, 0)
        scores = np.where(windows == PADDING, -np.inf, scores)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        logits = (attention * word_logits).sum(axis=0) + self.weights["output_bias"]
        return _PoolingOutput(states, attention, word_logits, logits)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
