"""A bidirectional gated recurrent network in numpy, with its backward pass.

Arrays are laid out (time, direction, feature, sequence).  Direction 0 reads a
sequence forwards and direction 1 backwards, so step ``t`` of direction 1 is
position ``T - 1 - t``.  Both directions advance in the same numpy calls, over
many sequences at once.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run(gates_in: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (T, 2, H, B) for input gate sums (T, 2, 3H, B).

    ``recurrent`` is (2, 3H, H), ordered update, reset, candidate.  ``keep``
    collects what the backward pass needs.
    """
    steps, _, width, batch = gates_in.shape
    hidden = width // 3
    states = np.empty((steps, 2, hidden, batch), np.float32)
    h = np.zeros((2, hidden, batch), np.float32)
    for t in range(steps):
        u = np.matmul(recurrent, h)
        gate = gates_in[t, :, : 2 * hidden] + u[:, : 2 * hidden]
        gate *= 0.5
        np.tanh(gate, out=gate)
        gate *= 0.5
        gate += 0.5
        update, reset = gate[:, :hidden], gate[:, hidden:]
        candidate = reset * u[:, 2 * hidden :]
        candidate += gates_in[t, :, 2 * hidden :]
        np.tanh(candidate, out=candidate)
        if keep is not None:
            keep.append((h, update, reset, candidate, u[:, 2 * hidden :]))
        h = np.subtract(h, candidate, out=states[t])
        h *= update
        h += candidate
    return states


def back(grad_states: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input gate sums and of ``recurrent``, through all steps."""
    steps, _, hidden, batch = grad_states.shape
    grad_in = np.empty((steps, 2, 3 * hidden, batch), np.float32)
    grad_recurrent = np.zeros_like(recurrent)
    carried = np.zeros((2, hidden, batch), np.float32)
    for t in range(steps - 1, -1, -1):
        before, update, reset, candidate, u = kept[t]
        grad = carried + grad_states[t]
        to_candidate = grad * (1 - update) * (1 - candidate * candidate)
        grad_in[t, :, :hidden] = grad * (before - candidate) * update * (1 - update)
        grad_in[t, :, hidden : 2 * hidden] = to_candidate * u * reset * (1 - reset)
        grad_in[t, :, 2 * hidden :] = to_candidate
        through = grad_in[t].copy()
        through[:, 2 * hidden :] *= reset
        grad_recurrent += np.matmul(through, before.transpose(0, 2, 1))
        carried = grad * update + np.matmul(recurrent.transpose(0, 2, 1), through)
    return grad_in, grad_recurrent


def by_position(states: np.ndarray) -> np.ndarray:
    """States (T, 2H, B) with both directions at the position they describe."""
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)


def by_step(grad: np.ndarray) -> np.ndarray:
    """The inverse of ``by_position``, for gradients."""
    hidden = grad.shape[1] // 2
    return np.stack([grad[:, :hidden], grad[::-1, hidden:]], axis=1)


class Adam:
    """Adam updates of a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: dict[str, np.ndarray], scale: float = 1.0) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float(np.vdot(g, g)) for g in grads.values()))
        clip = min(1.0, 5.0 / (norm + 1e-12))
        rate = self.rate * scale * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in grads.items():
            self.mean[k] += 0.1 * (clip * g - self.mean[k])
            self.square[k] += 0.001 * ((clip * g) ** 2 - self.square[k])
            self.weights[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
