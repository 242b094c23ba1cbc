"""A gated recurrent layer in numpy, forwards and backwards in time.

Shapes: T steps, B sequences, H units.  The caller projects its inputs to the
three gates (update, reset, candidate) beforehand, ``x`` of shape
``(T, B, 3H)``, so that repeated inputs are projected only once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):  # exp gives infinity there, and the result is 0
        return 1.0 / (1.0 + np.exp(-x))


def step(x: np.ndarray, h: np.ndarray, u: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """One step for B sequences: the next state."""
    size = h.shape[1]
    s = h @ u
    s += bias
    gates = sigmoid(x[:, : 2 * size] + s[:, : 2 * size])
    update, reset = gates[:, :size], gates[:, size:]
    candidate = np.tanh(x[:, 2 * size :] + reset * s[:, 2 * size :])
    return candidate + update * (h - candidate)


def forward(x: np.ndarray, h: np.ndarray, u: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step ``(T, B, H)``, and what :func:`backward` needs."""
    size, states, kept = h.shape[1], [], []
    for xt in x:
        s = h @ u + bias
        gates = sigmoid(xt[:, : 2 * size] + s[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        candidate = np.tanh(xt[:, 2 * size :] + reset * s[:, 2 * size :])
        kept.append((h, update, reset, candidate, s[:, 2 * size :]))
        h = candidate + update * (h - candidate)
        states.append(h)
    return np.stack(states), kept


def backward(dstates: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the projected input, of ``u`` and of ``bias``, given those
    of the states.  Gradients stop at the window's first step."""
    du, dbias = np.zeros_like(u), np.zeros(u.shape[1], u.dtype)
    dx, dh = [], np.zeros_like(dstates[0])
    for (h, update, reset, candidate, s), up in zip(reversed(kept), dstates[::-1]):
        dh = dh + up
        dcand = dh * (1 - update) * (1 - candidate**2)
        dupdate = dh * (h - candidate) * update * (1 - update)
        dreset = dcand * s * reset * (1 - reset)
        dx.append(np.concatenate([dupdate, dreset, dcand], axis=1))
        ds = np.concatenate([dupdate, dreset, dcand * reset], axis=1)
        du += h.T @ ds
        dbias += ds.sum(0)
        dh = dh * update + ds @ u.T
    return np.stack(dx[::-1]), du, dbias


def forward_wide(x: Iterable[np.ndarray], states: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`forward` for many sequences at once.  Sequences lie along the last
    axis, so that every operation runs over long stretches of memory.

    ``x`` gives an array ``(3H, B)`` for each step; ``weights``, the bias in its
    last column, has shape ``(3H, H + 1)``.  ``states``, of shape ``(T + 1, H + 1, B)``, holds the first
    state and ones in its last row; the others are filled in.  Returns what
    :func:`backward_wide` needs."""
    steps, size, wide = len(states) - 1, states.shape[1] - 1, states.shape[2]
    gates = np.empty((steps, 2 * size, wide), states.dtype)
    candidates, carried = np.empty_like(gates[:, :size]), np.empty_like(gates[:, :size])
    s = np.empty((3 * size, wide), states.dtype)
    with np.errstate(over="ignore"):  # as in sigmoid
        for t, (xt, gate, candidate) in enumerate(zip(x, gates, candidates)):
            h, after = states[t, :size], states[t + 1, :size]
            np.matmul(weights, states[t], out=s)
            np.add(xt[: 2 * size], s[: 2 * size], out=gate)
            np.exp(np.negative(gate, out=gate), out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            carried[t] = s[2 * size :]
            np.multiply(gate[size:], carried[t], out=candidate)
            candidate += xt[2 * size :]
            np.tanh(candidate, out=candidate)
            np.subtract(h, candidate, out=after)
            after *= gate[:size]
            after += candidate
    return gates, candidates, carried


def backward_wide(dstates: np.ndarray, states: np.ndarray, kept: tuple, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``x`` and ``weights`` of :func:`forward_wide`, given those of
    the states, ``(T, H, B)``."""
    gates, candidates, carried = kept
    size = candidates.shape[1]
    dx, dweights = np.empty((len(gates), 3 * size, gates.shape[2]), gates.dtype), np.zeros_like(weights)
    back, dh = np.ascontiguousarray(weights[:, :size].T), np.zeros_like(candidates[0])
    ds, slopes, rest = np.empty_like(dx[0]), np.empty_like(gates[0]), np.empty_like(dh)
    for t in range(len(gates) - 1, -1, -1):
        gate, candidate = gates[t], candidates[t]
        dh += dstates[t]
        np.subtract(1, gate, out=slopes)
        dcand = np.multiply(dh, slopes[:size], out=dx[t, 2 * size :])
        slopes *= gate
        np.multiply(candidate, candidate, out=rest)
        dcand *= np.subtract(1, rest, out=rest)
        np.subtract(states[t, :size], candidate, out=ds[:size])
        ds[:size] *= dh
        np.multiply(dcand, carried[t], out=ds[size : 2 * size])
        np.multiply(ds[: 2 * size], slopes, out=dx[t, : 2 * size])
        ds[: 2 * size] = dx[t, : 2 * size]
        np.multiply(dcand, gate[size:], out=ds[2 * size :])
        dweights += ds @ states[t].T
        dh *= gate[:size]
        dh += back @ ds
    return dx, dweights


def sum_rows(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """``(count, width)``: the sums of ``values`` that belong to each row."""
    return np.stack([np.bincount(rows, column, count) for column in values.T], axis=1).astype(np.float32)


class Adam:
    """Adam over a dictionary of arrays."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.t = params, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def apply(self, grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.t) / (1 - 0.9**self.t)
        for k, g in grads.items():
            g = np.clip(g, -1, 1)
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            self.params[k] -= (rate * self.m[k] / (np.sqrt(self.v[k]) + 1e-8)).astype(np.float32)
