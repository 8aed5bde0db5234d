"""A small bidirectional gated recurrent network with attention pooling.

Plain numpy, forward and backward. Inputs are sequences of three table
indices per step (word, first characters, last characters). Row 0 of the
tables stands for unknown, and a step after the end of a sequence has the
word index -1.
"""

from __future__ import annotations

import numpy as np

EMBEDDING = 16
HIDDEN = 8
# Gate input that keeps the state as it is, for steps after the end.
_HOLD = 30.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(n_words: int, n_chars: int, seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    h, d = HIDDEN, EMBEDDING
    shapes = {"words": (n_words, d), "chars": (n_chars, d), "w": (d, 6 * h), "b": (6 * h,),
              "u0": (h, 3 * h), "u1": (h, 3 * h), "attend": (2 * h,), "out": (2 * h,), "bias": (1,)}
    scale = {"words": 0.1, "chars": 0.1, "w": 0.3, "u0": 0.3, "u1": 0.3, "attend": 0.3, "out": 0.3}
    p = {k: (rng.standard_normal(s) * scale.get(k, 0)).astype(np.float32) for k, s in shapes.items()}
    p["words"][0] = p["chars"][0] = 0
    return p


def gate_tables(p: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each table row's share of the gate inputs, worked out once for scoring."""
    return p["words"] @ p["w"] + p["b"], p["chars"] @ p["w"]


def hold(gates: np.ndarray, ended: np.ndarray) -> None:
    """Make the steps after the end of a sequence leave the state alone."""
    gates[ended] = 0
    gates[ended, :HIDDEN] = gates[ended, 3 * HIDDEN:4 * HIDDEN] = _HOLD


def _run(gates: np.ndarray, u: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction; ``gates`` is steps x batch x 3 hidden."""
    h = np.zeros((gates.shape[1], HIDDEN), dtype=gates.dtype)
    states = np.empty((len(gates), *h.shape), dtype=gates.dtype)
    for t, x in enumerate(gates):
        g = h @ u
        zr = _sigmoid(x[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
        z, r, gc = zr[:, :HIDDEN], zr[:, HIDDEN:], g[:, 2 * HIDDEN:]
        c = np.tanh(x[:, 2 * HIDDEN:] + r * gc)
        if keep is not None:
            keep.append((h, z, r, gc, c))
        h = c + z * (h - c)
        states[t] = h
    return states


def logits(p: dict[str, np.ndarray], gates: np.ndarray, ended: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """One logit per sequence from gate inputs (steps x batch x 6 hidden)."""
    steps: tuple = (None, None) if keep is None else ([], [])
    states = np.concatenate((_run(gates[..., :3 * HIDDEN], p["u0"], steps[0]),
                             _run(gates[::-1, :, 3 * HIDDEN:], p["u1"], steps[1])[::-1]), axis=2)
    weight = np.where(ended, np.float32(-1e9), states @ p["attend"])
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = (weight[..., None] * states).sum(0)
    if keep is not None:
        keep.update(steps=steps, states=states, weight=weight, pooled=pooled)
    return pooled @ p["out"] + p["bias"][0]


def _run_back(d_states: np.ndarray, u: np.ndarray, steps: list) -> tuple[np.ndarray, np.ndarray]:
    d_gates = np.empty((*d_states.shape[:2], 3 * HIDDEN), dtype=d_states.dtype)
    d_u, d_next = np.zeros_like(u), np.zeros_like(d_states[0])
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, gc, c = steps[t]
        d = d_states[t] + d_next
        dc = d * (1 - z) * (1 - c * c)
        dz, dr = d * (h - c) * z * (1 - z), dc * gc * r * (1 - r)
        dg = np.concatenate((dz, dr, dc * r), axis=1)
        d_gates[t] = np.concatenate((dz, dr, dc), axis=1)
        d_u += h.T @ dg
        d_next = d * z + dg @ u.T
    return d_gates, d_u


def gradients(p: dict[str, np.ndarray], index: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy and its gradient; ``index`` is steps x batch x 3."""
    ended = index[..., 0] < 0
    word, head, tail = (np.where(ended, 0, index[..., k]) for k in range(3))
    x = p["words"][word] + p["chars"][head] + p["chars"][tail]
    gates = x @ p["w"] + p["b"]
    hold(gates, ended)
    kept: dict = {}
    out = _sigmoid(logits(p, gates, ended, kept))
    loss = -np.mean(np.where(label > 0, np.log(out + 1e-7), np.log(1 - out + 1e-7)))
    d_out = (out - label).astype(gates.dtype) / len(label)
    states, weight = kept["states"], kept["weight"]
    g = {"bias": np.array([d_out.sum()]), "out": kept["pooled"].T @ d_out}
    d_pooled = d_out[:, None] * p["out"]
    d_weight = (states * d_pooled).sum(2)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    g["attend"] = np.einsum("tb,tbh->h", d_score, states)
    d_states = weight[..., None] * d_pooled + d_score[..., None] * p["attend"]
    first, g["u0"] = _run_back(d_states[..., :HIDDEN], p["u0"], kept["steps"][0])
    second, g["u1"] = _run_back(d_states[::-1, :, HIDDEN:], p["u1"], kept["steps"][1])
    d_gates = np.concatenate((first, second[::-1]), axis=2)
    d_gates[ended] = 0
    flat = d_gates.reshape(-1, d_gates.shape[2])
    g["w"], g["b"] = x.reshape(len(flat), -1).T @ flat, flat.sum(0)
    d_x = flat @ p["w"].T
    g["words"], g["chars"] = np.zeros_like(p["words"]), np.zeros_like(p["chars"])
    np.add.at(g["words"], word.ravel(), d_x)
    np.add.at(g["chars"], head.ravel(), d_x)
    np.add.at(g["chars"], tail.ravel(), d_x)
    g["words"][0] = g["chars"][0] = 0
    return float(loss), g


class Adam:
    def __init__(self, p: dict[str, np.ndarray], rate: float):
        self.p, self.rate, self.t = p, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in p.items()}
        self.v = {k: np.zeros_like(v) for k, v in p.items()}

    def step(self, g: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, d in g.items():
            self.m[k] += 0.1 * (d - self.m[k])
            self.v[k] += 0.001 * (d * d - self.v[k])
            self.p[k] -= self.rate * (self.m[k] / (1 - 0.9**self.t)) / (np.sqrt(self.v[k] / (1 - 0.999**self.t)) + 1e-8)
