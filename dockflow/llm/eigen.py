"""Eigenvectors of a symmetric matrix beyond double precision.

Single-precision eigenvectors are corrected by the matrix-multiplication
iteration of Ogita and Aishima in extended precision. It converges
quadratically where eigenvalues are apart. Eigenvalues closer together than the
present error are told apart by an eigenproblem of their own: the matrix
restricted to their span and shifted to their mean, where their differences are
all that is left.
"""

from __future__ import annotations

import numpy as np

EXACT = np.longdouble
MOST_STEPS = 40


def _correction(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.floating]:
    """Eigenvalues, the correction of ``x`` in its own basis, the pairs that are
    too close to correct, and the present error of the eigenvalues."""
    defect = np.eye(len(a), dtype=EXACT) - x.T @ x
    form = x.T @ (a @ x)
    values = np.diag(form) / (1 - np.diag(defect))
    norm = lambda m: np.linalg.norm(m.astype(float))
    error = max(2 * (norm(form - np.diag(values)) + norm(a) * norm(defect)), 64 * len(a) * np.finfo(EXACT).eps)
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= error
    return values, np.where(close, defect / 2, (form + values * defect) / np.where(close, 1, gaps)), close, error


def _clusters(values: np.ndarray, error: np.floating) -> list[np.ndarray]:
    """Runs of two and more sorted eigenvalues with steps of up to ``error``."""
    order = np.argsort(values)
    parts = np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1)
    return [p for p in parts if len(p) > 1]


def symmetric_eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns. The largest entry
    of each vector is positive. Equal eigenvalues get any basis of their space.
    """
    a = np.asarray(a, dtype=EXACT)
    size = np.abs(a).max(initial=0)
    if size == 0:
        return np.zeros(len(a), dtype=EXACT), np.eye(len(a), dtype=EXACT)
    scaled = a / size
    x = np.linalg.eigh(scaled.astype(np.float32))[1].astype(EXACT)
    for _ in range(MOST_STEPS):
        values, step, close, error = _correction(scaled, x)
        x = x + x @ step
        for cluster in _clusters(values, error):
            part = x[:, cluster]
            inner = part.T @ (scaled @ part - part * values[cluster].mean())
            spread = np.abs(inner).max()
            if spread > np.finfo(EXACT).eps * len(a):
                x[:, cluster] = part @ np.linalg.eigh(((inner + inner.T) / (2 * spread)).astype(float))[1].astype(EXACT)
        if np.abs(step).max() < 1e-17 * len(a):
            break
    for _ in range(2):  # the inner eigenproblems are orthogonal in double precision only
        x = x + x @ (np.eye(len(a), dtype=EXACT) - x.T @ x) / 2
    values = _correction(scaled, x)[0]
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    signs = np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])
    return values[order] * size, x * signs / np.sqrt((x * x).sum(axis=0))
