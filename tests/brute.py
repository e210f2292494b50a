"""Brute-force references used by the property tests."""

from __future__ import annotations

import numpy as np


def dbscan_reference(xy: np.ndarray, eps: float, min_points: int):
    """Core flags and core-cluster labels (clusters numbered by smallest core x, then y)."""
    n = len(xy)
    if n == 0:
        return np.zeros(0, bool), np.zeros(0, int)
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    nb = d2 <= eps * eps
    core = nb.sum(1) >= min_points
    lab = -np.ones(n, int)
    c = 0
    for i in np.lexsort((xy[:, 1], xy[:, 0])):
        if core[i] and lab[i] < 0:
            stack = [i]
            lab[i] = c
            while stack:
                j = stack.pop()
                for k in np.where(nb[j] & core & (lab < 0))[0]:
                    lab[k] = c
                    stack.append(k)
            c += 1
    border = -np.ones(n, int)
    for i in range(n):
        if not core[i]:
            ids = lab[nb[i] & core]
            if len(ids):
                border[i] = ids.min()
    return core, np.where(core, lab, border)
