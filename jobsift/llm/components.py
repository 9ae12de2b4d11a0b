"""Connected components of links held in memory; :func:`components` does it for tables of links."""

from __future__ import annotations

import numpy as np

from jobsift.operators.components import components

__all__ = ["components", "roots_of"]


def roots_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links ``a[i]``-``b[i]``: the smallest node of each one's component."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
