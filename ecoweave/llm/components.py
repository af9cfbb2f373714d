"""Groups of linked rows within one task."""

from __future__ import annotations

import numpy as np


def smallest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows, the smallest row that the links between ``a`` and ``b`` reach."""
    low, before = np.arange(n), None
    while before is None or (low != before).any():
        before, least = low.copy(), np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
    return low
