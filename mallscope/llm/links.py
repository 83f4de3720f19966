"""Small helper for tasks that find links: reduces any number of them to a spanning set."""

from __future__ import annotations

import numpy as np


def merge_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (smallest connected place of every place) after linking places ``i`` with ``j``."""
    while True:
        a, b = root[i], root[j]
        live = a != b
        if not live.any():
            return root
        i, j, a, b = i[live], j[live], a[live], b[live]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
