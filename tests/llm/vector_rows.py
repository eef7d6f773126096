"""Small vectors that the tests build, odd ones among them."""

from __future__ import annotations

import numpy as np

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(number: int = 400, dims: int = 64, seed: int = 3) -> list[tuple]:
    """Vectors around a few centres, a third of them equal, with repeated rows and unusable ones."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(6, dims))
    rows = centres[pick.integers(0, 6, number)] + pick.normal(size=(number, dims)) * 0.7
    rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
    rows[::3] = rows[0]
    found = [(i * 5, row.tolist(), i % 3) for i, row in enumerate(rows)]
    odd = [None, [], [1.0] * (dims - 1), [0.0] * dims, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] + [0.0] * (dims - 1)]
    return [*found, *((100_000 + 20 * i, x, None) for i, x in enumerate(odd)), (7, [3.0] + [-0.25] * (dims - 1), 1)]
