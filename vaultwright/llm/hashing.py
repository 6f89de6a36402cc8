"""Vectorized 64-bit hashing of sliding windows."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of SplitMix64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def window_hashes(
    values: np.ndarray, width: int, starts: np.ndarray | None = None, gap: int = 0
) -> np.ndarray:
    """Hash the window of ``width`` values at each offset in ``starts``, or at every offset by default.

    ``gap`` values in the middle of each window are skipped and do not affect its hash.
    """
    num_windows = (
        max(len(values) - width - gap + 1, 0) if starts is None else len(starts)
    )
    hashes = np.full(num_windows, width, np.uint64)
    for offset in (*range(width // 2), *range(width // 2 + gap, width + gap)):
        hashes *= _BASE
        hashes += (
            values[offset : offset + num_windows]
            if starts is None
            else values[starts + offset]
        )
    return mixed(hashes)
