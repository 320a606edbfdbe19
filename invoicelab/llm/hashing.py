"""Hashes of any stretch of a byte string, all at once.

The hash of a stretch is a polynomial in its bytes modulo 2**64, taken from
running sums, so each stretch costs the same however long it is.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
#: A random odd number for each byte value.
_LETTERS = np.random.default_rng(20_240_229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse up to ``n``."""
    if len(_powers[0]) <= n:
        size = max(2 * len(_powers[0]), n + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all bits depending on all bits (a one-to-one map)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Stretches:
    """Hashes of the stretches of one byte string."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverses = _power_tables(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * powers[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to before each end."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hash of every stretch of ``length`` bytes, in order."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.inverses[:n]) if n > 0 else np.zeros(0, np.uint64)
