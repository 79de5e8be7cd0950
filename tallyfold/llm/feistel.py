"""A keyed permutation of ``range(size)`` that needs no lookup table, sort or coordination."""

import hashlib
from collections.abc import Callable

import numpy as np

from tallyfold.llm.batches import mix


class FeistelPermutation:
    """An eight-round Feistel network with cycle-walking, for shuffling but not for cryptography.

    The network permutes the smallest domain of even bit width that covers ``range(size)``. It is
    reapplied to out-of-range results until they are in range, under four times on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._mask = (1 << self._half_bits) - 1
        self._keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._encipher)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._decipher)

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ (mix(right + key) & self._mask)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (mix(left + key) & self._mask), left
        return left << self._half_bits | right
