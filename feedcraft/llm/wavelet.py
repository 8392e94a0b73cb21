"""A wavelet matrix: token ids as bit-planes that can be searched without unpacking them all."""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 16


class WaveletMatrix:
    """Bit-planes of a sequence of ids, from the highest bit to the lowest.

    In each plane the ids stand in the order that the planes above gave them:
    those with a 0 bit first, then those with a 1. With the number of ones before
    each block, any id is read, counted or found in one step per plane.
    """

    def __init__(self, n: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.n, self.planes, self.ones = n, planes, ones
        self.zeros = [n - int(o[-1]) for o in ones]

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones = [], []
        for level in range(bits - 1, -1, -1):
            bit = (ids >> ids.dtype.type(level)) & ids.dtype.type(1) != 0
            packed = np.packbits(bit)
            planes.append(packed)
            per_block = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.int64) if len(packed) else np.zeros(0, np.int64)
            ones.append(np.concatenate([[0], np.cumsum(per_block)]))
            ids = np.concatenate([np.compress(~bit, ids), np.compress(bit, ids)])
        return cls(len(ids), planes, ones)

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (packed, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1], strict=True)):
            bit = np.unpackbits(packed, count=self.n).view(bool)
            back = np.empty_like(out)
            back[np.flatnonzero(~bit)] = out[:zeros]
            back[np.flatnonzero(bit)] = out[zeros:] | out.dtype.type(1 << level)
            out = back
        return out

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, packed = i // BLOCK, self.planes[level]
        at = block * BLOCK // 8
        count = int(self.ones[level][block]) + int(np.bitwise_count(packed[at : i // 8]).sum())
        return count + (int(packed[i // 8]) >> (8 - i % 8)).bit_count() if i % 8 else count

    def _select(self, level: int, one: bool, k: int) -> int:
        """Place of the k-th (from 0) one or zero of a plane."""
        ones = self.ones[level]
        counts = ones if one else np.minimum(np.arange(len(ones)) * BLOCK, self.n) - ones
        block = int(np.searchsorted(counts, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], count=min(BLOCK, self.n - block * BLOCK))
        return block * BLOCK + int(np.flatnonzero(bits == one)[k - int(counts[block])])

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level, packed in enumerate(self.planes):
            one = packed[i // 8] >> (7 - i % 8) & 1
            rank = self._rank(level, i)
            i = self.zeros[level] + rank if one else i - rank
            value = value << 1 | int(one)
        return value

    def _range(self, token: int) -> tuple[int, int]:
        """Where the occurrences of an id stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        low, high = 0, self.n
        for level in range(len(self.planes)):
            a, b = self._rank(level, low), self._rank(level, high)
            one = token >> (len(self.planes) - 1 - level) & 1
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int) -> int:
        """How often an id occurs."""
        low, high = self._range(token)
        return high - low

    def find(self, token: int, k: int) -> int:
        """Place of the k-th (from 0) occurrence of an id."""
        low, high = self._range(token)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = bool(token >> (len(self.planes) - 1 - level) & 1)
            i = self._select(level, one, i - self.zeros[level] if one else i)
        return i
