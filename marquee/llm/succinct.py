"""Elias-Fano coding of monotone numbers in numpy arrays.

The low bits of each number are stored as they are, the high bits in unary: a
one for each number, a zero after all numbers of a high part. That takes about
two bits per number more than the low bits, and the numbers stay searchable.
"""

from __future__ import annotations

import numpy as np


class EliasFano:
    """A sorted array of non-negative 64-bit integers, coded."""

    def __init__(self, numbers: np.ndarray):
        numbers = numbers.astype(np.uint64)
        self.size = len(numbers)
        spread = int(numbers[-1]) // self.size if self.size else 0
        # Low parts take whole bytes, so that they are plain arrays.
        self.low_type = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if spread < 1 << np.dtype(t).itemsize * 8 or t is np.uint64)
        self.low = numbers.astype(self.low_type)
        high = self._high(numbers).astype(np.int64)
        bits = np.zeros(self.size + int(high[-1]) + 1 if self.size else 0, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.length, self.bits = len(bits), np.packbits(bits)
        self._open()

    def _high(self, numbers: np.ndarray) -> np.ndarray:
        bits = np.dtype(self.low_type).itemsize * 8
        return numbers >> np.uint64(bits) if bits < 64 else np.zeros_like(numbers)

    def _open(self) -> None:
        """Where the numbers of each high part start: the ones before each zero."""
        zeros = np.flatnonzero(np.unpackbits(self.bits, count=self.length) == 0)
        self.starts = np.concatenate([[0], zeros - np.arange(len(zeros)), [self.size]])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        low = self.low[places].astype(np.uint64)
        bits = np.dtype(self.low_type).itemsize * 8
        high = (np.searchsorted(self.starts, places, side="right") - 1).astype(np.uint64)
        return low | high << np.uint64(bits) if bits < 64 else low

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number, or -1: its high part names a range, and halving it finds the low part."""
        if not self.size:
            return np.full(len(numbers), -1)
        high = np.minimum(self._high(numbers), np.uint64(len(self.starts) - 1)).astype(np.int64)
        start, stop = self.starts[high], self.starts[np.minimum(high + 1, len(self.starts) - 1)]
        low, end = numbers.astype(self.low_type), stop
        for _ in range(int((stop - start).max(initial=0)).bit_length()):
            middle = (start + end) // 2
            less = (start < end) & (self.low[np.minimum(middle, self.size - 1)] < low)
            start, end = np.where(less, middle + 1, start), np.where(less, end, middle)
        there = (start < stop) & (self.low[np.minimum(start, self.size - 1)] == low)
        return np.where(there, start, -1)
