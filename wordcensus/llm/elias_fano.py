"""Elias-Fano coding of rising numbers, searched for many values at once."""

from __future__ import annotations

import tempfile

import numpy as np


class EliasFano:
    """Strictly rising non-negative numbers: low bits as they are, high bits as gaps in unary.

    The unary part has a one for each number and a zero for each value of the high bits, so the
    numbers with given high bits lie between two zeros. A small directory of ones finds them.
    """

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray) -> None:
        self.low_bits, self.low, self.high, self.ones = low_bits, low, high, ones

    @classmethod
    def of(cls, values: np.ndarray, universe: int) -> EliasFano:
        n = len(values)
        low_bits = max((universe // max(n, 1)).bit_length() - 1, 0)
        kind = np.uint8 if low_bits <= 8 else np.uint16 if low_bits <= 16 else np.uint32 if low_bits <= 32 else np.uint64
        low = (values & ((1 << low_bits) - 1)).astype(kind)
        upper = values >> low_bits
        buckets = (universe >> low_bits) + 1
        bits = np.zeros(-(-(n + buckets + 1) // 64) * 64, np.uint8)
        bits[upper + np.arange(n)] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        return cls(low_bits, low, high, np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)]))

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Place of the zero number ``k`` (from 0) in the unary part."""
        before = 64 * np.arange(len(self.ones)) - self.ones
        word = np.searchsorted(before, k, "right") - 1
        left, free, place = k - before[word], ~self.high[word], np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = free >> place.astype(np.uint64) & np.uint64((1 << width) - 1)
            zeros = np.bitwise_count(part)
            on = zeros <= left
            left = left - np.where(on, zeros, 0)
            place += np.where(on, width, 0)
        return 64 * word + place

    def mapped(self) -> EliasFano:
        """The same numbers in a memory-mapped file that vanishes with the process."""
        with tempfile.TemporaryFile() as file:
            parts = []
            for a in (self.low, self.high, self.ones):
                begin = file.tell()
                file.write(a.tobytes() + bytes(-a.nbytes % 8))
                file.flush()
                parts.append(np.memmap(file, a.dtype, "r", begin, a.shape) if a.size else a)
            return EliasFano(self.low_bits, *parts)

    def decoded(self) -> np.ndarray:
        """All the numbers."""
        upper = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little").view(bool)) - np.arange(len(self.low))
        return upper << self.low_bits | self.low.astype(np.int64)

    def _many(self, values: np.ndarray) -> bool:
        """Whether reading all numbers once is quicker than a search for each value."""
        return 16 * len(values) > len(self.low)

    def _search(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many numbers are below each value, and how many have at most its high bits."""
        upper = values >> self.low_bits
        low = (values & ((1 << self.low_bits) - 1)).astype(self.low.dtype)
        first = np.where(upper > 0, self._zero(np.maximum(upper - 1, 0)) - np.maximum(upper - 1, 0), 0)
        end = last = self._zero(upper) - upper
        while (open_ := first < last).any():
            middle = (first + last) // 2
            below = open_ & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            first, last = np.where(below, middle + 1, first), np.where(open_ & ~below, middle, last)
        return first, end

    def below(self, values: np.ndarray) -> np.ndarray:
        """How many of the numbers are below each value; the place of its successor."""
        if not len(values) or not len(self.low):
            return np.zeros(len(values), np.int64)
        return np.searchsorted(self.decoded(), values) if self._many(values) else self._search(values)[0]

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value among the numbers, -1 for those that aren't there."""
        if not len(values) or not len(self.low):
            return np.full(len(values), -1, np.int64)
        if self._many(values):
            numbers = self.decoded()
            at = np.minimum(np.searchsorted(numbers, values), len(numbers) - 1)
            return np.where(numbers[at] == values, at, -1)
        first, end = self._search(values)
        at = np.minimum(first, len(self.low) - 1)
        low = (values & ((1 << self.low_bits) - 1)).astype(self.low.dtype)
        return np.where((first < end) & (self.low[at] == low), first, -1)
