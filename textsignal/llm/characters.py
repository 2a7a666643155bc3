"""Hashes of words and character n-grams over whole batches of texts at once, with NumPy.

Texts are laid end to end as code points. A polynomial prefix sum then gives the hash of any span
in constant time, so no string is made per word or n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Characters that are worked on at once; a longer text is still taken whole.
CHUNK = 1 << 17
#: Empty positions after each text, so that no n-gram up to this length reaches the next one.
GAP = 8
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


@cache
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the high bits, which tables are indexed by."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return (hashes ^ (hashes >> np.uint64(32))) * _MIX


class Characters:
    """Lower-cased code points of some texts, each followed by ``GAP`` line ends."""

    def __init__(self, texts: list[str | None]):
        gap = "\n" * GAP
        lowered = [(t or "").lower() for t in texts]
        self.text = gap.join(lowered) + gap
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), dtype=np.uint32)
        lengths = np.array([len(t) + GAP for t in lowered])
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        size = 1 << int(len(self.codes)).bit_length()
        powers, self._inverse = _power_tables(max(size, 2 * CHUNK))
        self._sums = np.zeros(len(self.codes) + 1, dtype=np.uint64)
        np.cumsum(self.codes * powers[: len(self.codes)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per span; equal spans have equal hashes."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def ngrams(self, n: int) -> np.ndarray:
        """The hash of the n-gram at each position; the last ``GAP`` positions have none."""
        last = len(self.codes) - GAP
        return mixed((self._sums[n : n + last] - self._sums[:last]) * self._inverse[:last])

    def owners(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions that lie in a text, not in a gap, and the index of that text."""
        texts = np.searchsorted(self.ends, positions, side="right")
        inside = positions < self.ends[texts] - GAP
        return positions[inside], texts[inside]

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs in which ``member`` holds; none crosses a gap."""
        change = np.diff(member.astype(np.int8), prepend=0, append=0)
        return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def chunked(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Split a batch into runs of about ``CHUNK`` characters, without cutting a text."""
    part: list[str | None] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text or "") + GAP
        if size >= CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part
