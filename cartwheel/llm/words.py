"""Words of a text column as 64-bit hashes, for a whole Arrow batch at once.

A word's hash depends on its bytes alone, so equal words agree between
batches, tasks and machines."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from cartwheel.llm.common import text_bytes

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"


#: All ASCII characters but letters.
NO_LETTERS = bytes(k for k in range(128) if not chr(k).isalpha())


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n of a number modulo 2**64. They are quick to compute, and kept by no one:
    Spark runs the tasks of other stages in the same workers."""
    table = np.full(n + 1, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64, out=table)


class Words:
    """The words of all texts of a column, in order.

    ``first`` has, for each text, the index of its first word, with the total at the end.
    ``lower`` makes A-Z equal to a-z; ``between`` are the characters between words."""

    def __init__(self, texts: pa.Array, lower: bool = False, between: bytes = WHITE_SPACE):
        data, at = text_bytes(texts)
        self.data = data
        inside = np.ones(256, bool)
        inside[list(between)] = False
        inside = inside[data]
        starting = inside.copy()
        starting[1:] &= ~inside[:-1]
        heads = at[:-1][at[:-1] < len(data)]
        starting[heads] = inside[heads]
        ending = inside.copy()
        ending[:-1] &= ~inside[1:] | starting[1:]
        self.starts = np.flatnonzero(starting)
        self.ends = np.flatnonzero(ending) + 1
        self.first = np.searchsorted(self.starts, at)
        self._down = _powers(pow(_BASE, -1, 1 << 64), len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(lower)[data] * _powers(_BASE, len(data))[:-1], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return mixed((self._sums[self.ends] - self._sums[self.starts]) * self._down[self.starts])

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of the words that have so many, and which these are."""
        long = np.flatnonzero(self.ends - self.starts >= size)
        starts = self.starts[long]
        return mixed((self._sums[starts + size] - self._sums[starts]) * self._down[starts]), long

    def texts(self) -> np.ndarray:
        """For each word, the text that it stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values, by its first one."""
    n = max(len(hashes) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(width if n else 0):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mixed(out)
