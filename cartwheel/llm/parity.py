"""Parity sketches: small summaries of sets that rule out unlike pairs.

Each element falls on one of a fixed number of bits, and a bit tells whether an odd number
do. Elements that two sets share cancel out, so their bits differ in no more places than
the sets have elements of their own: no similar pair is ever ruled out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def of_sets(elements: np.ndarray, sizes: np.ndarray, words: int) -> np.ndarray:
    """One row for each set: its size and ``words`` 64-bit words of parity bits. ``elements``
    has the hashed elements of all sets one after the other, without repeats within a set;
    ``words`` is a power of two. Sets must not be empty."""
    bits = np.uint64(1) << (elements & np.uint64(63))
    places = elements >> np.uint64(6) & np.uint64(words - 1)
    starts = np.cumsum(sizes) - sizes
    odd = [np.bitwise_xor.reduceat(np.where(places == k, bits, np.uint64(0)), starts) for k in range(words)]
    return np.stack([sizes.astype(np.uint64), *odd], axis=1)


def may_be_similar(one: Column, other: Column, words: int, similar: float, at: int = 0) -> Column:
    """Whether two sketches, which start at element ``at`` of their arrays, allow a Jaccard
    similarity of ``similar``. Sets of m and n elements with a similarity of s differ in
    (m + n) * (1 - s) / (1 + s) elements."""
    bits = [F.bit_count(one[k].bitwiseXOR(other[k])) for k in range(at + 1, at + words + 1)]
    return _similar_enough(one[at], other[at], sum(bits[1:], bits[0]), similar)


def long_may_be_similar(one: Column, other: Column, similar: float) -> Column:
    """``may_be_similar`` for arrays that are one sketch of any length. A sum with a term for each of many words
    would make a method that Java does not compile."""
    bits = F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    different = F.aggregate(bits, F.lit(0), lambda total, x: total + x) - F.bit_count(one[0].bitwiseXOR(other[0]))
    return _similar_enough(one[0], other[0], different, similar)


def _similar_enough(one: Column, other: Column, bits: Column, similar: float) -> Column:
    different = F.greatest(bits, F.abs(one - other))
    return (1 + similar) * different <= (1 - similar) * (one + other) + 0.001
