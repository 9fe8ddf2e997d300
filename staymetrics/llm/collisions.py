"""Threshold calculation shared by the collision-counting searches."""

from __future__ import annotations

from itertools import accumulate
from math import comb


def collision_threshold(trials: int, p: float, miss_probability: float) -> int:
    """Return the largest k with P(X < k) <= ``miss_probability``, for X ~ Binomial(trials, p)."""
    pmf = (comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials))
    return sum(cdf <= miss_probability for cdf in accumulate(pmf))
