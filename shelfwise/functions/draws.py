"""Reproducible random draws from hashes.

Every draw is a hash of (seed, salt, row key), so it depends on neither
partitioning nor row order and is the same in any run. ``salt`` keeps the
draws of different attributes of one row independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A double uniform on [0, 1) from the top 53 bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, salt: str, low: int, high: int, *keys: Column) -> Column:
    """An integer uniform on [low, high) (upper bound excluded)."""
    return (F.lit(low) + F.floor(uniform(seed, salt, *keys) * F.lit(high - low))).cast("long")


def weighted_choice(seed: int, salt: str, choices: Sequence, weights: Sequence[float],
                    *keys: Column) -> Column:
    """One of ``choices`` with probability proportional to ``weights``."""
    total = float(sum(weights))
    u = uniform(seed, salt, *keys) * F.lit(total)
    expr, running = None, 0.0
    for choice, w in zip(choices[:-1], weights[:-1]):
        running += w
        expr = (F.when(u < F.lit(running), F.lit(choice)) if expr is None
                else expr.when(u < F.lit(running), F.lit(choice)))
    last = F.lit(choices[-1])
    return last if expr is None else expr.otherwise(last)
