"""Repeatable random draws as column expressions.

Each draw hashes (seed, id, field name), so a listing's values depend only
on its id and the seed: the same rows come out under any partitioning, in
a batch or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, ident: Column, field: str) -> Column:
    """A double in [0, 1)."""
    h = F.xxhash64(F.lit(seed), ident, F.lit(field))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def randint(seed: int, ident: Column, field: str, low: int, high: int) -> Column:
    """An integer in [low, high], both included."""
    return (F.lit(low) + F.floor(uniform(seed, ident, field) * (high - low + 1))).cast("long")


def between(seed: int, ident: Column, field: str, low: float, high: float) -> Column:
    """A double in [low, high)."""
    return F.lit(low) + uniform(seed, ident, field) * F.lit(high - low)


def choice(seed: int, ident: Column, field: str, options: list) -> Column:
    """One of `options` (None allowed), each equally likely."""
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (randint(seed, ident, field, 1, len(options))).cast("int"))


def coin(seed: int, ident: Column, field: str) -> Column:
    return uniform(seed, ident, field) < 0.5


def hex_digits(seed: int, ident: Column, field: str, n: int = 32) -> Column:
    """`n` hexadecimal digits (n <= 64)."""
    return F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), ident.cast("string"), F.lit(field)), 256), 1, n)
