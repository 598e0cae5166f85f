"""Repeatable random draws.

``F.rand(seed)`` depends on how rows are split into partitions, so a rebuilt table
would not match an earlier build. Instead each draw is a keyed hash: the 64-bit
``xxhash64`` of (seed, stream name, key columns), of which the low 52 bits divided
by 2^52 give a uniform value in [0, 1). Different stream names give independent
draws; the same seed, stream and key always give the same value, on any cluster
and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK52 = (1 << 52) - 1
_TWO52 = float(1 << 52)


def uniform(seed: int, stream: str, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1) keyed by ``keys``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *cols)
    return (h.bitwiseAND(F.lit(_MASK52)).cast("double") / F.lit(_TWO52)).alias(f"u_{stream}")


def round_half_even_int(x: Column) -> Column:
    """Double to int rounding halves to even, as a double-to-integer cast does in SQL."""
    return F.rint(x).cast("int")
