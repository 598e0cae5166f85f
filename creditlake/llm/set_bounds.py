"""Cheap conditions that every pair of sets with a Jaccard similarity of PERCENT meets.

A set's parity bits say for each of some hash classes whether it has an odd number of members
there. Each member that only one of two sets has flips one bit, so two sets differ in at least
as many members as their bits do.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Similarity in percent from which two sets count as near.
PERCENT = 75


def similar_sizes(n: Column, other: Column) -> Column:
    return 100 * F.least(n, other) >= PERCENT * F.greatest(n, other)


def parity_bits(hashes: Column, longs: int) -> Column:
    """The parity bits of an array of hashes, 64 in each of `longs` numbers; longs is a power of two."""
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
    of = lambda k: F.filter(hashes, lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(longs - 1)) == k)
    return F.array(*(F.aggregate(of(k), F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(bit(h))) for k in range(longs)))


def close_bits(bits: Column, other: Column, n: Column, n_other: Column, longs: int) -> Column:
    """Whether sets of n and n_other members can be near, by their parity bits."""
    differing = reduce(add, (F.bit_count(bits[k].bitwiseXOR(other[k])) for k in range(longs)))
    return differing * (100 + PERCENT) <= (100 - PERCENT) * (n + n_other)
