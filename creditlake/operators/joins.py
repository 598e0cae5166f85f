"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL.

    Spark plans ``<=>`` keys as ordinary equi-join keys (hash or sort-merge), so this
    costs the same as a plain join.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys]) if how not in ("left_anti", "left_semi") else out
