"""Key, reference and value-rule checks, re-aimed from declared constraints.

Parquet tables cannot carry constraints, so each one is a query returning its
violations. Children are aggregated per key before any join, so a key held by a
large share of the rows costs one row per partial aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows, and NULL if any row has a NULL key."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where((F.col("row_count") > 1) | F.col(key).isNull())
            .select(F.col(key).alias("key_value"), "row_count"))


def reference_violations(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values equal to no parent value, with their row counts."""
    counted = (child.where(F.col(child_col).isNotNull())
               .groupBy(child_col).agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent.select(F.col(parent_col).alias(child_col))
    return counted.join(parents, child_col, "left_anti").select(F.col(child_col).alias("key_value"), "row_count")


def unmatched_rows(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Every child row, repeats included, with no parent row; a NULL key is unmatched."""
    parents = parent.select(F.col(parent_col).alias("_parent_key"))
    return child.join(parents, child[child_col] == parents["_parent_key"], "left_anti")


def count_unmatched(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row ``issue_count``: child rows with no parent (NULL keys counted)."""
    counted = child.groupBy(child_col).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_parent_key"))
    missing = counted.join(parents, counted[child_col] == parents["_parent_key"], "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("issue_count"))


def violates(rule: Column) -> Column:
    """True only when the rule is false; NULL passes."""
    return F.coalesce(~rule, F.lit(False))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
