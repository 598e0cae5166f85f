"""Numbering exact copies of a row.

Identical rows cannot be told apart by content, yet seeded draws must differ
between copies and must not depend on partitioning. Rows are therefore counted per
distinct content (map-side partial aggregation collapses even a copy group holding
a third of the table) and re-expanded with an occurrence number 1..n. The first ``chunk``
copies of a group are numbered where it was counted; further ones are cut into chunks that
are spread over tasks, so a large group is expanded by many tasks and only its rows move again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_occurrence(df: DataFrame, occ_col: str = "_occ", chunk: int = 100_000) -> DataFrame:
    """The rows of ``df`` (as a multiset) with ``occ_col`` numbering copies 1..n."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.sequence(F.lit(1).cast("long"), F.least(F.col("_copies"), F.lit(chunk)))
    chunks = F.sequence(F.lit(1).cast("long"), F.floor((F.col("_copies") - 1) / chunk))
    dealt = counted.where(F.col("_copies") > chunk).select(*cols, "_copies", F.explode(chunks).alias("_chunk")).repartition("_chunk", *cols)
    numbers = F.sequence(F.col("_chunk") * chunk + 1, F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk))
    return counted.select(*cols, F.explode(first).alias(occ_col)).unionByName(dealt.select(*cols, F.explode(numbers).alias(occ_col)))
