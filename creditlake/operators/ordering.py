"""Whole-table order without a single-partition window.

A window with an ORDER BY but no PARTITION BY runs on one task in Spark. The
operators here give the same answers with the work spread over the cluster:

* :func:`ordered_index` numbers rows 0..N-1 in a total order. It range-partitions
  on the order plus a unique tie-break (so even a value shared by a third of the
  rows is split across tasks), sorts inside each partition, and takes each row's
  position from ``monotonically_increasing_id``. The sorted result is checkpointed
  into the session's shared checkpoint folder, which fixes the partition boundaries;
  a broadcast of one count per partition (at most the number of shuffle partitions)
  turns positions into global indexes.
* :func:`previous_in_order` attaches the values of the rows just before each row.
  It cuts the index into blocks, copies the last few rows of each block into the
  next one, runs ``lag`` inside blocks and drops the copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


@dataclass
class Indexed:
    """Rows with a global 0-based ``_idx`` column, plus the row count."""

    df: DataFrame
    rows: int
    partitions: int


def ordered_index(df: DataFrame, order: list[Column], num_partitions: int | None = None,
                  index_col: str = "_idx") -> Indexed:
    """Number the rows of ``df`` 0..N-1 in the given order (ties in any order)."""
    n = _partitions(df, num_partitions)
    checkpoint_root(df.sparkSession)
    tb = "_tiebreak"
    keys = list(order) + [F.col(tb)]
    staged = (df.withColumn(tb, F.monotonically_increasing_id())
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.spark_partition_id().cast("long") * F.lit(1 << _POS_BITS))
              .drop(tb)
              .checkpoint(eager=True))
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    stats = offsets.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("parts")).first()
    rows = int(stats["rows"] or 0)
    indexed = (staged.join(F.broadcast(offsets.select("_part", "_start")), "_part")
               .withColumn(index_col, F.col("_start") + F.col("_pos"))
               .drop("_part", "_pos", "_start"))
    return Indexed(indexed, rows, int(stats["parts"] or 0))


def previous_in_order(ix: Indexed, values: list[str], depth: int = 1,
                      index_col: str = "_idx", prefix: str = "_prev") -> DataFrame:
    """Add ``{prefix}{j}_{v}``: value ``v`` of the row ``j`` places before, for j = 1..depth.

    NULL before the first row. The block size follows the row count so every block
    is about one partition's worth of rows; only ``depth`` rows per block are copied.
    """
    parts = max(1, ix.partitions)
    block = max(depth + 1, -(-max(ix.rows, 1) // parts))
    base = ix.df.withColumn("_blk", F.floor(F.col(index_col) / F.lit(block))).withColumn("_copy", F.lit(False))
    tail = (base.where((F.col(index_col) % F.lit(block)) >= F.lit(block - depth))
            .withColumn("_blk", F.col("_blk") + 1).withColumn("_copy", F.lit(True)))
    both = base.unionByName(tail)
    w = Window.partitionBy("_blk").orderBy(index_col)
    cols = []
    for j in range(1, depth + 1):
        prev_idx = F.lag(index_col, j).over(w)
        for v in values:
            # a lagged value only counts when it really is the row j places before
            cols.append(F.when(prev_idx == F.col(index_col) - j, F.lag(v, j).over(w)).alias(f"{prefix}{j}_{v}"))
    return both.select("*", *cols).where(~F.col("_copy")).drop("_blk", "_copy")
