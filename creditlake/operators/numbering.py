"""Gap-free surrogate ids in random order (``ROW_NUMBER() OVER (ORDER BY RANDOM())``).

Each row gets a seeded uniform draw keyed by its content and copy number, so the
same seed gives the same ids on any cluster and any partitioning, and copies of a
row get independent draws. Rows are bucketed by ``floor(u × B)``; because u is
uniform the buckets are equal in expectation. Counts per bucket (B rows, broadcast)
give each bucket its first id, and ``row_number`` inside the bucket finishes the
numbering, so no task ever holds more than about N / B rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.seeded import uniform
from creditlake.operators.copies import with_occurrence


def shuffled_ids(df: DataFrame, seed: int, stream: str, id_col: str, buckets: int | None = None,
                 keep_occurrence: bool = False) -> DataFrame:
    """Add ``id_col`` taking each value 1..N once, in seeded random order."""
    nb = buckets or max(8, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cols = df.columns
    occ = with_occurrence(df)
    x = (occ.withColumn("_u", uniform(seed, stream, *cols, "_occ"))
         .withColumn("_b", F.least(F.floor(F.col("_u") * F.lit(nb)), F.lit(nb - 1)).cast("int")))
    counts = x.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    w0 = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(w0), F.lit(0)).alias("_start"))
    w = Window.partitionBy("_b").orderBy("_u", *cols, "_occ")
    out = (x.join(F.broadcast(offsets), "_b")
           .withColumn(id_col, (F.col("_start") + F.row_number().over(w)).cast("long"))
           .drop("_b", "_u", "_start"))
    return out if keep_occurrence else out.drop("_occ")
