"""Latest record per key.

``max`` over a struct whose first field is the record time keeps, per key, the
record written last (ties on time broken by the remaining fields, so the result is
deterministic). It is an ordinary aggregate: partial aggregation collapses a hot key
before the shuffle, and the same reduction merges a stored table with new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    others = [c for c in df.columns if c not in (key, time_col)]
    rec = F.struct(F.col(time_col), *[F.col(c) for c in others])
    red = df.groupBy(key).agg(F.max(rec).alias("_rec"))
    return red.select(key, *[F.col(f"_rec.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)
