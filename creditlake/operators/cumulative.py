"""Running sums and ranks over an order, spread over many tasks.

Both work on a *keyed* table with one row per distinct (group, order value), which
the callers get by aggregating first, so a value repeated by a third of the rows is
one row here. The order value is mapped to a bucket of a range partitioning whose bounds
come from a sample. Bucket totals (at most groups × buckets rows) give each bucket its
starting offset; a window inside each (group, bucket) finishes the sum. No window
runs over a whole table or a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.operators.joins import null_safe_join


#: Sampled rows for each bucket, from which its bounds are taken.
SAMPLE_PER_BUCKET = 40


def _order_key(df: DataFrame, col: str, descending: bool) -> Column:
    """A number or text whose ascending order is the wanted order of the non-NULL values."""
    dt, c = df.schema[col].dataType, F.col(col)
    if isinstance(dt, T.DateType):
        c = F.unix_date(c)
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        c = F.unix_micros(c.cast("timestamp"))
    return -c if descending else c


def place_among(key: Column, bounds: Column, n: int) -> Column:
    """How many of the ``n`` ascending values in the array ``bounds`` are at or below ``key``, found by halving."""
    steps = F.array(*[F.lit(1 << e) for e in range(n.bit_length() - 1, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(bounds, at + step - 1) <= key, F.lit(False)), at + step).otherwise(at))


def bucket_column(df: DataFrame, col: str, buckets: int, descending: bool, nulls_first: bool) -> Column:
    """Order-preserving bucket number of ``col`` (NULLs in their own end bucket).

    The bounds are evenly spaced values of a sample whose size depends on the number of
    buckets alone. They enter the plan as one array, in which each row finds its place by
    halving, so neither the plan nor a row's work grows noticeably with the number of buckets.
    """
    key = _order_key(df, col, descending)
    keys = df.where(F.col(col).isNotNull()).select(key.alias("_k"))
    wanted = buckets * SAMPLE_PER_BUCKET
    share = min(1.0, wanted / max(1, keys.count()))
    # Twice the size expected, so that no unlucky draw is cut in practice; the cut only bounds memory.
    sample = (keys if share == 1.0 else keys.sample(share, 17)).limit(2 * wanted)
    ordered = sample.agg(F.sort_array(F.collect_list("_k")).alias("k"))
    every = F.greatest(F.floor(F.size("k") / F.lit(buckets)), F.lit(1))
    spaced = F.array_distinct(F.filter("k", lambda x, i: (i % every == 0) & (i > 0)))
    bounds_json, n = ordered.select(spaced.alias("b")).select(F.to_json("b"), F.size("b")).first()
    if not n:
        place = F.lit(0)
    else:
        place = place_among(key, F.from_json(F.lit(bounds_json), T.ArrayType(keys.schema["_k"].dataType)), n)
    return F.when(F.col(col).isNull(), F.lit(-1 if nulls_first else n + 1)).otherwise(place).cast("int")


def _default_buckets(df: DataFrame) -> int:
    return max(8, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(keyed: DataFrame, groups: list[str], order_col: str, sums: dict[str, str], *,
                   descending: bool = False, nulls_first: bool = False, inclusive: bool = True,
                   buckets: int | None = None) -> DataFrame:
    """Add, for each ``out: src`` in ``sums``, the sum of ``src`` over rows of the same
    group that come before (and, if ``inclusive``, at) this row's order value.

    ``keyed`` must hold one row per (groups, order_col). A sum over no non-NULL
    values is NULL.
    """
    nb = buckets or _default_buckets(keyed)
    b = keyed.withColumn("_bkt", bucket_column(keyed, order_col, nb, descending, nulls_first))
    agg = [F.sum(src).alias(f"_t_{out}") for out, src in sums.items()]
    agg += [F.count(src).alias(f"_c_{out}") for out, src in sums.items()]
    totals = b.groupBy(*groups, "_bkt").agg(*agg)
    wb = Window.partitionBy(*groups).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select(*groups, "_bkt",
                         *[F.sum(f"_t_{o}").over(wb).alias(f"_o_{o}") for o in sums],
                         *[F.sum(f"_c_{o}").over(wb).alias(f"_oc_{o}") for o in sums])
    if not groups:
        offs = F.broadcast(offs)  # at most buckets + 1 rows
    joined = null_safe_join(b, offs, list(groups) + ["_bkt"], "inner")
    oc = F.col(order_col)
    if descending:
        oc = oc.desc_nulls_first() if nulls_first else oc.desc_nulls_last()
    else:
        oc = oc.asc_nulls_first() if nulls_first else oc.asc_nulls_last()
    end = 0 if inclusive else -1
    w = Window.partitionBy(*groups, "_bkt").orderBy(oc).rowsBetween(Window.unboundedPreceding, end)
    out_cols = []
    for out, src in sums.items():
        inner_sum = F.sum(src).over(w)
        inner_cnt = F.count(src).over(w)
        seen = F.coalesce(F.col(f"_oc_{out}"), F.lit(0)) + inner_cnt
        total = F.coalesce(F.col(f"_o_{out}"), F.lit(0)) + F.coalesce(inner_sum, F.lit(0))
        out_cols.append(F.when(seen > 0, total).alias(out))
    keep = [c for c in keyed.columns]
    return joined.select(*keep, *out_cols)


def rank_in_order(df: DataFrame, groups: list[str], order_col: str, *, descending: bool,
                  nulls_first: bool, rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """SQL ``RANK()`` within ``groups`` (ties share a rank and leave a gap), for every row.

    Rows are first counted per (group, value) so ties collapse; the rank of a value is
    1 + the rows strictly before it. The ranks are then joined back to the rows.
    """
    keyed = df.groupBy(*groups, order_col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(keyed, groups, order_col, {"_before": "_n"}, descending=descending,
                            nulls_first=nulls_first, inclusive=False, buckets=buckets)
    ranked = ranked.select(*groups, order_col, (F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("long").alias(rank_col))
    return null_safe_join(df, ranked, list(groups) + [order_col], "inner")
