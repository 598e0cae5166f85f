"""Approximate aggregates for tables too large for exact distinct counts or ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.operators.cumulative import place_among


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability with a value present in the data (rank error ≤ 1/accuracy), or NULL without values."""
    q = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("_q"))
    places = F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_at", "probability")
    return q.select("_q", places).select("probability", F.get("_q", F.col("_at")).alias(col))


def approx_percent_rank(df: DataFrame, col: str, out_col: str = "approx_pct", grid: int = 1000) -> DataFrame:
    """Approximate ``PERCENT_RANK()`` by ascending ``col`` with NULLs last, per row.

    A grid of ``grid`` quantiles (driver-side, a fixed number of values) estimates the
    share of non-NULL rows strictly below each value; with N rows and M non-NULL ones
    the estimate is M·share/(N−1), and NULLs get the exact M/(N−1). Equal values get
    equal results and larger values never smaller ones.
    """
    key = F.col(col).cast("double")
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count(col).alias("m")).first()
    n, m = int(stats["n"]), int(stats["m"])
    denom = float(max(n - 1, 1))
    probs = [(i + 0.5) / grid for i in range(grid)]
    qs = df.select(key.alias("_k")).where(F.col("_k").isNotNull()).approxQuantile("_k", probs, 0.25 / grid) if m else []
    bounds = sorted(set(qs))
    # below[j]: grid points strictly below bounds[j]; upto[j]: grid points ≤ bounds[j]
    below = [sum(1 for q in qs if q < b) for b in bounds]
    upto = [sum(1 for q in qs if q <= b) for b in bounds]
    if bounds:
        # bucket j+1 holds values in [bounds[j], bounds[j+1]); bucket 0 is below every bound
        b = place_among(key, F.array(*[F.lit(v) for v in bounds]), len(bounds))
        lo_arr = F.array(*[F.lit(v) for v in below])
        up_arr = F.array(*[F.lit(v) for v in upto])
        on_bound = F.when(b > 0, key == F.element_at(F.array(*[F.lit(v) for v in bounds]), F.greatest(b, F.lit(1))))
        grid_below = (F.when(b == 0, F.lit(0))
                      .when(on_bound, F.element_at(lo_arr, b))
                      .otherwise(F.element_at(up_arr, b)))
        est = grid_below.cast("double") / F.lit(float(len(qs))) * F.lit(float(m)) / F.lit(denom)
    else:
        est = F.lit(0.0)
    null_val = F.lit(float(m) / denom if n > 1 else 0.0)
    pct = F.when(F.col(col).isNull(), null_val).otherwise(F.least(F.greatest(est, F.lit(0.0)), F.lit(1.0)))
    return df.withColumn(out_col, pct if n > 1 else F.lit(0.0))
