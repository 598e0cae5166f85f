"""Connected components of a link table, by alternating star contractions.

Each round points every node's larger neighbours, then its smaller ones, at the smallest
node it knows, so long chains shorten by a constant factor per round. Minima are aggregated
before links are joined to them: no node's neighbours ever meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for each node of links(a, b); links to itself are allowed."""
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    content = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        below = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = below.groupBy("a").agg(F.min("b").alias("m"))
        small = below.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges, before = staged(small.where("a <> b").distinct(), "components"), content
        content = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if content == before:
            break
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
