"""Exact top-k inner-product search by aggregation over sorted lists, without random access.

Each dimension is a list of the vectors sorted by that component. Lists are read from the
end that favours the query, one stretch at a time. What has been read gives every vector a
lower and an upper bound on its score: components not yet read lie between the list's far
end and the last value read. Reading stops once no vector outside the candidates can reach
the k-th best lower bound, and only the candidates' scores are resolved.

Queries and vectors meet block by block, so a task holds one block of each, and bounds are
computed for a whole block of queries at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
QUERY_ROWS = 4096
#: Queries whose bounds a task holds at once.
QUERY_BATCH = 128
#: Shares of each sorted list that are read before the bounds are compared.
DEPTHS = (0.5, 0.85)


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for empty vectors and those that are null or hold null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integers, by floating point where every sum fits its precision."""
    bound = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64
    return queries.astype(kind) @ vectors.astype(kind).T


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, vector and score of each query's k best vectors; ids ascend, ties go to the first.

    A vector with the query's own id is no candidate.
    """
    n = len(ids)
    own = query_ids[:, None] == ids[None, :]
    needed = k + int(own.sum(1).max(initial=0))  # own rows may be among the best
    possible = ~own
    if n > 4 * needed:
        lists = np.sort(vectors, axis=0)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        for depth in DEPTHS:
            top, bottom = lists[n - 1 - int(n * depth)], lists[int(n * depth)]
            upper = _products(up, np.maximum(vectors, top)) + _products(down, np.minimum(vectors, bottom))
            lower = _products(up, np.where(vectors >= top, vectors, lists[0]))
            lower += _products(down, np.where(vectors <= bottom, vectors, lists[-1]))
            reached = np.partition(lower, n - needed, axis=1)[:, n - needed]
            possible &= upper >= reached[:, None]
            if possible.sum() <= 2 * needed * len(queries):
                break
    q, v = np.nonzero(possible)
    score = np.empty(len(q), np.int64)
    for at in range(0, len(q), 1 << 18):
        part = slice(at, at + (1 << 18))
        score[part] = np.einsum("ij,ij->i", queries[q[part]], vectors[v[part]])
    order = np.lexsort((v, -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], ids[v[rank < k]], score[rank < k]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("_id").to_numpy()
    vectors = table.column("_vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k largest inner products of each query with all vectors, ties to the smaller vec_id.

    Both tables have vec_id and an integer array `vector`; the query's own vec_id is no
    candidate. Returns query_id, rank (from 1), vec_id, score; fewer than k rows if there are
    fewer candidates. Null vectors take no part, and only vectors of equal length are compared.
    A vec_id that occurs in several rows counts once for each row.
    """
    rows = vectors.where("vector is not null").select(F.col("vec_id").cast("long").alias("_id"), F.col("vector").alias("_vector"))
    asked = queries.where("vector is not null").select(F.col("vec_id").cast("long").alias("_id"), F.col("vector").alias("_vector"))
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    n_parts = max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row once for every block of the other side."""
        df = df.withColumn(own, F.pmod(F.xxhash64("_id", "_vector"), F.lit(n_own))).withColumn("_size", F.size("_vector"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>")))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids, block = _matrix(left)
            query_ids, wanted = _matrix(right)
            for at in range(0, len(query_ids), QUERY_BATCH):
                found.append(_best(ids, block, query_ids[at : at + QUERY_BATCH], wanted[at : at + QUERY_BATCH], k))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["_block", "_part", "_size"]
    blocks = dealt(rows, "_block", n_blocks, "_part", n_parts).groupBy(*keys)
    parts = dealt(asked, "_part", n_parts, "_block", n_blocks).groupBy(*keys)
    found = blocks.cogroup(parts).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
