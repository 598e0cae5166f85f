"""Ranked keyword search of many texts for many queries, exact, over norm-ordered buckets.

A document is a vector of integer impacts, one for each of its terms that some query has; a
query is a vector of term weights; the score is their inner product. Each task reads its
document vectors from the longest to the shortest, a bucket at a time, and knows the k-th best
score so far of each query:

* a bucket whose longest vector cannot reach that score, by Cauchy-Schwarz, is skipped;
* inside a bucket, the products on the query's heaviest terms are summed, and the lengths of
  what remains of both vectors bound the rest; only documents that may still qualify survive;
* survivors are scored in integers.

Queries are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.staging import staged

#: Bytes of query text that are searched for at once.
BLOCK_BYTES = 8 << 20
#: Share of a query's terms, the heaviest, whose products bound a document's score.
FOCUS = 0.75
#: Lower-cased ASCII letters, digits and all bytes of other characters.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms_of(text: str | bytes | None) -> list[bytes]:
    """The text's terms in order: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    return TERM.findall(data.lower())


@dataclass(frozen=True)
class Query:
    """Terms by falling weight, with the lengths of the whole vector and of its lighter part."""

    item_id: int | None
    number: int
    terms: np.ndarray
    weights: np.ndarray
    focus: int
    length: float
    rest: float


def _query(item_id: int | None, number: int, terms: np.ndarray, weights: np.ndarray) -> Query:
    order = np.argsort(-weights, kind="stable")
    terms, weights = terms[order], weights[order]
    focus, squares = math.ceil(len(terms) * FOCUS), weights.astype(float) ** 2
    return Query(item_id, number, terms, weights, focus, math.sqrt(squares.sum()), math.sqrt(squares[focus:].sum()))


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the text), and its terms of the vocabulary with their counts; texts without terms are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            ids, sizes, terms, counts, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = terms_of(text.as_py())
                if words:
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    ids.append(doc_id)
                    sizes.append(len(words))
                    terms.extend(found.keys())
                    counts.extend(found.values())
                    ends.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int64())) for v in (terms, counts))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<long>, counts array<long>")


class _Bucket:
    """Documents as lists of (document, impact) by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        terms, impacts = batch.column("terms"), batch.column("impacts")
        self.ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        self.lengths = batch.column("length").to_numpy()
        of_doc = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
        term = terms.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        self.docs, self.impacts = of_doc[order], impacts.flatten().to_numpy()[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))

    def products(self, query: Query, terms: slice) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        for term, weight in zip(query.terms[terms], query.weights[terms], strict=True):
            those = slice(self.starts[term], self.starts[term + 1])
            yield self.docs[those], self.impacts[those], weight

    def survivors(self, query: Query, needed: int) -> np.ndarray:
        """Which documents may score `needed` or more, by their products on the query's heaviest terms."""
        known, used = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for docs, impacts, weight in self.products(query, slice(0, query.focus)):
            known[docs] += impacts * weight
            used[docs] += impacts.astype(float) ** 2
        rest = np.sqrt(np.maximum(self.lengths**2 - used, 0) + 1)
        return known + query.rest * rest * (1 + 1e-9) >= needed

    def scores(self, query: Query, chosen: np.ndarray) -> np.ndarray:
        """Exact scores of the chosen documents, 0 for the others."""
        score = np.zeros(len(self.ids), np.int64)
        for docs, impacts, weight in self.products(query, slice(None)):
            mine = chosen[docs]
            score[docs[mine]] += impacts[mine] * weight
        return score


def _search(vectors: DataFrame, queries: list[Query], n_terms: int, k: int) -> DataFrame:
    """The k best documents of each query in each partition of vectors(doc_id, terms, impacts, length), longest first."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(shared.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = _Bucket(batch, n_terms)
            for i, query in enumerate(shared.value):
                score, ids = best[i]
                needed = int(score[-1]) if len(score) == k else 1
                if query.length * bucket.lengths[0] * (1 + 1e-9) < needed:
                    continue
                chosen = bucket.survivors(query, needed)
                if not chosen.any():
                    continue
                exact = bucket.scores(query, chosen)
                found = np.flatnonzero(exact >= needed)
                score, ids = np.concatenate([score, exact[found]]), np.concatenate([ids, bucket.ids[found]])
                order = np.lexsort((ids, -score))[:k]
                best[i] = score[order], ids[order]
        for query, (score, ids) in zip(shared.value, best, strict=True):
            if len(score):
                item = pa.array([query.item_id] * len(score), pa.int64())
                yield pa.RecordBatch.from_arrays([item, pa.array([query.number] * len(score)), pa.array(ids), pa.array(score)],
                                                 ["item_id", "number", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id long, number long, doc_id long, score long")


def _ranked(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    counted = staged(_counted(docs, vocabulary), "search")
    n_docs, n_all = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        holding[term] = df
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    queries = []
    for number, (item_id, terms) in enumerate(items):
        own = np.array(sorted({vocabulary[t] for t in terms}), np.int64)
        if len(own):
            queries.append(_query(item_id, number, own, weight[own]))

    # The length of the text against the mean, in per cent, half of it counting.
    relative = F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_all, 1)}L")
    impact = F.expr("transform(counts, c -> (1000000000L * c) div (1000 * c + 20 * relative))")
    length = F.expr("sqrt(aggregate(impacts, 0D, (total, x) -> total + double(x) * x))")
    vectors = (counted.where(F.size("terms") > 0).withColumn("relative", relative).withColumn("impacts", impact)
               .select("doc_id", "terms", "impacts", length.alias("length")).sortWithinPartitions(F.desc("length")))
    best = Window.partitionBy("item_id", "number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = _search(vectors, queries, len(vocabulary), k).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_ranked(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The k best of docs(doc_id, text) for each of items(item_id, text): item_id, rank, doc_id, score.

    With N texts that hold terms, L terms in them all, n in this one, df texts holding a term and
    tf its count here, a term of the item adds w * (1000000000 * tf div (1000 * tf + 20 * m)), where
    w = floor(1000 * ln((2N + 2) / (2df + 1))) and m = 50 + (50 * n * N div L). Scores of 0 are left
    out, and equal ones rank by ascending doc_id.

    Texts without terms, null ones too, are never found and count in no figure. Repeated rows of
    docs are documents of their own; repeated rows of items count once, and items that share an
    item_id but not the text are ranked each by itself. Only the items pass through the driver,
    at most about block_bytes of their text at a time.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    n_blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    results = []
    for b in range(n_blocks):
        rows = items.where(block == b).orderBy("item_id", "text").collect()
        results.append(_ranked(docs, [(r["item_id"], terms_of(r["text"])) for r in rows], k))
    return reduce(DataFrame.unionByName, results)
