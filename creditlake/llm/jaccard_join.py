"""Near-duplicate documents by a prefix join on five-word shingles.

Two sets with a Jaccard similarity of 0.75 share a shingle among the rarest quarter of each
(the prefix). Changed copies of one text begin with the shingles that only they have, so those
with too many changes share no prefix shingle with the others.

Of the documents with a prefix shingle, the one with the fewest rarer shingles is closest to
what they have in common. The others are first compared with it, which links nearly all copies
in a number of comparisons that grows with their count. Only pairs that are still in different
components are then compared one by one, so no link is lost. Long texts share some shingle with
many others, so a pair's whole sets are read only if it shares enough of its prefix shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.components import connected_components
from creditlake.llm.set_bounds import PERCENT, close_bits, similar_sizes
from creditlake.llm.staging import clears_steps, staged
from creditlake.llm.text_hash import mixed, shingle_hashes

#: Numbers of 64 parity bits for each set.
LONGS = 16
#: Shingles of this many documents are ordered last, the most common at the end.
FREQUENT = 30
#: Shingles that are sent to every task to order by; the others are left in hash order.
MAX_FREQUENT = 2_000_000
#: Shingles are counted by their first 44 bits: 12 name a group, 32 are counted in it.
COUNTED_SHIFT = 20


def _prefix_length(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1


def _sharing_enough(shared: DataFrame) -> DataFrame:
    """The pairs(a, b) that can be near, by a row for each prefix shingle that they share and their sizes n_a and n_b.

    Beyond those shingles, two sets can only have in common what follows the prefix that ends first.
    """
    pairs = shared.groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("_shared"))
    most = F.col("_shared") + F.greatest("n_a", "n_b") * PERCENT / 100
    return pairs.where(most * (100 + PERCENT) >= PERCENT * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles' first bits in ascending order, and how many documents have each."""

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4000):
                found = [shingle_hashes(text.as_py()) >> COUNTED_SHIFT for text in batch.column(0).slice(start, 4000)]
                found = np.sort(np.concatenate(found))
                part, first = np.unique(found >> 32, return_index=True)
                rest = np.split((found & 0xFFFFFFFF).astype(np.uint32), first[1:])
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([r.tobytes() for r in rest[: len(part)]], pa.binary())], ["part", "shingles"])

    def counted(table: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint32)
        shingle, df = np.unique(found, return_counts=True)
        common = df >= FREQUENT
        token = (table["part"][0].as_py() << 32) + shingle[common].astype(np.int64)
        return pa.table({"token": token, "df": df[common]})

    counts = docs.select("text").mapInArrow(grouped, "part long, shingles binary").groupBy("part").applyInArrow(counted, "token long, df long")
    counts = staged(counts, "frequent").orderBy(F.desc("df"), "token").limit(MAX_FREQUENT).toArrow().sort_by("token")
    return counts.column("token").to_numpy(), counts.column("df").to_numpy()


def _prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id, n (size of the shingle set), set_key, bits (parity bits) and prefix, rarest shingles first."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    schema = "doc_id long, n long, set_key long, bits array<long>, prefix array<long>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                out = []
                for text in part.column(1):
                    shingles = shingle_hashes(text.as_py())
                    n = len(shingles)
                    odd = np.bincount(shingles & (64 * LONGS - 1), minlength=64 * LONGS) & 1
                    bits = np.packbits(odd.astype(np.uint8)).view(np.int64)
                    key = int(mixed(shingles.view(np.uint64)).sum().view(np.int64)) if n else 0
                    if n and len(common):
                        counted = shingles >> COUNTED_SHIFT
                        at = np.minimum(np.searchsorted(common, counted), len(common) - 1)
                        weight = np.where(common[at] == counted, counts[at], 0)
                        shingles = shingles[np.argsort(weight, kind="stable")]
                    out.append((n, key, bits, shingles[: _prefix_length(n) if n else 0]))
                n, key, bits, prefix = zip(*out, strict=True)
                lists = []
                for arrays in (bits, prefix):
                    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays))))
                columns = [part.column(0), pa.array(n, pa.int64()), pa.array(key, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "set_key", "bits", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole shingle sets of the documents in ids(doc_id): doc_id, shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = pa.array([shingle_hashes(text.as_py()) for text in part.column(1)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), sets], ["doc_id", "shingles"])

    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    return chosen.mapInArrow(rows, "doc_id long, shingles array<long>")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs(a, b) whose whole sets reach the similarity."""
    pairs = staged(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(_sets(docs, ids), "sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("_i"), (F.size("_a") + F.size("_b") - common).alias("_u"))
        .where(100 * F.col("_i") >= PERCENT * F.col("_u")).select("a", "b")
    )


@clears_steps("near-duplicates")
def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of docs(doc_id, text).

    One row per row of docs. Documents without words have no shingles and are linked with
    nothing. A row without doc_id links nothing either; it has the component of the documents
    that equal it, or null. An empty table gives no rows. Extra columns are ignored.
    """
    prefixed = staged(_prefixes(docs, _frequent_shingles(docs)), "prefixes")

    # Equal sets are one member, named by the smallest doc_id.
    keys = staged(prefixed.where("n > 0 and doc_id is not null").groupBy("set_key", "n").agg(F.min("doc_id").alias("id")), "members")
    members = prefixed.withColumnRenamed("doc_id", "id").join(keys, ["id", "set_key", "n"], "left_semi")
    tokens = members.select("id", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("at", "token"))
    same = Window.partitionBy("token")
    live = tokens.withColumns({"pivot": F.min(F.struct("at", "id", "n")).over(same), "df": F.count(F.lit(1)).over(same)})
    live = staged(live.where("df > 1").drop("df"), "live")

    bits = prefixed.select(F.col("doc_id").alias("id"), "bits")
    of = lambda s: bits.select(F.col("id").alias(s), F.col("bits").alias(f"bits_{s}"))
    near = close_bits(F.col("bits_a"), F.col("bits_b"), F.col("n_a"), F.col("n_b"), LONGS)
    to_pivot = live.where((F.col("pivot.id") != F.col("id")) & similar_sizes(F.col("n"), F.col("pivot.n")))
    to_pivot = to_pivot.select(F.col("id").alias("a"), F.col("pivot.id").alias("b"), F.col("n").alias("n_a"), F.col("pivot.n").alias("n_b")).distinct()
    links = staged(_verified(to_pivot.join(of("a"), "a").join(of("b"), "b").where(near).select("a", "b"), docs), "links")
    found = staged(connected_components(links), "found").withColumnRenamed("node", "id")

    # What is left: members that share a prefix shingle and are not yet in one component.
    placed = live.drop("pivot").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = placed.withColumns({"_lo": F.min("component").over(same), "_hi": F.max("component").over(same)}).where("_lo <> _hi")
    placed = staged(placed.drop("_lo", "_hi").join(bits, "id"), "open")
    a, b = (placed.select("token", F.col("id").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("n", "at", "component", "bits"))) for s in "ab")
    possible = F.least("at_a", "at_b") + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    close = similar_sizes(F.col("n_a"), F.col("n_b")) & (possible * (100 + PERCENT) >= PERCENT * (F.col("n_a") + F.col("n_b")))
    rest = a.join(b, "token").where((F.col("component_a") < F.col("component_b")) & close & near)
    links = links.unionByName(_verified(_sharing_enough(rest), docs))
    components = connected_components(links).withColumnRenamed("node", "id")

    named = keys.join(components, "id", "left").select("set_key", "n", F.coalesce("component", "id").alias("component_id"))
    rows = prefixed.select("doc_id", "n", "set_key").join(named, ["set_key", "n"], "left")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs, all columns kept, without those that a smaller doc_id stands for."""
    extra = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
