"""Remove lines that repeat an earlier line, exactly or nearly, over a whole corpus.

A line's tokens are its distinct five-word shingles. Two lines with a Jaccard similarity of
0.75 share a token among the first quarter of each (the prefix), whatever order all lines
follow. Copies count as one line, and the others are found in two steps:

1. Tokens are in hash order. Lines that share no prefix token with another are done. Where few
   lines share one, each is compared with all earlier ones.
2. Among the lines with a prefix token that many share, tokens are ordered by rarity. Each line
   is compared with the earlier one that has the fewest tokens of its own, which settles nearly
   all repeats; those still open are compared with every earlier line that shares a prefix token.

Lengths, positions and parity bits rule most pairs out before whole lines are compared. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.set_bounds import PERCENT, close_bits, parity_bits, similar_sizes
from creditlake.llm.staging import clears_steps, staged

SHINGLE_WORDS = 5
#: Numbers of 64 parity bits for each line.
LONGS = 4
#: Up to so many lines that share a token are compared with each other at once.
FEW_LINES = 10
#: Rows that are sent to every task; longer lists are shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def _small(df: DataFrame) -> DataFrame:
    """df, marked for broadcast if it is short enough."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _lines(docs: DataFrame) -> DataFrame:
    """key (a hash of the line), place (doc_id, line_no from 0) and line without outer spaces; empty lines are left out."""
    lines = docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line")).where("line <> ''")
    return lines.select(F.xxhash64("line").alias("key"), F.struct("doc_id", "line_no").alias("place"), "line")


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Replace `line` by `tokens`, its distinct shingle hashes in ascending order."""
    following = lambda at: (F.get("words", at + k) for k in range(1, SHINGLE_WORDS))
    first_words = F.slice("words", 1, F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)))
    tokens = F.transform(first_words, lambda word, at: F.xxhash64(word, *following(at)))
    return lines.withColumn("words", F.split("line", " ")).withColumn("tokens", F.sort_array(F.array_distinct(tokens))).drop("line", "words")


def _prefix_length(n: Column) -> Column:
    return n - F.ceil(n * PERCENT / 100).cast("int") + 1


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The keys of pairs(key, other) whose whole token sets reach the similarity."""
    others = sets.select(F.col("key").alias("other"), F.col("tokens").alias("_other"))
    joined = pairs.join(sets.select("key", "tokens"), "key").join(others, "other")
    common = F.size(F.array_intersect("tokens", "_other"))
    united = F.size("tokens") + F.size("_other") - common
    return joined.where(100 * common >= PERCENT * united).select("key").distinct()


def _possible(places: bool) -> Column:
    """Whether an earlier line, whose columns end in _o, can be similar by sizes and parity bits, and with places by positions."""
    n, other = F.col("n"), F.col("n_o")
    possible = similar_sizes(n, other) & close_bits(F.col("bits"), F.col("bits_o"), n, other, LONGS)
    if places:
        most = F.least("at", "at_o") + F.least(F.col("m") - F.col("at"), F.col("m_o") - F.col("at_o"))
        possible = possible & (most * (100 + PERCENT) >= PERCENT * (n + other))
    return (F.col("place_o") < F.col("place")) & possible


def _earlier(entries: DataFrame) -> DataFrame:
    return entries.select("token", *(F.col(c).alias(f"{c}_o") for c in entries.columns if c != "token"))


def _similar_by_rarity(sets: DataFrame) -> DataFrame:
    """The keys of the sets that are similar to an earlier one, found by their rarest tokens."""
    tokens = sets.select("key", F.explode("tokens").alias("token"))
    common = staged(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1"), "common-tokens")
    # Tokens of one line only come first in the order but join nothing, so they are just counted.
    ordered = tokens.join(_small(common), "token").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("lines", "token"))).alias("shared"))
    ordered = ordered.join(sets.drop("tokens"), "key")
    m = F.size("shared")
    prefix = F.slice("shared", 1, F.greatest(_prefix_length(F.col("n")) - F.col("n") + m, F.lit(0)))
    entries = ordered.select("key", "place", "n", "bits", m.alias("m"), F.posexplode(prefix).alias("at", "_t"))
    entries = staged(entries.withColumn("token", F.col("_t.token")).drop("_t"), "entries")

    before = Window.partitionBy("token").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    central = entries.withColumn("first", F.min(F.struct(F.col("n") - F.col("m"), "key", "n", "bits")).over(before)).where("first is not null")
    near = similar_sizes(F.col("n"), F.col("first.n")) & close_bits(F.col("bits"), F.col("first.bits"), F.col("n"), F.col("first.n"), LONGS)
    settled = staged(_similar(central.where(near).select("key", F.col("first.key").alias("other")).distinct(), sets), "near")
    left = entries.join(settled, "key", "left_anti").join(_earlier(entries), "token").where(_possible(places=True))
    return settled.unionByName(_similar(staged(left.select("key", F.col("key_o").alias("other")).distinct(), "line-pairs"), sets))


@clears_steps("repeated-lines")
def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of docs(doc_id, text) that repeat an earlier one: doc_id, line_no (from 0), exact.

    Earlier means a smaller doc_id, then a smaller line_no. exact is false for lines that only
    resemble an earlier line. Outer spaces are ignored; lines without words and null texts
    repeat nothing. A null doc_id comes before all others; rows that share a doc_id are one
    document whose lines with equal numbers stand or fall together. Extra columns are ignored.
    """
    lines = _lines(docs)
    copied = lines.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copied = staged(copied.select("key", "first"), "copied-lines")
    distinct = lines.join(_small(copied), "key", "left").where("first is null or place <=> first").drop("first")

    size, same = F.size("tokens"), Window.partitionBy("token")
    tokens = _with_tokens(distinct).select("key", F.explode(F.slice("tokens", 1, _prefix_length(size))).alias("token"))
    met = tokens.withColumns({"lo": F.min("key").over(same), "hi": F.max("key").over(same), "lines": F.count(F.lit(1)).over(same)})
    met = staged(met.where("lo <> hi").select("key", "token", (F.col("lines") <= FEW_LINES).alias("few")).distinct(), "met")

    live = distinct.join(_small(met.select("key").distinct()), "key", "left_semi").dropDuplicates(["key"])
    sets = staged(_with_tokens(live).withColumns({"n": size, "bits": parity_bits(F.col("tokens"), LONGS)}), "line-sets")
    few = met.where("few").select("key", "token").join(sets.drop("tokens"), "key")
    pairs = few.join(_earlier(few), "token").where(_possible(places=False)).select("key", F.col("key_o").alias("other")).distinct()
    near = staged(_similar(staged(pairs, "line-pairs"), sets), "near")
    many = staged(sets.join(met.where("not few").select("key").distinct(), "key", "left_semi"), "many")
    near = near.unionByName(_similar_by_rarity(many)).distinct()

    known = staged(copied.join(near.withColumn("near", F.lit(True)), "key", "full"), "repeats")
    exact = F.col("first").isNotNull() & ~F.col("place").eqNullSafe(F.col("first"))
    return lines.join(_small(known), "key").where(exact | F.col("near")).select("place.doc_id", "place.line_no", exact.alias("exact"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs without the lines that repeat an earlier one; the other columns stay as they are.

    Documents of which nothing is left go; those that had no words to begin with stay.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    gone = staged(gone, "gone-lines").withColumnRenamed("doc_id", "_doc_id")
    joined = docs.join(_small(gone), F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("text", text).where("_gone is null or trim(text) <> ''").select(*docs.columns)
