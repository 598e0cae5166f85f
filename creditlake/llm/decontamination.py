"""Find benchmark passages in training texts by spaced-seed hashing.

A spaced seed is a fixed mask over neighbouring words: marked positions are hashed, the
others may hold any word. Hashes of benchmark texts and of training texts are joined; a
passage with a few replaced words still agrees on some mask. Each hit is verified by
comparing the two texts word by word around it. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.staging import staged

#: Words compared around a hit, and how many of them have to agree.
WINDOW, MIN_SHARE = 13, 0.75
#: Masks over neighbouring words, by the words of a stretch; "0" positions are ignored. Wherever a
#: stretch has as many replaced words as MIN_SHARE allows, one of its masks misses them all.
MASKS = {
    6: ("11111", "111101", "111011", "110111", "101111"),
    7: ("11111", "111011", "110111"),
    8: ("11111", "111011", "110111", "11100011", "111101", "1010111", "11001011"),
    9: ("111011", "1001111", "11010011", "111101"),
    10: ("111011", "11010011", "11111"),
    11: ("1101011", "1110011"),
    12: ("111011", "110100011", "11001011", "110111"),
    13: ("111011", "1100001011", "110111"),
}
#: Rows that are sent to every task; longer tables are shuffled.
MAX_BROADCAST_ROWS = 500_000


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-cased runs of letters and digits; empty for null or wordless texts."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _masks(items: DataFrame, window: int) -> list[str]:
    """The masks for all lengths of stretches that items have; without items, those for the longest."""
    lengths = items.select(F.least(F.size("words"), F.lit(window), F.lit(max(MASKS))).alias("n")).distinct().collect()
    return sorted({mask for row in lengths for mask in MASKS[max(row.n, min(MASKS))]}) or [*MASKS[max(MASKS)]]


def _seeds(texts: DataFrame, keep: str, masks: list[str]) -> DataFrame:
    """One row per mask and place where it fits: keep, at, seed. The texts themselves are left behind."""

    def hashes(at: Column) -> Column:
        words = lambda mask: [F.get("words", at + i) for i, bit in enumerate(mask) if bit == "1"]
        fits = lambda mask: at + len(mask) <= F.size("words")
        return F.array(*(F.when(fits(mask), F.xxhash64(F.lit(k), *words(mask))) for k, mask in enumerate(masks)))

    places = F.sequence(F.lit(0), F.size("words") - 1)
    seeds = texts.where(F.size("words") > 0).select(keep, F.flatten(F.transform(places, hashes)).alias("seeds"))
    # An inner explode would infer a filter on the array and so compute it once per word.
    rows = seeds.select(keep, F.posexplode_outer("seeds").alias("_k", "seed")).where("seed is not null")
    return rows.select(keep, F.floor(F.col("_k") / len(masks)).cast("int").alias("at"), "seed")


def _agreement(hit: Column) -> Column:
    """For each word of a hit's item, 1 if the document has it in the aligned place, else 0."""
    own = lambda at: F.when(at >= 0, F.get("words", at))
    agree = F.transform(hit["words"], lambda word, i: F.coalesce((own(hit["shift"] + i) == word).cast("int"), F.lit(0)))
    return F.struct(hit["item_id"].alias("item_id"), agree.alias("agree"))


def _small(df: DataFrame) -> DataFrame:
    """df, marked for broadcast if it is short enough."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold benchmark passages: doc_id, item_id, matched_words, compared_words.

    docs has doc_id and text, benchmark item_id and text. A leak is a stretch of `window`
    words (or the whole item, if shorter) of which at least min_share agree with the document
    in place; the best stretch is reported, one row per document and item. With a longer window
    or a lower share than the defaults, some stretches may be missed. Items of fewer than six
    words match nothing, as do null and empty texts. Repeated rows of an id count as one text
    each and are reported once. Extra columns are ignored.
    """
    items = benchmark.select(F.col("item_id"), word_hashes(F.col("text")).alias("words")).where(F.size("words") >= min(MASKS))
    masks = _masks(items, window)
    seeds = staged(_seeds(items, "item_id", masks).distinct(), "seeds")
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    known = seeds.withColumnRenamed("at", "item_at")
    hits = _seeds(texts, "doc_id", masks).join(_small(known), "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    # Only texts with hits are read again, each with the alignments to compare.
    aligned = hits.join(_small(items), "item_id").select("doc_id", F.struct("item_id", "shift", "words").alias("hit"))
    aligned = staged(aligned.groupBy("doc_id").agg(F.collect_list("hit").alias("hits")), "aligned")
    compared = texts.join(_small(aligned), "doc_id").select("doc_id", F.explode_outer(F.transform("hits", _agreement)).alias("hit")).select("doc_id", "hit.*")
    n = F.least(F.size("agree"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("agree") - n + 1)
    best = F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice("agree", s, n), F.lit(0), lambda a, b: a + b)))
    return (
        compared.select("doc_id", "item_id", n.alias("_n"), best.alias("_matched"))
        .where(F.col("_matched") >= F.ceil(F.col("_n") * min_share))
        .groupBy("doc_id", "item_id")
        .agg(F.max("_matched").alias("matched_words"), F.max("_n").alias("compared_words"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs, all columns kept, whose doc_id has no leak; rows without doc_id stay."""
    leaked = find_leaks(docs.where("doc_id is not null"), benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
