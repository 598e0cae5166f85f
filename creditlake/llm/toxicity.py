"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the mean of the vectors of its hashed character n-grams, a text the mean of its
words, and a softmax on that mean gives the probability. N-gram vectors and softmax are
trained together in numpy, so a misspelling never seen in training still shares most of its
vectors with the word it hides. Because the softmax is linear, each word adds one number to
a text's score; scoring looks that number up per distinct word.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

BUCKETS = 1 << 20
DIMENSIONS = 8
NGRAM_SIZES = (3, 4, 5, 6)
MAX_PER_CLASS = 1500
EPOCHS = 400
LEARNING_RATE = 1.0
#: Gradients well under this move an n-gram little, so rare ones stay near zero.
EPSILON = 1e-4
#: N-grams whose frequencies in the two classes differ by fewer standard errors are noise and keep no vector.
MIN_EVIDENCE = 2.0
#: Standard errors at which an n-gram counts half; the less evidence, the more it is shrunk.
PRIOR_EVIDENCE = 12.0
#: Distinct words whose score a task remembers at a time.
CACHED_WORDS = 500_000
WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def subword_buckets(word: str) -> list[int]:
    """Buckets of the marked word and of its distinct character n-grams."""
    marked = f"<{word}>"
    grams = {marked, *(marked[i : i + n] for n in NGRAM_SIZES for i in range(len(marked) - n + 1))}
    return sorted(crc32(gram.encode()) % BUCKETS for gram in grams)


@dataclass(frozen=True)
class ToxicityModel:
    """What one n-gram adds to the log-odds of a text that consists of it, and the bias."""

    gram_weight: np.ndarray
    bias: float

    def word_weight(self, word: str) -> float:
        weights, buckets = memoryview(self.gram_weight), subword_buckets(word)
        return sum(map(weights.__getitem__, buckets)) / len(buckets)


def _evidence(gram: np.ndarray, of_word: np.ndarray, word: np.ndarray, row: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many standard errors lie between an n-gram's frequencies in the two classes."""
    n, n_words = np.array([(y == 0).sum(), (y == 1).sum()]), of_word.max(initial=-1) + 1
    counts = [np.bincount(gram, np.bincount(word[y[row] == c], minlength=n_words)[of_word], BUCKETS) for c in (0, 1)]
    pooled = (counts[0] + counts[1]) / n.sum()
    error = np.sqrt(np.maximum(pooled, 1e-9) * (1 / n).sum())
    return (np.abs(counts[1] / n[1] - counts[0] / n[0]) / error)[gram]


def train(texts: list[str], labels: list[int], toxic_share: float = 0.5, epochs: int = EPOCHS, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax on texts with labels 0 and 1, for a corpus with this share of toxic texts.

    Without examples of both classes the model scores every text by the class it knows, or
    0 without any.
    """
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 10.0 if 1 in labels else -10.0)
    vocabulary: dict[str, int] = {}
    word, row, weight = array("q"), array("q"), array("d")
    for i, text in enumerate(texts):
        counts = Counter(words_of(text))
        total = sum(counts.values())
        for w, n in counts.items():
            word.append(vocabulary.setdefault(w, len(vocabulary)))
            row.append(i)
            weight.append(n / total)
    word, row, weight = np.array(word), np.array(row), np.array(weight)
    grams, sizes, n_words = array("q"), array("q"), len(vocabulary)
    for w in vocabulary:
        buckets = subword_buckets(w)
        grams.extend(buckets)
        sizes.append(len(buckets))
    gram, sizes = np.array(grams), np.array(sizes)
    del vocabulary, grams
    of_word, share = np.repeat(np.arange(n_words), sizes), np.repeat(1 / sizes, sizes)
    y = np.array(labels, float)
    balance = np.where(y == 1, toxic_share / (y == 1).sum(), (1 - toxic_share) / (y == 0).sum())
    evidence = _evidence(gram, of_word, word, row, y)
    telling = evidence >= MIN_EVIDENCE
    of_word, evidence = of_word[telling], evidence[telling] ** 2
    shrunk = evidence / (evidence + PRIOR_EVIDENCE**2)
    share = share[telling] * shrunk
    used, first_at, gram = np.unique(gram[telling], return_index=True, return_inverse=True)

    random = np.random.default_rng(seed)
    # The table of n-gram vectors, the softmax's difference of class vectors, and its bias.
    parameters = [random.normal(0, 0.01, (len(used), DIMENSIONS)), random.normal(0, 1, DIMENSIONS), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, epochs + 1):
        table, softmax, bias = parameters
        # Averages commute with the softmax's inner product, so they are taken over its results.
        of_grams = (table @ softmax)[gram] * share
        logit = np.bincount(row, np.bincount(of_word, of_grams, n_words)[word] * weight, len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * balance
        to_word = np.bincount(word, error[row] * weight, n_words)
        to_gram = np.bincount(gram, to_word[of_word] * share, len(used))
        gradients = np.outer(to_gram, softmax), to_gram @ table, error.sum(keepdims=True)
        for k, gradient in enumerate(gradients):
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.99 * second[k] + 0.01 * gradient**2
            change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + EPSILON)
            parameters[k] = parameters[k] - LEARNING_RATE * change
    table, softmax, bias = parameters
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = (table @ softmax) * shrunk[first_at]
    return ToxicityModel(weights, float(bias[0]))


def train_on(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> ToxicityModel:
    """Train on docs(doc_id, text) with labels(doc_id, toxic), at most max_per_class texts of each class.

    The texts are chosen by a hash of doc_id. Rows without text or label take no part.
    """
    chosen = labels.select("doc_id", "toxic").where("toxic in (0, 1)")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = chosen.where("toxic = 1").orderBy(*order).limit(max_per_class)
    ids = ids.unionByName(chosen.where("toxic = 0").orderBy(*order).limit(max_per_class))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id").select("text", "toxic").toArrow()
    share = chosen.agg(F.avg("toxic")).first()[0]
    return train(rows.column("text").to_pylist(), rows.column("toxic").to_pylist(), share)


def _scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs, all columns kept, with the column `score`; docs has none of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        class Weights(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= CACHED_WORDS:
                    self.clear()
                weight = self[word] = model.word_weight(word)
                return weight

        known = Weights()
        for batch in batches:
            logits = np.empty(batch.num_rows)
            for i, text in enumerate(batch.column(text_at)):
                words = words_of(text.as_py())
                logits[i] = model.bias + (sum(map(known.__getitem__, words)) / len(words) if words else 0.0)
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of docs: doc_id and score, the probability from 0 to 1 that text is toxic.

    Texts without words, null ones too, have the score of an empty mean: the bias alone.
    """
    scored = _scored(docs.select(F.col("doc_id").cast("long"), "text"), model)
    return scored.select("doc_id", "score")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of docs, all columns kept, whose text scores below the threshold."""
    numbered = docs.toDF(*(c if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)))
    kept = _scored(numbered, model).where(F.col("score") < threshold).drop("score")
    return kept.toDF(*docs.columns)
