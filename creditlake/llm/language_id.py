"""Language identification with a small convolutional network over bytes.

Each byte has a vector. Filters of several widths slide over a window of bytes, the strongest
response of each filter in the window is kept, and a softmax over these names the language.
The network is trained in numpy on labelled texts. A text of any length is cut into windows of
one fixed length, overlapping so that no filter misses a place, and its windows vote by their
log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
DIMENSIONS = 8
#: Texts of each language that the network learns from, and windows of each text.
MAX_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 3
EPOCHS = 12
BATCH = 64
LEARNING_RATE = 0.01
UNDETERMINED = "und"
_STEP = WINDOW - max(WIDTHS) + 1


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, the text of each, and its number of bytes; short ones end in zeros.

    Every text has a window, an empty one too.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(-(-(sizes - WINDOW) // _STEP), 0) + 1
    text = np.repeat(np.arange(len(texts)), counts)
    first = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = first * _STEP
    filled = np.minimum(sizes[text] - begin, WINDOW)
    data = np.frombuffer(b"".join(texts) + bytes(WINDOW), np.uint8)
    starts = (np.cumsum(sizes) - sizes)[text] + begin
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts]
    windows[np.arange(WINDOW) >= filled[:, None]] = 0
    return windows, text, filled


@dataclass(frozen=True)
class LanguageModel:
    """The languages, and the network's parameters: byte vectors, filters by width, and the softmax with biases."""

    languages: list[str]
    parameters: list[np.ndarray]

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Filter responses by window, place and filter, one array for each width.

        A filter adds one number for each byte it covers, so these numbers are tabled by byte.
        """
        for filters in self.parameters[1 : 1 + len(WIDTHS)]:
            tables = self.parameters[0] @ filters
            places = WINDOW - len(filters) + 1
            total = np.take(tables[0], windows[:, :places], axis=0)
            for k in range(1, len(filters)):
                total += np.take(tables[k], windows[:, k : k + places], axis=0)
            yield total

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row per window, one column per language."""
        softmax, bias, shift = self.parameters[-3:]
        result = np.empty((len(windows), len(self.languages)))
        for at in range(0, len(windows), BATCH):
            pooled = np.concatenate([r.max(axis=1) for r in self._responses(windows[at : at + BATCH])], axis=1)
            logits = np.maximum(pooled + shift, 0) @ softmax + bias
            logits -= logits.max(axis=1, keepdims=True)
            result[at : at + BATCH] = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return result

    def _gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        vectors, *filters, softmax, bias, shift = self.parameters
        rows, number = np.arange(len(windows))[:, None], np.arange(FILTERS)
        peaks, pooled = [], []
        for responses in self._responses(windows):
            peaks.append(responses.argmax(axis=1))
            pooled.append(responses[rows, peaks[-1], number])
        active = np.maximum(np.concatenate(pooled, axis=1) + shift, 0)
        logits = active @ softmax + bias
        share = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (share / share.sum(axis=1, keepdims=True) - np.eye(len(self.languages))[wanted]) / len(windows)
        back = (error @ softmax.T) * (active > 0)
        to_vectors, to_filters = np.zeros_like(vectors), []
        for k, own in enumerate(filters):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            to_own = np.zeros_like(own)
            for tap in range(len(own)):
                table = np.zeros((256, FILTERS), vectors.dtype)
                np.add.at(table, (windows[rows, peaks[k] + tap], number), part)
                to_own[tap] = vectors.T @ table
                to_vectors += table @ own[tap].T
            to_filters.append(to_own)
        return [to_vectors, *to_filters, active.T @ error, error.sum(axis=0), back.sum(axis=0)]


def train(windows: np.ndarray, labels: list[str], epochs: int = EPOCHS, seed: int = 11) -> LanguageModel:
    """Fit the network to windows of text and their languages. Without any it knows no language."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    shapes = [(256, DIMENSIONS), *((width, DIMENSIONS, FILTERS) for width in WIDTHS), (FILTERS * len(WIDTHS), len(languages))]
    scales = [1.0, *(1 / np.sqrt(width * DIMENSIONS) for width in WIDTHS), 0.2]
    parameters = [random.normal(0, scale, shape).astype(np.float32) for scale, shape in zip(scales, shapes, strict=True)]
    parameters += [np.zeros(len(languages), np.float32), np.zeros(FILTERS * len(WIDTHS), np.float32)]
    model = LanguageModel(languages, parameters)
    if len(languages) < 2:
        return model
    wanted = np.searchsorted(languages, labels)
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step, steps = 0, epochs * -(-len(windows) // BATCH)
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            step += 1
            chosen = order[at : at + BATCH]
            rate = LEARNING_RATE * (1 - (step - 1) / steps)
            for k, gradient in enumerate(model._gradients(windows[chosen], wanted[chosen])):
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient**2
                parameters[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def train_on(docs: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> LanguageModel:
    """Learn from docs(doc_id, text, lang), at most max_per_language texts of each language.

    The texts are chosen by a hash of doc_id, and of each at most WINDOWS_PER_TEXT windows, evenly
    spread, go to the driver. Rows without text or language take no part.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    # A share of each language that holds several times the texts wanted, so that few rows are ranked.
    share = F.lit(float((1 << 30) * 4 * max_per_language)) / F.col("count")
    sizes = docs.sparkSession.createDataFrame(known.groupBy("lang").count().collect(), "lang string, count long")
    likely = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    chosen = likely.withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= max_per_language)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, chosen = [], []
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                windows, _, _ = windows_of([_encoded(text.as_py())])
                for i in sorted(set(np.linspace(0, len(windows) - 1, WINDOWS_PER_TEXT).astype(int))):
                    languages.append(lang)
                    chosen.append(windows[i].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(chosen, pa.binary())], ["lang", "window"])

    rows = chosen.select("text", "lang").mapInArrow(cut, "lang string, window binary")
    rows = rows.orderBy("lang", "window").toArrow()
    windows = np.frombuffer(b"".join(rows.column("window").to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(windows, rows.column("lang").to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (its probability, 0 to 1) for each row of docs(doc_id, text).

    Whole texts are read. Null texts and those without a letter are `und`, with score 0, as are
    all texts if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    group_bytes = 1 << 20

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        def judged(texts: list[bytes]) -> tuple[list[str], list[float]]:
            windows, text, filled = windows_of(texts)
            votes = np.zeros((len(texts), len(model.languages)))
            for at in range(0, len(windows), 4096):
                part = slice(at, at + 4096)
                np.add.at(votes, text[part], model.log_probabilities(windows[part]) * (filled[part, None] / WINDOW))
            share = np.exp(votes - votes.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            return [model.languages[i] for i in share.argmax(axis=1)], share.max(axis=1).tolist()

        for batch in batches:
            languages, scores = [UNDETERMINED] * batch.num_rows, [0.0] * batch.num_rows
            rows, texts, size = [], [], 0
            for i, text in enumerate(batch.column(1)):
                if text.is_valid and model.languages:
                    rows.append(i)
                    texts.append(text.as_py())
                    size += len(texts[-1])
                if rows and (size >= group_bytes or i == batch.num_rows - 1):
                    for row, language, score in zip(rows, *judged(texts), strict=True):
                        languages[row], scores[row] = language, score
                    rows, texts, size = [], [], 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    return docs.select(F.col("doc_id").cast("long"), lettered.alias("text")).mapInArrow(identify, "doc_id long, lang_pred string, score double")
