"""Remove long byte strings that occur more than once anywhere in a corpus.

Sorting every suffix of a corpus is out of reach, so only suffixes at anchors are compared.
An anchor is the ANCHOR_BYTES-long string with the least hash among those inside a window of
`length` bytes. Equal windows have equal anchors at equal places, so a window can only
repeat where its anchor does. Neighbouring windows with the same anchor form a run:

1. Runs are counted by anchor and by content. Equal runs are repeats as a whole.
2. Runs that share an anchor but not their content, at the edges of repeated passages, are
   compared window by window.
3. Each text is cut at the spans found.

Texts stay where they are; only anchors, hashes and spans are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.staging import staged
from creditlake.llm.text_hash import mixed, prefix_sums, span_hashes

LENGTH, ANCHOR_BYTES = 200, 100
#: Runs of one anchor that are compared in one place; those of more common anchors are dealt by window.
RUNS_TOGETHER = 20_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each stretch of `width` values, from minima that run within blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], onward[width - 1 : n])


def anchored_runs(data: np.ndarray, length: int, anchor_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: its hash, first and last start, its place, hash of the run's bytes."""
    sums = prefix_sums(data)
    places = np.arange(len(data) - anchor_bytes + 1)
    hashes = span_hashes(sums, places, places + anchor_bytes)
    # Upper half of the hash, then the place: of equal strings the first one counts.
    ranked = hashes >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    anchor = (_least(ranked, length - anchor_bytes + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], len(anchor)) - 1
    return hashes[anchor[first]].view(np.int64), first, last, anchor[first], span_hashes(sums, first, last + length).view(np.int64)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _runs(docs: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    names = ["row", "anchor", "first", "last", "at", "content"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, found = batch.slice(start, 500), []
                for row, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    if len(data := _bytes(text)) >= length:
                        anchor, *rest = anchored_runs(data, length, anchor_bytes)
                        found.append((np.full(len(anchor), row), anchor, *rest))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)

    return docs.select("row", "text").mapInArrow(runs, ", ".join(f"{n} long" for n in names))


def _joined(docs: DataFrame, per_row: DataFrame, how: str) -> DataFrame:
    """docs with per_row, stored first so that Spark knows its size and joins accordingly."""
    return docs.join(staged(per_row, "per-text"), "row", how)


def _edge_spans(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Repeated spans (row, start, end) in runs(row, anchor, first, last, at, edge, common) that differ as a whole."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row, runs in zip(batch.column("text"), batch.column("row").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                sums, out = prefix_sums(_bytes(text)), []
                for run in runs:
                    starts = np.arange(run["first"], run["last"] + 1)
                    hashes = span_hashes(sums, starts, starts + length).view(np.int64)
                    if run["common"]:
                        keys = mixed(np.int64(run["anchor"]).view(np.uint64) + (run["at"] - starts).view(np.uint64)).view(np.int64)
                        out += [(k, row, s, run["edge"], h) for k, s, h in zip(keys.tolist(), starts.tolist(), hashes[:, None], strict=True)]
                    else:
                        out.append((run["anchor"], row, run["first"], run["edge"], hashes))
                key, rows, first, edge, hashes = zip(*out, strict=True)
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(h) for h in hashes])]).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(hashes)))
                columns = [pa.array(key, pa.int64()), pa.array(rows, pa.int64()), pa.array(first, pa.int64()), pa.array(edge), lists]
                yield pa.RecordBatch.from_arrays(columns, ["key", "row", "first", "edge", "windows"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(received) if (received := list(batches)) else None
        if not table:
            return
        lists = table.column("windows").combine_chunks()
        _, which, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        sizes = lists.value_lengths().to_numpy()
        run = np.repeat(np.arange(len(sizes)), sizes)
        start = table.column("first").to_numpy()[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hit = np.flatnonzero((count[which] > 1) & table.column("edge").to_numpy()[run])
        if len(hit):
            new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(run[hit]) > 0)])
            begin, end = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
            columns = table.column("row").to_numpy()[run[begin]], start[begin], start[end] + length
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "end"])

    wanted = runs.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last", "at", "edge", "common")).alias("runs"))
    keyed = _joined(docs, wanted, "inner").select("row", "text", "runs").mapInArrow(windows, "key long, row long, first long, edge boolean, windows array<long>")
    return keyed.repartition("key").mapInArrow(repeated, "row long, start long, end long")


def cut_repeats(docs: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Cut every byte that lies in a string of `length` bytes which also starts anywhere else.

    docs has doc_id and text, read as UTF-8; null texts are empty. Strings are judged on the
    input, within one text each, and may overlap. Returns one row per row of docs: doc_id,
    n_bytes, n_removed, n_spans (maximal cut stretches), kept_sha256 and kept, the bytes that
    are left. Repeated rows repeat each other. Extra columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    by_anchor, by_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    counted = _runs(docs, length, anchor_bytes).withColumn("n", F.count(F.lit(1)).over(by_anchor)).where("n > 1")
    counted = counted.withColumns({
        "same": F.count(F.lit(1)).over(by_content),
        "nth": F.row_number().over(by_content.orderBy("row", "first")),
    })
    runs = staged(counted.drop("content"), "runs")
    whole = runs.where("same > 1").select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    # Contents that differ from others of their anchor; one of each is enough to compare with.
    edges = runs.where("nth = 1 and same < n").select("row", "anchor", "first", "last", "at", (F.col("same") == 1).alias("edge"), (F.col("n") > RUNS_TOGETHER).alias("common"))
    spans = whole.unionByName(_edge_spans(docs, edges, length))
    per_row = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, out = batch.slice(start, 500), []
                for text, spans in zip(part.column(1), part.column(2), strict=True):
                    data, spans = _bytes(text), spans.as_py()
                    change = np.zeros(len(data) + 1, np.int64)
                    for span in spans or ():
                        change[span["start"]] += 1
                        change[span["end"]] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    kept = data[~gone].tobytes()
                    n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    out.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
                columns = [part.column(0), *map(pa.array, zip(*out, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, names)

    joined = _joined(docs, per_row, "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
