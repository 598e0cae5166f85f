"""Pack tokenised documents into fixed-length training sequences, close to the fewest possible.

Documents are tokenised once, in parallel. Pieces are dealt to partitions of bounded size
and packed by best-fit decreasing. Dual-feasible functions give a lower bound on the number
of sequences that a partition needs: where best fit meets it, the packing is certified as
optimal. Partitions with a gap exchange their documents and are packed again.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.staging import staged

CAPACITY = 2048
PIECES_PER_PARTITION = 50_000
EXCHANGES = 3
#: How the tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Has one id of its own, the one after the vocabulary's.
END_OF_TEXT = "<|endoftext|>"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    lines = (line.split() for line in Path(ranks_path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def token_ids(text: str | None, ranks_path: str) -> np.ndarray:
    """The text's ids; END_OF_TEXT in it is one id, and null is empty."""
    return np.array(_encoding(ranks_path).encode(text or "", allowed_special="all"), "<u4")


def document_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise docs(doc_id, text), end each document with id 0, and cut those over `capacity`.

    Only the first piece of a cut document may be shorter than capacity. Returns PIECE_SCHEMA;
    null and empty texts are one piece of length 1. The checksum is over the piece's ids.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(text.as_py(), ranks_path).tobytes() + b"\0\0\0\0"
                n, start, k = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - 1) % capacity + 1 if k == 0 else capacity
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, k = start + length, k + 1
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pieces, PIECE_SCHEMA)


def fewest_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Lower bound on the sequences that hold `lengths`, from dual-feasible functions.

    For each threshold k up to half the capacity, pieces over capacity - k count as a whole
    sequence, pieces under k as nothing, and the others by their share of the capacity. k = 0
    is the total length over the capacity.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    total, number = np.cumsum(counts * np.arange(capacity + 1)), np.cumsum(counts)
    k = np.arange(1, capacity // 2 + 1)
    large = number[capacity] - number[capacity - k]
    middle = total[capacity - k] - total[k - 1]
    return int(max(-(-total[capacity] // capacity), (large + -(-middle // capacity)).max()))


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset for each length, and the number of sequences opened.

    Longest pieces first, each into the fullest sequence that still takes it. The free
    spaces in use are the bits of one integer, so the best fit is its lowest bit at or
    above the piece's length.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            where = open_by_space[space].pop()
            if not open_by_space[space]:
                spaces &= ~(1 << space)
        else:
            space, where, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = where, capacity - space
        if left := space - length:
            open_by_space[left].append(where)
            spaces |= 1 << left
    return sequence, offset, opened


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Add sequence_id and offset to pieces (columns of PIECE_SCHEMA), filling sequences gapless from 0.

    Full pieces are sequences of their own. The others are dealt by hash to partitions of
    about `per_partition` pieces. Partitions whose packing does not meet its lower bound
    pool their pieces, which are dealt anew and packed again, at most EXCHANGES times; an
    exchange that saves no sequence is not kept.
    """
    schema = PIECE_SCHEMA + ", sequence_id long, offset long, partition long, gap long"

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset, opened = best_fit_decreasing(lengths, capacity)
        gap = opened - fewest_sequences(lengths, capacity)
        return group.assign(sequence_id=(key[0] << 24) + sequence, offset=offset, partition=key[0], gap=gap)

    columns = [F.col(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]

    def packed(rows: DataFrame, n: int, round_: int) -> DataFrame:
        partitions = max(1, -(-n // per_partition))
        part = F.pmod(F.xxhash64("doc_id", "ids_crc32", "piece", F.lit(round_)), F.lit(partitions))
        dealt = rows.select(*columns, (part + (round_ << 32)).alias("_part"))
        return staged(dealt.groupBy("_part").applyInPandas(lambda k, g: pack(k, g.drop(columns="_part")), schema), "packing")

    def sequences(rows: DataFrame) -> tuple[int, int]:
        got = rows.agg(F.count_distinct("sequence_id"), F.count(F.lit(1))).first()
        return got[0], got[1]

    full = pieces.where(F.col("length") == capacity)
    parts = []
    current = packed(pieces.where(F.col("length") < capacity), pieces.where(F.col("length") < capacity).count(), 1)
    for round_ in range(2, EXCHANGES + 2):
        open_, done = current.where("gap > 0"), current.where("gap = 0")
        before, n = sequences(open_)
        if n == 0 or open_.select("partition").distinct().count() < 2:
            break
        again = packed(open_, n, round_)
        if sequences(again)[0] >= before:
            break
        parts.append(done)
        current = again
    result = current
    for part in parts:
        result = result.unionByName(part)
    whole = full.select(*columns, (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return result.select(*columns, "sequence_id", "offset").unionByName(whole)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise docs(doc_id, text) and pack them into sequences of at most `capacity` tokens.

    ranks_path names a byte-level BPE vocabulary, one base64 token and its id per line; it
    defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Every row of docs is packed, repeated and empty ones too; an empty table gives no rows.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(staged(document_pieces(docs, path, capacity), "pieces"), capacity)
