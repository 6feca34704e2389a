"""Packing documents into fixed-length training sequences of balanced cost.

A piece of n tokens costs ``n + ATTENTION * n * n``: a linear part and one for
attention within the piece.  Pieces go, longest first, to the sequence of lowest
cost that has room, and are cut where the room ends.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tokens import END_OF_DOCUMENT, encode, load_encoding
from churnlab.llm.words import slices

CAPACITY = 1024
ATTENTION = 1 / 2048
VOCABULARY = "byte_bpe_50k.tiktoken"


def assign(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts: (document, start, length, sequence, offset) per piece.

    As few sequences as the tokens fill, all but the last rows of room used up.
    Whole sequences are cut from the front of long documents first.
    """
    pieces, sequence, rest = [], 0, []
    for document, length in enumerate(lengths.tolist()):
        whole = length // capacity
        for k in range(whole):
            pieces.append((document, k * capacity, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rest.append((-(length % capacity), document, whole * capacity))
    heapq.heapify(rest)
    count = -(-sum(-r[0] for r in rest) // capacity)
    # The room that cannot be filled is left in one sequence, so that all others are full.
    spare = count * capacity + sum(r[0] for r in rest)
    room = {sequence + k: capacity - (spare if k == count - 1 else 0) for k in range(count)}
    used = dict.fromkeys(room, 0)
    cheapest = [(0.0, s) for s in room]
    while rest:
        size, document, start = heapq.heappop(rest)
        cost, s = heapq.heappop(cheapest)
        length = min(-size, room[s] - used[s])
        pieces.append((document, start, length, s, used[s]))
        used[s] += length
        if used[s] < room[s]:
            heapq.heappush(cheapest, (cost + length + ATTENTION * length * length, s))
        if length < -size:
            heapq.heappush(rest, (size + length, document, start + length))
    return pieces


SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, schema: str = SCHEMA) -> DataFrame:
    """Tokenize documents and pack them where they lie, without a shuffle; one row per piece.

    Each document is followed by the token 0; a null text is empty, so it has
    that token alone.  Sequence ids are unique: the partition in the upper bits,
    the sequence within it in the lower 33.  ``vocabulary`` is a rank file that
    the driver can read; its content (under 1 MB) travels with the tasks.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        sequence = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            ids = [np.append(np.asarray(encode(encoding, text or ""), "<u4"), np.uint32(END_OF_DOCUMENT))
                   for text in batch.column("text").to_pylist()]
            lengths = np.array([len(i) for i in ids])
            pieces = assign(lengths, capacity)
            document, start, length, own, offset = np.array(pieces, np.int64).T
            sums = [zlib.crc32(ids[d][a:a + n].astype("<u4").tobytes()) for d, a, n in zip(document, start, length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)),
                 *map(pa.array, (start, length, np.array(sums, np.int64), lengths[document], sequence + own, offset))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += int(own.max()) + 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
