"""Batch-wise text handling shared by the corpus operators.

Texts reach Python as Arrow batches.  Each batch is split into words once, and
all costly work (hashing, n-grams, model scores) is done per distinct word of
the batch and then spread back over the word positions.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text bytes handled together inside a task; a longer single text is taken alone.
SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """The words of a batch of texts: ``distinct[codes]`` in text order, cut at ``offsets``."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array, lower: str | None = "unicode") -> Words:
    """Split texts at ASCII white space; a null text has no words.

    ``lower`` folds all letters ("unicode"), only A-Z ("ascii"), or none (None).
    """
    texts = texts.fill_null("")
    if lower == "unicode":
        texts = pc.utf8_lower(texts)
    elif lower == "ascii":
        texts = pc.ascii_lower(texts)
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    flat = parts.flatten()
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not real.all():  # an empty text splits into one empty word
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        flat = flat.filter(pa.array(real))
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), offsets.astype(np.int64), coded.dictionary)


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(x: np.ndarray, seed: int) -> np.ndarray:
    """A seeded 64-bit finaliser: equal inputs stay equal, all else looks independent."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def reduce_per_text(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: float) -> np.ndarray:
    """Reduce the values of each text; a text without values gets ``empty``."""
    out = np.full((len(offsets) - 1, *values.shape[1:]), empty, values.dtype)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = ufunc.reduceat(values, offsets[:-1][full], axis=0)
    return out


def word_bytes(distinct: pa.Array, before: bytes, after: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All words as one byte array, each between ``before`` and ``after``; and where each starts."""
    words = distinct.cast(pa.large_binary())
    joined = pc.binary_join_element_wise(
        pa.scalar(before, pa.large_binary()), words, pa.scalar(after, pa.large_binary()),
        pa.scalar(b"", pa.large_binary()))
    if not len(joined):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False))])
    data = np.frombuffer(b"".join(joined.to_pylist()), np.uint8)
    return data, offsets.astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], *texts: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes at most in the columns ``texts`` ("text" if none is named)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = sum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                   for text in texts or ("text",))
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def fold(doc_id: Column, parts: int) -> Column:
    """The part (0 to parts - 1) a document belongs to, from the checksum of its id; null counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def append_columns(docs: DataFrame, compute: Callable[[pa.Array], list], added: dict[str, str],
                   text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from the text, batch by batch, where the rows already are.

    ``keep`` names the columns to return besides (all by default).  An added
    column replaces one of the same name, in any letter case.
    """
    named = {name.lower() for name in added}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in named]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias("_text"))
    new = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in added.items()))
    schema = T.StructType([*source.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            columns = compute(batch.column("_text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[pa.array(c) for c in columns]], names=schema.names)

    return source.mapInArrow(run, schema)


def fit_on_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, fit: Callable[[list[str], np.ndarray], Any],
                  folds: int = 5, held_out: int = 0) -> Any:
    """What ``fit`` learns from texts and 0/1 labels of at most ``per_class`` documents per class, outside the held-out fold.

    Documents are chosen by a hash of their id, so the choice does not depend on
    how the tables are stored.  The chosen texts meet in one task, which trains;
    only the trained model reaches the driver.
    """
    known = (labels.select("doc_id", F.col(f"`{label}`").cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
             .where(fold(F.col("doc_id"), folds) != held_out))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    picked = {r["doc_id"]: r["label"] for r in chosen.collect()}
    if not picked:
        return fit([], np.zeros(0, np.int64))
    ids = docs.sparkSession.createDataFrame(list(picked.items()), "doc_id long, label long")
    rows = (docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(ids), "doc_id")
            .where(F.col("text").isNotNull()))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((i, text, y) for batch in batches for i, text, y in zip(*[c.to_pylist() for c in batch.columns]))
        if found:
            model = fit([text for _, text, _ in found], np.array([y for _, _, y in found], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(pickle.dumps(model), 1)], pa.binary())], names=["model"])

    trained = rows.repartition(1).mapInArrow(train, "model binary").collect()
    return pickle.loads(zlib.decompress(trained[0]["model"])) if trained else fit([], np.zeros(0, np.int64))
