"""I-Match fingerprints: hashes of the mid-frequency terms of a document.

Only terms within a band of inverse document frequency count: frequent ones say
nothing, the rarest are mostly noise.  Each of several randomised subsets of
that lexicon gives one hash of the distinct terms it shares with the document.
Small edits leave many of these hashes as they were.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.words import Words, hash_words, mix, reduce_per_text, slices, split_words

# Share of documents that a term of the lexicon is in.  Documents have some hundred terms
# on average, so at most (terms per document / RAREST) terms can be in the lexicon, at any size.
RAREST, COMMONEST = 1e-4, 0.05
# A text with fewer terms of the lexicon is taken by all its terms.
FEWEST = 8
# Texts with two equal keys out of KEYS are copies, if at least this share of documents has each key.
KEYS, LARGE = 5, 1e-3
# The lexicon is dealt at random into this many subsets, of which the first SUBSETS give hashes;
# several ways to deal, so that short and long documents both find a fitting one.
DEALS = (32, 128, 512)
SUBSETS = 32
# Hashes needed before a way to deal is trusted to compare two documents.
ENOUGH = 8
# Counts held in a task before they are passed on.
HELD = 1_000_000


def _copy_keys(words: Words) -> np.ndarray:
    """Least hashes of each text's runs of three words under several orders; near copies share most."""
    hashes = hash_words(words.distinct)[words.codes]
    end = np.repeat(words.offsets[1:], np.diff(words.offsets))
    at = np.arange(len(hashes))
    runs = mix(hashes, 1)
    for j in (1, 2):
        inside = at + j < end
        runs[inside] = mix(runs[inside] + hashes[(at + j)[inside]], j + 1)
    return np.stack([reduce_per_text(np.minimum, mix(runs, 10 + k), words.offsets, 0) for k in range(KEYS)], axis=1)


def large_groups(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of large groups of copies, at most KEYS / LARGE of them, and their numbers of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, size = np.unique(_copy_keys(split_words(batch.column(0))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(size)], names=["key", "docs"])

    found = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "key long, docs long")
             .groupBy("key").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= max(LARGE * n, 2)).toPandas())
    keys = found["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["docs"].to_numpy(np.int64)[order]


def document_frequencies(docs: DataFrame, groups: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``term`` (hash of a lower-case word), the documents it is in, and ``spread``: these with a large group as one.

    Each task adds up its own texts before anything is shuffled.
    """
    keys, sizes = groups

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            words = split_words(batch.column(0))
            weight = np.ones(batch.num_rows)
            if len(keys):
                own = _copy_keys(words)
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                weight = 1 / np.sort(np.where(keys[at] == own, sizes[at], 1), axis=1)[:, -2]
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            term, text = np.divmod(np.unique(words.codes.astype(np.int64) * batch.num_rows + text), batch.num_rows)
            held.append((hash_words(words.distinct), np.bincount(term, minlength=len(words.distinct)),
                         np.bincount(term, weight[text], len(words.distinct))))
            size += len(words.distinct)
            if size >= HELD:
                yield _added(held)
                held, size = [], 0
        if held:
            yield _added(held)

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "term long, docs long, spread double")
            .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("spread").alias("spread")))


def _added(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    terms, at = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
    docs, spread = (np.bincount(at, np.concatenate([h[k] for h in held]), len(terms)) for k in (1, 2))
    return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(docs.astype(np.int64)), pa.array(spread)],
                                      names=["term", "docs", "spread"])


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Sorted hashes of the terms whose share of documents lies in the band.

    A large group of copies counts as one document at the upper end, so that it
    does not make its own terms too common.
    """
    n = docs.count()
    inside = document_frequencies(docs, large_groups(docs, n)).where(
        (F.col("docs") >= rarest * n) & (F.col("spread") <= max(commonest * n, 1.0) + 1e-6))
    return np.sort(inside.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """One row of hashes per text, 0 where a subset shares no term with it.

    A text with few terms of the lexicon is taken by all its terms.
    """
    words = split_words(texts)
    hashes = hash_words(words.distinct)
    at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
    inside = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    keep = inside[words.codes]
    found = np.unique(text[keep] * max(len(hashes), 1) + words.codes[keep]) // max(len(hashes), 1)
    keep |= (np.bincount(found, minlength=len(texts)) < FEWEST)[text]
    pair = np.unique(text[keep] * max(len(hashes), 1) + words.codes[keep])
    text, term = np.divmod(pair, max(len(hashes), 1))
    out = np.zeros(len(texts) * len(DEALS) * SUBSETS, np.uint64)
    for d, subsets in enumerate(DEALS):
        dealt = mix(hashes, d + 1)
        subset = ((dealt >> np.uint64(32)) % np.uint64(subsets)).astype(np.int64)
        chosen = np.flatnonzero(subset[term] < SUBSETS)
        # The sum over distinct terms is the same in whatever order they are sorted.
        np.add.at(out, (text[chosen] * len(DEALS) + d) * SUBSETS + subset[term[chosen]],
                  mix(dealt, 1000)[term[chosen]])
    # Sixteen bits per subset; 0 is kept for subsets without a term.
    return np.where(out > 0, 1 + mix(out, 7) % np.uint64(0xFFFF), 0).astype(np.uint16).reshape(len(texts), -1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes among those that either fingerprint has, by the way of dealing that finds most.

    Two empty fingerprints are alike (1).
    """
    a, b = (x.reshape(len(x), len(DEALS), SUBSETS) for x in (a, b))
    either = ((a > 0) | (b > 0)).sum(axis=2)
    share = ((a == b) & (a > 0)).sum(axis=2) / np.maximum(either, 1)
    trusted = either >= np.minimum(ENOUGH, either.max(axis=1, keepdims=True))
    return np.where(either.max(axis=1) > 0, np.where(trusted, share, 0.0).max(axis=1), 1.0)


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal strings."""
    return [row.astype(">u2").tobytes().hex() for row in prints]


def in_id_order(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents into ranges of ascending id, each followed by the first document of the next range.

    Returns doc_id, text and ``guest``, true for that extra document; after the
    last range it is the first of all.  Rows that share an id are in order of
    their text.  Only the range bounds pass through the driver.
    """
    lowest = F.lit(-(1 << 63)).cast("long")
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("id"))
    shares = [i / parts for i in range(1, parts)]
    bounds = ids.select(F.percentile_approx("id", shares, 10000)).first()[0] if shares else []
    bounds = F.array(*map(F.lit, sorted(set(bounds or [])))).cast("array<bigint>")
    part = F.size(F.filter(bounds, lambda b: b <= F.col("id")))
    heads = sorted((r["part"], r["head"]) for r in
                   ids.groupBy(part.alias("part")).agg(F.min("id").alias("head")).collect())
    # The first document of each range is also a guest of the range before.
    hosts = [x for (_, head), (host, _) in zip(heads, heads[-1:] + heads[:-1]) for x in (F.lit(head), F.lit(host))]
    host = F.create_map(*hosts)[F.col("id")] if hosts else F.lit(None)
    at = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")),
                                 F.when(host.isNotNull(), F.struct(host.cast("int").alias("part"),
                                                                   F.lit(True).alias("guest")))))
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), lowest).alias("id"))
            .select("doc_id", "text", "id", F.explode(at).alias("at"))
            .repartitionById(parts, F.col("at.part")).sortWithinPartitions("at.guest", "id", "text")
            .select("doc_id", "text", "at.guest"))


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_edited(docs: DataFrame, terms: np.ndarray, parts: int) -> DataFrame:
    """Fingerprint every document, its edited text and its successor, and how alike they are.

    In the edited text the second half is replaced by the start of the next
    document in ascending order of id.  A null text is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []  # at most one document, whose successor is not yet known
        for batch in slices(batches):
            guests = np.flatnonzero(batch.column("guest").to_numpy(zero_copy_only=False))
            rows = batch.slice(0, guests[0] + 1) if len(guests) else batch
            ids += rows.column("doc_id").to_pylist()
            texts += rows.column("text").to_pylist()
            if len(texts) > 1:
                yield _compared(ids[:-1], texts, terms)
            if len(guests):
                return
            ids, texts = ids[-1:], texts[-1:]

    return in_id_order(docs, parts).mapInArrow(run, SCHEMA)


def _compared(ids: list[int], texts: list[str], terms: np.ndarray) -> pa.RecordBatch:
    """Results for all texts but the last, which is only a successor."""
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
    own = fingerprints(pa.array(texts, pa.string()), terms)
    other = fingerprints(pa.array(edited, pa.string()), terms)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array(as_text(own[:-1])), pa.array(as_text(other)),
        pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with its half-edited text and the next document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_edited(docs, lexicon(docs), parts)
