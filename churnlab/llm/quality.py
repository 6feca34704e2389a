"""Quality classification with supervised subword embeddings.

A document is the average of learned vectors: one per hashed word, character
n-gram and word pair.  A softmax layer turns the average into class
probabilities; vectors and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.contexts import byte_grams
from churnlab.llm.words import (append_columns, fit_on_sample, fold, hash_words, mix, reduce_per_text, split_words)

BUCKETS = 1 << 17
DIMENSIONS = 12
# Lengths of the character n-grams, in bytes, counted with the marks around a word.
NGRAMS = (2, 3, 4)
# Labelled documents per class used for training.
PER_CLASS = 1200
# Documents with a lower probability of being good are rejected.
THRESHOLD = 0.3


def _word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and its n-grams, one after the other, and where each word's begin."""
    keys, depth, word = byte_grams(words, max(NGRAMS))
    found = [mix(hash_words(words), 1)]
    owner = [np.arange(len(words))]
    for n in NGRAMS:
        whole = depth >= n
        found.append(mix(keys[n - 1][whole].astype(np.uint64), n + 1))
        owner.append(word[whole])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)[order]
    return buckets, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])


def _pairs(codes: np.ndarray, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of adjacent word pairs (a word next to itself is one shared pair), and their positions."""
    inside = np.ones(max(len(codes) - 1, 0), bool)
    edges = offsets[1:-1]
    inside[edges[(edges > 0) & (edges < len(codes))] - 1] = False
    at = np.flatnonzero(inside)
    first, second = codes[at], codes[at + 1]
    pair = mix(hashes[first] + mix(hashes[second], 8), 9)
    return np.where(first == second, 0, 1 + pair % np.uint64(BUCKETS - 1)).astype(np.int64), at


class QualityModel:
    """Learned vectors and softmax layer, folded into one log-odds contribution per bucket."""

    def __init__(self, odds: np.ndarray, pair_odds: np.ndarray, bias: float):
        self.odds, self.pair_odds, self.bias = odds, pair_odds, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the good class; a text without words has the bias alone."""
        words = split_words(texts, lower=None)
        buckets, starts = _word_features(words.distinct)
        own = reduce_per_text(np.add, self.odds[buckets], starts, 0.0)
        total = reduce_per_text(np.add, own[words.codes], words.offsets, 0.0)
        count = reduce_per_text(np.add, np.diff(starts)[words.codes].astype(float), words.offsets, 0.0)
        pairs, at = _pairs(words.codes, hash_words(words.distinct), words.offsets)
        value = np.zeros(len(words.codes))
        value[at] = self.pair_odds[pairs]
        n_pairs = np.maximum(np.diff(words.offsets) - 1, 1)
        logit = (self.bias + total / np.maximum(count, 1)
                 + reduce_per_text(np.add, value, words.offsets, 0.0) / n_pairs)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(texts: list[str], labels: np.ndarray, epochs: int = 6, rate: float = 4.0, batch: int = 16,
        seed: int = 7) -> QualityModel:
    """Train on labelled texts; classes count alike however many texts each has.

    With fewer than two classes every text gets the only class, or 0.5 without any.
    """
    if len(set(labels.tolist())) < 2:
        bias = 0.0 if not len(labels) else (20.0 if labels[0] else -20.0)
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), bias)
    # Each document as its distinct buckets with their share of the average; pairs follow the words.
    documents = []
    for text in texts:
        words = split_words(pa.array([text], pa.string()), lower=None)
        buckets, starts = _word_features(words.distinct)
        times = np.repeat(np.bincount(words.codes, minlength=len(words.distinct)), np.diff(starts))
        pairs, _ = _pairs(words.codes, hash_words(words.distinct), words.offsets)
        ids, at = np.unique(buckets, return_inverse=True)
        share = np.bincount(at, times, len(ids)) / max(times.sum(), 1)
        pair_ids, pair_times = np.unique(pairs, return_counts=True)
        documents.append((np.concatenate([ids, pair_ids + BUCKETS]),
                          np.concatenate([share, pair_times / max(len(pairs), 1)]).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (2 * BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    weight = len(labels) / (2 * np.bincount(labels, minlength=2))
    steps, done = epochs * -(-len(texts) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            ids = np.concatenate([documents[i][0] for i in chosen])
            share = np.concatenate([documents[i][1] for i in chosen])[:, None]
            ends = np.cumsum([len(documents[i][0]) for i in chosen])
            sizes = np.diff(np.concatenate([[0], ends]))
            mean = reduce_per_text(np.add, vectors[ids] * share, np.concatenate([[0], ends]), 0.0)
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error *= (weight[labels[chosen]] / len(chosen))[:, None]
            step = rate * (1 - done / steps)
            back = error @ layer.T
            layer -= step * mean.T @ error
            bias -= step * 0.1 * error.sum(axis=0)
            np.subtract.at(vectors, ids, (step * np.repeat(back, sizes, axis=0) * share).astype(np.float32))
            done += 1
    odds = (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64)
    return QualityModel(odds[:BUCKETS], odds[BUCKETS:], float(bias[1] - bias[0]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Train on at most ``per_class`` labelled documents of each class, leaving out the held-out fifth."""
    return fit_on_sample(docs, labels, "quality", per_class, fit)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a document is good; null texts count as empty."""
    return append_columns(docs, lambda texts: [model.score(texts)], {"score": "double"}, text, keep)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision for every document, a fifth of the ids held out of the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
