"""Toxicity detection with a gapped-subsequence string kernel and a support vector machine.

Two words are alike when they share subsequences of four characters that lie
close together, so an insult is still found with characters put in, left out or
swapped.  A run of single characters ("i d i o t") is read as one word as well.
The kernel is approximated by its values at landmark words (Nystroem), and a
linear support vector machine is trained on those values.  A document is as
toxic as its worst word.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.contexts import byte_grams
from churnlab.llm.near_duplicates import labelled_runs
from churnlab.llm.words import (Words, append_columns, fit_on_sample, fold, reduce_per_text, split_words)

LENGTH, SPAN, DECAY = 4, 6, 0.6
# Symbols: 1 is the edge of a word, 2-27 a-z, 28 a digit, 29-47 other letters by code point; 0 is nothing.
SYMBOLS = 48
LANDMARKS = 300
# Labelled documents per class used for training.
PER_CLASS = 1500
THRESHOLD = 0.5
# Words compared with the landmarks together, words weighed together, and training texts
# scored together: these bound the memory of the training.
BLOCK, WEIGHED, SCORED = 128, 8192, 128
# Shortest run of single characters that is read as one word.
SPELLED = 4


def _symbols(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all words in a row, each word between edges, and where each word starts."""
    joined = "\n".join(["", *words, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbol = np.zeros(len(points), np.int64)
    lower = (points >= 97) & (points <= 122)
    symbol[lower] = points[lower] - 95
    symbol[(points >= 48) & (points <= 57)] = 28
    other = points > 191
    symbol[other] = 29 + points[other] % 19
    symbol[points == 10] = 1
    kept = symbol > 0  # punctuation inside a word does not count
    symbol = symbol[kept]
    starts = np.flatnonzero(symbol == 1)
    return symbol, starts


def _subsequences(symbol: np.ndarray, starts: np.ndarray):
    """All close subsequences: code and weight, with the word each belongs to."""
    word = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    end = starts[1:][word]  # the closing edge, shared with the next word's opening one
    first = np.arange(len(word))
    for later in combinations(range(1, SPAN), LENGTH - 1):
        whole = np.flatnonzero(first + later[-1] <= end)
        code = symbol[whole]
        for step in later:
            code = code * SYMBOLS + symbol[whole + step]
        yield code, DECAY ** (later[-1] - LENGTH + 1), word[whole]


def _weigh(words: list[str], value: np.ndarray) -> np.ndarray:
    """Inner product of each word's normalised subsequence weights with ``value``."""
    blocks = [_weigh_block(words[a:a + WEIGHED], value) for a in range(0, len(words), WEIGHED)]
    return np.concatenate([np.zeros(0), *blocks])


def _weigh_block(words: list[str], value: np.ndarray) -> np.ndarray:
    symbol, starts = _symbols(words)
    total, norm = np.zeros(len(words)), np.zeros(len(words))
    for code, weight, word in _subsequences(symbol, starts):
        total += weight * np.bincount(word, value[code], len(words))
        norm += weight ** 2 * np.bincount(word, minlength=len(words))
    return total / np.sqrt(np.maximum(norm, 1.0))


def _profiles(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised subsequence weights as (word, code, weight) entries."""
    symbol, starts = _symbols(words)
    parts = list(_subsequences(symbol, starts))
    word = np.concatenate([p[2] for p in parts])
    code = np.concatenate([p[0] for p in parts])
    weight = np.concatenate([np.full(len(p[0]), p[1]) for p in parts])
    norm = np.sqrt(np.maximum(np.bincount(word, weight ** 2, len(words)), 1.0))
    return word, code, weight / norm[word]


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of all words with all landmarks."""
    word, code, weight = _profiles(landmarks)
    known = np.unique(code)
    table = np.zeros((len(known), len(landmarks)))
    np.add.at(table, (np.searchsorted(known, code), word), weight)
    blocks = [_against(words[a:a + BLOCK], known, table) for a in range(0, len(words), BLOCK)]
    return np.concatenate([np.zeros((0, len(landmarks))), *blocks])


def _against(words: list[str], known: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Kernel values of some words, from the landmarks' weights per known subsequence."""
    word, code, weight = _profiles(words)
    at = np.minimum(np.searchsorted(known, code), len(known) - 1)
    hit = known[at] == code
    out = np.zeros((len(words), table.shape[1]))
    order = np.argsort(word[hit], kind="stable")
    word, rows = word[hit][order], table[at[hit][order]] * weight[hit][order][:, None]
    if len(word):
        starts = np.concatenate([[0], np.flatnonzero(np.diff(word)) + 1])
        out[word[starts]] = np.add.reduceat(rows, starts, axis=0)
    return out


def _with_spelled(words: Words) -> Words:
    """Put after each text the words spelled out in it by runs of single characters."""
    single = (pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False) == 1)[words.codes]
    if not single.any():
        return words
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    change = np.flatnonzero(np.diff(single.astype(np.int8), prepend=0, append=0) | np.concatenate(
        [np.diff(text, prepend=-1) != 0, [True]]).astype(np.int8))
    runs = [(a, b) for a, b in zip(change, change[1:]) if b - a >= SPELLED and single[a]]
    if not runs:
        return words
    spelled = ["".join(words.distinct.take(pa.array(words.codes[a:b])).to_pylist()) for a, b in runs]
    owner = np.concatenate([text, text[[a for a, _ in runs]]])
    codes = np.concatenate([words.codes, len(words.distinct) + np.arange(len(runs))])
    order = np.argsort(owner, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words.offsets) - 1))])
    return Words(codes[order], offsets, pa.concat_arrays([words.distinct, pa.array(spelled, words.distinct.type)]))


class ToxicityModel:
    """The trained machine, folded into one value per subsequence, and its scale."""

    def __init__(self, value: np.ndarray, slope: float, bias: float):
        self.value, self.slope, self.bias = value, slope, bias

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The highest machine output over the words of each text; -1 without words."""
        words = _with_spelled(split_words(texts))
        own = _weigh(words.distinct.to_pylist(), self.value)
        return reduce_per_text(np.maximum, own[words.codes], words.offsets, -1.0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.bias, -30, 30)))


def _machine(x: np.ndarray, sign: np.ndarray, weight: np.ndarray, strength: float = 1e-4) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = sign * (x @ w) < 1
        a = x[inside] * weight[inside][:, None]
        new = np.linalg.solve(a.T @ x[inside] + strength * np.eye(len(w)), a.T @ sign[inside])
        if np.abs(new - w).max() < 1e-8:
            break
        w = new
    return w


def _scale(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve through the training texts' worst words."""
    x = np.stack([worst, np.ones(len(worst))], axis=1)
    weight = np.full(len(labels), 2 / len(labels))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = weight * p * (1 - p)
        w = w + np.linalg.solve((x * slope[:, None]).T @ x + 1e-3 * np.eye(2),
                                x.T @ (weight * (labels - p)) - 1e-3 * w)
    return float(w[0]), float(w[1])


def _least_runs(words: Words) -> np.ndarray:
    """The least hash of each text's runs of words, which copies share."""
    found = []
    for a in range(0, len(words.offsets) - 1, 4 * SCORED):
        own = words.offsets[a:a + 4 * SCORED + 1]
        part = Words(words.codes[own[0]:own[-1]], own - own[0], words.distinct)
        found.append(reduce_per_text(np.minimum, *labelled_runs(part), 0))
    return np.concatenate(found)


def _telling_words(words: Words, labels: np.ndarray) -> list[np.ndarray]:
    """Groups of words that explain the toxic texts: each shares one piece that clean texts hardly have.

    Pieces (four bytes) are picked by the number of toxic texts that contain
    them, as long as that is over ten times what their share of clean texts
    leads to expect.  Copies of one text would make its rare words look telling,
    so they count once.
    """
    text = np.repeat(np.arange(len(labels)), np.diff(words.offsets))
    copies = np.unique(_least_runs(words), return_inverse=True)[1]
    keys, depth, word = byte_grams(words.distinct, LENGTH)
    whole = depth >= LENGTH
    pieces, piece = np.unique(keys[-1][whole], return_inverse=True)
    word = word[whole]
    clean_words = np.bincount(words.codes[labels[text] == 0], minlength=len(words.distinct))
    n_clean, n_toxic = max((labels == 0).sum(), 1), len(np.unique(copies[labels == 1]))
    enough = 3 + 10 * n_toxic * (1 + np.bincount(piece, clean_words[word], len(pieces))) / n_clean
    rare = enough <= n_toxic
    # For every rare piece, the toxic groups of copies that contain it.
    own, groups_of = labels[text] == 1, copies.max() + 1
    toxic = np.stack(np.divmod(np.unique(words.codes[own] * groups_of + copies[text[own]]), groups_of))
    first = np.searchsorted(toxic[0], np.arange(len(words.distinct) + 1))
    used = rare[piece] & (first[word + 1] > first[word])
    word, piece = word[used], piece[used]
    times = first[word + 1] - first[word]
    at = np.repeat(first[word] - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
    held = np.stack([np.repeat(piece, times), toxic[1][at], np.repeat(word, times)])
    groups, taken = [], np.zeros(len(words.distinct), bool)
    explained = np.zeros(copies.max() + 1, bool)
    while True:
        held = held[:, ~taken[held[2]]]
        support = np.bincount(np.unique(held[:2], axis=1)[0], minlength=len(pieces))
        held = held[:, (support >= enough)[held[0]]]
        if not held.shape[1]:
            return groups
        best = np.where(support >= enough, support, 0).argmax()
        own, having = np.unique(held[2][held[0] == best]), np.unique(held[1][held[0] == best])
        taken[own] = True
        # A weak piece must explain texts that no stronger one has explained.
        if support[best] >= 3 * enough[best] or (~explained[having]).sum() >= enough[best]:
            explained[having] = True
            often = first[own + 1] - first[own]
            groups.append(own[often >= 0.05 * often.max()])  # others have the piece by chance


def fit(texts: list[str], labels: np.ndarray, rounds: int = 3) -> ToxicityModel:
    """Learn which words make a document toxic from labels of whole texts.

    The words that explain the toxic texts are the positive examples; words of
    clean texts are the negative ones, and after each training the worst mistakes
    among them join the next.  Without both classes nothing is toxic.
    """
    labels = np.asarray(labels)
    nothing = ToxicityModel(np.zeros(SYMBOLS ** LENGTH, np.float32), 0.0, -20.0)
    if len(set(labels.tolist())) < 2:
        return nothing
    words = _with_spelled(split_words(pa.array(texts, pa.string())))
    groups = _telling_words(words, labels)
    if not groups:
        return nothing
    names = words.distinct.to_pylist()
    rng = np.random.default_rng(5)
    groups = [rng.permutation(g)[:200] for g in groups]
    positive = np.concatenate(groups)
    share = np.concatenate([np.full(len(g), 1 / (len(g) * len(groups))) for g in groups])
    text = np.repeat(np.arange(len(labels)), np.diff(words.offsets))
    clean = np.unique(words.codes[labels[text] == 0])
    negative = rng.choice(clean, min(len(clean), 4000), replace=False)
    hard = negative[:0]
    clean_names = [names[i] for i in clean]
    per_group = max(1, LANDMARKS // (2 * len(groups)))
    for _ in range(rounds):
        others = np.concatenate([hard[:LANDMARKS // 4], negative[:LANDMARKS // 4]])
        landmarks = [names[i] for i in np.unique(np.concatenate([*[g[:per_group] for g in groups], others]))]
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        against = np.union1d(negative, hard)
        x = _kernel([names[i] for i in np.concatenate([positive, against])], landmarks) @ root
        w = _machine(np.concatenate([x, np.ones((len(x), 1))], axis=1),
                     np.repeat([1.0, -1.0], [len(positive), len(against)]),
                     np.concatenate([share, np.full(len(against), 1 / len(against))]))
        word, code, weight = _profiles(landmarks)
        value = np.bincount(code, weight * (root @ w[:-1])[word], SYMBOLS ** LENGTH)
        hard = np.union1d(hard, clean[np.argsort(-_weigh(clean_names, value), kind="stable")[:800]])
        hard = rng.permutation(hard)
    model = ToxicityModel(value.astype(np.float32), 1.0, 0.0)
    worst = [model.worst(pa.array(texts[a:a + SCORED], pa.string())) for a in range(0, len(texts), SCORED)]
    model.slope, model.bias = _scale(np.concatenate(worst), labels)
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class, leaving out the held-out fifth."""
    return fit_on_sample(docs, labels, "toxic", per_class, fit)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a document is toxic; null texts count as empty."""
    return append_columns(docs, lambda texts: [model.score(texts)], {"score": "double"}, text, keep)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, a fifth of the ids held out of the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
