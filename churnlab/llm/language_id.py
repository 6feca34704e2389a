"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with counts.  A byte costs its exact
code length after the longest context that has seen it, plus the escapes from
the longer ones.  A text gets the language whose frozen counts code it shortest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.contexts import UNIFORM_BITS, ContextCosts, byte_grams, find, suffix
from churnlab.llm.words import append_columns, fold, reduce_per_text, split_words

UNKNOWN = "und"
# Longest context in bytes.
ORDER = 4
# Documents per language used for the counts, as expected number under a hash-based choice.
PER_LANGUAGE = 1500


class LanguageModel:
    """Code lengths per language; ``languages`` in alphabetical order."""

    def __init__(self, languages: list[str], costs: ContextCosts | None):
        self.languages, self.costs = languages, costs

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its share (0 to 1) of the probability that all languages give the text."""
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        words = split_words(texts)
        bits = reduce_per_text(np.add, self.costs.of_words(words.distinct)[words.codes], words.offsets, 0.0)
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                np.where(lettered, share, 0.0))


def _count(texts: list[str], order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    words = split_words(pa.array(texts, pa.string()))
    times = np.bincount(words.codes, minlength=len(words.distinct))
    keys, depth, word = byte_grams(words.distinct, order + 1)
    out = []
    for n, key in enumerate(keys):
        seen = (depth > n) & (depth > 1)
        distinct, at = np.unique(key[seen], return_inverse=True)
        out.append((distinct, np.bincount(at, times[word[seen]], len(distinct))))
    return out


def fit(texts: dict[str, list[str]], order: int = ORDER) -> LanguageModel:
    """Build the context trees of all languages and freeze their code lengths.

    With n bytes seen after a context, q of them distinct, a seen byte has
    probability count / (n + q) and the escape q / (n + q).
    """
    languages = sorted(lang for lang, own in texts.items() if any(t and t.strip() for t in own))
    if not languages:
        return LanguageModel([], None)
    counted = [_count(texts[lang], order) for lang in languages]
    symbols: list[tuple[np.ndarray, np.ndarray]] = []
    escapes: list[tuple[np.ndarray, np.ndarray]] = []
    for n in range(order + 1):
        keys = np.unique(np.concatenate([c[n][0] for c in counted]))
        count = np.zeros((len(keys), len(languages)))
        for model, c in enumerate(counted):
            count[np.searchsorted(keys, c[n][0]), model] = c[n][1]
        contexts, of = np.unique(keys >> 8, return_inverse=True)
        seen = np.stack([np.bincount(of, count[:, m], len(contexts)) for m in range(len(languages))], axis=1)
        kinds = np.stack([np.bincount(of, count[:, m] > 0, len(contexts)) for m in range(len(languages))], axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(seen > 0, -np.log2(kinds / (seen + kinds)), 0.0)
            stay = -np.log2(count / (seen + kinds)[of])
        if n:
            shorter = symbols[n - 1]
            at, _ = find(shorter[0], suffix(keys, n))
            fallen = shorter[1][at]
        else:
            fallen = np.full(count.shape, UNIFORM_BITS)
        symbols.append((keys, np.where(count > 0, stay, leave[of] + fallen)))
        escapes.append((contexts, leave))
    return LanguageModel(languages, ContextCosts(symbols, escapes, len(languages)))


def fit_on_documents(docs: DataFrame, per_language: int = PER_LANGUAGE, folds: int = 4,
                     held_out: int = 2, order: int = ORDER) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language outside the held-out fold.

    Documents are chosen by a hash of their id.  Those without a language or text are not used.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                       & (fold(F.col("doc_id"), folds) != held_out))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return fit({}, order)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    texts: dict[str, list[str]] = {}
    for row in known.where(draw < share[F.col("lang")]).select("lang", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return fit(texts, order)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``; a text that is null or has no letter gets "und" and 0."""
    return append_columns(docs, lambda texts: list(model.predict(texts)),
                          {"lang_pred": "string", "score": "double"}, text, keep)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the ids held out of the learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, fit_on_documents(docs), keep=["doc_id"])
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
