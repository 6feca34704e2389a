"""How far the sources of each language differ in their use of terms.

Terms are counted without cutting them out of the texts: pointers to the starts
of all words in an Arrow buffer are sorted by the bytes that follow, eight at a
time, so that equal words form runs.  A run gives the documents and the sources
that its term occurs in.  Only these counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.words import slices
from churnlab.sources.stage import stage

# A term of a language is in at least so many of its documents.
LEAST_DOCUMENTS = 30
# Added to every count, and the whole that shares are parts of.
PRIOR, WHOLE = 5, 10**9
# Terms reported per source.
TOP = 50
# Counts compared together in a task.
TILE = 1 << 21

# Letters A to Z in either case, and all bytes of other letters and signs beyond ASCII, are part of a word.
IN_WORD = np.zeros(256, bool)
IN_WORD[ord("A"):ord("Z") + 1] = IN_WORD[ord("a"):ord("z") + 1] = IN_WORD[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def word_pointers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes of all texts, and where each word starts, how long it is and whose it is."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate([IN_WORD[data], [False]])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # A word ends with its text, even if the next text goes on with a letter.
    edges = offsets[1:-1]
    first[edges] = inside[edges]
    edges = edges[edges > 0]
    last[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(first)
    length = np.flatnonzero(last) + 1 - start
    return LOWER[data], start, length.astype(np.int32), np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(np.searchsorted(start, offsets)))


def sort_pointers(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run of equal words that each pointer belongs to, and one pointer of every run.

    A multikey quicksort: pointers are sorted by eight bytes, and only runs that
    are still equal and go on are sorted by the next eight.
    """
    ahead = np.ndarray(len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    run = np.zeros(len(start), np.int32)
    open_, depth, runs = np.arange(len(start), dtype=np.int32), 0, 0
    while len(open_):
        left = length[open_] - depth
        at = np.minimum(start[open_] + depth, len(data) - 1)
        key = ahead[at].astype(np.uint64)
        spare = (8 * (8 - np.clip(left, 1, 8))).astype(np.uint64)
        key = np.where(left > 0, key >> spare << spare, np.uint64(0))
        order = np.lexsort((key, run[open_])) if depth else np.argsort(key)
        open_, key, old = open_[order], key[order], run[open_[order]]
        new = np.ones(len(open_), bool)
        new[1:] = (key[1:] != key[:-1]) | (old[1:] != old[:-1])
        own = np.cumsum(new, dtype=np.int32) - 1
        run[open_] = runs + own
        runs += own[-1] + 1
        several = np.bincount(own)[own] > 1
        open_ = open_[several & (length[open_] - depth >= 8)]
        depth += 8
    named, one, run = np.unique(run, return_index=True, return_inverse=True)
    return run, one


def cut_words(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The words at these pointers as strings, copied byte-wise."""
    offsets = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at]))


def count_terms(docs: DataFrame, groups: dict[tuple[str, str], int]) -> DataFrame:
    """``lang``, ``term``, ``group``, the term's occurrences ``n`` there and its documents ``docs``, added up per shard.

    ``groups`` numbers all pairs of a language and a source.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = pa.array(dict.fromkeys(lang for lang, _ in groups), pa.string())
        code = {lang: i for i, lang in enumerate(langs.to_pylist())}
        lang_of = np.array([code[lang] for lang, _ in groups])
        for batch in slices(batches):
            group = np.array([groups[g] for g in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")))])
            # Documents of a group side by side, so that a run in their order shows its sources one by one.
            order = np.argsort(group, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            data, start, length, owner = word_pointers(batch.column("text"))
            run, one = sort_pointers(data, start, length)
            terms = cut_words(data, start[one], length[one]).cast(pa.string())
            seen, n = np.unique(run * len(group) + place[owner], return_counts=True)
            run, owner = np.divmod(seen, len(group))
            group = group[order[owner]]
            first = np.flatnonzero(np.diff(run * len(groups) + group, prepend=-1))
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(lang_of[group[first]])), terms.take(pa.array(run[first])), pa.array(group[first]),
                pa.array(np.add.reduceat(n, first) if len(first) else n), pa.array(np.diff(first, append=len(run)))],
                names=["lang", "term", "group", "n", "docs"])

    return docs.mapInArrow(count, "lang string, term string, group long, n long, docs long")


def shares(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + the rounded-down share of ``count`` + PRIOR in WHOLE, exact for totals up to 2**48."""
    below = total + PRIOR * terms
    step = 31250
    whole, rest = np.divmod((count + PRIOR) * step, below)
    return 1 + whole * (WHOLE // step) + rest * (WHOLE // step) // below


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """How much every source of a language differs from each other one, and the terms it uses most beyond the average.

    Terms are runs of letters A to Z and of anything beyond ASCII, with A-Z in
    lower case; a language keeps those in ``least_documents`` of its documents.
    Returns lang, source, part, item, value and rank (from 1, largest value
    first, ties by item).  For part ``pair`` the item is another source, and the
    value the sum over kept terms of how much their shares differ.  For part
    ``term`` it is one of the ``top`` terms with a larger share than in the whole
    language, and the value the excess.

    Null texts, languages and sources count as empty.  Every row is a document.
    A source without terms has pairs, too.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # One row per source of a language; the result has one for every two of them.
    groups = sorted(map(tuple, docs.select("lang", "source").distinct().collect()))
    terms = stage(count_terms(docs, {g: i for i, g in enumerate(groups)})
                  .repartition("lang", "term").groupBy("lang", "term", "group").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("group", "n")).alias("by"))
                  .where(F.col("docs") >= least_documents), "terms")
    totals = dict(terms.select(F.explode("by").alias("g")).groupBy("g.group").agg(F.sum("g.n")).collect())
    kept = dict(terms.groupBy("lang").agg(F.count("*")).collect())
    members: dict[str, list[int]] = {}
    for i, (lang, _) in enumerate(groups):
        members.setdefault(lang, []).append(i)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.filter(pa.array(langs.indices.to_numpy() == k))
                names = [groups[g][1] for g in members[lang]]
                total = np.array([totals.get(g, 0) for g in members[lang]])
                rows = max(TILE // len(names), 1)
                for tile in (own.slice(a, rows) for a in range(0, own.num_rows, rows)):
                    by = tile.column("by")
                    term = np.repeat(np.arange(tile.num_rows), pc.list_value_length(by).to_numpy())
                    at = by.flatten().field("group").to_numpy() - members[lang][0]
                    count = np.zeros((tile.num_rows, len(names)), np.int64)
                    count[term, at] = by.flatten().field("n").to_numpy()
                    p = shares(count, total, kept[lang])
                    sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                    for s in range(len(names)):
                        sums[lang][s] += np.abs(p - p[:, s:s + 1]).sum(axis=0)
                    excess = p - shares(count.sum(axis=1), total.sum(), kept[lang])[:, None]
                    term, at = np.nonzero((count > 0) & (excess > 0))
                    yield _rows(lang, pa.array(names).take(pa.array(at)), "term",
                                tile.column("term").take(pa.array(term)), excess[term, at])
        for lang, value in sums.items():
            names, n = pa.array([groups[g][1] for g in members[lang]]), len(value)
            a, b = np.nonzero(~np.eye(n, dtype=bool))
            yield _rows(lang, names.take(pa.array(a)), "pair", names.take(pa.array(b)), value[a, b])

    found = stage(terms.select("lang", "term", "by").mapInArrow(
        compare, "lang string, source string, part string, item string, value long"), "differences")
    # A language that keeps no term has pairs of value 0.
    named = docs.sparkSession.createDataFrame(groups, "lang string, source string")
    pairs = (named.join(named.withColumnRenamed("source", "item"), "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item",
                                                                        F.lit(0).cast("long").alias("value"))
             .unionByName(found.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    tops = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(tops)


def _rows(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    n = len(value)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), source.cast(pa.string()), pa.array([part] * n, pa.string()),
         item.cast(pa.string()), pa.array(value, pa.int64())], names=["lang", "source", "part", "item", "value"])


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           coalesce(text, '') AS text FROM documents
), occurrence AS (
    SELECT doc, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs
), kept AS (
    SELECT lang, term FROM occurrence GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM occurrence GROUP BY ALL
), filled AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM groups JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
), share AS (
    SELECT *, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source)
                                           + 5 * count(*) OVER (PARTITION BY lang, source))::HUGEINT AS p FROM filled
), whole AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang)
                                                    + 5 * count(*) OVER (PARTITION BY lang))::HUGEINT AS q
    FROM (SELECT lang, term, sum(n)::HUGEINT AS n FROM filled GROUP BY ALL)
), pair AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(s.p - t.p)), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN share s ON s.lang = a.lang AND s.source = a.source
    LEFT JOIN share t ON t.lang = b.lang AND t.source = b.source AND t.term = s.term
    GROUP BY ALL
), ranked AS (
    SELECT lang, source, 'pair' AS part, item, value,
           row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM pair
    UNION ALL
    SELECT lang, source, 'term', term, p - q,
           row_number() OVER (PARTITION BY lang, source ORDER BY p - q DESC, term) AS rank
    FROM share JOIN whole USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ in the terms of their documents."""
    return compare_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
