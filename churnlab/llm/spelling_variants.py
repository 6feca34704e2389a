"""Group words that differ in one letter, and name the usual spelling of each.

Two words one edit apart agree in all but one stretch of their letters.  So words
are filed under what is left without each of a few stretches, and only words
with a common entry are compared: as rows of padded matrices of code points,
whose common beginning and common end must cover all but one letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.columns import lower_ascii
from churnlab.sources.stage import stage

LEAST_CHARS, LEAST_COUNT = 7, 2
# A word is a variant of a near one that occurs so many times as often.
RATIO = 10
# Stretches that words are cut into.  More of them make fewer candidates and more entries.
STRETCHES = 4
# Words of one entry compared in one task; a larger entry is cut into blocks that meet two by two.
BLOCK = 4096
# Cells of the matrices compared at once.
TILE = 1 << 22
LETTERS = r"[A-Za-zÀ-ÿ]"


def letter_runs(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id`` and ``word`` for every longest run of Latin letters in the texts, with A-Z in lower case.

    A null text has none.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTERS}{{{least_chars},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def _entries(words: DataFrame, least_chars: int) -> DataFrame:
    """Every word under its letters without each stretch: once among words of its length, once among those one shorter.

    For a length c, stretch j are the letters from c * j / STRETCHES to c * (j + 1) / STRETCHES.
    """
    length, size, j = F.char_length("word"), F.col("size"), F.col("stretch")
    begin, end = (F.floor(size * (j + k) / STRETCHES).cast("int") for k in (0, 1))
    rest = size - end
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(size >= least_chars)
    sized = sized.select("*", F.explode(F.array(*map(F.lit, range(STRETCHES)))).alias("stretch"))
    return sized.select("word", "n", "size", "stretch", F.xxhash64(
        "size", "stretch", F.substring("word", F.lit(1), begin),
        F.when(rest > 0, F.substring("word", -rest, rest)).otherwise("")).alias("entry"))


def _in_blocks(entries: DataFrame, block: int) -> DataFrame:
    """Entries with ``tile``, the pair of blocks to compare, and ``side``, the word's block if these are two."""
    large = stage(entries.groupBy("entry").agg(F.count("*").alias("words")).where(F.col("words") > block)
                  .select("entry", F.ceil(F.col("words") / block).cast("int").alias("blocks")), "large_entries")
    dealt = entries.join(large, "entry", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("side", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.select("word", "n", "size", "stretch", "entry", "side", other.alias("other")).select(
        "word", "n", "size", "stretch", "entry", "side",
        F.xxhash64("entry", F.least("side", "other"), F.greatest("side", "other")).alias("tile"),
        (F.col("side") != F.col("other")).alias("mixed"))


def single_edits(left: np.ndarray, right: np.ndarray, length: np.ndarray,
                 a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows ``a`` and ``b`` are one edit apart, and their common beginnings and ends.

    ``left`` and ``right`` hold the code points of each word, from its start and
    from its end, padded with zeros.
    """
    shorter = np.minimum(length[a], length[b])
    common = []
    for matrix in (left, right):
        differ = matrix[a] != matrix[b]
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), matrix.shape[1])
        common.append(np.minimum(first, shorter))
    return common[0] + common[1] >= np.maximum(length[a], length[b]) - 1, *common


def _near(rows: pa.Table) -> pa.RecordBatch:
    """Pairs one edit apart among rows that are sorted by tile."""
    words = rows.column("word").to_pylist()
    n, size, stretch, tile, side, mixed = (
        rows.column(c).to_numpy() for c in ("n", "size", "stretch", "tile", "side", "mixed"))
    length = np.fromiter(map(len, words), np.int64, len(words))
    width = int(length.max())
    left, right = (np.array(w, f"<U{width}").view(np.uint32).reshape(len(words), width)
                   for w in (words, [w[::-1] for w in words]))
    later = _ends(tile) - np.arange(len(words)) - 1
    upto = np.concatenate([[0], np.cumsum(later)])
    found, begin = [], 0
    while begin < len(words):
        stop = max(int(np.searchsorted(upto, upto[begin] + TILE // width, side="right")) - 1, begin + 1)
        a = np.repeat(np.arange(begin, stop), later[begin:stop])
        b = a + 1 + np.arange(len(a)) - (upto[a] - upto[begin])
        # Two words of the greater length meet under their own; two of one block in a tile of that block alone.
        fit = (np.minimum(length[a], length[b]) == size[a]) & (~mixed[a] | (side[a] != side[b])) & (size[a] == size[b])
        a, b = a[fit], b[fit]
        near, before, after = single_edits(left, right, length, a, b)
        a, b, before, after = a[near], b[near], before[near], after[near]
        # The first stretch that both words agree without reports the pair.
        c, reports = size[a], np.full(len(a), -1)
        for j in reversed(range(STRETCHES)):
            reports[(before >= c * j // STRETCHES) & (after >= c - c * (j + 1) // STRETCHES)] = j
        own = (reports == stretch[a]) & (stretch[a] == stretch[b])
        found.append((a[own], b[own]))
        begin = stop
    a, b = (pa.array(np.concatenate(x)) for x in zip(*found))
    word = rows.column("word").combine_chunks()
    return pa.RecordBatch.from_arrays([word.take(a), pa.array(n).take(a), word.take(b), pa.array(n).take(b)],
                                      names=["a", "n_a", "b", "n_b"])


def _ends(tile: np.ndarray) -> np.ndarray:
    """Where the stretch of equal values that each place is in ends."""
    last = np.append(np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(tile))
    return last[np.searchsorted(last, np.arange(len(tile)), side="right")]


def near_words(words: DataFrame, least_chars: int = LEAST_CHARS, block: int = BLOCK) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that one inserted, deleted or replaced code point turns into each other."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last tile of a batch may go on in the next one.
            tile, size = (batch.column(c).to_numpy() for c in ("tile", "size"))
            cut = int(np.flatnonzero(np.append(True, (tile[1:] != tile[:-1]) | (size[1:] != size[:-1])))[-1])
            if held and (cut or held[-1].column("tile")[-1] != batch.column("tile")[0]):
                yield from _compared([*held, batch.slice(0, cut)])
                held = []
            elif cut:
                yield from _compared([batch.slice(0, cut)])
            held.append(batch.slice(cut))
        if held:
            yield from _compared(held)

    tiles = _in_blocks(_entries(words, least_chars), block)
    return (tiles.repartition("size", "tile").sortWithinPartitions("size", "tile")
            .mapInArrow(compare, "a string, n_a long, b string, n_b long"))


def _compared(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    if rows.num_rows:
        yield _near(rows)


def group_variants(occurrences: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """The usual spelling of every word that occurs often enough, from one row (``word``) per occurrence.

    Words have ``least_chars`` code points and ``least_count`` occurrences at
    least; null and shorter ones take no part.  Returns word, form (the most
    frequent near word, ties by code point, if it occurs ``ratio`` times as
    often), root (the end of the chain of forms, or the word itself), n (its
    occurrences), n_near (near words) and form_n (occurrences of the form).
    """
    words = stage(occurrences.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least_count), "words")
    links = near_words(words, least_chars)
    ways = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))))
    best = (links.select(ways.alias("w")).select("w.*").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    usual = -F.col("best.less") >= ratio * F.col("n")
    named = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    return (named.join(_roots(named.where("form IS NOT NULL").select("word", "form")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following its forms ends.

    Each round doubles the steps taken; counts grow along a chain, so there are few.
    """
    roots = forms.withColumnRenamed("form", "root")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stage(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("went_on")), "roots")
        roots = longer.select("word", "root")
        if longer.where("went_on").isEmpty():
            return roots
