"""Near-duplicate documents by Order MinHash and banded alignment.

Documents are runs of five words, each labelled with its occurrence number.  A
sketch takes the two lowest runs under several hash orders and keeps them in
text order, so that it agrees for texts at a small edit distance.  Documents with
an equal sketch value are candidates; an alignment of their runs decides.  Only
pairs that are linked already, or whose counts of runs differ too much to align,
are spared it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.components import components
from churnlab.llm.words import Words, hash_words, mix, reduce_per_text, slices, split_words
from churnlab.sources.stage import stage

RUN = 5
SIMILARITY = 0.8
# Values per sketch.  Texts at the threshold agree in each with probability 0.8 * 0.8, so 12 miss 5 in a million.
VALUES = 12
# Rounds of comparison with one centre per value, which link most texts before the rest are compared in pairs.
ROUNDS = 4
# Runs are counted in this many bins, to rule out pairs without their texts.
BINS = 64
# Bits of the filter that tells which texts are candidates; its size does not depend on the data.
FILTER_BITS = 1 << 24


def labelled_runs(words: Words, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of words with its occurrence number, in text order, and where each text's begin.

    A text shorter than a run is one run.
    """
    hashes = hash_words(words.distinct)[words.codes]
    size = np.diff(words.offsets)
    count = np.where(size > 0, np.maximum(size - run + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(size)), count)
    at = np.arange(offsets[-1]) - offsets[text] + words.offsets[text]
    end = words.offsets[text + 1]
    value = np.zeros(len(at), np.uint64)
    for j in range(run):
        inside = at + j < end
        value[inside] = mix(value[inside] + hashes[(at + j)[inside]], j + 1)
    order = np.lexsort((value, text))
    same = np.zeros(len(at), bool)
    same[1:] = (value[order][1:] == value[order][:-1]) & (text[order][1:] == text[order][:-1])
    place = np.arange(len(at))
    number = np.empty(len(at), np.int64)
    number[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return mix(value + number.astype(np.uint64), 77), offsets


def sketch(runs: np.ndarray, offsets: np.ndarray, values: int = VALUES) -> list[np.ndarray]:
    """Order MinHash values of each text from its runs; none for a text without words."""
    n_texts = len(offsets) - 1
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    highest = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.zeros((n_texts, values), np.uint64)
    for v in range(values):
        order = mix(runs, 100 + v)
        first = reduce_per_text(np.minimum, order, offsets, highest)
        is_first = order == first[text]
        rest = np.where(is_first, highest, order)
        second = reduce_per_text(np.minimum, rest, offsets, highest)
        place = np.full((2, n_texts), len(runs))
        place[0, text[is_first]] = np.flatnonzero(is_first)
        is_second = rest == second[text]
        place[1, text[is_second]] = np.flatnonzero(is_second)
        ahead = place[0] <= place[1]
        out[:, v] = mix(mix(np.where(ahead, first, second), 1) + np.where(ahead, second, first), 1000 + v)
    return [row.view(np.int64) if n else row[:0].view(np.int64) for row, n in zip(out, np.diff(offsets))]


def run_counts(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many runs of each text fall into each bin, at most 255."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    bins = (mix(runs, 99) % np.uint64(BINS)).astype(np.int64)
    return np.bincount(text * BINS + bins, minlength=(len(offsets) - 1) * BINS).clip(max=255).astype(np.uint8).reshape(-1, BINS)


def possible_pairs(group: pa.Table) -> pa.Table:
    """Pairs of different components in a group of candidates that may align, and how much their counts differ.

    Texts that align differ in at most a ninth of their runs (at 0.8), and their
    counts cannot differ in more, so no pair is lost.
    """
    nodes, components_, size = (group.column(c).to_numpy() for c in ("node", "component", "size"))
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
    order = np.argsort(size, kind="stable")
    nodes, components_, size, counts = nodes[order], components_[order], size[order], counts[order]
    ends = np.searchsorted(size, size / SIMILARITY + 1e-6, side="right")
    found = [np.zeros((3, 0), np.int64)]
    for i, end in enumerate(ends):
        other = i + 1 + np.flatnonzero(components_[i + 1:end] != components_[i])
        apart = np.abs(counts[other] - counts[i]).sum(axis=1)
        near = apart <= (size[other] + size[i]) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6
        b = nodes[other[near]]
        found.append(np.array([np.minimum(b, nodes[i]), np.maximum(b, nodes[i]), apart[near]]))
    return pa.table(dict(zip(("a", "b", "apart"), np.concatenate(found, axis=1))))


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs that align in both texts over all runs of either; 0 if below ``least``.

    Runs align in increasing order and within the band around the diagonal that
    ``least`` allows.
    """
    needed = least * (len(a) + len(b)) / (1 + least)
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = len(a) + len(b) - 2 * needed
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    if len(i) < needed - 1e-9:
        return 0.0
    j = j[np.argsort(i)]
    if np.all(j[1:] > j[:-1]):
        aligned = len(j)
    else:
        ends: list[int] = []  # the least end of an increasing chain of each length
        for x in j.tolist():
            at = bisect_left(ends, x)
            ends[at:at + 1] = [x]
        aligned = len(ends)
    share = aligned / (len(a) + len(b) - aligned)
    return share if share >= least - 1e-9 else 0.0


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The groups (``of_a``, ``of_b``) of those pairs whose texts align."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in slices(iter([large]), "text_a", "text_b"):
                half = batch.num_rows
                both = pa.concat_arrays([batch.column("text_a"), batch.column("text_b")])
                runs, offsets = labelled_runs(split_words(both))
                cut = [runs[x:y] for x, y in zip(offsets, offsets[1:])]
                good = pa.array([aligned_share(cut[r], cut[half + r]) > 0 for r in range(half)], pa.bool_())
                yield batch.select(["of_a", "of_b"]).filter(good)

    joined = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("of_a", "of_b", "text_a", "text_b").mapInArrow(check, "of_a long, of_b long")


def _candidate_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One copy of every text among ``nodes``.

    A bit filter of fixed size spares the other texts the shuffle; those it lets
    through by mistake find no partner.
    """
    bit = F.pmod("node", F.lit(FILTER_BITS))
    filled = (nodes.select((bit / 63).cast("int").alias("slot"), (bit % 63).cast("int").alias("bit"))
              .groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 63 + 1, np.int64)
    bits[filled["slot"]] = filled["bits"]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("node").to_numpy() % FILTER_BITS
            yield batch.filter(pa.array((bits[at // 63] >> (at % 63)) & 1 == 1))

    texts = docs.select(_node(F.col("text")).alias("node"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kept = texts.mapInArrow(keep, texts.schema)
    return stage(kept.groupBy("node").agg(F.min("text").alias("text")), "candidate_texts")


def _node(text: Column) -> Column:
    """Equal texts are one node; null counts as empty."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def _keys(turn: int) -> Column:
    """What texts share to be compared: one sketch value in the first round, then two, then three."""
    def key(i: int) -> Column:
        places = [i, *[(i + step) % VALUES for step in (turn, turn + 3)[:turn]]]
        return F.xxhash64(F.lit(i), F.lit(turn), *[F.col("sketch")[p] for p in places])
    return F.array(*map(key, range(VALUES)))


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (hash of the text) and ``class_id`` for every document.

    The class id is the least document id among all exact and near copies.
    Texts with an equal sketch value are compared with one of them, the centre.
    Further rounds compare those with several equal values, which are more alike.
    All pairs with an equal value that are still apart are compared after that.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, offsets = labelled_runs(split_words(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"), pa.array(sketch(runs, offsets), pa.list_(pa.int64())),
                 pa.array(np.diff(offsets)), pa.array([c.tobytes() for c in run_counts(runs, offsets)], pa.binary())],
                names=["doc_id", "node", "sketch", "size", "counts"])

    source = docs.select(F.col("doc_id").cast("long"), _node(F.col("text")).alias("node"), F.col("text").cast("string"))
    rows = stage(source.mapInArrow(sketched, "doc_id long, node long, sketch array<long>, size long, counts binary"),
                 "sketches")
    sketches = rows.where(F.size("sketch") > 0).groupBy("node").agg(
        F.min(F.struct("sketch", "size", "counts")).alias("s")).select("node", "s.*")
    named = stage(sketches.withColumn("component", F.col("node")), "named")
    texts = None
    for turn in range(ROUNDS):
        members = named.select("node", "component", F.explode(_keys(turn)).alias("key"))
        centres = (members.groupBy("key").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "component")).alias("c"),
                                              F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low != high").select("key", F.col("c.node").alias("a"), F.col("c.component").alias("of_a")))
        pairs = stage(members.join(centres, "key").where("component != of_a")
                      .select("a", F.col("node").alias("b"), "of_a", F.col("component").alias("of_b")).distinct(), "pairs")
        if pairs.isEmpty():
            continue
        if texts is None:  # later rounds compare texts that share a value in the first
            texts = _candidate_texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")))
        links = _alike(pairs, texts).select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct()
        named = stage(_renamed(named, components(links)), "named")
    if texts is not None:
        named = _link_rest(named, texts)
    named = rows.select("doc_id", "node").join(named.select("node", "component"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return named.join(least, "component").select("doc_id", "node", "class_id")


def _link_rest(named: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare texts with an equal sketch value until each pair is in one component or ruled out.

    Of the pairs between two components the most alike come first, since one link
    settles all of them; each round takes more.
    """
    members = named.select("node", "component", "size", "counts", F.explode(_keys(0)).alias("key"))
    apart = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left = stage(members.join(apart.select("key"), "key").groupBy("key")
                 .applyInArrow(possible_pairs, "a long, b long, apart long").distinct(), "left")
    most = 1
    while True:
        of = named.select("node", "component")
        both = (left.join(of.select(F.col("node").alias("a"), F.col("component").alias("of_a")), "a")
                .join(of.select(F.col("node").alias("b"), F.col("component").alias("of_b")), "b").where("of_a != of_b"))
        between = Window.partitionBy(F.least("of_a", "of_b"), F.greatest("of_a", "of_b")).orderBy("apart", "a", "b")
        ranked = stage(both.withColumn("place", F.row_number().over(between)), "ranked")
        if ranked.isEmpty():
            return named
        links = _alike(ranked.where(F.col("place") <= most), texts).select(
            F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct()
        named = stage(_renamed(named, components(links)), "named")
        left = ranked.where(F.col("place") > most).select("a", "b", "apart")
        most *= 8


def _renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows with the component that theirs has become part of, if any."""
    into = merged.select(F.col("node").alias("component"), F.col("component").alias("_into"))
    return (rows.join(into, "component", "left").withColumn("component", F.coalesce("_into", "component"))
            .select(*rows.columns))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of every class, the one with the least id; all columns stay as they are."""
    named = stage(classes(docs), "classes")
    first = named.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class_id").agg(
        F.min("node").alias("node"), F.count("*").alias("n"))
    first = stage(first, "first")
    # Whole documents travel as one column, so that none of theirs is taken for a helper here.
    keyed = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                        _node(F.col("text")).alias("node")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.class_id")) & (F.col("d.node") == F.col("f.node"))
    kept = keyed.join(first.where("n = 1").alias("f"), same, "left_semi")
    if not first.where("n > 1").isEmpty():  # rows that share id and class: one of them stays
        again = keyed.join(first.where("n > 1").alias("f"), same, "left_semi")
        kept = kept.unionByName(again.dropDuplicates(["doc_id", "node"]))
    return kept.select("document.*")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return classes(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "class_id")
