"""Language-model scores from a probabilistic suffix tree over words.

The root of the tree predicts a word by its smoothed share of all training
tokens.  A deeper state is the last word before it, or the last two; a text
begins and ends with a boundary that counts as a word.  A state is kept if it
describes the words seen after it enough better than the next shorter kept one,
and its distribution is smoothed with that one's.  Each word is predicted by the
longest kept state that fits.

The tree grows with the corpus and is never held in one place: positions meet
their states' counts in a shuffle by the last word.  Positions after a hot word
are dealt over several tasks by the word before it, and its counts, added up
beforehand, go to each of them.  Only common words, of which there can be only so
many, go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.words import fold, hash_words, mix, slices, split_words
from churnlab.sources.stage import stage

# A common word has this share of all tokens, so there are at most 1 / COMMON.  Rarer ones count with
# this share where contexts are judged, so that the same texts keep the same contexts at any size.
COMMON = 5e-7
# Bits by which a state must describe the words after it better than the shorter one does.
LEAST_GAIN = 16.0
# Distinct words held in a task before their counts are passed on.
HELD = 500_000
# Positions judged together in a task, and the most that a task gets in all, on average.
JUDGED, DEALT = 1_000_000, 8_000_000
# Hash of the boundary of a text.
BOUNDARY = np.uint64(0x5851F42D4C957F2D)
# Columns of texts and packed positions on their way to their states' counts, and of what comes back.
READ = {"_row": pa.int64(), "n_tokens": pa.int64(), "_part": pa.int64(), "_words": pa.binary(), "_codes": pa.binary(),
        "_cuts": pa.binary(),
        "_training": pa.binary(), "_last": pa.int64(), "_next": pa.int64(), "_n": pa.int64()}
SCORED = {"_row": pa.int64(), "n_tokens": pa.int64(), "_key": pa.int64(), "n_known": pa.int64(),
          "base_score": pa.float64(), "score": pa.float64(), "_fixed": pa.float64(), "_free": pa.float64()}


def _ddl(types: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.float64(): "double", pa.binary(): "binary"}
    return ", ".join(f"{c} {names[t]}" for c, t in types.items())


def _rows(types: dict[str, pa.DataType], n: int, columns: dict) -> pa.RecordBatch:
    """A batch of ``n`` rows with these columns; all others are null."""
    return pa.RecordBatch.from_arrays(
        [pa.nulls(n, t) if c not in columns else columns[c] if isinstance(columns[c], pa.Array)
         else pa.array(columns[c], t) for c, t in types.items()], names=list(types))


def _first_task(hashes: np.ndarray, parts: int) -> np.ndarray:
    return mix(hashes, 1) % np.uint64(parts)


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, its hash ``key``, and how often it occurs in all texts (``n``) and those for training.

    ``docs`` has ``text`` and ``training``.  Each task adds up its own texts first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower="ascii")
            training = np.repeat(batch.column("training").to_numpy(zero_copy_only=False), np.diff(words.offsets))
            held.append((words.distinct, np.bincount(words.codes, minlength=len(words.distinct)),
                         np.bincount(words.codes[training], minlength=len(words.distinct))))
            size += len(words.distinct)
            if size >= HELD:
                yield _added(held)
                held, size = [], 0
        if held:
            yield _added(held)

    return (docs.select(F.col("text").cast("string").alias("text"), "training")
            .mapInArrow(count, "word string, n long, training long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("training").alias("training")))


def _added(held: list[tuple]) -> pa.RecordBatch:
    table = pa.table({"word": pa.chunked_array([h[0] for h in held]),
                      "n": np.concatenate([h[1] for h in held]),
                      "training": np.concatenate([h[2] for h in held])})
    table = table.group_by("word").aggregate([("n", "sum"), ("training", "sum")]).combine_chunks()
    return pa.RecordBatch.from_arrays([table.column(c).combine_chunks() for c in ("word", "n_sum", "training_sum")],
                                      names=["word", "n", "training"])


def _in_context(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, and per position the codes of the word and the two before it, and its text.

    Every text ends with the boundary, which also stands before its first word.
    """
    words = split_words(texts, lower="ascii")
    hashes = np.append(hash_words(words.distinct), BOUNDARY)
    boundary = len(hashes) - 1
    codes = np.insert(words.codes.astype(np.int32), words.offsets[1:], boundary)
    last = np.concatenate([[boundary], codes[:-1]]).astype(np.int32)
    second = np.where(last == boundary, boundary, np.concatenate([[boundary], last[:-1]])).astype(np.int32)
    return hashes, codes, last, second, np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.offsets) + 1)


def _count_next(docs: DataFrame, hot: np.ndarray) -> DataFrame:
    """How often each word (``_next``) comes after each ``hot`` one (``_last``) in training; tasks add up first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, codes, last, _, _ = _in_context(batch.column("text"))
            at = np.isin(hashes, hot)[last]
            pairs, n = np.unique(last[at].astype(np.int64) * len(hashes) + codes[at], return_counts=True)
            before, after = np.divmod(pairs, len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[before].view(np.int64)), pa.array(hashes[after].view(np.int64)),
                                              pa.array(n.astype(np.int64))], names=["_last", "_next", "_n"])

    return (docs.where("training").select(F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "_last long, _next long, _n long").groupBy("_last", "_next").agg(F.sum("_n").alias("_n")))


def _judge(state: np.ndarray, word: np.ndarray, n: np.ndarray, fixed: np.ndarray, free: np.ndarray,
           root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each word after its state, as a fixed part and a multiple of the root's probability.

    ``fixed`` and ``free`` are these parts for the shorter state, and stay if this
    one is not kept.  ``n`` are training occurrences.  Of N occurrences of a state
    with D different words after it, the shorter state's distribution counts as D more.
    """
    pairs, first, pair = np.unique(mix(state, 3) + mix(word, 4), return_index=True, return_inverse=True)
    states, owner = np.unique(state[first], return_inverse=True)
    c = np.bincount(pair, n, len(pairs))
    total = np.bincount(owner, c, len(states))
    distinct = np.bincount(owner, c > 0, len(states))
    shorter = fixed[first] + free[first] * root[first]
    own = (c + distinct[owner] * shorter) / np.maximum(total + distinct, 1)[owner]
    bits = np.bincount(owner, c * np.log2(np.where(c > 0, own, 1) / np.where(c > 0, shorter, 1)), len(states))
    kept = ((total > 1) & (bits >= LEAST_GAIN))[owner]
    weight = np.where(kept, distinct[owner] / np.maximum(total + distinct, 1)[owner], 1.0)
    seen = np.where(kept, c / np.maximum(total + distinct, 1)[owner], 0.0)
    return seen[pair] + weight[pair] * fixed, weight[pair] * free


def _unpacked(row: int, distinct: bytes, codes: bytes, training: bytes, n: int, cuts: bytes, turn: int) -> tuple[np.ndarray, ...]:
    """The words, the two words before each, the texts and whether these are for training, of one part's positions."""
    a, b = np.frombuffer(cuts, "<u4")[turn:turn + 2]
    own = np.frombuffer(pa.decompress(codes, 16 * n, "zstd", asbytes=True), np.uint8).reshape(4, 4, n)[:, :, a:b]
    own = np.ascontiguousarray(own.transpose(1, 2, 0)).view("<u4")[:, :, 0]
    return (*np.frombuffer(distinct, np.uint64)[own[:3]], row + own[3].astype(np.int64),
            np.unpackbits(np.frombuffer(training, np.uint8))[own[3]])


def score_texts(docs: DataFrame, common: float = COMMON, judged: int = JUDGED) -> DataFrame:
    """Score every text with a tree learned from those marked ``training``; a null text is empty.

    Returns the columns of ``docs`` but the text, and: n_tokens (words and one
    end), n_known (those found in training), train_tokens, base_score (log10
    probability by the root alone) and score (by the whole tree).  They replace
    columns of the same names.
    """
    added = ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c.lower() not in added]
    words = stage(count_words(docs), "words")
    total = words.agg(F.sum("n").alias("n"), F.sum("training").alias("training"),
                      F.count(F.when(F.col("training") > 0, 1)).alias("distinct")).first()
    texts, ends = docs.agg(F.count("*"), F.count(F.when(F.col("training"), 1))).first()
    train_tokens = (total["training"] or 0) + ends
    below = log10(train_tokens + 0.5 * ((total["distinct"] or 0) + (ends > 0) + 1))
    least = common * (total["n"] or 0)
    frequent = words.where(F.col("n") >= least).select("word", "n", "training").toArrow()
    keys = np.append(hash_words(frequent.column("word").combine_chunks()), BOUNDARY)
    order = np.argsort(keys)
    keys, counts = keys[order], np.append(frequent.column("training").to_numpy(), ends)[order]
    size = (total["n"] or 0) + texts
    n_tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // DEALT))
    # Each task handles its parts one after the other.
    turns = max(-(-size // (n_tasks * judged)), 1)
    parts = n_tasks * turns
    # Parts that the positions after a word are dealt over, so that none gets more than an average share of one word.
    tasks = np.ceil(np.append(frequent.column("n").to_numpy(), texts)[order] * parts
                    / max(size, 1)).astype(np.int64)
    hot, tasks = keys[tasks > 1], tasks[tasks > 1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            hashes, codes, last, second, text = _in_context(batch.column("text"))
            dealt = np.ones(len(hashes), np.uint64)
            if len(hot):
                at = np.minimum(np.searchsorted(hot, hashes), len(hot) - 1)
                dealt = np.where(hot[at] == hashes, tasks[at], 1).astype(np.uint64)
            part = (_first_task(hashes, parts)[last] + mix(hashes, 2)[second] % dealt[last]) % np.uint64(parts)
            order = np.lexsort((last, part))
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            training = np.packbits(batch.column("training").to_numpy(zero_copy_only=False).astype(bool)).tobytes()
            packed = []
            for task in np.flatnonzero(np.diff(cuts[::turns])).tolist():
                own_cuts = cuts[task * turns:(task + 1) * turns + 1]
                at = order[own_cuts[0]:own_cuts[-1]]
                used, own = np.unique(np.concatenate([codes[at], last[at], second[at]]), return_inverse=True)
                # Bytes of equal weight stand side by side, which compresses best.
                own = np.concatenate([own, text[at]]).astype("<u4").view(np.uint8).reshape(-1, 4).T
                packed.append((task, hashes[used].tobytes(), pa.compress(own.tobytes(), "zstd", asbytes=True),
                               (own_cuts - own_cuts[0]).astype("<u4").tobytes(), len(at)))
            types = {c: batch.column(c).type for c in kept} | READ
            yield _rows(types, batch.num_rows, {
                **{c: batch.column(c) for c in kept}, "_row": row + np.arange(batch.num_rows),
                "n_tokens": np.bincount(text, minlength=batch.num_rows), "_part": np.arange(batch.num_rows) % n_tasks})
            task, distinct, coded, own_cuts, n = zip(*packed)
            yield _rows(types, len(packed), {
                "_row": np.full(len(packed), row), "_part": task, "_words": distinct, "_codes": coded, "_cuts": own_cuts,
                "_training": [training] * len(packed), "_n": n})
            row += batch.num_rows

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, given, sums = [], [], []
        for batch in batches:
            types = {c: batch.column(c).type for c in kept} | SCORED
            rows = batch.filter(batch.column("n_tokens").is_valid())
            yield _rows(types, rows.num_rows, {c: rows.column(c) for c in [*kept, "_row", "n_tokens"]}
                        | {"_key": rows.column("_row")})
            rows = batch.filter(batch.column("_last").is_valid())
            given.append([rows.column(c).to_numpy() for c in ("_last", "_next", "_n")])
            rows = batch.filter(batch.column("_words").is_valid())
            packed += zip(*(rows.column(c).to_pylist() for c in ("_row", "_words", "_codes", "_training", "_n", "_cuts")))
        if not packed:
            return
        after, following, times = map(np.concatenate, zip(*given))
        for turn in range(turns):
            held = [x for x in (_unpacked(*p, turn) for p in packed) if len(x[0])]
            if not held:
                continue
            word, last, second, row, training = map(np.concatenate, zip(*held))
            del held
            # Only some positions after a hot word are here; its counts come added up.
            size = len(word)
            here = np.isin(after.view(np.uint64), last)
            n = np.concatenate([np.where(np.isin(last, hot), 0, training), times[here]])
            both = np.concatenate([word, following[here].view(np.uint64)])
            at = np.minimum(np.searchsorted(keys, both), len(keys) - 1)
            known = keys[at] == both
            root = np.where(known, (counts[at] + 0.5) / 10 ** below, common)
            fixed, free = _judge(np.concatenate([last, after[here].view(np.uint64)]), both, n,
                                 np.zeros(len(n)), np.ones(len(n)), root)
            known, root, seen = known[:size], root[:size], counts[at[:size]] > 0
            fixed, free = _judge(mix(last, 5) + mix(second, 6), word, training, fixed[:size], free[:size], root)
            rows, at = np.unique(row[known], return_inverse=True)
            sums.append((rows, np.bincount(at, seen[known], len(rows)), np.bincount(at, np.log10(root[known]), len(rows)),
                         np.bincount(at, np.log10((fixed + free * root)[known]), len(rows))))
            yield _rows(types, int((~known).sum()), {"_row": row[~known], "_key": word[~known].view(np.int64),
                                                     "_fixed": fixed[~known], "_free": free[~known]})
        row, *values = map(np.concatenate, zip(*sums))
        rows, at = np.unique(row, return_inverse=True)
        n_known, base_score, score_ = (np.bincount(at, v, len(rows)) for v in values)
        yield _rows(types, len(rows), {"_row": rows, "_key": rows, "n_known": n_known.astype(np.int64),
                                       "base_score": base_score, "score": score_})

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name in kept)
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").cast("string").alias("text"))
    positions = source.mapInArrow(read, fields + _ddl(READ))
    if len(hot):
        first = _first_task(hot, parts).astype(np.int64)
        places = sorted({(int(h), int((f + k) % parts) // turns)
                         for h, f, t in zip(hot.view(np.int64), first, tasks) for k in range(t)})
        places = docs.sparkSession.createDataFrame(places, "_last long, _part long")
        positions = positions.unionByName(_count_next(docs, hot).join(F.broadcast(places), "_last"), allowMissingColumns=True)
    found = (positions.repartitionById(n_tasks, F.col("_part").cast("int")).mapInArrow(score, fields + _ddl(SCORED))
             .join(_by_key(words.where(F.col("n") < least)).hint("shuffle_hash"), F.col("_key") == F.col("key"), "left"))
    # Words that are not common get the root's probability only here.
    rare, count = F.col("_fixed").isNotNull(), F.coalesce("count", F.lit(0))
    root = (count + 0.5) / 10 ** below
    return (found.groupBy("_row")
            .agg(*[F.first(f"`{c}`", ignorenulls=True).alias(c) for c in kept], F.max("n_tokens").alias("n_tokens"),
                 F.sum(F.when(rare, (count > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
                 F.lit(train_tokens).cast("long").alias("train_tokens"),
                 F.sum(F.when(rare, F.log10(root)).otherwise(F.col("base_score"))).alias("base_score"),
                 F.sum(F.when(rare, F.log10(F.col("_fixed") + F.col("_free") * root)).otherwise(F.col("score"))).alias("score"))
            .drop("_row"))


def _by_key(words: DataFrame) -> DataFrame:
    """Training count of words by their hash."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(hash_words(batch.column("word")).view(np.int64)), batch.column("training")],
                names=["key", "count"])

    return words.select("word", "training").mapInArrow(keyed, "key long, count long")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document, learned without a fifth of the ids, and a single-token baseline."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), (~held_out).alias("training"), "text"))
    return scored.drop("training")
