"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Each of its documents is taken as
many whole times as the target asks for; the rest of the target is a sample.
For the sample, documents are ranked by random odds over inclusion odds, and the
first ones are taken until their words come nearest to the rest.  Inclusion odds
grow with the square root of a document's length: among documents of a source,
one four times as long is preferred two to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.sources.stage import stage

# Characters other than ASCII white space make up words.
WORD = r"[^\x20\x09-\x0D]+"
# A source, and so any of its documents, is used at most this many times.
MOST_COPIES = 3
# Ranks fall into this many bins per source; only the bin where a target is reached is sorted.
BINS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """Target words per source, from one row per source with ``source`` and ``source_size``.

    Other columns stay.  Sources in code-point order (null last) weigh 1, 2, 3 and so on again.  They
    share the total size by weight, but none gets over ``most`` times its own
    size; what is over goes to the others by weight.  If sources are capped in
    the order of size over weight, the rate per weight left to the others first
    grows and then falls, so the right one is the highest.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limit = (F.col("source_size") * most).cast("double")
    place = (F.row_number().over(in_order) - 1) % len(weights) + 1
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
            .withColumn("rate", (F.sum("source_size").over(everything)
                                 - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("rate", F.max("rate").over(everything))
            .select(*sizes.columns, F.least(limit, F.col("rate") * F.col("weight")).alias("target")))


def _rank(doc_id: Column, size: Column, share: Column, mean_size: Column, seed: int) -> Column:
    """Random odds of a document over its inclusion odds; the lowest are taken first.

    A document of mean size is included with odds that fit the share to sample.
    """
    draw = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = share / (1 - share) * F.sqrt((size + 1) / (mean_size + 1))
    return (draw / (1 - draw)) / odds


def plan_mix(sizes: DataFrame, seed: int = 11) -> DataFrame:
    """Per source: its size, target, whole copies of every document, and the last rank sampled.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words).  Rows that share
    all three are sampled together.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    sources = source_targets(totals)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = (sources.withColumn("copies", F.floor(ratio + 1e-9))
               .withColumn("share", F.greatest(ratio - F.col("copies"), F.lit(0.0)))
               .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")))
    sampled = (sizes.alias("d").join(sources.where("share > 0").alias("s"),
                                     F.col("d.source").eqNullSafe(F.col("s.source")))
               .select("s.source", "doc_id", "size", "rest",
                       _rank(F.col("doc_id"), F.col("size"), F.col("share"), F.col("mean_size"), seed).alias("rank"))
               .withColumn("bin", F.floor(BINS * F.col("rank") / (1 + F.col("rank")))))
    bins = sampled.groupBy("source", "rest", "bin").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cut = (bins.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
           .where("before < rest").groupBy("source").agg(F.max(F.struct("bin", "before")).alias("cut"))
           .select("source", "cut.bin", "cut.before"))
    last_bin = (sampled.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))
                                        & (F.col("d.bin") == F.col("c.bin")))
                .groupBy("d.source", "rest", "before", "rank", "doc_id").agg(F.sum("size").alias("words")))
    running = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("words").over(running), F.lit(0)) + F.col("words") / 2
    # Without a document to take in its bin, a source still takes all bins before.
    last = (last_bin.withColumn("taken", middle <= F.col("rest"))
            .groupBy("source").agg(F.max(F.when(F.col("taken"), F.col("rank"))).alias("last_taken"),
                                   F.min("rank").alias("first_left"))
            .select("source", F.col("last_taken"), F.col("first_left")))
    return (sources.alias("s").join(last.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")), "left")
            .select("s.source", "source_size", "mean_size", "target", "copies", "share", "last_taken", "first_left"))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 11) -> DataFrame:
    """Add how often each document is taken (``copies``), and its source's size and target.

    ``docs`` has ``doc_id``, ``source`` and ``size`` as in ``plan_mix``.  Columns of the added names in ``docs`` are replaced.
    """
    added = ("source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in added]
    rank = _rank(F.col("d.doc_id"), F.col("d.size"), F.col("p.share"), F.col("p.mean_size"), seed)
    sampled = F.coalesce(rank <= F.col("last_taken"), rank < F.col("first_left"), F.lit(False))
    return (docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select(*[F.col(f"d.`{c}`") for c in kept], "p.source_size", "p.target",
                    (F.col("p.copies") + F.when(F.col("p.share") > 0, sampled.cast("int")).otherwise(0)).alias("copies")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Id, source and words of every document, kept as a table so that texts are read once."""
    return stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document repeated as often as its source's target asks for."""
    plan = plan_mix(document_sizes(docs))
    # Whole documents travel as one column, so that none of theirs is replaced.
    whole = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    mixed = with_copies(whole, plan).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    sizes = document_sizes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return with_copies(sizes, plan_mix(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
