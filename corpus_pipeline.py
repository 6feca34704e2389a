"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is
written and read again as the next one's documents.  Null and empty texts count as
texts without words; rows that repeat a document are near copies of it; a table
without rows stays one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import mixing, near_duplicates, packing, quality, toxicity
from churnlab.sources.stage import stage


def _passing(docs: DataFrame, score: Callable[[DataFrame], DataFrame], passes: Column) -> DataFrame:
    """Documents whose ``score`` passes; their own columns stay, one of that name as well."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    kept = score(docs.select("text", others)).where(passes)
    return kept.select(*[F.col("text" if c == "text" else f"others.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    model = toxicity.fit_on_labels(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                   spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _passing(docs, lambda d: toxicity.score_toxicity(d, model), F.col("score") < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    model = quality.fit_on_labels(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                  spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _passing(docs, lambda d: quality.score_quality(d, model), F.col("score") >= quality.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_duplicates.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents packed into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near duplicates", drop_copies),
          ("mixing", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
