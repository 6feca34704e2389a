"""Drop lines that many documents share, such as menus, notices and licence lines.

Lines are compared by a hash of their normalised text.  Only hashes and line
numbers are shuffled to find the repeated ones; texts meet the numbers of their
dropped lines once, and what is left is put together in the old order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.columns import lower_ascii, strip_ascii
from churnlab.sources.stage import stage

# A line is dropped if at least so many documents hold it; shorter lines always stay.
LEAST_DOCUMENTS = 3
LEAST_CHARS = 20


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row with ``_id``, lowest for a null id, and ``_text``, by which rows with one id are told apart."""
    return docs.select(
        "*", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("_id"),
        F.xxhash64("text").alias("_text"))


def drop_shared_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id``, ``text`` without shared lines, ``n_lines`` before and ``n_dropped``, for every row.

    Lines are equal if they are so without outer white space and with A-Z in
    lower case.  Of those with ``least_chars`` code points or more that are in
    ``least_documents`` documents or more, all go but those in the document of
    the largest id.

    A null or empty text is one empty line.  Rows that share an id are one
    document; a null id counts as an id below all others.  A text of which no
    line stays is empty.  Other columns are not read.
    """
    keyed = _keyed(docs.select("doc_id", "text"))
    line = keyed.select("_id", "_text", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    line = line.select("_id", "_text", "at", strip_ascii(F.col("line")).alias("line"))
    key = lower_ascii(F.col("line"))
    # Two hashes of 64 bits: one alone would confuse lines of a large corpus.
    lines = stage(line.where(F.char_length("line") >= least_chars)
                  .select("_id", "_text", "at", F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")), "lines")
    # Counted per document first, so that a line of very many documents is spread over all tasks.
    shared = stage(lines.groupBy("a", "b", "_id").agg(F.lit(1).alias("one")).groupBy("a", "b")
                   .agg(F.count("*").alias("documents"), F.max("_id").alias("last"))
                   .where(F.col("documents") >= least_documents).select("a", "b", "last"), "shared")
    dropped = (lines.join(shared, ["a", "b"]).where(F.col("_id") < F.col("last"))
               .groupBy("_id", "_text").agg(F.collect_set("at").alias("dropped")))
    texts = keyed.select("doc_id", "_id", "_text", _lines(F.col("text")).alias("lines"))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_except(places, "dropped"), lambda at: F.col("lines")[at]))
    return (texts.join(dropped, ["_id", "_text"], "left")
            .select("doc_id", F.array_join(kept, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


DOCUMENTS_WITHOUT_SHARED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), line AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM line
), shared AS (
    SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(last) FILTER (doc_id < last) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (last IS NULL OR doc_id = last), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines every document loses because others hold them too, and a digest of what stays."""
    kept = drop_shared_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
