"""Builds training data from a corpus of documents, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
it as Parquet to the shared folder and reads it again for the next stage.  All
but the last return the columns of documents: doc_id, text, lang, source,
n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe, language, mixing, near, repeats
from tillsight.session import job_dir, settled

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised: texts with a letter and a
    probability of at least one half.  A missing language is filled in."""
    named = language.identify(docs.select(*COLUMNS), language.train(docs))
    kept = named.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``key``, a hash of the whole row.  A doc_id can be missing
    or stand for several texts, so it doesn't tell documents apart."""
    return docs.select(*COLUMNS, F.xxhash64(*[F.col(c).isNull() for c in COLUMNS], *COLUMNS).alias("key"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: four fifths of the
    five-word shingles in common.  The one with the lowest doc_id stays, or one
    without a doc_id if the group has no other.  Equal rows are one document."""
    rows = keyed(docs)
    groups = near.near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"), n=5, percent=80)
    members = groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(rows.select("key", "doc_id").distinct(), "key")
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key"))
    kept = members.groupBy("component_id").agg(lowest.alias("first")).select("first.key")
    return rows.dropDuplicates(["key"]).join(kept, "key", "left_semi").select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that an earlier document has, too.
    Documents without a doc_id come last.  Documents of which nothing is left
    go."""
    placed = docs.withColumn("place", F.coalesce("doc_id", F.lit(2**63 - 1)))
    cut = repeats.remove_repeats(placed.select(F.col("place").alias("doc_id"), "text"), 100, whole_characters=True)
    texts = cut.select("key", F.col("kept").cast("string").alias("text")).filter("text <> ''").dropDuplicates(["key"])
    beside = placed.select("doc_id", "lang", "source", F.xxhash64("place", F.coalesce("text", F.lit(""))).alias("key"))
    return beside.join(texts, "key").withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources.  A source weighs its size to the power 0.7, so that
    large ones don't drown small ones; the mix is as long as its input and takes
    no document more than three times.  A document has a row for each time, and
    rows are in the order of the mix, so that any stretch of it is mixed."""
    rows = keyed(docs)
    sized = settled(rows.select(F.col("key").alias("doc_id"), "source", mixing.word_count("text").alias("size")))
    weights = sized.groupBy("source").agg(F.pow(F.sum("size"), F.lit(0.7)).alias("weight"))
    # Equal rows have one key; each of them has its own copies in the queue.
    texts = rows.dropDuplicates(["key"]).select(F.col("key").alias("doc_id"), F.struct(*COLUMNS).alias("row"))
    return mixing.queue_order(mixing.mix(sized, weights), texts).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by the ids of its tokens."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode_documents(docs.select("doc_id", "text", "lang", "source"), ranks).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("mixing", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
