"""The operators over a stored data set: one function (spark, data_dir) each,
with the parameters that production runs use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe, graphs, language, mixing, near, phrases, quality, repeats, rules, sharding, topk, urls
from tillsight.session import settled


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document.  Sources
    in code-point order weigh 5, 2, 1 and so on; none is repeated more than
    three times."""
    docs = settled(table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size")))
    return mixing.mix(docs, mixing.cyclic_weights(docs, (5, 2, 1))).select("doc_id", "size", "source_size", "target", "taken")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when every string of 100 bytes stays only where
    it comes first."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents"), 100)
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document from its text, its source and its language
    section there."""
    return quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near.near_duplicates(table(spark, data_dir, "documents"), n=2, percent=80)


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on each page's URL by site rules, then by host words."""
    site = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    known = [urls.site_rule(*r) for r in site] + [urls.host_word_rule(w) for w in urls.UNWANTED_HOST_WORDS]
    return urls.judge_urls(table(spark, data_dir, "pages"), urls.rule_table(spark, known))


def encode_digests(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them.
    ``ranks`` is a rank file; by default byte_bpe_50k.tiktoken in the folder
    that the environment variable TOKENIZER_DIR names."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encoding_digests(table(spark, data_dir, "documents"), bpe.read_ranks(ranks))


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents look like prose of their language."""
    return rules.judge_quality(table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt at random into 40 shards with counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = settled(table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")))
    return sharding.shard_rows(docs, 40, F.col("doc_id"), ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the highest inner
    product, on components in 64ths."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", topk.scaled(F.col("embedding"), 64.0).alias("v")).filter("v is not null")
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    named = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return named.select("doc_id", "held_out", "lang_pred", "score")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding the 10 nearest others that a graph search finds."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("v"))
    index, centres = graphs.build_index(vectors, 10)
    return graphs.search_index(index, centres, vectors.filter("vec_id % 100 = 0"), 10)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most keep each other's company."""
    return phrases.collocations(table(spark, data_dir, "documents"), 2000, 10, 3)
