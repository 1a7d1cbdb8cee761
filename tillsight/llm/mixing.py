"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a
fixed number of times.  A copy of a document finishes at the virtual time

    words of its source up to and including the copy / weight of the source

and the mix is all copies in the order of these times, cut off where the word
budget is used up.  At any moment the sources have then been served in
proportion to their weights; one that runs dry leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.spread import total_before
from tillsight.session import settled

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> F.Column:
    """Words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def closing_time(sources: DataFrame, budget: float, repeats: int) -> float:
    """The virtual time at which the mix has taken ``budget`` words: the t with
    sum(min(repeats * size, weight * t)) = budget over ``sources`` (source,
    size, weight).  Each round sets aside the sources that run dry before t and
    shares the rest of the budget among the others; one row per round reaches
    the driver.  Infinite if all sources run dry."""
    time = 0.0
    while True:
        dry = F.col("weight") * F.lit(time) >= F.col("size") * repeats
        row = sources.filter("weight > 0").agg(
            F.sum(F.when(dry, F.col("size") * repeats)).alias("spent"), F.sum(F.when(~dry, F.col("weight"))).alias("open")
        ).first()
        if not row["open"]:
            return float("inf")
        later = max(0.0, budget - (row["spent"] or 0)) / row["open"]
        if later <= time * (1 + 1e-12):
            return later
        time = later


def mix(docs: DataFrame, weights: DataFrame, repeats: int = 3, budget: float | None = None, seed: int = 0) -> DataFrame:
    """Append to ``docs`` (doc_id, source, size in words) the columns
    source_size, target (words the mix takes from the source), taken (words it
    takes from the document, repeats counted) and copies: for every copy that
    the mix takes its virtual finish time and its words.

    ``weights`` has one row (source, weight) per source; a source without one
    is left out of the mix.  A null source is a source.  ``budget`` defaults to
    the words of all documents.  A source is repeated at most ``repeats``
    times.  The copy being served when the budget ends is taken in part, so
    sources meet their targets to the word.  Empty documents are never taken.
    Repeated rows are documents of their own.  The same input and seed give the
    same mix."""
    docs = settled(docs.select("doc_id", "source", "size", F.xxhash64(F.lit(seed), "doc_id").alias("_order")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sizes = settled(
        sizes.join(w, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    )
    if budget is None:
        budget = float(sizes.agg(F.sum("source_size")).first()[0] or 0)
    close = closing_time(sizes.withColumnRenamed("source_size", "size"), budget, repeats)
    most = F.col("source_size") * F.lit(float(repeats))
    served = most if close == float("inf") else F.least(most, F.col("weight") * F.lit(close))
    sizes = sizes.select(
        F.col("source").alias("_source"), "source_size", "weight", F.when(F.col("weight") > 0, served).otherwise(0.0).alias("target")
    )
    queued = total_before(docs, "source", "_order", F.col("size"), "_before", ["doc_id", "size"])

    def copy(turn):
        before = turn * F.col("source_size") + F.col("_before")
        words = F.least(F.col("size"), F.greatest(F.lit(0), F.round("target").cast("long") - before))
        return F.struct(((before + F.col("size")) / F.col("weight")).alias("finish"), words.alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy), lambda c: c["words"] > 0)
    return (
        queued.join(sizes, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.when(F.col("weight") > 0, copies).otherwise(F.array().cast("array<struct<finish:double,words:bigint>>")))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]).alias("taken"), "copies",
        )
    )


def queue_order(mixed: DataFrame, beside: DataFrame | None = None) -> DataFrame:
    """The mix as a sequence: one row (doc_id, source, finish, words) for each
    copy taken, range-sorted by virtual finish time.  The columns of ``beside``,
    which has one row per doc_id, are appended."""
    copies = mixed.select("doc_id", "source", F.inline("copies"))
    return (copies if beside is None else copies.join(beside, "doc_id")).orderBy("finish", "doc_id")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights for the distinct ``source`` values in code-point order, null
    last, that repeat ``cycle``.  The list of sources, not their documents, is
    numbered."""
    named = sources.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    rows = named.rdd.zipWithIndex().map(lambda r: (r[0][0], float(cycle[r[1] % len(cycle)])))
    return sources.sparkSession.createDataFrame(rows, "source string, weight double")
