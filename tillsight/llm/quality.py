"""A quality classifier that learns from a document's text and from its site.

The text gives evidence: the log-odds of a logistic regression on a document's
make-up.  The site gives a prior: documents of one host, and of one path on it,
tend to be alike.  A site with many documents speaks for itself, a sparse one is
drawn to the level above it: path to host, host to all documents.  How strongly
is itself estimated from how much the groups of a level differ.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rules import shares, text_counts
from tillsight.session import settled


def make_up() -> Column:
    """From the counts of a text what the regression looks at: shares of capitals, digits, other signs,
    repeated words and rare words, and the length."""
    words = F.greatest(F.lit(1), F.col("n_words"))
    classes = shares(F.col("classes"))
    return F.array(
        classes[1], classes[2], classes[4],
        F.col("n_repeat_words") / words, F.col("n_symbols") / words,
        F.element_at("common", -1) / words, F.log1p("n_words") / 10,
    )


def log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def strength(groups: DataFrame, mean: float) -> float:
    """How many documents the level above is worth, by the method of moments:
    the spread of the group means beyond what chance gives.  One row reaches
    the driver."""
    row = groups.filter("n >= 2").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.lit(mean), 2)).alias("spread")
    ).first()
    if not row["n"] or not 0 < mean < 1:
        return 1.0
    chance = mean * (1 - mean)
    between = (row["spread"] - row["groups"] * chance) / row["n"]
    return min(1e4, max(1.0, chance / between - 1)) if between > 0 else 1e4


def score_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", least: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and the site columns): doc_id,
    evidence (log-odds from the text alone), host_quality and path_quality
    (share of good documents there, without this one), quality (probability)
    and kept (``quality`` of at least ``least``).

    ``labels`` has doc_id and quality, 0 or 1; null labels are ignored and of
    repeated ones the lower counts.  Labelled documents count in their site as
    labelled, others by their evidence.  Null hosts and paths are sites like
    others.  Without labels of both kinds there is no evidence, and every
    document has the quality of its site: the share of good labels, or 0.5."""
    named = docs.select("doc_id", "text", F.col(host).cast("string").alias("_host"), F.col(path).cast("string").alias("_path"))
    known = labels.filter("quality is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").cast("double").alias("_label"))
    counts = text_counts(named, "_host", "_path").withColumn("_features", array_to_vector(make_up()))
    rows = settled(counts.join(known, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "_host", "_path", "_label", "_features"))

    labelled = rows.filter("_label is not null")
    kinds = labelled.agg(F.avg("_label").alias("mean"), F.min("_label").alias("low"), F.max("_label").alias("high")).first()
    prior = 0.5 if kinds["mean"] is None else kinds["mean"]
    if kinds["low"] != kinds["high"]:
        model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_p", regParam=1e-4, maxIter=50).fit(labelled)
        odds = log_odds(vector_to_array("_p")[1]) - log_odds(F.lit(prior))
        rows = model.transform(rows).withColumn("evidence", odds)
    else:
        rows = rows.withColumn("evidence", F.lit(0.0))
    text_only = 1 / (1 + F.exp(-F.col("evidence") - log_odds(F.lit(prior))))
    rows = settled(rows.select("doc_id", "_host", "_path", "evidence", F.coalesce("_label", text_only).alias("_good")))

    tally = [F.count(F.lit(1)).alias("n"), F.sum("_good").alias("good")]
    paths = settled(rows.groupBy("_host", "_path").agg(*tally))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = total["good"] / total["n"] if total["n"] else 0.5
    of_host, of_path = strength(hosts, mean), strength(paths, mean)

    above = hosts.select(F.col("_host").alias("_h"), F.col("n").alias("_host_n"), F.col("good").alias("_host_good"))
    site = paths.join(above, F.col("_host").eqNullSafe(F.col("_h"))).select(
        F.col("_host").alias("_h"), F.col("_path").alias("_q"), "_host_n", "_host_good", F.col("n").alias("_path_n"), F.col("good").alias("_path_good")
    )
    shrunk = lambda level, up, weight: (F.col(f"_{level}_good") - F.col("_good") + weight * up) / (F.col(f"_{level}_n") - 1 + weight)
    scored = (
        rows.join(site, F.col("_host").eqNullSafe(F.col("_h")) & F.col("_path").eqNullSafe(F.col("_q")))
        .withColumn("host_quality", shrunk("host", F.lit(mean), of_host))
        .withColumn("path_quality", shrunk("path", F.col("host_quality"), of_path))
        .withColumn("quality", 1 / (1 + F.exp(-F.col("evidence") - log_odds(F.col("path_quality")))))
    )
    return scored.select("doc_id", "evidence", "host_quality", "path_quality", "quality", (F.col("quality") >= least).alias("kept"))
