"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import discard, stored


IN_ONE_TASK = 1_000_000


def rooted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links (a, b) and the smallest node each is linked with."""
    nodes, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, root = place[: len(a)], place[len(a) :], np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        joined = root.copy()
        np.minimum.at(joined, root[a], low)
        np.minimum.at(joined, root[b], low)
        while (joined != joined[joined]).any():
            joined = joined[joined]
        root = joined[root]
    return nodes, nodes[root]


def _in_one_task(links: DataFrame) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.zeros((2, 0), np.int64)] + [np.stack([x.column("a").to_numpy(), x.column("b").to_numpy()]) for x in batches]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rooted(*np.hstack(parts))], ["node", "root"])

    return links.select("a", "b").coalesce(1).mapInArrow(join, "node long, root long")


def components(links: DataFrame) -> DataFrame:
    """From ``links`` (a, b) to one row (node, root) per node, root being the
    smallest node that it is linked with over any number of steps.

    Each round hangs every node on its smallest neighbour, first among larger
    ones, then among smaller ones, which roughly halves all paths (large star
    and small star).  Smallest neighbours are aggregated before they are
    joined back, so a node with very many links needs no large task.  A graph of
    up to IN_ONE_TASK links is small enough for one task instead."""
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    if stars.count() <= IN_ONE_TASK:
        return _in_one_task(stars)
    state = None
    while True:
        before = stars
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), F.least("at", "low").alias("low"))
        larger = stars.join(least, F.col("b") == F.col("at")).select("a", F.col("low").alias("b"))
        large = larger.filter("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(lowest.withColumnRenamed("a", "at"), F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(hung.unionByName(lowest.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())
        discard(before)
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
