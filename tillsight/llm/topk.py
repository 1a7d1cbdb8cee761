"""Exact search for the highest inner products with a ball tree per shard.

No vector in a ball with centre c and radius r has a higher inner product with q
than q.c + |q| r.  A search takes the balls in the order of this bound and stops
at the first that can't beat the k-th score found so far.  Every query first
searches one shard; the k-th score it finds there goes along to all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import settled

LEAF = 128


class BallTree:
    """A ball tree over integer vectors, sorted so that a node is a range."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple[int, int, int]] = []  # start, end, first child or -1; the second child follows the first
        centres, radii = [], []
        todo = [(0, len(ids))]
        self.nodes.append((0, len(ids), -1))
        at = 0
        while at < len(self.nodes):
            start, end, _ = self.nodes[at]
            part = self.vectors[start:end]
            centre = part.mean(axis=0)
            away = np.sqrt(((part - centre) ** 2).sum(axis=1))
            centres.append(centre)
            radii.append(away.max())
            if end - start > LEAF:
                far = part[away.argmax()]
                other = part[((part - far) ** 2).sum(axis=1).argmax()]
                # A stable order keeps equal vectors in the order of their ids.
                split = np.argsort(part @ (other - far), kind="stable")
                self.ids[start:end], self.vectors[start:end] = self.ids[start:end][split], part[split]
                middle = (start + end) // 2
                self.nodes[at] = (start, end, len(self.nodes))
                self.nodes += [(start, middle, -1), (middle, end, -1)]
            at += 1
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.least = np.array([self.ids[s:e].min() for s, e, _ in self.nodes])

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """The up to k best (score, -id) that reach ``floor``, without the id ``own``."""
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floor or len(best) == k and (-bound, -self.least[node]) < best[0]:
                if -bound < floor or -bound < best[0][0]:
                    break
                continue
            start, end, child = self.nodes[node]
            if child >= 0:
                heapq.heappush(queue, (-bounds[child], child))
                heapq.heappush(queue, (-bounds[child + 1], child + 1))
                continue
            scores = self.vectors[start:end] @ query
            least = max(floor, best[0][0]) if len(best) == k else floor
            for i in np.flatnonzero(scores >= least):
                found = (int(scores[i]), -int(self.ids[start + i]))
                if -found[1] == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, per_shard: int = 50_000, per_block: int = 50_000) -> DataFrame:
    """For each query row its k highest inner products with all other rows:
    query_id, rank from 1, vec_id, score.  Ties go to the smaller vec_id.

    ``vectors`` has the columns vec_id and v, an array of whole numbers of one
    length.  Rows whose v is null or of another length than most can't be
    compared and must be left out before.  A repeated vec_id counts as one row
    per occurrence, and none of them is a match of its own id.  Shards hold
    about ``per_shard`` vectors; queries travel to the other shards in blocks of
    about ``per_block``, and a task holds one shard and one block."""
    rows = settled(vectors.select("vec_id", "v"))
    shards = max(1, -(-rows.count() // per_shard))
    placed = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = rows.filter(is_query).select(F.col("vec_id").alias("own"), F.col("v").alias("q"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("home"))
    found = "query_id long, vec_id long, score long"

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(stored) or not len(asked):
            return
        tree = BallTree(stored["vec_id"].to_numpy(np.int64), np.stack(stored["v"].to_numpy()).astype(np.float64))
        for at in range(0, len(asked), 512):
            part = asked.iloc[at : at + 512]
            matrix = np.stack(part["q"].to_numpy()).astype(np.float64)
            # The slack covers rounding; scores are whole numbers.
            bounds = np.floor(matrix @ tree.centres.T + np.sqrt((matrix**2).sum(axis=1))[:, None] * tree.radii + 1e-3)
            out = []
            for i, (own, floor) in enumerate(zip(part["own"], part["floor"])):
                out += [(own, -j, s) for s, j in tree.search(own, matrix[i], bounds[i], k, floor)]
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    def ask(asked: DataFrame, blocks: int) -> DataFrame:
        """Search the shards that ``asked`` names; each is sent once per block."""
        dealt = asked.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "own"), F.lit(blocks)).cast("int"))
        stored = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return stored.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block")).applyInPandas(_gathered(search), found)

    # A shard has no more queries of its own than vectors.
    first = settled(ask(queries.select("own", "q", F.col("home").alias("shard"), F.lit(float("-inf")).alias("floor")), 1))
    if shards > 1:
        kth = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
        others = (
            queries.join(kth, F.col("own") == F.col("query_id"), "left")
            .withColumn("floor", F.when(F.col("n") >= k, F.col("least").cast("double")).otherwise(F.lit(float("-inf"))))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .filter("shard <> home")
            .select("own", "q", "shard", "floor")
        )
        first = first.unionByName(ask(others, max(1, -(-queries.count() // per_block))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _gathered(search):
    """``search`` as a function that returns one frame."""

    def run(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        frames = list(search(stored, asked))
        return pd.concat(frames) if frames else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    return run


def scaled(vector: Column, factor: float) -> Column:
    """Each component times ``factor``, rounded down; null for a vector that is
    null or holds a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))
