"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt to shards by nearness and each shard gets a graph of its own.
The nodes of a shard are numbered at random and a layer holds the first ones, each
layer a sixteenth of the one below, so that a layer is nothing but an array with
one row of neighbours per node.  A search finds its way from the top layer down
and keeps the best nodes met at the bottom.  Each query asks the shards whose
centres are nearest to it, or all of them, and what they find is merged.

Equal vectors are one node, which names the smallest ids that have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.session import settled

WIDTH = 32  # neighbours of a node in a layer
CHOSEN = 16  # of these, how many a new node picks itself
LAYER = 16  # each layer is so many times larger than the one above
BATCH = 512


class Graph:
    """``layers[0]`` is the bottom; its rows are the nodes' neighbours, -1 for none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.scale = (np.abs(vectors).max() if vectors.size else 0.0) or 1.0
        self.points = (vectors / self.scale).astype(np.float32)
        self.sizes = np.square(self.points).sum(axis=1)
        if layers is not None:
            self.layers = layers
            return
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LAYER:
            sizes.append(-(-sizes[-1] // LAYER))
        self.layers = []
        for size in sizes[::-1]:
            links = np.full((size, WIDTH), -1, np.int32)
            start = 0
            if self.layers:
                start = len(self.layers[0])
                links[:start] = self.layers[0]
            while start < size:
                # A batch is searched for in the graph before it, so the first ones are small.
                end = min(size, start + min(BATCH, max(16, start // 4)))
                self._insert(links, start, end)
                start = end
            self.layers.insert(0, links)

    def _squared(self, asked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances of each query to its own row of nodes."""
        along = np.matmul(self.points[nodes], asked[:, :, None])[:, :, 0]
        return np.square(asked).sum(axis=1)[:, None] + self.sizes[nodes] - 2 * along

    def _insert(self, links: np.ndarray, start: int, end: int) -> None:
        new = np.arange(start, end)
        away = self._squared(self.points[new], np.broadcast_to(new, (len(new), len(new))))
        np.fill_diagonal(away, np.inf)
        few = min(CHOSEN, len(new))
        near = np.argpartition(away, few - 1, axis=1)[:, :few]
        nodes, away = new[near], np.take_along_axis(away, near, 1)
        nodes = np.where(np.isfinite(away), nodes, -1)
        if start:
            met, far = self._walk(links, self.points[new], self.enter(self.points[new], self.layers, start), 3 * CHOSEN)
            nodes, away = np.hstack([met, nodes]), np.hstack([far, away])
        picked, far = self._spread(nodes, away, CHOSEN)
        links[new, : picked.shape[1]] = picked
        # Link back.  A node whose row is full keeps a varied choice of old and new neighbours.
        row, column = np.nonzero(picked >= 0)
        target, source, far = picked[row, column], new[row], far[row, column]
        order = np.lexsort((far, target))
        target, source = target[order], source[order]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        own, most = target[first], min(WIDTH, int(place.max(initial=0)) + 1)
        back = np.full((len(own), most), -1, np.int64)
        fits = place < most
        back[np.searchsorted(own, target[fits]), place[fits]] = source[fits]
        for at in range(0, len(own), 2048):
            base, both = own[at : at + 2048], np.hstack([links[own[at : at + 2048]], back[at : at + 2048]])
            free = (both >= 0).sum(axis=1) <= WIDTH
            packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)[:, :WIDTH]
            links[base[free]] = packed[free]
            full = both[~free]
            if len(full):
                away = np.where(full >= 0, self._squared(self.points[base[~free]], full), np.inf)
                links[base[~free]] = self._spread(full, away, WIDTH)[0]

    def _spread(self, nodes: np.ndarray, away: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each row's nodes up to ``most`` that lie in different directions:
        the nearest first, and none that is nearer to a chosen one than to the
        row's own point.  Places left over go to the nearest others."""
        order = np.argsort(away, axis=1, kind="stable")
        nodes, away = np.take_along_axis(nodes, order, 1), np.take_along_axis(away, order, 1)
        points, size = self.points[nodes], self.sizes[nodes]
        between = size[:, :, None] + size[:, None] - 2 * points @ points.transpose(0, 2, 1)
        there = nodes >= 0
        chosen = np.zeros(nodes.shape, bool)
        for i in range(nodes.shape[1]):
            chosen[:, i] = there[:, i] & ~(chosen & (between[:, i] < away[:, i, None])).any(axis=1)
        first = np.argsort(np.where(chosen, 0, np.where(there, 1, 2)), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(nodes, first, 1), np.take_along_axis(away, first, 1)

    def enter(self, asked: np.ndarray, upper: list[np.ndarray], present: int) -> np.ndarray:
        """Where to start in the layer under ``upper``, which holds ``present`` nodes so far."""
        top = np.arange(len(upper[-1]) if upper else min(present, 4 * LAYER))
        start = np.argsort(self._squared(asked, np.broadcast_to(top, (len(asked), len(top)))), axis=1)[:, :4]
        for links in upper[-2::-1]:
            start = self._walk(links, asked, start, 8)[0][:, :4]
        return start

    def _walk(self, links: np.ndarray, asked: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes found for each query and their squared
        distances, going on from the best ones not yet left."""
        count = len(asked)
        met = np.zeros((count, len(links)), bool)
        nodes, away = np.full((count, width), -1, np.int64), np.full((count, width), np.inf, np.float32)
        left = np.ones((count, width), bool)
        k = min(width, start.shape[1])
        nodes[:, :k], left[:, :k] = start[:, :k], start[:, :k] < 0
        away[:, :k] = np.where(start[:, :k] >= 0, self._squared(asked, start[:, :k]), np.inf)
        row, column = np.nonzero(nodes[:, :k] >= 0)
        met[row, nodes[row, column]] = True
        active = np.arange(count)
        while len(active):
            own = np.argsort(np.where(left[active], np.inf, away[active]), axis=1, kind="stable")[:, :4]
            going = ~np.take_along_axis(left[active], own, 1)
            left[active[:, None], own] = True
            ahead = np.where(going[:, :, None], links[nodes[active[:, None], own]], -1).reshape(len(active), -1)
            ahead.sort(axis=1)
            fresh = (ahead >= 0) & (np.diff(ahead, axis=1, prepend=-1) != 0) & ~met[active[:, None], ahead]
            row, column = np.nonzero(fresh)
            met[active[row], ahead[row, column]] = True
            most = int(fresh.sum(axis=1).max(initial=0))
            if most:
                ahead = np.take_along_axis(np.where(fresh, ahead, -1), np.argsort(~fresh, axis=1, kind="stable")[:, :most], 1)
                far = np.where(ahead >= 0, self._squared(asked[active], ahead), np.inf)
                nodes_, away_ = np.hstack([nodes[active], ahead]), np.hstack([away[active], far])
                best = np.argsort(away_, axis=1, kind="stable")[:, :width]
                nodes[active], away[active] = np.take_along_axis(nodes_, best, 1), np.take_along_axis(away_, best, 1)
                left[active] = np.take_along_axis(np.hstack([left[active], ahead < 0]), best, 1)
            active = active[~left[active].all(axis=1)]
        return nodes, away

    def search(self, asked: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` nodes near each query, -1 for none."""
        asked = (asked / self.scale).astype(np.float32)
        return self._walk(self.layers[0], asked, self.enter(asked, self.layers[1:], len(self.points)), width)[0]



def usable(vector: Column) -> Column:
    """Whether a vector is there, has only finite components and isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def centres_of(nodes: DataFrame, cells: int, sample: int, rounds: int = 8) -> np.ndarray:
    """Up to ``cells`` centres by k-means on ``sample`` vectors, drawn by hash;
    those of another length than most are left out."""
    drawn = nodes.select("v").orderBy(F.xxhash64("v")).limit(sample).toArrow().column("v").to_pylist()
    lengths = np.array([len(v) for v in drawn])
    if not len(drawn):
        return np.zeros((0, 0))
    points = np.array([v for v in drawn if len(v) == np.bincount(lengths).argmax()], np.float64)
    centres = points[:cells]
    for _ in range(rounds if cells > 1 else 0):
        own = nearest_centres(points, centres, 1)[:, 0]
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], axis=1)
        count = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray, most: int) -> np.ndarray:
    away = np.square(centres).sum(axis=1) - 2 * points @ centres.T
    return np.argsort(away, axis=1, kind="stable")[:, :most]


def placed(vectors: DataFrame, centres: np.ndarray, most: int) -> DataFrame:
    """Append ``cells``, the ``most`` centres nearest to ``v``.  Vectors of
    another length have a cell of their own, minus their length."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            listed = batch.column("v")
            length = np.diff(listed.offsets.to_numpy())
            cells = [[-int(n)] for n in length]
            fits = np.flatnonzero(length == centres.shape[1])
            if len(fits):
                points = listed.take(pa.array(fits)).flatten().to_numpy().reshape(len(fits), -1)
                for i, own in zip(fits.tolist(), nearest_centres(points, centres, most).tolist()):
                    cells[i] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    schema = T.StructType([*vectors.schema, T.StructField("cells", T.ArrayType(T.IntegerType()))])
    return vectors.mapInArrow(place, schema)


_INDEX = "cell int, part int, length int, vectors binary, ids binary, layers array<binary>"


def build_index(vectors: DataFrame, k: int = 10, per_shard: int = 25_000, sample: int = 20_000) -> tuple[DataFrame, np.ndarray]:
    """Index all usable vectors of ``vectors`` (vec_id, v) for searches of up to
    ``k`` neighbours: a table with one row per shard, stored in the shared
    folder, and the centres of its cells.

    The centres are fitted on ``sample`` vectors and there are at most a tenth as
    many; a cell of more than ``per_shard`` vectors is dealt out to several
    shards."""
    rows = vectors.filter(usable(F.col("v"))).select("vec_id", F.col("v").cast("array<double>").alias("v"))
    # No result names more than k + 1 rows with one vector, so a vector with very many copies stays small.
    first = Window.partitionBy("v").orderBy("vec_id")
    few = rows.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k + 1)
    nodes = settled(few.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    cells = min(max(1, -(-nodes.count() // per_shard)), max(1, sample // 10))
    centres = centres_of(nodes, cells, sample)
    dealt = settled(placed(nodes, centres, 1).select("v", "ids", F.col("cells")[0].alias("cell")))
    parts = dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / per_shard).cast("int").alias("parts"))
    dealt = dealt.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("v"), "parts").cast("int"))

    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sample(frac=1, random_state=0)
        points = np.stack(frame["v"].to_numpy())
        ids = np.full((len(frame), k + 1), np.iinfo(np.int64).max)
        for row, own in zip(ids, frame["ids"]):
            row[: len(own)] = own
        layers = [layer.tobytes() for layer in Graph(points).layers]
        return pd.DataFrame([(*key, points.shape[1], points.tobytes(), ids.tobytes(), layers)], columns=["cell", "part", "length", "vectors", "ids", "layers"])

    return settled(dealt.select("cell", "part", "v", "ids").groupBy("cell", "part").applyInPandas(build, _INDEX)), centres


def search_index(index: DataFrame, centres: np.ndarray, queries: DataFrame, k: int = 10, probes: int | None = None, width: int = 200) -> DataFrame:
    """The up to ``k`` nearest rows found for each row of ``queries`` (vec_id,
    v) among all other ids: query_id, rank from 1, vec_id and score, the
    Euclidean distance.  Ties go to the smaller vec_id.

    A query searches every shard and keeps the ``width`` best nodes in each.
    With ``probes`` it only searches its nearest cells, which is much cheaper in
    a large index but finds less unless the vectors form clear clusters.
    Unusable vectors have no result; vectors of different lengths don't meet."""
    rows = queries.filter(usable(F.col("v"))).select("vec_id", F.col("v").cast("array<double>").alias("v"))
    asked = settled(rows.select("v").distinct().withColumn("asked", F.monotonically_increasing_id()))
    # One short row per shard.
    shards = F.broadcast(index.select(F.col("cell").alias("at"), F.col("part").alias("shard"), F.col("length").alias("_length")))
    if probes is None:
        sent = asked.join(shards, F.size("v") == F.col("_length"))
    else:
        sent = placed(asked, centres, probes).select("asked", "v", F.explode("cells").alias("at")).join(shards, "at")

    def search(stored: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
        if len(stored) and len(sent):
            shard = stored.iloc[0]
            points = np.frombuffer(shard["vectors"]).reshape(-1, shard["length"])
            ids = np.frombuffer(shard["ids"], np.int64).reshape(len(points), -1)
            graph = Graph(points, [np.frombuffer(x, np.int32).reshape(-1, WIDTH) for x in shard["layers"]])
            for at in range(0, len(sent), BATCH):
                part = sent.iloc[at : at + BATCH]
                own = np.stack(part["v"].to_numpy())
                nodes = graph.search(own, max(width, k + 1))
                away = np.where(nodes >= 0, np.sqrt(np.square(points[nodes] - own[:, None]).sum(axis=2)), np.inf)
                best = np.lexsort((ids[nodes, 0], away), axis=1)[:, : k + 1]
                nodes, away = np.take_along_axis(nodes, best, 1), np.take_along_axis(away, best, 1)
                named = ids[nodes].reshape(len(part), -1)
                away = np.where(named == np.iinfo(np.int64).max, np.inf, np.repeat(away, ids.shape[1], axis=1))
                best = np.lexsort((named, away), axis=1)[:, : k + 1]
                named, away = np.take_along_axis(named, best, 1), np.take_along_axis(away, best, 1)
                row, column = np.nonzero(np.isfinite(away))
                found[0].append(np.stack([part["asked"].to_numpy()[row], named[row, column]], axis=1))
                found[1].append(away[row, column])
        pairs = np.concatenate(found[0])
        return pd.DataFrame({"asked": pairs[:, 0], "vec_id": pairs[:, 1], "score": np.concatenate(found[1])})

    met = index.groupBy("cell", "part").cogroup(sent.select("asked", "v", "at", "shard").groupBy("at", "shard")).applyInPandas(search, "asked long, vec_id long, score double")
    matches = met.groupBy("asked").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k + 1).alias("matches"))
    # Very many queries may have one vector: they are spread over the copies of its answer.
    copies = asked.join(matches, "asked").select("v", "matches", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("copy"))
    answered = rows.withColumn("copy", F.pmod(F.xxhash64("vec_id"), F.lit(16)).cast("int")).join(copies, ["v", "copy"])
    others = F.slice(F.filter("matches", lambda m: m["vec_id"] != F.col("query_id")), 1, k)
    ranked = answered.withColumnRenamed("vec_id", "query_id").select("query_id", F.posexplode(others).alias("rank", "m"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "m.vec_id", "m.score")
