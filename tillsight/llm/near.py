"""Near-duplicate documents by one-permutation MinHash.

One hash of a document's shingles is enough for a whole signature: its range is
cut into bins, and each bin keeps its smallest hash.  An empty bin takes the
value of a filled one, found by a probe sequence of the bin's own, so that short
documents keep the right collision rates.  Documents that agree in a whole band
of bins share a bucket.

A bucket of n documents yields the n - 1 pairs with one centre, not all pairs.
Each pair is confirmed on the full shingle sets.  A bucket that still holds
documents of different components mostly gathers those that quote a common
passage, without being near copies.  Its documents are filed once more, under
their rarest shingles, which near copies share and mere quotes don't.  These
smaller buckets get up to 512 centres in each round.  A centre has met its whole
bucket and leaves it, and a bucket within one component is done with, so the
rounds end when no link can be left.  No pair is tested twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import MIX, bit_table, by_size, in_table, mixed, word_hashes
from tillsight.operators.components import components
from tillsight.session import discard, stored

BANDS, ROWS = 56, 6
BINS = 337  # a prime over BANDS * ROWS, so that a probe with any step visits every bin
# Of 64 signature bits, two sets with similarity 0.8 differ in 6.4 on average and in over 22 once in ten million pairs.
MOST_BITS = 22
# Shingles are counted by this many hash slots, which tells common ones from rare ones at any corpus size.
SLOTS = 1 << 18
PICK_BITS = 26
_PROBE = mixed(np.arange(1, BINS + 1, dtype=np.uint64))
_FIRST, _STEP = (_PROBE % np.uint64(BINS)).astype(np.int64), (_PROBE >> np.uint64(32)).astype(np.int64) % (BINS - 1) + 1


def shingle_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the n-word shingles of each text.  Words
    are lower-cased (A-Z) and parted by ASCII white space.  A text of fewer
    words is one shingle, one without words has none."""
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    hashes = word_hashes([w for line in words for w in line])
    sets, at = [], 0
    for line in words:
        own, at = hashes[at : at + len(line)], at + len(line)
        width = min(n, len(own))
        joined = np.full(max(0, len(own) - width + 1) if len(own) else 0, width, np.uint64)
        for i in range(width):
            joined = mixed(joined * MIX + own[i : len(own) - width + i + 1])
        sets.append(np.unique(joined))
    return sets


def prints(sets: list[np.ndarray]) -> list[int]:
    """A hash of each whole set."""
    return [int(mixed(np.add.reduce(mixed(s), keepdims=True) + np.uint64(len(s)))[0].view(np.int64)) for s in sets]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each set, which must not be empty."""
    found = np.full((len(sets), BINS), -1, np.int64)
    for row, s in zip(found, sets):
        bins = (s >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
        new = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
        row[bins[new].astype(np.int64)] = (s[new] & np.uint64((1 << 62) - 1)).astype(np.int64)
    filled = found.copy()
    row, column = np.nonzero(found < 0)
    probe = _FIRST[column]
    while len(row):
        value = found[row, probe]
        filled[row, column] = value
        empty = value < 0
        row, column = row[empty], column[empty]
        probe = (probe[empty] + _STEP[column]) % BINS
    return filled


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, print (a hash of the whole set; null if empty),
    bands (a bucket key each) and bits (one of each of 64 bins)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mixed(np.arange(BANDS, dtype=np.uint64) + np.uint64(7))
        for part in by_size(batches, "text", 2_000_000):
            sets = shingle_sets(part.column("text").to_pylist(), n)
            full = [s for s in sets if len(s)]
            values = signatures(full).astype(np.uint64)
            keys = np.repeat(salt[None, :], len(full), axis=0)
            for i in range(ROWS):
                keys = mixed(keys * MIX + values[:, i : BANDS * ROWS : ROWS])
            one = (mixed(values[:, :64] + np.arange(64, dtype=np.uint64)) & np.uint64(1)) << np.arange(64, dtype=np.uint64)
            bits, keys = one.sum(axis=1, dtype=np.uint64).view(np.int64).tolist(), list(keys.view(np.int64))
            there = [len(s) > 0 for s in sets]
            spread = lambda values: [next(v) if x else None for v in [iter(values)] for x in there]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(spread(prints(full)), pa.int64()),
                 pa.array(spread(bits), pa.int64()), pa.array(spread(keys), pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print", "bits", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, print long, bits long, bands array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """print and shingles of the ``wanted`` documents (doc_id) and of few others,
    which a table of hashed ids of fixed size lets through.  No text travels."""
    shared = docs.sparkSession.sparkContext.broadcast(bit_table(wanted.select(F.xxhash64("doc_id")), PICK_BITS))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = batch.filter(pa.array(in_table(shared.value, batch.column("picked").to_numpy().view(np.uint64))))
            for part in by_size([picked], "text", 2_000_000):
                sets = shingle_sets(part.column("text").to_pylist(), n)
                yield pa.RecordBatch.from_arrays([pa.array(prints(sets), pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["print", "shingles"])

    return docs.select("text", F.xxhash64("doc_id").alias("picked")).mapInArrow(shingle, "print long, shingles array<long>").filter(F.size("shingles") > 0)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share ``percent`` of their union."""
    one = sets.select(F.col("print").alias("a"), F.col("shingles").alias("_one"))
    other = sets.select(F.col("print").alias("b"), F.col("shingles").alias("_other"))
    both = F.size(F.array_intersect("_one", "_other"))
    near = pairs.join(one, "a").join(other, "b").filter(100 * both >= percent * (F.size("_one") + F.size("_other") - both))
    return near.drop("_one", "_other")


def crowded_buckets(marked: DataFrame) -> DataFrame:
    """band and print of every bucket that holds different sets.  Band keys
    travel as packed arrays, each bucket's to one part."""
    parts = 2 * int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entry = np.dtype([("band", "<u8"), ("print", "<i8")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands").flatten().to_numpy().view(np.uint64)
            found = np.zeros(len(bands), entry)
            found["band"], found["print"] = bands, np.repeat(batch.column("print").to_numpy(), len(bands) // max(1, batch.num_rows))
            found = np.unique(found)
            part = found["band"] % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            groups = [g for g in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(g)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part[g[0]]) for g in groups], pa.int32()), pa.array([found[g].tobytes() for g in groups], pa.binary())], ["part", "data"]
            )

    def crowded(frame: pd.DataFrame) -> pd.DataFrame:
        found = np.unique(np.frombuffer(b"".join(frame["data"]), entry))
        same = np.diff(found["band"]) == 0
        found = found[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        return pd.DataFrame({"band": found["band"].view(np.int64), "print": found["print"]})

    filed = marked.filter("print is not null").select("print", "bands").mapInArrow(pack, "part int, data binary")
    return filed.groupBy("part").applyInPandas(crowded, "band long, print long")


def slot_counts(sets: DataFrame, pick) -> np.ndarray:
    """How many shingles of the picked ``sets`` fall into each of ``SLOTS`` hash slots."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS, np.int64)
        for batch in pick(batches):
            found += np.bincount(batch.column("shingles").flatten().to_numpy() & (SLOTS - 1), minlength=SLOTS)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(found[filled])], ["slot", "n"])

    total = sets.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.float32)
    counts[total["slot"].to_numpy()] = total["n"].to_numpy()
    return counts


def by_rare_shingles(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """File the documents of buckets with several components under their rarest
    shingles, as ``band``.

    Take two sets that share ``percent`` of their union, and the rarest shingle
    that they share.  All other shared ones come after it, so it stands among
    the first of both.  ``place`` tells how many shingles stand before it."""
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    left = stored(placed.join(several, "band", "left_semi").groupBy("print").agg(*[F.first(c).alias(c) for c in ("bits", "size", "root")]))
    shared = sets.sparkSession.sparkContext.broadcast(bit_table(left.select(F.xxhash64("print")), PICK_BITS))
    hashed = sets.select("print", "shingles", F.xxhash64("print").alias("picked"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_table(shared.value, batch.column("picked").to_numpy().view(np.uint64))))

    counts = slot_counts(hashed, pick)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pick(batches):
            bands, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for shingles in batch.column("shingles"):
                s = shingles.values.to_numpy()
                reach = len(s) + 1 + -percent * len(s) // 100
                bands.append(s[np.lexsort((s, counts[s & (SLOTS - 1)]))[:reach]])
                places.append(np.arange(reach))
            row = np.repeat(np.arange(batch.num_rows), [len(b) for b in bands[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(bands)), batch.column("print").take(pa.array(row)), pa.array(np.concatenate(places))], ["band", "print", "place"])

    return hashed.mapInArrow(file, "band long, print long, place long").join(left, "print").select("band", "print", "bits", "size", "root", "place")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) per row of ``docs``
    (doc_id, text).

    Documents are linked if their sets of n-word shingles share ``percent`` of
    their union; component_id is the smallest doc_id that can be reached over
    links, and kept tells whether it is the document's own.  A text without
    words is linked with nothing.  Rows that repeat a doc_id are linked by
    their texts like any others."""
    marked = stored(sketches(docs, n))
    # Equal sets are one node, however many documents have them.
    nodes = marked.filter("print is not null").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"), F.first("n_shingles").alias("size")
    )
    buckets = stored(crowded_buckets(marked))
    wanted = stored(nodes.join(buckets.select("print").distinct(), "print"))
    sets = stored(full_sets(docs, wanted, n).dropDuplicates(["print"]))

    # The band keys are done with.
    banded, marked = marked, stored(marked.select("doc_id", "n_shingles", "print"))
    discard(banded)
    placed = buckets.join(wanted.select("print", "bits", "size"), "print").withColumns({"root": F.col("print"), "place": F.lit(0).cast("long")})
    joined, tested, turn = None, None, 0
    while True:
        slot = F.pmod(F.xxhash64("print", F.lit(turn)), F.lit(min(8**turn, 256)))
        # A large component has a low root, its least print.  Those with the highest root come first, so that a few
        # outsiders meet the large component, not the other way round.
        entry = F.struct("root", "print", "bits", "size", "place")
        # In each pair the smaller set leads.  So a bucket is also done with once all that can lead have been centres.
        leads = (100 + percent) * (F.col("size") - F.col("place")) >= 2 * percent * F.col("size")
        centres = placed.groupBy("band", slot.alias("slot")).agg(
            F.array(F.max(entry), F.max(F.when(leads, entry))).alias("centres"), F.min("root").alias("low"), F.max("root").alias("high")
        )
        chosen = centres.groupBy("band").agg(
            F.flatten(F.collect_list("centres")).alias("centres"), F.bool_or(F.col("centres")[1].isNotNull()).alias("led"), F.min("low").alias("low"), F.max("high").alias("high")
        )
        chosen = stored(chosen.filter("led and low < high").select("band", F.array_distinct(F.array_compact("centres")).alias("centres")))
        if chosen.isEmpty():
            break
        before, placed = placed, placed.join(chosen, "band")

        def may_link(centre: Column) -> Column:
            alike = F.bit_count(F.col("bits").bitwiseXOR(centre["bits"])) <= MOST_BITS
            most = F.least(F.col("size") - F.col("place"), centre["size"] - centre["place"])  # shingles in common
            return (F.col("root") != centre["root"]) & alike & ((100 + percent) * most >= percent * (F.col("size") + centre["size"]))

        pairs = placed.select("print", "root", F.explode(F.filter("centres", may_link)).alias("centre")).select(
            F.least("print", "centre.print").alias("a"), F.greatest("print", "centre.print").alias("b"),
            F.least("root", "centre.root").alias("x"), F.greatest("root", "centre.root").alias("y"),
        )
        new = stored(pairs.distinct() if tested is None else pairs.distinct().join(tested, ["a", "b"], "left_anti"))
        tested = new.select("a", "b") if tested is None else tested.unionByName(new.select("a", "b"))
        linked = new if new.isEmpty() else stored(confirmed(new, sets, percent).select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        placed = placed.filter(~F.exists("centres", lambda c: c["print"] == F.col("print"))).drop("centres")
        moved = None
        if not linked.isEmpty():
            joined = linked if joined is None else joined.unionByName(linked)
            moved = stored(components(linked).withColumnRenamed("root", "to"))
            placed = placed.join(moved, F.col("root") == F.col("node"), "left").select("band", "print", "bits", "size", F.coalesce("to", "root").alias("root"), "place")
        if turn == 0:
            placed = by_rare_shingles(placed, sets, percent)
        placed = stored(placed)
        discard(before, chosen, moved, *([buckets, wanted] if turn == 0 else []))
        turn += 1

    lowest = marked.filter("print is not null").groupBy("print").agg(F.min("doc_id").alias("least"))
    if joined is None:
        named = lowest.select(F.col("print").alias("_print"), F.col("least").alias("component_id"))
    else:
        rooted = lowest.join(components(joined), F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("root", "print").alias("root"))
        least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
        named = rooted.select(F.col("print").alias("_print"), "root").join(least, "root").drop("root")
    component = F.coalesce("component_id", "doc_id")
    return marked.join(named, F.col("print") == F.col("_print"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
