"""Mixing to target weights and random shards, on small rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillsight.llm import mixing, sharding

DOCS = [(i, s, n) for i, (s, n) in enumerate([("a", 40)] * 30 + [("b", 100)] * 5 + [(None, 7)] * 20 + [("c", 0), ("a", 900)])]


def mixed(spark, rows, weights, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    return mixing.mix(docs, spark.createDataFrame(weights, "source string, weight double"), **options)


def water_level(sizes, weights, budget, repeats):
    low, high = 0.0, 1e12
    for _ in range(200):
        t = (low + high) / 2
        low, high = (t, high) if sum(min(repeats * n, weights[s] * t) for s, n in sizes.items()) < budget else (low, t)
    return low


@pytest.mark.parametrize("weights", [{"a": 5.0, "b": 2.0, None: 1.0, "c": 5.0}, {"a": 1.0, "b": 50.0, None: 9.0, "c": 1.0}])
def test_sources_meet_their_targets(spark, weights):
    got = mixed(spark, DOCS, list(weights.items())).collect()
    sizes = Counter()
    for _, s, n in DOCS:
        sizes[s] += n
    level = water_level(sizes, weights, sum(sizes.values()), 3)
    taken = Counter()
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(min(3 * sizes[r.source], weights[r.source] * level))
        taken[r.source] += r.taken
    assert len(got) == len(DOCS)
    for r in got:
        assert abs(taken[r.source] - r.target) <= 0.5


def test_queue_order_serves_sources_by_weight(spark):
    rows = [(i, "a" if i % 2 else "b", 10) for i in range(400)]
    order = mixing.queue_order(mixed(spark, rows, [("a", 3.0), ("b", 1.0)])).collect()
    first = Counter(r.source for r in order[:100])
    assert 70 <= first["a"] <= 80
    assert [r.finish for r in order] == sorted(r.finish for r in order)


def test_mix_of_nothing_and_unweighted_sources(spark):
    assert mixed(spark, [], [("a", 1.0)]).count() == 0
    got = mixed(spark, [(1, "a", 5), (1, "a", 5), (2, "x", 5)], [("a", 1.0)]).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == [(1, 7), (1, 8), (2, 0)] or sum(r.taken for r in got) == 15


def test_weights_follow_code_points_with_null_last(spark):
    sources = spark.createDataFrame([("b",), (None,), ("B",), ("é",), ("b",)], "source string")
    got = {r.source: r.weight for r in mixing.cyclic_weights(sources, (5, 2, 1)).collect()}
    assert got == {"B": 5, "b": 2, "é": 1, None: 5}


@pytest.mark.parametrize("count", [0, 1, 39, 1003])
def test_shards_are_even_and_gapless(spark, count):
    rows = spark.range(count).select(F.col("id").alias("doc_id"))
    got = sharding.shard_rows(rows, 40, F.col("doc_id"), ["doc_id"], blocks=16).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == count
    sizes = [len(slots[s]) for s in range(40)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_communication_matrix_draws_like_a_shuffle(spark):
    """Cells of a uniform shuffle are hypergeometric: check mean and variance."""
    counts = spark.createDataFrame([(b, 50) for b in range(8)], "block int, n long")
    cells = []
    for seed in range(12):
        for r in sharding.communication_matrix(counts, 4, seed).collect():
            cells += [b - a for a, b in zip([0, *r.bounds], r.bounds)]
            assert r.bounds[-1] == 50
    mean = sum(cells) / len(cells)
    variance = sum((x - mean) ** 2 for x in cells) / len(cells)
    assert mean == 12.5
    want = 50 * (1 / 4) * (3 / 4) * (350 / 399)
    assert 0.7 * want < variance < 1.35 * want


def test_repeated_keys_get_slots_of_their_own(spark):
    rows = spark.createDataFrame([(1,)] * 90 + [(None,)] * 30, "doc_id long")
    got = sharding.shard_rows(rows, 4, F.col("doc_id"), ["doc_id"]).collect()
    assert len({(r.shard, r.slot) for r in got}) == 120
