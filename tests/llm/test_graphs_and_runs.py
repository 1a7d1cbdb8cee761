"""Graph search against brute force; periodic runs against their definition."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import graphs, periodic


def found(spark, rows, k, asked="true", **options):
    df = spark.createDataFrame(rows, "vec_id long, v array<float>")
    index, centres = graphs.build_index(df, k, per_shard=options.pop("per_shard", 25_000))
    got = {}
    for r in graphs.search_index(index, centres, df.filter(asked), k, **options).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    return got


@pytest.mark.parametrize("per_shard", [300, 10_000])
def test_search_finds_nine_tenths_of_the_true_neighbours(spark, per_shard):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(12, 24))[rng.integers(0, 12, 1500)] * 2 + rng.normal(size=(1500, 24))).astype(np.float32)
    points[200:700] = points[200]  # a third are copies
    got = found(spark, [(i, p.tolist()) for i, p in enumerate(points)], 7, "vec_id % 10 = 0", per_shard=per_shard)
    exact, hits = points.astype(np.float64), 0
    assert sorted(got) == list(range(0, 1500, 10))
    for q, ranks in got.items():
        away = np.sqrt(np.square(exact - exact[q]).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), away)) if i != q][:7]
        assert sorted(ranks) == list(range(1, 8))
        assert [v for _, v in sorted(ranks.items())] == sorted(ranks.values(), key=lambda m: (m[1], m[0]))
        assert all(abs(away[i] - score) < 1e-9 and i != q for i, score in ranks.values())
        hits += len({i for i, _ in ranks.values()} & set(best))
        if 200 <= q < 700:
            assert [ranks[r][0] for r in range(1, 8)] == best
    assert hits >= 0.9 * 7 * len(got)


def test_few_and_unusable_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [1.0, 1.0]), (7, []), (8, [1.0, 2.0, 3.0]), (9, [1.0, 0.0])]
    got = found(spark, rows, 3)
    assert got == {1: {1: (9, 0.0), 2: (6, 1.0)}, 9: {1: (1, 0.0), 2: (6, 1.0)}, 6: {1: (1, 1.0), 2: (9, 1.0)}}
    assert found(spark, [], 3) == {}
    assert found(spark, rows[1:5], 3) == {}


def test_probing_few_cells_still_finds_near_copies(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(400, 8)), 2, axis=0) + rng.normal(size=(800, 8)) * 1e-3
    got = found(spark, [(i, p.tolist()) for i, p in enumerate(points)], 1, per_shard=100, probes=2)
    assert np.mean([got[i][1][0] == i ^ 1 for i in range(800)]) > 0.97


def runs_by_definition(words, shortest, rounds):
    n, runs = len(words), []
    for q in range(1, n // rounds + 1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                length = i - start + q
                smaller = any(all(words[start + j] == words[start + j + d] for j in range(length - d)) for d in range(1, q))
                if i > start and length >= max(shortest, rounds * q) and not smaller:
                    runs.append((start, length, q))
                start = i + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_match_their_definition():
    rng = np.random.default_rng(6)
    for _ in range(3000):
        words = rng.integers(0, rng.integers(1, 4), rng.integers(0, 40)).tolist()
        if words and rng.random() < 0.5:
            start, period = int(rng.integers(0, len(words))), int(rng.integers(1, 8))
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        for shortest, rounds in ((1, 2), (6, 3)):
            assert periodic.runs_of(words, shortest, rounds) == runs_by_definition(words, shortest, rounds)


def test_documents_are_collapsed_to_the_first_round(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}é" for i in range(90)]
    texts = {
        1: " ".join(words),
        2: "\n".join(words[:10] + words[10:19] * 3 + words[19:30]),
        3: " \t".join(["a"] * 30 + words[:3] + (["b"] * 25 + ["c"]) * 3),
        4: " ".join(words[:8] * 2 + words[:7]),  # a word short of three rounds
        5: None,
        6: "",
        7: " ".join(words[i] for i in rng.integers(0, 2, 600)),
        8: " ".join(words[:50] * 8),
    }
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(8, texts[8], "y")], "doc_id long, text string, runs string")
    rows = periodic.periodic_runs(df).collect()
    digests = {r.doc_id: r for r in periodic.run_digests(df).collect()}
    assert len(rows) == 9
    for r in rows:
        own = (texts[r.doc_id] or "").split()
        want = runs_by_definition(own, 24, 3)
        assert [tuple(x) for x in r.runs] == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(own) if i not in gone)
        best = max(want, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        d = digests[r.doc_id]
        assert (d.start, d.length, d.period) == (best or (None, None, None))
        assert d.exponent_milli == (best and 1000 * best[1] // best[2])
        assert d.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in want).encode()).hexdigest()
    assert [tuple(x) for x in rows[1].runs] == [(10, 27, 9)]
    assert periodic.run_digests(df.limit(0)).count() == 0


def test_neighbouring_documents_share_no_run(spark):
    df = spark.range(6).select(F.col("id").alias("doc_id"), F.lit("a b c d e f g h i j").alias("text")).coalesce(1)
    assert all(r.n_runs == 0 for r in periodic.run_digests(df).collect())
