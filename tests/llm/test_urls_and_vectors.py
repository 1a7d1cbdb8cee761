"""URL rules and exact vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm import topk, urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
URLS = {
    "http://a.example.org/es/5": ("a.example.org", "/es/5", "example.org/es/", "block"),
    "https://EXAMPLE.org/en/12?x=/es/": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://x.org": ("x.org", "", None, "allow"),
    "http://x.com/de/a#b": ("x.com", "/de/a", "com/de/", "block"),
    "http://x.com/De/a": ("x.com", "/De/a", None, "allow"),
    "http://adult-x.example.com/en/": ("adult-x.example.com", "/en/", None, "block"),
    "http://adult-x.example.com/fr/": ("adult-x.example.com", "/fr/", "com/fr/", "allow"),
    "http://adulthood.net/": ("adulthood.net", "/", None, "allow"),
    "ftp://h?q://z/org/": ("h", "", None, "allow"),
    "no scheme.org/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_urls_are_judged_by_the_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    rules = urls.rule_table(spark, [urls.site_rule(*r) for r in RULES] + [urls.host_word_rule(w) for w in urls.UNWANTED_HOST_WORDS])
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(URLS.values()))
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_search_matches_all_inner_products(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(900, 12)) * 9).astype(int)
    vectors[100:400] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>")
    for per_shard in (250, 10_000):
        got = {}
        for r in topk.top_k(df, F.col("vec_id") % 20 == 0, 7, per_shard).collect():
            got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
        for q in range(0, 900, 20):
            scores = vectors @ vectors[q]
            want = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:7]
            assert got[q] == {k + 1: (i, -s) for k, (s, i) in enumerate(want)}
    assert topk.top_k(df.limit(0), F.lit(True)).count() == 0
    assert topk.top_k(df.limit(1), F.lit(True)).count() == 0


def test_a_task_holds_one_block_of_queries(spark, monkeypatch):
    gathered = topk._gathered

    def watched(search):
        run = gathered(search)

        def counted(stored, asked):
            assert len(asked) <= 150, "more queries than a shard or a block has"
            return run(stored, asked)

        return counted

    monkeypatch.setattr(topk, "_gathered", watched)
    df = spark.range(900).selectExpr("id as vec_id", "array(id % 31, id % 17, id % 7) as v")
    got = topk.top_k(df, F.col("vec_id") % 3 == 0, 2, per_shard=300, per_block=50).collect()
    rows = [(i % 31, i % 17, i % 7) for i in range(900)]
    for r in got:
        best = sorted((-sum(a * b for a, b in zip(rows[r.query_id], rows[i])), i) for i in range(900) if i != r.query_id)
        assert (-r.score, r.vec_id) == best[r.rank - 1]
    assert len(got) == 600


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, None), (4, [None, 1.0]), (5, [float("inf"), 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", topk.scaled(F.col("e"), 64.0).alias("v"))
    assert {r.vec_id: r.v for r in df.collect()} == {1: [32, -1], 2: None, 3: None, 4: None, 5: None}
