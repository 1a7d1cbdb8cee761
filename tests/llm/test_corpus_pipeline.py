"""The whole pipeline on a small corpus."""

import os
from collections import Counter

import corpus_pipeline


def test_stages_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    named = corpus_pipeline.known_language(spark, docs, folder).cache()
    assert 0.9 * docs.count() < named.count() <= docs.filter("text rlike '[a-zA-Z]'").count()
    single = corpus_pipeline.one_of_each_group(spark, named, folder).cache()
    assert single.count() == single.select("doc_id").distinct().count() < named.count()
    cut = corpus_pipeline.without_repeats(spark, single, folder).cache()
    assert cut.selectExpr("sum(n_chars)").first()[0] < single.selectExpr("sum(n_chars)").first()[0]
    mixed = corpus_pipeline.mixed_sources(spark, cut, folder).cache()
    assert mixed.columns == list(corpus_pipeline.COLUMNS)
    assert mixed.groupBy("doc_id").count().selectExpr("max(count)").first()[0] in (1, 2, 3)
    ids = corpus_pipeline.token_ids(spark, mixed, folder)
    assert ids.count() == mixed.count() and ids.filter("n_tokens = 0").count() == 0


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def corpus(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_missing_and_repeated_doc_ids_lose_no_text(spark):
    """Invented texts: under no doc_id, under one doc_id and under their own."""
    texts = [" ".join(f"w{n}x{i}" for i in range(40)) for n in range(30)]
    ids = [None] * 10 + [7] * 10 + list(range(100, 110))
    copies = [(7, texts[25] + " end", "web"), (None, texts[26] + " end", "web"), (None, texts[0], "web")]
    docs = corpus(spark, [(i, t, "web") for i, t in zip(ids, texts)] + copies)
    single = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    want = [(i, t) for i, t in zip(ids, texts) if t != texts[25]] + [(7, texts[25] + " end")]
    assert Counter((r.doc_id, r.text) for r in single) == Counter(want)

    passage = " ".join(f"p{i}" for i in range(60))
    opened = corpus(spark, [(i, f"{passage} {t}", "web") for i, t in zip(ids[:20], texts)])
    cut = corpus_pipeline.without_repeats(spark, opened, "").collect()
    assert Counter(r.doc_id for r in cut) == {None: 10, 7: 10}
    assert sum(passage in r.text for r in cut) == 1
    # First words begin alike, so the start of one can go with the passage.
    assert all(any(t.split(" ", 1)[1] in r.text for r in cut) for t in texts[:20])

    # A single source is taken whole, each row once.
    rows = [(i, t, "web") for i, t in zip(ids, texts)] + [(None, "same rest", "web")] * 2
    mixed = corpus_pipeline.mixed_sources(spark, corpus(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in mixed) == Counter((i, t) for i, t, _ in rows)


def test_sources_are_mixed_all_along(spark):
    docs = corpus(spark, [(i, f"ten words a b c d e f g {i}", "ab"[i % 2]) for i in range(400)])
    ahead = 0
    for row in corpus_pipeline.mixed_sources(spark, docs, "").collect():
        ahead += 1 if row.source == "a" else -1
        assert abs(ahead) <= 2
