"""Phrase counts and collocations against brute force."""

import re
from collections import Counter, defaultdict

import numpy as np

from tillsight.llm import phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def name(lang):
    return "und" if lang is None else lang


def by_definition(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[name(lang)] += len(words)
            counts[name(lang)].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        held = [p for p, a in f.items() if len(p) > 1 and a >= least]
        within = {part for p in held if len(p) == 3 for part in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[part]}
        scored = []
        for p in set(held) - within:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def texts(rng, n):
    words = ["the", "The", "of", "straße", "a", "ÉTÉ", "новый", "b c", "x-y", " "] + [f"w{i}" for i in range(30)]
    gaps = [" ", " ", " ", " ", "\t ", ", ", ".", "\n", "\r\n", " ; "]
    weights = 1 / np.arange(1, len(words) + 1)
    for _ in range(n):
        chosen = rng.choice(words, rng.integers(0, 60), p=weights / weights.sum())
        yield "".join(w + gaps[rng.integers(len(gaps))] for w in chosen)


def test_collocations_match_their_definition(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(lang, t) for lang in ("en", None, "und", "") for t in texts(rng, 60)]
    rows += [("en", "one long passage that many documents share word for word"), ("en", None), ("xx", ""), (None, "...")] * 12
    df = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, n long")
    for size, bits, top in ((3_000_000, 26, 2000), (500, 10, 7)):  # a small table lets rare pairs through
        monkeypatch.setattr(phrases, "SHARD_BYTES", size)
        monkeypatch.setattr(phrases, "FILTER_BITS", bits)
        got = sorted(tuple(r) for r in phrases.collocations(df, top, 10).collect())
        assert got == by_definition(rows, 10, top)
    assert phrases.collocations(df.limit(0)).count() == 0


def test_rare_phrases_of_frequent_pairs_are_left_out(spark):
    df = spark.createDataFrame([("en", t) for t in ["a b"] * 9 + ["b c"] * 9 + ["a b c"]], "lang string, text string")
    table = phrases.frequent_slots(df, 10, 3)
    one, two, three = phrases.Words("en", [b"a b c"]).grams(3)
    assert phrases.in_table(table, np.concatenate((one, two))).all() and not phrases.in_table(table, three).any()


def test_a_long_text_of_one_phrase(spark):
    text = "again and " * 200_000
    got = phrases.collocations(spark.createDataFrame([("en", text)], "lang string, text string")).collect()
    assert sorted((r.phrase, r.a) for r in got) == [("again and again", 199_999), ("and again and", 199_999)]
    assert {r.score for r in got} == {10**6 * 199_999**2 // 200_000**2}


def test_suffixes_are_put_in_order():
    rng = np.random.default_rng(9)
    for _ in range(200):
        marks = int(rng.integers(1, 5))
        line = np.concatenate([np.append(rng.integers(marks, marks + 3, rng.integers(0, 12)), m) for m in range(marks)])
        rank = phrases.suffix_ranks(line)
        assert sorted(range(len(line)), key=lambda i: line[i:].tolist()) == np.argsort(rank).tolist()
