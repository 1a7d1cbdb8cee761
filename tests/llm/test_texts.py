"""Operators on texts against brute force, on small rows with odd ones among them."""

import collections
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from tillsight.llm import bpe, language, near, quality, repeats, rules
from tillsight.operators import components as graph
from tillsight.operators.components import components

ODD = [None, "", " \n\t ", "word", "two words", "é" * 300, "naïve Straße 東京 \u00a0 x", "a\x00b \x1c c", "ha " * 400, "𝔘nicode 🙂 !!"]


@pytest.fixture(scope="module")
def texts():
    """Invented sentences: random words, copies, small edits and a shared passage."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 7))) for _ in range(400)]
    out = [" ".join(rnd.choices(words, k=rnd.randint(3, 250))) for _ in range(60)]
    for t in out[:25]:
        line = t.split()
        for _ in range(rnd.randint(0, 12)):
            line[rnd.randrange(len(line))] = rnd.choice(words)
        out += [" ".join(line), t.upper() if rnd.random() < 0.3 else t]
    passage = " ".join(rnd.choices(words, k=60))
    out += [f"{rnd.choice(words)} {passage} {rnd.choice(words)}" for _ in range(10)]
    return out + ODD


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_repeats_match_brute_force(spark, texts):
    length, seen, want = 60, set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = True
            seen.add(window)
        want[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    for parts in (3, 16):
        got = repeats.remove_repeats(documents(spark, texts), length, parts=parts).collect()
        assert {r.doc_id: bytes(r.kept) for r in got} == want
        assert all(sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept) for r in got)


def test_repeats_can_keep_characters_whole(spark):
    got = repeats.remove_repeats(documents(spark, ["aé" * 90, "é" + "aé" * 90]), 100, whole_characters=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in got)


@pytest.mark.parametrize("run", [b" ", b"- ", b"ha ha, "])
def test_a_long_run_has_few_anchors(run):
    text = np.frombuffer(b"start " + run * (300_000 // len(run)) + b" end", np.uint8)
    found, spans = repeats.anchors(text, 100)
    assert len(found) < 200
    assert sum(spans["end"] - spans["start"]) > 299_000


def test_repeats_of_a_repeated_row(spark):
    rows = spark.createDataFrame([(1, "x y z " * 40)] * 2, "doc_id long, text string")
    assert len({bytes(r.kept) for r in repeats.remove_repeats(rows).collect()}) == 1
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_match_all_pairs(spark, texts, n):
    sets = []
    for t in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    got = near.near_duplicates(documents(spark, texts), n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)
    }


def test_near_duplicates_lose_no_link_in_a_crowd_of_alike_texts(spark):
    """Invented variants of one text: most pairs fall just short of the limit, a few reach it."""
    rnd = random.Random(8)
    base, texts = [f"w{i}" for i in range(120)], []
    for _ in range(90):
        line = list(base)
        for at in rnd.sample(range(120), rnd.choice([2, 6, 9, 12])):
            line[at] = f"x{rnd.randrange(10**6)}"
        texts.append(" ".join(line))
    sets = [{tuple(t.split()[i : i + 2]) for i in range(119)} for t in texts]
    links = [(i, j) for i in range(90) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = list(range(90))
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    got = near.near_duplicates(documents(spark, texts), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))


def test_near_copies_are_found_among_texts_that_quote_one_passage(spark):
    passage = " ".join(f"q{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"w{i // 2}_{j}" for j in range(20)) + f" x{i}" for i in range(80)]
    got = near.near_duplicates(documents(spark, texts), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(80)}


def test_near_duplicates_tell_texts_of_a_repeated_doc_id_apart(spark):
    one, other = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(1, one), (1, other), (2, one + " end"), (3, other + " end"), (4, "something else")]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_near_duplicates_of_nothing(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(3, 9), (9, 4), (9, 3)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 3: 3, 4: 3, 9: 3}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_encoding_matches_the_tokenizer_library(spark, texts, ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r.ids for r in bpe.encode_documents(documents(spark, texts + ["<|endoftext|> don't", "aaaa" * 50]), ranks).collect()}
    encoder = bpe.Encoder(ranks)
    for i, t in enumerate(texts + ["<|endoftext|> don't", "aaaa" * 50]):
        assert got[i] == library.encode_ordinary(t or "")
        assert encoder.decode(encoder.encode(t or "")) == (t or "").encode()


def test_appends_and_edits_equal_fresh_encodings(ranks):
    encoder, rnd = bpe.Encoder(ranks), random.Random(1)
    for _ in range(50):
        data = bytes(rnd.choices(b"theandingor", k=30))
        last = encoder.extend(data[:10], [])
        assert encoder.tokens(encoder.extend(data, last)) == encoder.merged(data)
        changed, last = encoder.edit(data, last, 12, 15, b"ion")
        assert encoder.tokens(last) == encoder.merged(changed)


def test_rule_counts_match_brute_force(spark, texts):
    got = {r.doc_id: r for r in rules.judge_quality(spark.createDataFrame([(i, t, None if i % 3 else "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.kept and r.base_failed)


def test_distance_of_distributions(spark):
    p, q = [0.5, 0.5, 0.0], [0.0, 0.5, 0.5]
    row = spark.createDataFrame([(p, q)], "p array<double>, q array<double>").select(rules.distance("p", "q").alias("d"), rules.distance("p", "p").alias("z")).first()
    assert row.d == pytest.approx(0.5**0.5) and row.z == 0


def labelled(spark):
    """Documents and labels of the test data: invented prose in four languages."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_language_is_right_on_held_out_documents(spark):
    docs, _ = labelled(spark)
    model = language.train(docs.filter("doc_id % 4 <> 0"))
    got = language.identify(docs.filter("doc_id % 4 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_language_of_odd_texts(spark):
    rows = spark.createDataFrame([(0, None, "en", 1.0), (1, "12 !", "en", 1.0), (2, "the cat", None, 1.0)], "doc_id long, text string, lang string, score double")
    assert language.train(rows.filter("lang is null")) is None
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(rows, None).collect()}
    assert got == {0: ("und", 0.0), 1: ("und", 0.0), 2: ("und", 0.0)}


def test_quality_on_labelled_documents(spark):
    docs, labels = labelled(spark)
    known = labels.filter("doc_id % 2 = 0")
    got = {r.doc_id: r for r in quality.score_quality(docs, known).collect()}
    assert len(got) == docs.count()
    held_out = [(r.quality, got[r.doc_id].kept) for r in labels.filter("doc_id % 2 = 1").collect()]
    assert sum(bool(q) == k for q, k in held_out) >= 0.95 * len(held_out)


def test_sparse_sites_lean_on_the_level_above(spark):
    rows = [(i, "plain words here", "big" if i < 80 else f"s{i}", "p") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 8 != 0)) for i in range(80)] + [(80, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert len(got) == 90 and all(0 < r.host_quality < 1 for r in got.values())
    none = quality.score_quality(docs, labels.limit(0)).collect()
    assert {round(r.quality, 6) for r in none} == {0.5}


def test_components_are_alike_in_one_task_and_in_many(spark, monkeypatch):
    rng = np.random.default_rng(11)
    links = np.concatenate([rng.integers(0, 300, (150, 2)), np.stack([np.arange(400, 500), np.arange(401, 501)], 1), [[7, 7]]])
    df = spark.createDataFrame([tuple(x) for x in links.tolist()], "a long, b long")
    small = sorted(map(tuple, components(df).collect()))
    monkeypatch.setattr(graph, "IN_ONE_TASK", 0)
    assert small == sorted(map(tuple, components(df).collect()))
    assert {root for node, root in small if node >= 400} == {400}
    assert components(df.limit(0)).count() == 0
