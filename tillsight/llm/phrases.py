"""Phrases whose words keep company: counts of all short word sequences, and
phrases ranked by how much more often their parts meet than they stand alone.

Each shard of the corpus gets an FM-index over word ids.  Pieces of text end in
marks that are all different, so no phrase reaches over a mark.  Extending every
interval by a word on its left takes one pass: the suffixes that start a word
earlier keep the order of those they extend (the last-to-first mapping), and the
intervals that they fall into are the longer phrases.  In suffix order an interval
also lies within that of its words but the last, which is the extension to the
right.  The counts of all shards are added up.

Nearly all sequences of two or three words are rare.  They are counted first, by
their hashes, and a rare one needs no row of its own.  Hashes travel in packed
arrays, one for each range of hashes, since there are nearly as many as words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import MIX, bit_table, by_size, in_table, mixed, span_hashes
from tillsight.session import settled

SHARD_BYTES = 3_000_000
SENT_ROWS = 100_000
FILTER_BITS = 26
HELD_GRAMS = 4_000_000
# Hashes of phrases are counted by their leading 42 bits: the first 10 name a range, the others stand in 32-bit arrays.
RANGE_BITS, GRAM_BITS = 10, 32
# What a byte does: 0 belongs to a word, 1 parts words (blank, tab), 2 parts pieces (. , ; : ! ? and line ends).
_ROLE = np.zeros(256, np.uint8)
_ROLE[[32, 9]] = 1
_ROLE[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of texts in one language, in their order: each one's bytes
    (``start`` to ``end`` of ``text``), hash, and whether it and the next one are
    in one piece (``joined``, one shorter)."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.text = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        role = _ROLE[self.text]
        edge = np.diff((role == 0).astype(np.int8), prepend=0)
        self.start, self.end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        piece = np.cumsum(role == 2, dtype=np.int32)[self.start]
        self.joined = piece[1:] == piece[:-1]
        own = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
        self.hash = mixed(span_hashes(self.text, self.start, self.end) ^ own)
        self.pairs = longer(self.hash[:-1], self.hash[1:])

    def grams(self, longest: int) -> Iterator[np.ndarray]:
        """The hashes of all phrases of one word, two words and so on."""
        yield self.hash
        phrase, whole = self.hash, np.ones(len(self.hash), bool)
        for length in range(2, longest + 1):
            phrase = longer(phrase[:-1], self.hash[length - 1 :])
            whole = whole[:-1] & self.joined[length - 2 :]
            yield phrase[whole]


def longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of each ``phrase`` with a ``word`` behind it, from both hashes."""
    return mixed(phrase * MIX + word)


def by_language(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[tuple[str, Words]]:
    """Gather the texts of a task into shards of one language."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for part in (p for batch in batches for p in by_size([batch], "text", max(1, shard_bytes // 4))):
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
            held.setdefault(lang, []).append(text)
            size += len(text)
        if size > shard_bytes:
            yield from ((lang, Words(lang, texts)) for lang, texts in held.items())
            held, size = {}, 0
    yield from ((lang, Words(lang, texts)) for lang, texts in held.items())


def packed_counts(grams: np.ndarray, least: int) -> pa.RecordBatch:
    """Count equal hashes and pack them by range: the hashes within the range in
    order, and their counts, of which none above ``least`` matters."""
    found, n = np.unique(grams >> np.uint64(64 - RANGE_BITS - GRAM_BITS), return_counts=True)
    n = np.minimum(n, least).astype(np.uint32)
    cuts = np.searchsorted(found, np.arange(1, 1 << RANGE_BITS, dtype=np.uint64) << np.uint64(GRAM_BITS))
    packed = [[part.tobytes() for part in np.split(column, cuts)] for column in (found.astype(np.uint32), n)]
    return pa.RecordBatch.from_arrays([pa.array(range(1 << RANGE_BITS), pa.int32()), *(pa.array(p, pa.binary()) for p in packed)], ["range", "grams", "n"])


def frequent_slots(texts: DataFrame, least: int, longest: int) -> np.ndarray:
    """A table of 2 ** FILTER_BITS bits that is set at the hash of every phrase of
    up to ``longest`` words found ``least`` times, and at few others."""
    shard_bytes, most = SHARD_BYTES, HELD_GRAMS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, words in by_language(batches, shard_bytes):
            for grams in words.grams(longest):
                held.append(grams)
                size += len(grams)
            if size > most:
                yield packed_counts(np.concatenate(held), least)
                held, size = [], 0
        if size:
            yield packed_counts(np.concatenate(held), least)

    def add(packed: pa.Table) -> pa.Table:
        grams, n = (np.frombuffer(b"".join(packed[name].to_pylist()), np.uint32).astype(np.uint64) for name in ("grams", "n"))
        both = np.sort(grams << np.uint64(32) | n)
        grams = both >> np.uint64(32)
        first = np.flatnonzero(np.diff(grams, prepend=np.uint64(1 << 32)))
        often = grams[first[np.add.reduceat(both & np.uint64(0xFFFFFFFF), first) >= least]] if len(first) else grams
        whole = (np.uint64(packed["range"][0].as_py() << GRAM_BITS) | often) << np.uint64(64 - RANGE_BITS - GRAM_BITS)
        return pa.table({"gram": whole.view(np.int64)})

    packed = texts.mapInArrow(count, "range int, grams binary, n binary")
    return bit_table(packed.groupBy("range").applyInArrow(add, "gram long"), FILTER_BITS)


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The place of each suffix in the order of all.  The last symbol must be
    found only once, as must every other one that ends a string.

    Suffixes that agree so far are put in the order of what follows, which
    doubles the compared length in each round."""
    order = np.argsort(symbols, kind="stable")
    new = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    size = np.diff(np.append(new, len(order)))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.repeat(new, size)
    left, width = order[np.repeat(size > 1, size)], 1
    while len(left):
        key = rank[left] * len(rank) + rank[left + width]
        turn = np.argsort(key, kind="stable")
        left, key = left[turn], key[turn]
        old = rank[left]
        first = np.flatnonzero(np.diff(old, prepend=-1))
        new = np.flatnonzero(np.diff(key, prepend=-1))
        size = np.diff(np.append(new, len(left)))
        before = np.repeat(first, np.diff(np.append(first, len(left))))
        rank[left] = old + np.repeat(new, size) - before
        left, width = left[np.repeat(size > 1, size)], 2 * width
    return rank


def phrases_of(symbols: np.ndarray, marks: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest`` the phrases of that many words in
    ``symbols``: where one stands, and how often it does.  Symbols below ``marks``
    are marks, each found once, and the last symbol is one."""
    rank = suffix_ranks(symbols)
    place = np.empty(len(rank), np.int64)
    place[rank] = np.arange(len(rank))
    place = place[marks:]  # marks come first, then the suffixes that start with a word
    word = symbols[place]
    onward = rank[place + 1] - marks  # the suffix a word later; negative at a mark
    interval, there = np.cumsum(np.diff(word, prepend=-1) != 0), np.ones(len(word), bool)
    for length in range(1, longest + 1):
        if length > 1:
            # Put a word before every interval at once.
            there = (onward >= 0) & there[onward]
            rest = np.where(there, interval[onward], 0)
            interval = np.cumsum((np.diff(word, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0))
        inside = np.flatnonzero(there)
        first = np.flatnonzero(np.diff(interval[inside], prepend=-1))
        yield place[inside[first]], np.diff(np.append(first, len(inside)))


def phrase_counts(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """How often each phrase stands in the texts of each language: lang, words
    (its length), phrase (joined by blanks) and n.

    Phrases of two to ``longest`` words are listed from ``least`` occurrences on,
    words at least from there, and a row with 0 words counts all words.  A-Z are
    lower-cased; blanks and tabs part words, and no phrase reaches over one of
    . , ; : ! ? or a line end.  A null lang counts as 'und', a null text as empty."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_slots(texts, least, longest))
    shard_bytes = SHARD_BYTES

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in by_language(batches, shard_bytes):
            if not len(words.start):
                continue
            often = in_table(shared.value, words.hash)
            kept = np.flatnonzero(often)
            # The table may take a rare pair for a frequent one, but not next to a word that is left out.
            follows = np.append(words.joined & often[1:] & in_table(shared.value, words.pairs), False)
            # A mark stands behind every word that starts no frequent pair.
            names, first, own = np.unique(words.hash[kept], return_index=True, return_inverse=True)
            ends = ~follows[kept]
            marks = int(ends.sum())
            at = np.arange(len(kept)) + np.cumsum(ends) - ends
            symbols = np.empty(len(kept) + marks, np.int64)
            symbols[at] = own + marks
            symbols[at[ends] + 1] = np.arange(marks)
            text = words.text.tobytes()
            spelled = [text[a:b] for a, b in zip(words.start[kept[first]].tolist(), words.end[kept[first]].tolist())]
            yield _rows(lang, 0, [b""], np.array([len(words.start)]))
            for length, (place, n) in enumerate(phrases_of(symbols, marks, longest) if len(kept) else (), 1):
                parts = [symbols[place + i] - marks for i in range(length)]
                often = in_table(shared.value, reduce(longer, [names[part] for part in parts]))
                parts, n = [part[often].tolist() for part in parts], n[often]
                for start in range(0, len(n), SENT_ROWS):
                    some = [p[start : start + SENT_ROWS] for p in parts]
                    yield _rows(lang, length, [b" ".join([spelled[i] for i in ids]) for ids in zip(*some)], n[start : start + SENT_ROWS])

    rows = texts.mapInArrow(index, "lang string, words int, phrase string, n long")
    return rows.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).filter((F.col("words") < 2) | (F.col("n") >= least))


def _rows(lang: str, length: int, phrases: list[bytes], n: np.ndarray) -> pa.RecordBatch:
    names = pa.array(phrases, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), pa.repeat(pa.scalar(length, pa.int32()), len(n)), names, pa.array(n, pa.int64())], ["lang", "words", "phrase", "n"])


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, longest: int = 3) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r,
    n, score.

    A phrase found ``a`` times is cut in two; with ``l`` and ``r`` occurrences of
    the parts it scores a million times a * a / (l * r), rounded down, and the cut
    with the lowest score counts (ties: the shortest first part).  Phrases that
    mostly stand within one longer phrase are left out.  ``n`` is the number of
    words in the language.  See ``phrase_counts`` for what a phrase is."""
    counted = settled(phrase_counts(docs, least, longest))
    whole = counted.filter("words > 1").withColumnRenamed("n", "a")
    spelled = F.split("phrase", " ", -1)
    # After the counts are summed a part has a row per phrase that it is in, however often these are found.
    cut = whole.select("lang", "phrase", "a", spelled.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("first"), F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("rest"))
    parts = counted.filter(F.col("words") > 0)
    cut = cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    within = whole.filter("words > 2").select(
        "lang", "a", F.explode(F.array(F.array_join(F.slice(spelled, 1, F.col("words") - 1), " "), F.array_join(F.slice(spelled, 2, F.col("words") - 1), " "))).alias("phrase")
    )
    longer = within.groupBy("lang", "phrase").agg(F.max("a").alias("more"))
    left = scored.join(longer, ["lang", "phrase"], "left").filter("more is null or 100 * more < 50 * a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    total = counted.filter("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
