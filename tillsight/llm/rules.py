"""Quality rules by distribution divergence.

A text's histogram of character classes and its histogram of common words are
compared with those of its language by the Jensen-Shannon distance: prose stays
near its language, while lists, shouting, symbol soup and repeated words don't.
The references are the summed histograms of all texts of a language.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import settled

_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Very frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "was", "that",
    "der", "die", "und", "von", "das", "mit", "den", "ist",
    "le", "les", "et", "des", "un", "une", "dans", "est",
    "el", "los", "que", "y", "en", "por", "se", "del",
)


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out a single time per row, however
    often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more.  A window is
    packed into one number, its hash above its position, so that a plain sort
    puts equal ones side by side; neighbours count as equal when their words are."""

    def by_bits(bits):
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def count(mask):
            def place(window):
                return window.bitwiseAND(mask).cast("int")

            def pack(word, i):
                triple = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
                return triple.bitwiseOR(mask) - mask + i

            def same(one, other):
                equal = one.bitwiseOR(mask) == other.bitwiseOR(mask)
                for i in range(3):
                    equal = equal & (F.get(words, place(one) + i) == F.get(words, place(other) + i))
                return equal

            def covered(windows):
                found = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
                return F.size(F.array_distinct(F.flatten(F.transform(found, lambda w: F.array(place(w), place(w) + 1, place(w) + 2)))))

            windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), pack)
            return once(F.sort_array(windows), covered)

        return once(low, count)

    return once(F.length(F.bin(F.size(words))), by_bits)


def common_histogram(words: Column) -> Column:
    """How often each of ``COMMON_WORDS`` stands in ``words``, then all others."""
    hits = F.filter(words, lambda w: w.isin(*COMMON_WORDS))
    each = once(hits, lambda h: F.array(*(F.size(h) - F.size(F.array_remove(h, w)) for w in COMMON_WORDS), F.size(words) - F.size(h)))
    return F.transform(each, lambda n: n.cast("double"))


def text_counts(docs: DataFrame, *beside: str) -> DataFrame:
    """One row per document: doc_id, the columns ``beside``, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words and the histograms classes (small letters,
    capitals, digits, white space, other signs) and common."""
    text = F.coalesce("text", F.lit(""))

    def by_words(words):
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            common_histogram(words).alias("common"),
        )

    def by_signs(rest):
        """``rest``: the text without its small letters, a small part of it."""
        left = F.char_length(rest)
        spaces = left - _without(rest, " \t\n\x0b\x0c\r")
        capitals = left - F.char_length(F.regexp_replace(rest, r"\p{Lu}+", ""))
        digits = left - _without(rest, "0123456789")
        small = F.char_length(text) - left
        return F.struct(
            (F.char_length(text) - spaces).cast("long").alias("word_chars"),
            (left - _without(rest, SYMBOLS)).cast("long").alias("n_symbols"),
            F.array(*(x.cast("double") for x in (small, capitals, digits, spaces, left - spaces - capitals - digits))).alias("classes"),
        )

    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    return docs.select(
        "doc_id", *beside,
        once(F.array_remove(F.split(text, _SPACE), ""), by_words).alias("words"),
        once(F.regexp_replace(text, r"\p{Ll}+", ""), by_signs).alias("signs"),
        once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", *beside, "words.*", "signs.*", "n_dup_lines")


def shares(histogram: Column) -> Column:
    """A histogram divided by its sum; all zeros if it is empty."""
    return F.transform(histogram, lambda x: x / F.greatest(F.lit(1e-9), F.aggregate(histogram, F.lit(0.0), lambda a, y: a + y)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two distributions: 0 to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def references(counts: DataFrame, smallest: int) -> DataFrame:
    """Class and word shares of each language, over all its texts of at least
    ``smallest`` words, and of all languages together (language null).  Each
    text weighs the same."""
    def mean(name: str, n: int) -> Column:
        return F.array(*(F.avg(F.col(name)[i]) for i in range(n))).alias(name)

    long_enough = counts.filter(F.col("n_words") >= smallest).select("lang", shares(F.col("classes")).alias("classes"), shares(F.col("common")).alias("common"))
    ways = [mean("classes", 5), mean("common", len(COMMON_WORDS) + 1)]
    by_language = long_enough.filter("lang is not null").groupBy("lang").agg(*ways)
    return by_language.unionByName(long_enough.agg(*ways).select(F.lit(None).cast("string").alias("lang"), "classes", "common").filter("classes[0] is not null"))


def judge_quality(docs: DataFrame, most_classes: float = 0.13, most_common: float = 0.11, smallest: int = 50) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): its counts, the
    distances class_distance and word_distance to its language, base_failed
    (under ``smallest`` words, or more than half of them repeated) and kept.

    A text is kept if it passes the base rules and neither distance is above its
    limit.  Short texts have noisy histograms, so the limits are widened by 0.7
    and 1.3 over the square root of the words.  A null text has no words.  A text without a language, or
    of one without a text long enough, is compared with all languages together."""
    counts = settled(text_counts(docs, "lang"))
    known = references(counts, smallest)
    own = known.filter("lang is not null").select(F.col("lang").alias("_lang"), F.col("classes").alias("_classes"), F.col("common").alias("_common"))
    every = known.filter("lang is null").select(F.col("classes").alias("_any_classes"), F.col("common").alias("_any_common"))
    beside = counts.join(own, F.col("lang") == F.col("_lang"), "left").join(F.broadcast(every), F.lit(True), "left")
    measured = beside.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < smallest) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.coalesce(distance(shares(F.col("classes")), F.coalesce("_classes", "_any_classes")), F.lit(0.0)).alias("class_distance"),
        F.coalesce(distance(shares(F.col("common")), F.coalesce("_common", "_any_common")), F.lit(0.0)).alias("word_distance"),
    )
    noise = 1 / F.sqrt(F.greatest(F.lit(1), F.col("n_words")))
    near = (F.col("class_distance") <= most_classes + 0.7 * noise) & (F.col("word_distance") <= most_common + 1.3 * noise)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance",
    )
