"""Language identification by sparse multinomial logistic regression on TF-IDF
character n-grams, trained with follow-the-regularised-leader and elastic-net
penalties and calibrated by a temperature.

Texts are lower-cased and every run of other characters than letters counts as
one space.  N-grams of one to three characters are hashed to a fixed number of
features.  A text's score for a language is linear in its n-grams, so texts of
any length are scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.batches import MIX, by_size

FEATURES = 1 << 13
UNDETERMINED = "und"
_SCALE = 20.0
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0]


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all n-grams (one row for each length), the text each
    position belongs to, and whether each text has a letter."""
    codes = [np.frombuffer((t or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(c) + 2 for c in codes])
    gap = np.full(1, 32, np.uint32)
    line = np.concatenate([x for c in codes for x in (gap, c, gap)] or [gap[:0]])
    letter = _is_letter()[line]
    line = np.where(letter, line, 32)
    keep = letter | np.concatenate(([True], letter[:-1]))
    keep[np.flatnonzero(np.diff(owner, prepend=-1))] = True
    line, owner, letter = line[keep].astype(np.uint64), owner[keep], letter[keep]
    ahead = np.concatenate((line[1:], [np.uint64(32)] * 2))[: len(line) + 1]
    two = line * np.uint64(1 << 21) + ahead[: len(line)]
    three = two * np.uint64(1 << 21) + ahead[1 : len(line) + 1]
    drop = np.uint64(64 - FEATURES.bit_length() + 1)
    found = np.stack([((x + np.uint64(i + 1)) * MIX ^ (x >> np.uint64(23)) * MIX) * MIX >> drop for i, x in enumerate((line, two, three))])
    return found.astype(np.int64), owner, np.bincount(owner[letter], minlength=len(texts)) > 0


@dataclass
class Model:
    """idf per feature, weights (features x languages), bias, languages and temperature."""

    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    languages: list[str]
    temperature: float = 1.0

    def logits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        found, owner, lettered = ngrams(texts)
        table = (self.idf[:, None] * self.weights * _SCALE).T
        sizes = np.maximum(1, np.bincount(owner, minlength=len(texts))) * len(found)
        scores = [np.bincount(owner, w[found].sum(axis=0), len(texts)) / sizes for w in table]
        return np.stack(scores, axis=1) + self.bias, lettered


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """log((1 + texts) / (1 + texts with the feature)) + 1 over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for part in by_size(batches, "text", 1_000_000):
            found, owner, _ = ngrams(part.column("text").to_pylist())
            seen = np.zeros((part.num_rows, FEATURES), bool) if part.num_rows < 4_000 else None
            if seen is None:
                total[:FEATURES] += np.bincount(np.unique(found + owner * FEATURES) % FEATURES, minlength=FEATURES)
            else:
                seen[np.broadcast_to(owner, found.shape), found] = True
                total[:FEATURES] += seen.sum(axis=0)
            total[FEATURES] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1), pa.int32()), pa.array(total)], ["feature", "texts"])

    rows = docs.select("text").mapInArrow(count, "feature int, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).collect()
    total = np.zeros(FEATURES + 1)
    for r in rows:
        total[r["feature"]] = r["texts"]
    return np.log((1 + total[FEATURES]) / (1 + total[:FEATURES])) + 1


def sample_vectors(docs: DataFrame, per_language: int, seed: int) -> pd.DataFrame:
    """Up to ``per_language`` different texts of each language, drawn by a hash
    of the text, as (lang, counts): n-gram counts of the whole text."""
    texts = docs.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("_hash"))
    # Ranking hashes and then fetching the texts below the last one keeps texts out of the ranking
    # and in their places: only one row per language travels.
    order = Window.partitionBy("lang").orderBy("_hash")
    lowest = texts.select("lang", "_hash").distinct().withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_language)
    last = lowest.groupBy(F.col("lang").alias("_lang")).agg(F.max("_hash").alias("_last"))
    drawn = texts.join(F.broadcast(last), (F.col("lang") == F.col("_lang")) & (F.col("_hash") <= F.col("_last"))).dropDuplicates(["lang", "_hash"])

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches, "text", 1):
            found, _, lettered = ngrams(part.column("text").to_pylist())
            if lettered[0]:
                counts = np.bincount(found.ravel(), minlength=FEATURES) / found.size
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([counts.astype(np.float32).tobytes()])], ["lang", "counts"])

    return drawn.select("lang", "text").mapInArrow(vector, "lang string, counts binary").toPandas()


def follow_the_leader(x: np.ndarray, y: np.ndarray, classes: int, alpha=0.5, beta=1.0, l1=1e-4, l2=1e-4, epochs=30, seed=0):
    """Weights and bias of a multinomial logistic regression.  The last row of
    the weights belongs to a constant feature and isn't penalised."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    z, n = np.zeros((x.shape[1], classes)), np.zeros((x.shape[1], classes))
    first, second = np.full((x.shape[1], 1), l1), np.full((x.shape[1], 1), l2)
    first[-1] = second[-1] = 0
    truth, rng = np.eye(classes)[y], np.random.default_rng(seed)

    def weights():
        return np.where(np.abs(z) > first, -(z - np.sign(z) * first) / ((beta + np.sqrt(n)) / alpha + second), 0.0)

    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(x)), -(-len(x) // 32)):
            w = weights()
            g = x[batch].T @ (softmax(x[batch] @ w) - truth[batch]) / len(batch)
            step = (np.sqrt(n + g * g) - np.sqrt(n)) / alpha
            z += g - step * w
            n += g * g
    w = weights()
    return w[:-1], w[-1]


def train(docs: DataFrame, per_language: int = 300, seed: int = 0) -> Model | None:
    """Learn from the text and lang of ``docs``.  Inverse document frequencies
    cover all of them; the regression is fitted on ``per_language`` texts per
    language at most, of which a fifth sets the temperature.  None without a
    text that has both a letter and a language."""
    sample = sample_vectors(docs, per_language, seed)
    if not len(sample):
        return None
    idf = inverse_frequencies(docs)
    languages = sorted(sample["lang"].unique())
    y = np.searchsorted(languages, sample["lang"])
    x = np.stack([np.frombuffer(c, np.float32) for c in sample["counts"]]) * (idf * _SCALE).astype(np.float32)
    aside = np.random.default_rng(seed).permutation(len(x)) % 5 == 0
    if len(set(y[~aside])) < len(languages) or not aside.any():
        aside[:] = False
    w, bias = follow_the_leader(x[~aside], y[~aside], len(languages), seed=seed)
    model = Model(idf, w, bias, [str(x) for x in languages])
    if aside.any():
        logits, truth = x[aside] @ w + bias, y[aside]
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Append lang_pred and score, the calibrated probability of that language
    (columns of these names are replaced).
    A null text or one without a letter is 'und' with score 0, as is every text
    if there is no model.  Nothing but the text is looked at."""
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in by_size(batches, "text", 1_000_000):
            if model is None:
                best, score = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
            else:
                logits, lettered = model.logits(part.column("text").to_pylist())
                p = softmax(logits / model.temperature)
                best = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(p.argmax(axis=1), lettered)]
                score = np.where(lettered, p.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(best, pa.string()), pa.array(score)], [*names, "lang_pred", "score"])

    return docs.mapInArrow(predict, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
