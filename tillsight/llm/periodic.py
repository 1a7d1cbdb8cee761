"""Periodic runs: stretches of a text in which the same words come round again.

A suffix automaton grows by a word at a time.  Its states are the nodes of a tree
in which a suffix hangs below its own suffixes, and the path to the newest state
holds all suffixes of the text so far.  Each node knows where its strings ended
last.  A new word recolours that path; wherever the old colour changes along it, a
suffix of known length also ended a known distance earlier.  A distance within the
length is a square, which is then extended to its whole run.  Paths are kept as
splay trees (a link-cut tree), so a word changes few of them.

Most texts hold no run.  Eight words that start a run of three rounds stand in it
three times, so only stretches made up of such words get an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.batches import MIX, by_size, mixed, word_hashes

GRAM = 8
_NEVER = -(1 << 60)
_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def runs_of(words: list, shortest: int, rounds: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of ``words`` with at least ``shortest``
    words and ``rounds`` periods, ``rounds`` being 2 or more.

    A run can't be extended on either side, and its period is its smallest."""
    # State 1 is the empty string and 0 stands for none.
    size, suffix, after = [0, 0], [0, 0], [{}, {}]
    up, left, right, seen = [0, 0], [0, 0], [0, 0], [_NEVER, _NEVER]
    found: list[tuple[int, int, int]] = []
    reach: dict[int, int] = {}

    def splay(x: int) -> None:
        """Make ``x`` the root of its path's tree; the root holds the colour."""
        while True:
            p = up[x]
            if not p:
                return
            own = left[p] == x
            if not own and right[p] != x:
                return
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                top, outer, before, behind = g, up[g], left[x], right[x]
                if (left[g] == p) == own:
                    if own:
                        moved, left[p], right[x] = right[p], behind, p
                        left[g], right[p] = moved, g
                    else:
                        moved, right[p], left[x] = left[p], before, p
                        right[g], left[p] = moved, g
                    up[moved], up[behind if own else before], up[g], up[p] = g, p, p, x
                elif own:
                    right[g], left[p], left[x], right[x] = before, behind, g, p
                    up[before], up[behind], up[g], up[p] = g, p, x, x
                else:
                    right[p], left[g], left[x], right[x] = before, behind, p, g
                    up[before], up[behind], up[g], up[p] = p, g, x, x
            else:
                top, outer = p, g
                if own:
                    moved = left[p] = right[x]
                    right[x] = p
                else:
                    moved = right[p] = left[x]
                    left[x] = p
                up[moved], up[p] = p, x
            up[x] = outer
            seen[x] = seen[top]
            if outer:
                if left[outer] == top:
                    left[outer] = x
                elif right[outer] == top:
                    right[outer] = x

    def add(length: int, above: int, onward: dict) -> int:
        size.append(length), suffix.append(above), after.append(onward)
        up.append(0), left.append(0), right.append(0), seen.append(_NEVER)
        return len(size) - 1

    last = 1
    for end, word in enumerate(words):
        new, state, parent = add(end + 1, 0, {}), last, 1
        while state and word not in after[state]:
            after[state][word] = new
            state = suffix[state]
        if state:
            parent = after[state][word]
            if size[parent] != size[state] + 1:
                # The suffix up to here now ends in more places than longer ones of its node: it gets a node above theirs.
                whole = parent
                parent = add(size[state] + 1, suffix[whole], after[whole].copy())
                while state and after[state].get(word) == whole:
                    after[state][word] = parent
                    state = suffix[state]
                splay(whole)
                up[left[whole]], left[parent], up[parent] = parent, left[whole], whole
                suffix[whole] = left[whole] = parent
        suffix[new] = up[new] = parent
        last, below, node = new, 0, new
        while node:
            splay(node)
            length, distance = size[node], end - seen[node]
            if length >= (rounds - 1) * distance and length + distance >= shortest and reach.get(distance, -1) < end:
                stop = end + 1
                while stop < len(words) and words[stop] == words[stop - distance]:
                    stop += 1
                found.append((end + 1 - length - distance, stop - end - 1 + length + distance, distance))
                reach[distance] = stop - 1
            cut = right[node]
            if cut:
                seen[cut] = seen[node]
            right[node] = below
            below, node = node, up[node]
        splay(new)
        seen[new] = end
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretches(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Bounds of the stretches of ``words`` (hashes) made up of GRAM words that
    stand three times in one text; ``owner`` is the text of each word."""
    if len(words) < GRAM:
        return np.zeros((0, 2), np.int64)
    gram, width = words + mixed(owner.astype(np.uint64) + np.uint64(1)), 1
    while width < GRAM:
        gram = mixed(gram[:-width] * MIX + gram[width:])
        width *= 2
    order = np.argsort(gram)
    new = np.flatnonzero(np.concatenate(([True], np.diff(gram[order]) != 0)))
    count = np.diff(np.append(new, len(gram)))
    often = order[np.repeat(count >= 3, count)]
    depth = np.bincount(often, minlength=len(words)) - np.bincount(often + GRAM, minlength=len(words) + 1)[:-1]
    inside = np.cumsum(depth) > 0
    joined = inside[1:] & inside[:-1] & (owner[1:] == owner[:-1])
    return np.stack([np.flatnonzero(inside & ~np.append(False, joined)), np.flatnonzero(inside & ~np.append(joined, False)) + 1], axis=1)


def periodic_runs(docs: DataFrame, shortest: int = 24, rounds: int = 3) -> DataFrame:
    """One row (doc_id, runs, collapsed) per row of ``docs`` (doc_id, text).

    ``runs`` are the text's periodic runs (start, length, period), counted in
    words, in the order of start and period: ``period`` is the smallest one,
    ``length`` is at least ``shortest`` words and ``rounds`` (3 or more) periods,
    and no neighbouring word carries on the run.  ``collapsed`` is the text
    without the words that repeat a run's first period, the rest joined by one
    space.  Words are parted by ASCII white space.  A null or empty text has no
    runs and an empty ``collapsed``."""
    if rounds < 3 or shortest < 3 * GRAM:
        raise ValueError(f"runs of fewer than 3 rounds or {3 * GRAM} words are not supported")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches, "text", 1_000_000):
            texts = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
            first = np.cumsum([0] + [len(t) for t in texts])
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for start, end in repeated_stretches(word_hashes([w for t in texts for w in t]), owner).tolist():
                i = int(owner[start])
                base = start - int(first[i])
                runs[i] += [(base + s, n, q) for s, n, q in runs_of(texts[i][base : end - int(first[i])], shortest, rounds)]
            for i in [i for i, own in enumerate(runs) if own]:
                kept = np.ones(len(texts[i]), bool)
                for start, length, period in runs[i]:
                    kept[start + period : start + length] = False
                texts[i] = [texts[i][j] for j in np.flatnonzero(kept).tolist()]
            flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(r) for r in runs]), pa.int32()), fields)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), listed, pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its number of runs, the run with the
    most rounds (ties: the first, then the shortest period) and SHA-256 digests
    of all its runs and of its collapsed text."""
    best = F.expr("aggregate(runs, get(runs, 0), (best, run) -> if(run.length * best.period > best.length * run.period, run, best))")
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
