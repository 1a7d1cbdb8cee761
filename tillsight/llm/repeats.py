"""Removal of repeated passages by a column-wise Burrows-Wheeler construction.

A collection's suffixes can be put in order by adding one symbol per string in
each round, from the right: a stable sort by the new symbol turns the order of
the suffixes of the last round into that of the longer ones, and the lengths of
the common prefixes of neighbours follow from those of the last round.  Wherever
neighbours share as many bytes as a passage is long, it repeats.

Documents are too long for a round per byte, so they are cut into short strips
that line up wherever they repeat: every window of passage length is anchored at
the smallest hashed k-gram in it, equal windows are anchored alike, and a strip
is the text around one anchor.  Anchors found once need no strip, and neither do
those in a run of one character or phrase, which repeat what stands just before.
Strips are first compared among the documents of a task, so that a passage with
very many copies is thinned out before strips of equal anchors meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import MIX, by_size, mixed

GRAM = 20
ANCHOR = np.dtype([("gram", "<u8"), ("at", "<i4"), ("first", "u1"), ("last", "u1")])
# A k-gram at anchors of the documents of a part, and whether there are several.
PLACED = np.dtype([("gram", "<u8"), ("part", "<i8"), ("several", "u1")])
SPAN = np.dtype([("key", "<i8"), ("start", "<i4"), ("end", "<i4")])
_PIECE = 2_000_000
_HELD = 2_000_000


def strip_type(length: int) -> np.dtype:
    """A strip: bytes from length - GRAM before the anchor to length after it,
    and the window starts it stands for, counted from its first byte."""
    return np.dtype([("gram", "<u8"), ("doc", "<i8"), ("key", "<i8"), ("at", "<i4"), ("first", "u1"), ("last", "u1"), ("text", "u1", (2 * length - GRAM,))])


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, by doubling."""
    parts, width, now, out, have = GRAM, 1, text.astype(np.uint64) + np.uint64(1), None, 0
    base = int(MIX)
    while parts:
        if parts & 1:
            if out is None:
                out = now
            else:
                n = max(0, min(len(out), len(now) - have))
                out = out[:n] * np.uint64(pow(base, width, 1 << 64)) + now[have : have + n]
            have += width
        parts >>= 1
        if parts:
            n = max(0, len(now) - width)
            now = now[:n] * np.uint64(pow(base, width, 1 << 64)) + now[width:]
            width *= 2
    return mixed(out)


def _follows_itself(text: np.ndarray, gram: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each anchor whether the bytes from start to end, which its windows
    cover, also stand as far before as the last anchor does."""
    back, found = np.diff(at, prepend=at[:1]), np.zeros(len(at), bool)
    close = np.flatnonzero(np.append(False, gram[1:] == gram[:-1]) & (start >= back))
    for step in np.unique(back[close]):
        own = close[back[close] == step]
        differ = np.append(0, np.cumsum(text[step:] != text[:-step], dtype=np.int32))
        found[own] = differ[end[own] - step] == differ[start[own] - step]
    return found


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of windows of ``length`` bytes, in the order of the text, and
    spans without keys.  Windows in the spans repeat earlier ones of the text and
    have no anchors."""
    found, spans = [np.zeros(0, ANCHOR)], [np.zeros(0, SPAN)]
    for base in range(0, max(0, len(text) - length + 1), _PIECE):
        piece = text[base : base + _PIECE + length - 1]
        low, wide = _gram_hashes(piece), 1
        at, span = np.arange(len(low), dtype=np.int32), length - GRAM + 1
        while wide < span:
            step = min(wide, span - wide)
            later = low[step:] < low[: len(low) - step]
            low, at = np.where(later, low[step:], low[: len(low) - step]), np.where(later, at[step:], at[: len(at) - step])
            wide += step
        new = np.flatnonzero(np.diff(at, prepend=-1))
        part = np.zeros(len(new), ANCHOR)
        part["gram"], part["at"] = low[new], at[new] + base
        reach = length - GRAM - at[new]  # a window start plus this is its place in the strip
        last = np.append(new[1:], len(at)) - 1
        part["first"], part["last"] = new + reach, last + reach
        again = _follows_itself(piece, part["gram"], at[new], new, last + length)
        found.append(part[~again])
        edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        span = np.zeros(len(edges), SPAN)
        span["start"], span["end"] = new[edges[:, 0]] + base, last[edges[:, 1] - 1] + length + base
        spans.append(span)
    return np.concatenate(found), np.concatenate(spans)


def repeated_windows(strips: np.ndarray, length: int) -> np.ndarray:
    """For each strip and window start in it whether the same window also
    starts earlier (in the order of doc, key and start) in another strip, by
    column-wise insertion from the right."""
    count, columns, starts = len(strips), strips["text"].shape[1], length - GRAM + 1
    repeated = np.zeros((starts, count), bool)
    if count < 2:
        return repeated.T
    text = np.ascontiguousarray(strips["text"].T)
    by_place, moved = np.lexsort((strips["at"], strips["key"], strips["doc"])), np.zeros(count, bool)
    for name in ("doc", "key", "at"):
        moved |= np.diff(strips[name][by_place], prepend=strips[name][by_place[0]]) != 0
    rank = np.empty(count, np.int64)
    rank[by_place] = np.cumsum(moved)
    first, last = strips["first"].astype(np.int16), strips["last"].astype(np.int16)
    order, common = np.arange(count), np.full(count, 0, np.uint8)
    common[1:] = length
    index = np.arange(count)
    for column in range(columns - 1, -1, -1):
        symbols = text[column][order]
        moved_to = np.argsort(symbols, kind="stable")
        # Each string's common prefix with the one before it: the least of those between the two in the last order, and the new symbol.
        levels = [common]
        while 2 << (len(levels) - 1) <= count:
            half = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][: len(levels[-1]) - half], levels[-1][half:]))
        same = np.flatnonzero(symbols[moved_to[1:]] == symbols[moved_to[:-1]]) + 1
        low, high = moved_to[same - 1] + 1, moved_to[same]
        size = high - low + 1
        near = size == 1
        fresh = np.zeros(count, np.uint8)
        least = common[high]
        far = np.flatnonzero(~near)
        level = np.frexp(size[far].astype(np.float64))[1] - 1
        for k in np.unique(level):
            of = far[level == k]
            least[of] = np.minimum(levels[k][low[of]], levels[k][high[of] - (1 << k) + 1])
        fresh[same] = np.minimum(least, length - 1) + 1
        order, common = order[moved_to], fresh
        if column < starts:
            run = common < length
            if run.all():
                continue
            own = (first[order] <= column) & (last[order] >= column)
            places = np.where(own, rank[order], np.iinfo(np.int64).max)
            heads = index[run]
            earliest = np.repeat(np.minimum.reduceat(places, heads), np.diff(np.append(heads, count)))
            repeated[column, order] = own & (places > earliest)
    return repeated.T


def _spans(strips: np.ndarray, repeated: np.ndarray, length: int) -> np.ndarray:
    """The repeated windows as byte spans of their documents."""
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    spans = np.zeros(len(row), SPAN)
    base = strips["at"][row] - (length - GRAM)
    spans["key"], spans["start"], spans["end"] = strips["key"][row], base + start, base + end - 1 + length
    return spans


def _dealt(records: np.ndarray, field: str, parts: int, kind: int) -> list[tuple[int, int, bytes]]:
    """Records in one binary row for each part that they belong to."""
    part = records[field].view(np.uint64) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    return [(int(part[g[0]]), kind, records[g].tobytes()) for g in np.split(order, cuts) if len(g)]


def _read(frame: pd.DataFrame, kind: int, of: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(frame["data"][frame["kind"] == kind]), of)


_ROWS = "part int, kind int, data binary"


def _frame(rows: list[tuple[int, int, bytes]]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["part", "kind", "data"]).astype({"part": "int32", "kind": "int32"})


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False, parts: int | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, key, n_bytes, spans
    (start and end of each run of removed bytes) and kept, the bytes that stay.

    Texts are UTF-8 bytes; a null text is empty.  A byte is removed if a string
    of ``length`` bytes that covers it also starts earlier, in a document with a
    smaller doc_id or before in the same one; texts are judged as they came in.
    ``key`` is a hash of doc_id and text.  Rows that repeat both are the same
    document and get the same answer; different texts of one doc_id come in the
    order of their keys.  A doc_id must not be null.  With ``whole_characters`` a character
    stays if any of its bytes does, so that what is kept is text again.
    ``length`` must be from twice GRAM to 128."""
    if not 2 * GRAM <= length <= 128:
        raise ValueError(f"length must be from {2 * GRAM} to 128")
    parts = parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strip = strip_type(length)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.cast("binary").alias("text"))
    # The modulus of the key as an unsigned number, as _dealt takes it.
    unsigned = F.pmod(F.pmod(F.col("key"), F.lit(parts)) + F.when(F.col("key") < 0, F.lit(2**64 % parts)).otherwise(0), F.lit(parts))
    placed = rows.withColumn("part", unsigned.cast("int"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k-grams at anchors, each once for a part."""
        found, held = [], 0

        def counted() -> pa.RecordBatch:
            every = np.concatenate(found)
            every = every[np.lexsort((every["part"], every["gram"]))]
            new = np.flatnonzero(np.append(True, (every["gram"][1:] != every["gram"][:-1]) | (every["part"][1:] != every["part"][:-1]))[: len(every)])
            once = every[new]
            once["several"] = np.diff(np.append(new, len(every))) > 1
            return pa.RecordBatch.from_pandas(_frame(_dealt(once, "gram", parts, 0)), preserve_index=False)

        for batch in by_size(batches, "text"):
            for part, data in zip(batch.column("part").to_pylist(), batch.column("text")):
                grams = anchors(np.frombuffer(data.as_buffer(), np.uint8), length)[0]["gram"]
                own = np.zeros(len(grams), PLACED)
                own["gram"], own["part"] = grams, part
                found.append(own)
                held += len(own)
            if held > _HELD:
                yield counted()
                found, held = [], 0
        if held:
            yield counted()

    def twice(frame: pd.DataFrame) -> pd.DataFrame:
        """The k-grams found more than once, back to the parts that have them."""
        found = _read(frame, 0, PLACED)
        found = found[np.lexsort((found["part"], found["gram"]))]
        same = found["gram"][1:] == found["gram"][:-1]
        more = (found["several"] > 0) | np.append(False, same) | np.append(same, False)
        return _frame(_dealt(found[more], "part", parts, 0))

    def cut(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """Strips of the documents of a part; those with a window that is new
        among them go on to meet the strips of other parts."""
        grams = np.unique(_read(found, 0, PLACED)["gram"]) if len(found) else np.zeros(0, np.uint64)
        marks, spans = {}, [np.zeros(0, SPAN)]
        for key, data in zip(texts["key"], texts["text"]):
            if key not in marks:
                own, again = anchors(np.frombuffer(data, np.uint8), length)
                marks[key] = own[np.searchsorted(grams, own["gram"], side="right") > np.searchsorted(grams, own["gram"])]
                again["key"] = key
                spans.append(again)
        strips, end, before = np.zeros(sum(map(len, marks.values())), strip), 0, length - GRAM
        for key, doc, data in zip(texts["key"], texts["doc_id"], texts["text"]):
            own = marks.pop(key, ())
            if not len(own):
                continue
            new, end = strips[end : end + len(own)], end + len(own)
            for name in ANCHOR.names:
                new[name] = own[name]
            padded = np.concatenate((np.zeros(before, np.uint8), np.frombuffer(data, np.uint8), np.zeros(length, np.uint8)))
            new["key"], new["doc"] = key, doc
            new["text"] = np.lib.stride_tricks.sliding_window_view(padded, before + length)[own["at"]]
        repeated = repeated_windows(strips, length)
        place = np.arange(repeated.shape[1])
        open_ = ~repeated & (place >= strips["first"][:, None]) & (place <= strips["last"][:, None])
        rest = open_.any(axis=1)
        going = strips[rest]
        going["first"], going["last"] = open_[rest].argmax(axis=1), repeated.shape[1] - 1 - open_[rest][:, ::-1].argmax(axis=1)
        spans.append(_spans(strips, repeated, length))
        return _frame(_dealt(np.concatenate(spans), "key", parts, 0) + _dealt(going, "gram", parts, 1))

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        """Repeated spans from the strips of all documents, and those found before."""
        strips = _read(frame, 1, strip)
        found = _spans(strips, repeated_windows(strips, length), length)
        return _frame(_dealt(np.concatenate((_read(frame, 0, SPAN), found)), "key", parts, 0))

    def remove(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        spans = _read(found, 0, SPAN) if len(found) else np.zeros(0, SPAN)
        spans = spans[np.argsort(spans["key"], kind="stable")]
        out = []
        for key, doc, data in zip(texts["key"], texts["doc_id"], texts["text"]):
            own = spans[np.searchsorted(spans["key"], key) : np.searchsorted(spans["key"], key, side="right")]
            covered = np.zeros(len(data) + 1, np.int32)
            np.add.at(covered, own["start"], 1)
            np.add.at(covered, own["end"], -1)
            gone = np.cumsum(covered)[:-1] > 0
            if whole_characters and len(own):
                heads = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.append(heads, len(data))))
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(own) else data
            out.append((doc, key, len(data), [{"start": int(a), "end": int(b)} for a, b in edges], kept))
        return pd.DataFrame(out, columns=["doc_id", "key", "n_bytes", "spans", "kept"])

    texts = placed.groupBy("part")
    flagged = placed.mapInArrow(count, _ROWS).groupBy("part").applyInPandas(twice, _ROWS)
    judged = texts.cogroup(flagged.groupBy("part")).applyInPandas(cut, _ROWS).groupBy("part").applyInPandas(meet, _ROWS)
    return texts.cogroup(judged.groupBy("part")).applyInPandas(remove, "doc_id long, key long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
