"""Helpers for work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_powers: dict[str, np.ndarray] = {}


def by_size(batches: Iterator[pa.RecordBatch], column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``most`` bytes of ``column`` or
    one row, which bounds the memory for arrays as long as the text."""
    for batch in batches:
        sizes = np.cumsum([0 if x is None else len(x) for x in batch.column(column).cast(pa.large_binary()).to_pylist()])
        start = 0
        while start < batch.num_rows:
            base = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, base + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def _power(n: int, inverse: bool = False) -> np.ndarray:
    name = "inverse" if inverse else "plain"
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), pow(_BASE, -1, 1 << 64) if inverse else _BASE, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps)
    return have[:n]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process.  Words hold no
    white space."""
    if not words:
        return np.empty(0, np.uint64)
    out = []
    for at in range(0, len(words), 500_000):
        text = np.frombuffer(b" ".join(words[at : at + 500_000]) + b" ", np.uint8)
        sums = np.cumsum(mixed(text.astype(np.uint64) + np.uint64(1)) * _power(len(text)))
        ends = np.flatnonzero(text == 32)
        starts = np.concatenate(([0], ends[:-1] + 1))
        before = np.where(starts > 0, sums[np.maximum(starts, 1) - 1], np.uint64(0))
        out.append(mixed((sums[ends] - before) * _power(len(text), inverse=True)[starts]))
    return np.concatenate(out)


def span_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``start`` to its ``end``, the same in
    every process.  Spans are in the order of the text and don't overlap."""
    out = [np.empty(0, np.uint64)]
    for at in range(0, len(start), 100_000):
        first, last = start[at : at + 100_000], end[at : at + 100_000]
        base = first[0]
        part = text[base : last[-1]]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(part.astype(np.uint64) + np.uint64(1)) * _power(len(part)))))
        out.append(mixed((sums[last - base] - sums[first - base]) * _power(len(part), inverse=True)[first - base]))
    return np.concatenate(out)


def bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of 2 ** ``bits`` bits, set at the leading bits of all ``hashes``, a
    column of 64-bit values.  Its size is fixed, so it can be sent to every task;
    the fuller it is, the more other values it lets through."""
    slots = hashes.toDF("hash").select(F.shiftrightunsigned("hash", 64 - bits).alias("slot"))
    packed = slots.selectExpr("shiftright(slot, 6) as at", "shiftleft(1L, cast(slot & 63 as int)) as bit").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    return table


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` (unsigned) may be among those of ``table``."""
    slot = (hashes >> np.uint64(65 - (64 * len(table)).bit_length())).astype(np.int64)
    return (table[slot >> 6] >> (slot & 63)) & 1 == 1
