"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a byte string ends in exactly one token, and cutting that
token off leaves the BPE encoding of the rest.  So it is enough to know the last
token of every prefix.  It is the one whose pairing with the last token of the
prefix before it is stable: merging the two tokens' bytes by rank gives back the
same two tokens.  Appended bytes only add prefixes, and after an edit only the
prefixes from the edit on are worked out again.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How texts are split before encoding: English contractions, letters, numbers and other signs, each with a space before, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces, prefixes and pairs are kept up to these numbers, some 100 MB in all, and only while a task runs.
_KEPT_PIECES, _KEPT_PREFIXES, _KEPT_PAIRS = 200_000, 400_000, 300_000
_SHARED_PREFIX = 24


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line.
    A vocabulary is small (some hundred thousand tokens at most), whatever the
    corpus; the file must be readable where the job is started."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """BPE by ranks.  ``last`` holds the last token of short prefixes that many
    pieces share."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.last: dict[bytes, int] = {}
        self.stable: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[int]:
        """BPE by its definition: merge the adjacent pair of lowest rank until
        none is left.  Only for the few bytes of two tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def pairs(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are next to each other."""
        found = self.stable.get((left, right))
        if found is None:
            if len(self.stable) > _KEPT_PAIRS:
                self.stable.clear()
            found = self.stable[left, right] = self.merged(self.token[left] + self.token[right]) == [left, right]
        return found

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """``last``, the last tokens of the first prefixes of ``data``, carried
        on to all of it: ``last[i]`` belongs to the first i + 1 bytes."""
        ranks, pairs = self.ranks, self.pairs
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ranks.get(data[start:end])
                if token is not None and (not start or pairs(last[start - 1], token)):
                    last.append(token)
                    break
        return last

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.token[last[end - 1]])
        return out[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """The tokens of one piece of the split."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) > _SHARED_PREFIX:
            return self.tokens(self.extend(data, []))
        known = self.last
        if len(known) > _KEPT_PREFIXES:
            known.clear()
        prefixes = [data[:end] for end in range(1, len(data) + 1)]
        last = []
        for prefix in prefixes:
            token = known.get(prefix)
            if token is None:
                break
            last.append(token)
        have = len(last)
        self.extend(data, last)
        for i in range(have, len(data)):
            known[prefixes[i]] = last[i]
        return self.tokens(last)

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace bytes start to stop of one piece and encode again from there."""
        data = data[:start] + new + data[stop:]
        return data, self.extend(data, last[:start])

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        pieces, found = self.pieces, SPLITTER.findall(text)
        try:
            return b"".join([pieces[p] for p in found])
        except KeyError:
            if len(pieces) > _KEPT_PIECES:
                pieces.clear()
            for p in set(found).difference(pieces):
                pieces[p] = b"".join(t.to_bytes(4, "little") for t in self.encode_piece(p.encode()))
            return b"".join([pieces[p] for p in found])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids of ``encode`` stand for."""
        return b"".join(map(self.token.__getitem__, memoryview(ids).cast("I").tolist()))


SPLITTER = regex.compile(SPLIT)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with its text replaced by ``ids``, an array of token ids.  A
    null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = [c for c in docs.columns if c != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                found = [array("I", encoder.encode(t or "")) for t in part.column("_text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(len(names))), pa.array(found, pa.list_(pa.int32()))], [*names, ids]
                )

    plain = docs.select(*names, docs[text].alias("_text"))
    schema = T.StructType([*docs.select(*names).schema, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return plain.mapInArrow(encode, schema)


def encoding_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text, decode the ids again and return doc_id, n_tokens and
    the SHA-256 of the ids (little-endian unsigned 32-bit) and of the decoded
    bytes.  A null text counts as empty; repeated rows each give a row."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
