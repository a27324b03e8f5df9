"""Byte-pair encoding of whole texts by a rank file, and decoding.

A text is split into pieces by a pattern, and each piece is encoded by itself: its bytes
are merged pair by pair, lowest rank first. Every worker merges a word once
and remembers its ids. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, map_arrow, read_table, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_REMEMBERED = 400_000
#: Pieces of more bytes keep their pairs in a heap, which is slower for short ones.
LONG_PIECE = 256
NO_RANK = 1 << 40


class LongSpace(Exception):
    """White space of more than one character, next to a space."""


class Words(dict):
    """Packed ids of words that follow a space, merged when first asked for."""

    def __init__(self, coder: BytePairs) -> None:
        super().__init__()
        self.coder = coder

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise LongSpace
        head, *tail = self.coder.pattern.findall(" " + word)
        if tail:
            ids = self[head[1:]] + self.coder._packed(tail)
        else:
            ids = self.coder._packed([head])
        if len(word) < 64:
            if len(self) > WORDS_REMEMBERED:
                for old in list(islice(self, WORDS_REMEMBERED // 2)):
                    del self[old]
            self[word] = ids
        return ids


class BytePairs:
    """Encodes and decodes by the ranks of a file with lines of base64 bytes and rank."""

    def __init__(self, ranks: str, pattern: str = PATTERN) -> None:
        import regex

        self.ranks = {base64.b64decode(b): int(r) for b, r in map(str.split, ranks.splitlines())}
        self.pieces = {r: b for b, r in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.after_space = Words(self)

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one piece: of all neighbouring parts, the pair with the lowest rank is merged, until none has one."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) > LONG_PIECE:
            return self._merged_by_heap(piece)
        rank = lambda i: self.ranks.get(parts[i] + parts[i + 1], NO_RANK)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(i) for i in range(len(parts) - 1)]
        while pairs and (low := min(pairs)) != NO_RANK:
            i = pairs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(i)
            if i:
                pairs[i - 1] = rank(i - 1)
        return [self.ranks[p] for p in parts]

    def _merged_by_heap(self, piece: bytes) -> list[int]:
        """The same ids as ``merged`` finds, in time that hardly grows faster than the piece.

        A part is known by its start. A pair in the heap counts only while its second part still ends where it did.
        """
        n = len(piece)
        ends, before = [*range(1, n + 1), 0], list(range(-1, n))
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := self.ranks.get(piece[i:i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            if ends[ends[start]] != end:
                continue
            ends[ends[start]], ends[start], before[end] = n, end, start
            for i in (before[start], start):
                if i >= 0 and ends[i] < n:
                    after = ends[ends[i]]
                    if (r := self.ranks.get(piece[i:after])) is not None:
                        heappush(pairs, (r, i, after))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at:ends[at]]])
            at = ends[at]
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as packed 32-bit integers.

        A piece starts at every single space, so the text is cut there and its words are looked
        up. Only in longer white space does a piece's end depend on what follows; the
        pattern then splits the whole text.
        """
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return b"".join([self._packed(self.pattern.findall(first)), *map(self.after_space.__getitem__, rest)])
        except LongSpace:
            return self._packed(self.pattern.findall(text))

    def _packed(self, pieces: list[str]) -> bytes:
        return array("i", [i for p in pieces for i in self.merged(p.encode())]).tobytes()

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for, joined."""
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(ranks: str) -> BytePairs:
    return BytePairs(ranks)


def _ranks(spark: SparkSession, path: str):
    with open(path, encoding="ascii") as f:
        return spark.sparkContext.broadcast(f.read())


def _lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(i) // 4 for i in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def encoded(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text); a null or empty text has no ids."""
    ranks = _ranks(docs.sparkSession, rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for part in _slices(batches):
            ids = _lists(list(map(coder.encode, part.column(1).to_pylist())))
            yield pa.record_batch({"doc_id": part.column(0), "ids": ids})
    return map_arrow(documents_of(docs, "doc_id", "text"), encode, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the bytes that the ids stand for; null ids give no bytes."""
    ranks = _ranks(tokens.sparkSession, rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for part in _slices(batches):
            raw = [coder.decode(i or ()) for i in part.column(1).to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(raw, pa.binary())], names=["doc_id", "ids", "bytes"])
    return map_arrow(documents_of(tokens, "doc_id", "ids"), decode, "doc_id long, ids array<int>, bytes binary")


def coded(docs: DataFrame, rank_file: str) -> DataFrame:
    """Each row of ``docs`` encoded and decoded again: doc_id, n_tokens, ids, and digests of ids and decoded bytes.

    One Python worker for each task does both, so words are remembered once.
    """
    ranks = _ranks(docs.sparkSession, rank_file)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for part in _slices(batches):
            packed = list(map(coder.encode, part.column(1).to_pylist()))
            digests = [sha256(coder.decode(memoryview(i).cast("i"))).hexdigest() for i in packed]
            yield pa.record_batch({"doc_id": part.column(0), "ids": _lists(packed),
                                   "decoded_sha256": pa.array(digests, pa.string())})
    both = map_arrow(documents_of(docs, "doc_id", "text"), code, "doc_id long, ids array<int>, decoded_sha256 string")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       "decoded_sha256")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of ids, and digests of its ids and of the bytes decoded from them."""
    return coded(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("ids")
