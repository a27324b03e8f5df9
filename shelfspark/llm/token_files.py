"""Token ids as Arrow IPC files of equal-length sequences.

Each file holds record batches of two fixed-size-list columns: ``ids`` and
``mask`` (true for a token, false for padding). A memory-mapped reader
gets any sequence, or the ids of any document, as a view of the file
without copying. Documents follow each other in ascending id order, within a
file and from file to file; only the last sequence of a file is padded.

The index that :func:`write_token_files` returns names, for each document,
its file and its place there. Spark commits the index, so files of task
attempts that failed are never referred to.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, map_arrow, read_table, tokenizer_file
from shelfspark.session import saved, work_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
WORDS_REMEMBERED = 1_300_000
INDEX_SCHEMA = "doc_id long, shard int, file string, first long, n_tokens long"


def _open_store(folder: str) -> tuple[pafs.FileSystem, str]:
    if "://" in folder or folder.startswith("file:"):
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), os.path.abspath(folder)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    Exact for tokenizers that drop white space and never merge across it:
    the ids of a text are then those of its words in order. Words are cut at
    ASCII white space only; the tokenizer handles all other kinds. If it lowers
    case, A-Z are lowered first, and if it always cuts a full stop or comma from the
    letters before it, so does this class: fewer different words are left.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        normalizer = json.loads(definition).get("normalizer") or {}
        steps = normalizer.get("normalizers", [normalizer])
        self.lowers = any(step.get("type") == "Lowercase" for step in steps)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.word_ends = None
        if suffix:
            self.word_ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.word_ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        ids = lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        self.ends = tuple(c.encode() for c in ".," if ids("ab" + c) == ids("ab") + ids(c))
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed integers; none for a null text."""
        raw = [(t or "").encode() for t in texts]
        split = [(t.lower() if self.lowers else t).split() for t in raw]
        known = self.known
        if len(known) > WORDS_REMEMBERED:
            for word in list(islice(known, WORDS_REMEMBERED // 2)):
                del known[word]
        new = [w for w in set().union(*split) if w not in known]
        ended = [w for w in new if w.endswith(self.ends) and w[-2:-1].isalpha()]
        new = list({*new, *self.ends, *(w[:-1] for w in ended)}.difference(ended, known))
        for at in range(0, len(new), 2_000):
            known.update(self._encode_words(new[at:at + 2_000]))
        for word in ended:
            known[word] = known[word[:-1]] + known[word[-1:]]
        return [b"".join(map(known.__getitem__, words)) for words in split]


    def _encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Plain words go through the tokenizer as one text, cut where its tokens end a word; others singly."""
        texts = [w.decode() for w in words]
        plain = [self.word_ends is not None and t.isalpha() and t.lower().isalpha() and is_normalized("NFC", t)
                 for t in texts]
        together = [w for w, p in zip(words, plain) if p]
        ids = np.array(self._ids([b" ".join(together).decode()])[0], self.dtype)
        ends = np.flatnonzero(self.word_ends[ids]) + 1 if together else []
        if len(ends) != len(together):
            plain, together = [False] * len(words), []
        packed, size = ids.tobytes(), self.dtype.itemsize
        starts = [0, *(np.asarray(ends) * size).tolist()]
        yield from ((w, packed[a:b]) for w, a, b in zip(together, starts, starts[1:]))
        single = [i for i, p in enumerate(plain) if not p]
        for i, found in zip(single, self._ids([texts[i] for i in single])):
            yield words[i], array("H" if size == 2 else "I", found).tobytes()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class TokenFileWriter:
    """Writes a stream of packed ids as batches of equal-length sequences."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int) -> None:
        self.dtype, self.length = dtype, length
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.out = pa.ipc.new_file(sink, self.schema)
        self.held: list[bytes] = []
        self.held_ids = 0
        self.written = 0

    def append(self, ids: bytes) -> int:
        """Adds a document's ids and returns the position of its first."""
        first = self.written + self.held_ids
        self.held.append(ids)
        self.held_ids += len(ids) // self.dtype.itemsize
        if self.held_ids >= self.length * SEQUENCES_PER_BATCH:
            self._flush(last=False)
        return first

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.held), self.dtype)
        batch = self.length * SEQUENCES_PER_BATCH
        full = len(ids) // batch * batch
        for at in range(0, full, batch):
            self._write(ids[at:at + batch], batch)
        rest = ids[full:]
        if last and len(rest):
            self._write(rest, -(-len(rest) // self.length) * self.length)
        self.written += full
        self.held, self.held_ids = [rest.tobytes()], len(rest)

    def _write(self, ids: np.ndarray, size: int) -> None:
        padded = np.zeros(size, self.dtype)
        padded[:len(ids)] = ids
        arrays = (pa.array(padded), pa.array(np.arange(size) < len(ids)))
        self.out.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(a, type=f.type) for a, f in zip(arrays, self.schema)],
            schema=self.schema))

    def close(self) -> None:
        self._flush(last=True)
        self.out.close()


class TokenFile:
    """Random access to the sequences of one file; local files are memory-mapped."""

    def __init__(self, path: str) -> None:
        store, inner = _open_store(path)
        local = isinstance(store, pafs.LocalFileSystem)
        self.source = pa.memory_map(inner) if local else store.open_input_file(inner)
        self.reader = pa.ipc.open_file(self.source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.per_batch = self.length * SEQUENCES_PER_BATCH
        self.at, self.flat = -1, np.array([])

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (a view of the file) and mask of sequence ``i``."""
        batch = self.reader.get_batch(i // SEQUENCES_PER_BATCH)
        k = i % SEQUENCES_PER_BATCH
        return (batch.column("ids")[k].values.to_numpy(),
                batch.column("mask")[k].values.to_numpy(zero_copy_only=False))

    def ids(self, first: int, n: int) -> np.ndarray:
        """``n`` ids from position ``first`` on; a view unless they span batches."""
        parts = []
        while n > 0:
            k, skip = divmod(first, self.per_batch)
            if k != self.at:
                self.at, self.flat = k, self.reader.get_batch(k).column("ids").values.to_numpy()
            parts.append(self.flat[skip:skip + n])
            first, n = first + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [self.flat[:0]])

    def close(self) -> None:
        self.flat = np.array([])
        self.source.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1,
                      sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into token files under ``folder`` and returns their index.

    Every text is encoded whole, and ``end_id`` follows each document. A null
    or empty text is that id alone. Rows with the same id, or with none, are all
    kept, ordered by text; null ids come first. An empty table gives no file.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    store, inner = _open_store(folder)
    store.create_dir(inner, recursive=True)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex[:8]}.arrow"
        writer, rows = None, []
        encoder = _encoder(definition.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        target, path = _open_store(name)
        sink = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                if writer is None:
                    sink = target.open_output_stream(path)
                    writer = TokenFileWriter(sink, encoder.dtype, sequence_length)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    rows.append((doc_id, writer.append(ids), len(ids) // encoder.dtype.itemsize))
        if writer is None:
            return
        writer.close()
        sink.close()
        for at in range(0, len(rows), 50_000):
            ids, first, n = zip(*rows[at:at + 50_000])
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "shard": pa.array([shard] * len(ids), pa.int32()),
                "file": pa.array([name] * len(ids), pa.string()), "first": pa.array(first, pa.int64()),
                "n_tokens": pa.array(n, pa.int64())})

    ordered = (documents_of(docs, "doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return saved(map_arrow(ordered, encode, INDEX_SCHEMA), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """What the files hold for each document of ``index``.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32
    (crc32 of its ids as little-endian unsigned 32-bit integers), file.
    """
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))  # a row for each file
    before = sizes.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for path, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if path != name:
                    if file:
                        file.close()
                    name, file = path, TokenFile(path)
                sums.append(zlib.crc32(file.ids(first, n).astype("<u4")))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "start": batch.column("start"),
                                   "n_tokens": batch.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64()),
                                   "file": batch.column("file")})
        if file:
            file.close()

    placed = index.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "file", "first")
    return map_arrow(placed, read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into token files and read back from them."""
    index = write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"),
                              work_dir(spark, "token-files"))
    return read_token_files(index)
