"""Document fingerprints: Merkle trees over sections, paragraphs and passages.

A text is cut into passages of about 32 bytes where the bytes themselves say so, and
at line ends, so an edit moves no cut beyond its own passage. Lines are paragraphs, and
paragraphs form sections, again by content or at blank lines. Each level hashes the
hashes below it.

As text, a fingerprint is ``root:section;section...``, a section ``paragraph,paragraph...``, and
a paragraph the short hashes of its passages. Equal roots mean equal texts;
otherwise only branches that differ need a look to find the edits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, map_arrow, read_table

SHORT = 8
FIRST_ID = -(1 << 63)


def _hash(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null and empty texts share one."""
    raw = (text or "").encode()
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    ends = b == 10
    if len(b) >= 4:
        four = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
        ends[3:] |= (four * np.uint32(0x9E3779B1)) >> 27 == 0
    cuts = (np.flatnonzero(ends) + 1).tolist()
    if not cuts or cuts[-1] != len(raw):
        cuts.append(len(raw))
    sections, paragraphs, passages, above, top, at = [], [], [], [], [], 0
    for cut in cuts:
        passages.append(_hash(raw[at:cut]))
        at, done = cut, cut == len(raw)
        if done or raw[cut - 1] == 10:
            paragraph = _hash(b"".join(passages))
            above.append(paragraph)
            paragraphs.append("".join(p.hex()[:SHORT] for p in passages))
            passages = []
            if done or paragraph[0] % 8 == 0 or raw[cut:cut + 1] == b"\n":
                top.append(_hash(b"".join(above)))
                sections.append(",".join(paragraphs))
                above, paragraphs = [], []
    return f"{_hash(b''.join(top)).hex()}:{';'.join(sections)}"


def _passages(print_: str) -> Counter:
    joined = print_.partition(":")[2].replace(";", "").replace(",", "")
    return Counter(joined[at:at + SHORT] for at in range(0, len(joined), SHORT))


def likeness(a: str, b: str) -> float:
    """Share of passages that two fingerprints have in common, of the longer one: 1 if the texts are equal."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    x, y = _passages(a), _passages(b)
    return min(sum((x & y).values()) / max(x.total(), y.total()), 1 - 1e-9)


def edited_paragraphs(before: str, after: str) -> list[tuple[int, int]]:
    """(section, paragraph) of each paragraph of ``after`` that ``before`` lacks; equal branches are skipped."""
    if before.partition(":")[0] == after.partition(":")[0]:
        return []
    old = before.partition(":")[2].split(";")
    known, paragraphs = set(old), {p for s in old for p in s.split(",")}
    return [(i, j) for i, s in enumerate(after.partition(":")[2].split(";")) if s not in known
            for j, p in enumerate(s.split(",")) if p not in paragraphs]


def with_next_document(docs: DataFrame) -> DataFrame:
    """Rows in runs: each run holds neighbours by falling doc_id, and at its end the document that follows it.

    Columns: run, guest (true for that last one), doc_id, text. The last document is followed by
    the first; null ids come last, and equal ids are ordered by text. Each run is in one partition.
    """
    spark = docs.sparkSession
    rows = documents_of(docs, "doc_id", "text").withColumn("at", F.coalesce("doc_id", F.lit(FIRST_ID)))
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(rows.approxQuantile("at", [i / runs for i in range(1, runs)], 1 / (4 * runs))
                       if runs > 1 else []).astype(np.int64)

    @F.pandas_udf("int")
    def run_of(at: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, at.to_numpy(), side="right"))

    rows = rows.withColumn("run", run_of("at"))
    firsts = rows.groupBy("run").agg(F.max("at").alias("at"))  # a row for each run
    order = Window.orderBy("run")
    last = F.max("run").over(Window.partitionBy())
    firsts = firsts.select("at", F.coalesce(F.lag("run").over(order), last).alias("run"))
    guests = rows.drop("run").join(F.broadcast(firsts), "at")
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return (both.repartitionById(len(bounds) + 1, "run").sortWithinPartitions("run", "guest", F.desc("at"), "text")
            .select("run", "guest", "doc_id", "text"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = None, []
    names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        for run, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            if guest and held is None:
                continue
            own = fingerprint(text)
            if held is not None:
                before, before_text, before_print = held
                cut = len(before_text) // 3
                edited = before_text[:len(before_text) - cut] + text[:cut]
                other = fingerprint(edited)
                rows.append((before, len(before_text), hashlib.sha256(edited.encode()).hexdigest(), before_print, other,
                             likeness(before_print, other), likeness(before_print, own)))
            held = None if guest else (doc_id, text, own)
            if len(rows) >= 1000:
                yield batch_of(rows)
                rows = []
    if rows:
        yield batch_of(rows)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text, and how they follow an edit.

    The edit replaces the last third of a text's characters by the first as many of the next document, by
    falling doc_id. Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next document).
    A null text is empty; repeated rows are each other's neighbours.
    """
    return map_arrow(with_next_document(docs), _compare,
                     "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                     "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited text and with the next document."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
