"""Draws the documents that look most like a target corpus, by importance resampling.

1. Words (and runs of them) are hashed into buckets. How often each bucket occurs in
   the documents and in the target texts gives its gain: the log of the ratio.
2. A document's weight is the sum of the gains of its features, looked up in one array.
   Gumbel noise on top turns "the highest scores" into a weighted draw without replacement.
3. The last score that is drawn is found by quickselect: counts of the rows before some
   random pivots narrow the range that holds it. Nothing but those pivots is sorted.
4. Only the documents drawn are sorted, to rank them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, map_arrow, read_table
from shelfspark.session import saved

BUCKETS = 10_000
RUN_WORDS = 1
MIN_WORDS = 20
DRAW_PERCENT = 10
SEED = "2024"
PIVOTS = 24
PIECE_BYTES = 1 << 20
#: Lower-cases A-Z; every other ASCII character but letters and digits separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                for c in range(256))


def word_pieces(text: bytes | None, table: bytes = LETTERS) -> Iterator[list[bytes]]:
    """The words of a text of any length, in lists that each cover about a megabyte."""
    text = (text or b"").translate(table)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def feature_buckets(text: bytes | None, run_words: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its number of words, and the buckets of all runs that end in it."""
    before: list[bytes] = []
    for new in word_pieces(text):
        words = before + new
        runs = list(new)
        for k in range(2, run_words + 1):
            first = max(len(before) - k + 1, 0)
            runs += [b" ".join(words[i:i + k]) for i in range(first, len(words) - k + 1)]
        yield len(new), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets
        before = words[len(words) - run_words + 1:] if len(words) >= run_words else words


def _texts(batch: pa.RecordBatch, name: str) -> Iterator[bytes | None]:
    return (v.as_py() for v in batch.column(name).cast(pa.binary()))


def bucket_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences of each bucket's features in the column ``text``, over all rows.

    Tasks count on their own; what reaches the driver has one row per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch, "text"):
                for _, found in feature_buckets(text, run_words, buckets):
                    seen += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(seen)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(seen[used], pa.int64())})

    rows = map_arrow(documents_of(texts, "text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier a bucket is in the target, smoothed by one, rounded down."""
    s, t, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((float(b) + 1) * (s + n) / ((float(a) + 1) * (t + n))))
                     for a, b in zip(source, target)], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, run_words: int = RUN_WORDS) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row of ``docs``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in enumerate(_texts(batch, "text")):
                for words, found in feature_buckets(text, run_words, len(gains)):
                    sums[row] += words, len(found), gains[found].sum()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": sums[:, 0],
                                   "n_features": sums[:, 1], "weight": sums[:, 2]})

    return map_arrow(documents_of(docs, "doc_id", "text"), weigh,
                     "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: str) -> Column:
    """Thousandths of a standard Gumbel draw, fixed by the seed and the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("null")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))


#: Order of the draw: highest score, then smallest id (null last). The row number parts equal rows.
KEY = {"down": "long", "no_id": "boolean", "doc_id": "long", "n_features": "long", "row": "long"}


def _key() -> Column:
    return F.struct((-F.col("score")).alias("down"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "n_features", "row")


def _fixed(key: tuple) -> Column:
    return F.struct(*(F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(key, KEY.items())))


def select_key(rows: DataFrame, k: int) -> tuple:
    """The k-th smallest key (from 1) of ``rows``, which must hold at least k rows.

    Every pass picks random pivots between the bounds known so far and counts the rows
    before each of them. No two keys are equal, so the counts say exactly whether the
    wanted key is a pivot, or between which two pivots it lies.
    """
    rows = rows.select(_key().alias("key"))
    before, turn = 0, 0
    while True:
        turn += 1
        pivots = rows.orderBy(F.xxhash64("key.row", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted((tuple(p.key) for p in pivots), key=lambda p: [(v is not None, v) for v in p])
        smaller = rows.agg(*(F.count_if(F.col("key") < _fixed(p)) for p in pivots)).first()
        low = high = None
        for pivot, n in zip(pivots, smaller):
            if before + n == k - 1:
                return pivot
            if before + n > k - 1:
                high = pivot
                break
            low, passed = pivot, n + 1
        if low is not None:
            rows, before = rows.where(F.col("key") > _fixed(low)), before + passed
        if high is not None:
            rows = rows.where(F.col("key") < _fixed(high))


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their place in the order of the draw, from 1.

    The sort spreads over tasks by key ranges. A place is the row's position in its
    task plus the rows of the tasks before; that list has one entry for each task.
    """
    at = F.monotonically_increasing_id()
    placed = saved(rows.orderBy(*(_key()[name] for name in KEY)).withColumn("at", at), "drawn")
    task = F.shiftright("at", 33)
    sizes = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("task")) - F.col("n")
    return (placed.withColumn("task", task).join(sizes.select("task", earlier.alias("earlier")), "task")
            .withColumn("rank", F.col("earlier") + F.col("at").bitwiseAND((1 << 33) - 1) + 1)
            .select(*rows.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAW_PERCENT, min_words: int = MIN_WORDS,
             run_words: int = RUN_WORDS, buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """Scores all ``docs`` (doc_id, text) by likeness to ``target`` (text) and ranks those drawn.

    Drawn are ``percent`` of the documents that have at least ``min_words`` words, rounded
    down. All rows come back, with doc_id, n_features, weight, score and rank (null if not
    drawn). Null and empty texts have no features and weight 0. Rows that repeat an id
    are drawn each on its own, though with the same noise. Rows without an id come last
    among equal scores. Other columns of the inputs are not read.
    """
    gains = bucket_gains(bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets))
    scored = weighed(docs, gains, run_words).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    out = ["doc_id", "n_features", "weight", "score"]
    able = scored.where(F.col("n_words") >= min_words)
    k = percent * able.count() // 100
    no_rank = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select(*out, no_rank)
    drawn = (F.col("n_words") >= min_words) & (_key() <= _fixed(select_key(able, k)))
    return ranked(scored.where(drawn)).select(*out, "rank").union(scored.where(~drawn).select(*out, no_rank))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth that is drawn by it."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
