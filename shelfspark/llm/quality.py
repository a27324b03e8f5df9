"""Quality scores learned without labels.

Several simple rules vote on each document: good, poor, or no opinion. They overlap
and err, so expectation maximisation estimates how often each is right from how they
agree over all documents. What it then believes of a document (the posterior) is the
label on which a linear scorer over hashed features of the words is trained.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, free_name, map_arrow, read_table

#: The scorer has so many weights and learns from at most so many documents, the first by hash.
BUCKETS, EXAMPLES = 1 << 16, 10_000
POOR, GOOD, SILENT = 0, 1, 2
#: Frequent short words of English, French, German, Spanish and Italian.
FREQUENT = frozenset("""the of and to in is that it for with as be are on le la les de des et un une que qui dans pour
der die das und den von zu mit ist ein eine nicht el los las y en por con del se il di che per non""".split())
RULES = ("repeated words", "repeated pairs", "capitals", "symbols", "separators", "repeated lines", "frequent words", "length",
         "word length")


def again(words: list[str]) -> float:
    """Share of words that repeat the one before them."""
    return sum(map(eq, words, words[1:])) / max(len(words), 1)


def votes(text: str | None) -> str:
    """One digit for each of RULES: 0 poor, 1 good, 2 no opinion. Without words, the two on length vote poor."""
    text = text or ""
    words = text.split()
    if not words:
        return "222222200"
    n, chars = len(words), len(text)
    rule = lambda value, poor, good: POOR if value > poor else GOOD if value < good else SILENT
    raw = text.encode()
    counts = Counter(words)
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    symbols = len(raw) - len(raw.translate(None, b"#$%&*@^~<>{}[]\\+=!"))
    bars = len(raw) - len(raw.translate(None, b"|_/"))
    lines = [x for x in text.split("\n") if x]
    frequent = sum(counts[w] for w in FREQUENT if w in counts) / n
    pairs = len(set(zip(words, words[1:]))) / n
    found = (rule(again(words), 0.2, 0.02) if n >= 20 else SILENT, rule(-pairs, -0.5, -0.8) if n >= 20 else SILENT,
             rule(capitals / chars, 0.3, 0.08), rule(symbols / chars, 0.05, 0.01), rule(bars / chars, 0.03, 0.005),
             rule(1 - len(set(lines)) / len(lines), 0.3, 0.05) if len(lines) > 3 else SILENT,
             rule(-frequent, -0.03, -0.12) if n >= 20 else SILENT, GOOD if n > 50 else SILENT,
             rule(abs(chars / n - 6.5), 5, 2.5))
    return "".join(map(str, found))


def posterior(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """For each pattern of votes, the chance that such a document is good.

    ``patterns`` counts the documents of each. Expectation maximisation over the share of
    good documents and, for each rule, how often it votes good or poor on either kind.
    """
    if not patterns:
        return {}
    v = np.array([[int(c) for c in p] for p in patterns])
    n = np.array(list(patterns.values()), float)
    good = np.clip((v == GOOD).sum(axis=1) / np.maximum((v != SILENT).sum(axis=1), 1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for weight in (n * good, n * (1 - good)):
            share = (weight.sum() + 1) / (n.sum() + 2)
            right = ((weight[:, None] * (v == GOOD)).sum(axis=0) + 1) / ((weight[:, None] * (v != SILENT)).sum(axis=0) + 2)
            logs.append(np.log(share) + np.where(v == GOOD, np.log(right), np.where(v == POOR, np.log(1 - right), 0))
                        .sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return dict(zip(patterns, good.tolist()))


class _Buckets(dict):
    """Hashed bucket of a word's shape: runs of capitals, small letters, digits and other signs."""

    def __missing__(self, word: str) -> int:
        shape = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d+", "0", word))
        bucket = zlib.crc32(shape.encode()) % BUCKETS
        if len(self) > 200_000:
            self.clear()
        self[word] = bucket
        return bucket


@lru_cache(maxsize=1)
def _buckets() -> _Buckets:
    return _Buckets()


def hashed_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of a whole text: shares of word shapes and frequent words, and ranges of a few rates."""
    words = (text or "").split()
    n = max(len(words), 1)
    at = np.fromiter(map(_buckets().__getitem__, words), np.int64, len(words))
    known = Counter(words)
    lines = [x for x in (text or "").split("\n") if x]
    ranges = [f"words {len(words).bit_length()}", f"different {10 * len(known) // n}",
              f"again {int(10 * again(words))}",
              f"lines {10 * len(set(lines)) // max(len(lines), 1)}", f"length {min(len(text or '') // n, 30)}",
              f"frequent {20 * sum(known[w] for w in FREQUENT if w in known) // n}"]
    buckets, counts = np.unique(at, return_counts=True)
    own = [zlib.crc32(r.encode()) % BUCKETS for r in ranges]
    return np.concatenate([buckets, own]), np.concatenate([np.sqrt(counts / n), np.full(len(own), 0.5)])


@dataclass
class LinearScorer:
    """Logistic regression over hashed features."""

    weights: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(cls, features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 300) -> LinearScorer:
        """Gradient steps over all examples at once; ``labels`` are chances."""
        at, values = (np.concatenate([f[k] for f in features]) for k in (0, 1))
        row = np.repeat(np.arange(len(features)), [len(f[0]) for f in features])
        w, bias, squares = np.zeros(BUCKETS), 0.0, np.full(BUCKETS, 1e-8)
        for _ in range(steps):
            z = np.bincount(row, values * w[at], len(features)) + bias
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
            g = np.bincount(at, values * error[row], BUCKETS) / len(features) + 1e-5 * w
            squares += g ** 2
            w -= 0.3 * g / np.sqrt(squares)
            bias -= error.mean()
        return cls(w, float(bias))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chances, 0 to 1, that the texts are good."""
        z = [float(v @ self.weights[b]) + self.bias for b, v in map(hashed_features, texts)]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_scorer(docs: DataFrame, examples: int = EXAMPLES) -> LinearScorer:
    """A scorer from the votes over all ``docs``; an empty table gives one that scores everything 0.5.

    At most ``examples`` rows train the weights, the first by a hash of their ids; repeated rows count each time.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(map(votes, batch.column(0).to_pylist()))
            yield pa.record_batch({"pattern": pa.array(list(found), pa.string()),
                                   "n": pa.array(list(found.values()), pa.int64())})

    texts = documents_of(docs, "text")
    counted = map_arrow(texts, vote, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    believed = posterior({r["pattern"]: r["n"] for r in counted.orderBy("pattern").collect()})  # 3 ** 9 rows at most

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*hashed_features(t), believed[votes(t)]) for t in batch.column(0).to_pylist()]
            buckets, values, labels = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({"buckets": pa.array(buckets, pa.list_(pa.int64())),
                                   "amounts": pa.array(values, pa.list_(pa.float64())),
                                   "good": pa.array(labels, pa.float64()), "row": batch.column(1)})

    first = documents_of(docs, "doc_id").select(F.xxhash64("doc_id").alias("h")).orderBy("h").limit(examples)
    last = first.agg(F.max("h")).first()[0]
    if last is None:
        return LinearScorer(np.zeros(BUCKETS))
    chosen = documents_of(docs, "doc_id", "text").where(F.xxhash64("doc_id") <= last)
    prepared = map_arrow(chosen.select("text", F.xxhash64("doc_id", "text").alias("row")), prepare,
                         "buckets array<long>, amounts array<double>, good double, row long")
    rows = prepared.orderBy("row").limit(examples).toPandas()  # ids may be null or repeat
    rows = rows.sort_values("good", kind="stable")
    return LinearScorer.fit(list(zip(rows["buckets"], rows["amounts"])), rows["good"].to_numpy())


def scored(docs: DataFrame, scorer: LinearScorer, column: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text in a new ``column``; a null text scores as an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scorer.scores(batch.column("text").to_pylist())
            yield pa.record_batch([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, column])
    return map_arrow(docs, score, docs.withColumn(column, F.lit(0.0)).schema)


def good_documents(docs: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``limit`` or more, unchanged."""
    name = free_name(docs, "quality")
    kept = scored(docs, train_scorer(docs), name).where(F.col(name) >= limit)
    return kept.select(*(kept[f"`{c}`"] for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality and whether a corpus should keep it."""
    docs = documents_of(read_table(spark, folder, "documents"), "doc_id", "text")
    return scored(docs, train_scorer(docs)).select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
