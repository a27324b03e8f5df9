"""Toxicity scores: boosted trees over a few dense features of each text.

The features are rates of toxic words (a lexicon learned from labelled rows, in
plain and in disguised spelling), how near they stand to "you", and rates of
capitals, punctuation, symbols and digits. Trees are fitted on labelled rows;
an isotonic curve over rows that the trees have not seen turns their output into
a chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.common import crc32_of_id, documents_of, free_name, map_arrow, read_table

FOLDS = 5
#: At most so many labelled rows, the first by hash, train a model; the lexicon has at most so many words.
TRAINING_ROWS = 20_000
LEXICON_WORDS = 400
WORDS = re.compile(r"[^\W\d_]+")
#: Starts at a word's first letter and never gives letters back, so that one very long word is read once.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0-9@$!*.|]++(?:[^\W\d_]++[0-9@$!*.|]*+)+")
PLAIN_LETTERS = str.maketrans("013457@$!|", "oieastasil", "*.")
#: "You" and "your" in English, French, German, Spanish and Italian.
SECOND_PERSON = frozenset("""you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine
ihr euch sie ihnen tú ti tus usted ustedes vosotros vuestro voi vostro""".split())
FEATURES = ("toxic words", "toxic rate", "toxic weight", "different toxic words", "near you", "disguised words",
            "words", "capitals", "exclamations", "questions", "symbols", "digits")


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of FEATURES for one whole text; a null text is empty."""
    text = text or ""
    words = WORDS.findall(text.lower())
    hits = [i for i, w in enumerate(words) if w in lexicon]
    disguised = 0
    if any(c in text for c in "013457@$!|*."):
        spelled = (m[0].lower().translate(PLAIN_LETTERS) for m in DISGUISED.finditer(text))
        disguised = sum(w in lexicon for w in spelled)
    near = 0.0
    if hits:
        you = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
        if len(you):
            at = np.searchsorted(you, hits)
            before, after = you[np.maximum(at - 1, 0)], you[np.minimum(at, len(you) - 1)]
            near = float((1 / np.minimum(np.abs(hits - before), np.abs(hits - after))).max())
    n, chars = max(len(words), 1), max(len(text), 1)
    raw = text.encode()
    kept = len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [len(hits) + disguised, len(hits) / n, sum(lexicon[words[i]] for i in hits),
            len({words[i] for i in hits}), near, disguised, np.log1p(len(words)), (len(raw) - kept) / chars,
            text.count("!") / chars, text.count("?") / chars,
            (len(raw) - len(raw.translate(None, b"#$%&*@^~|<>{}[]\\+="))) / chars,
            (len(raw) - len(raw.translate(None, b"0123456789"))) / chars]


@dataclass
class BoostedTrees:
    """Newton-boosted complete trees over binned features, for the logistic loss."""

    trees: int = 60
    depth: int = 3
    rate: float = 0.15
    bins: int = 32
    edges: list[np.ndarray] = field(default_factory=list)
    splits: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(np.unique(c), np.linspace(0, 1, self.bins)[:-1])) for c in x.T]
        b, rate = self._binned(x), np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.base = float(np.log(rate / (1 - rate)))
        z = np.full(len(y), self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-z))
            g, h, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            feature, cut = np.zeros(2 ** self.depth, np.int64), np.full(2 ** self.depth, self.bins)
            for level in range(self.depth):
                width = 2 ** level
                best = np.full(width, 1e-6)
                for j in range(x.shape[1]):
                    at = node * (self.bins + 1) + b[:, j]
                    gs, hs = (np.bincount(at, v, width * (self.bins + 1)).reshape(width, -1).cumsum(axis=1)
                              for v in (g, h))
                    right, weight = gs[:, -1:] - gs, hs[:, -1:] - hs
                    gain = gs ** 2 / (hs + 1) + right ** 2 / (weight + 1) - gs[:, -1:] ** 2 / (hs[:, -1:] + 1)
                    gain[(hs < 1) | (weight < 1)] = 0
                    top = gain.argmax(axis=1)
                    better = gain[np.arange(width), top] > best
                    best = np.where(better, gain[np.arange(width), top], best)
                    feature[width:2 * width][better], cut[width:2 * width][better] = j, top[better]
                at = width + node
                node = node * 2 + (b[np.arange(len(b)), feature[at]] > cut[at])
            size = 2 ** self.depth
            leaf = self.rate * np.bincount(node, g, size) / (np.bincount(node, h, size) + 1)
            self.splits.append((feature, cut))
            self.leaves.append(leaf)
            z += leaf[node]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        b, z, rows = self._binned(x), np.full(len(x), self.base), np.arange(len(x))
        for (feature, cut), leaf in zip(self.splits, self.leaves):
            node = np.ones(len(x), np.int64)
            for _ in range(self.depth):
                node = node * 2 + (b[rows, feature[node]] > cut[node])
            z += leaf[node - 2 ** self.depth]
        return z


def isotonic(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step curve nearest to ``y``, as points (z, chance): neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []
    at, where = np.unique(z, return_inverse=True)
    for place, total, n in zip(at, np.bincount(where, y), np.bincount(where)):
        pools.append([total, n, place, place])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2], high]
    points = [(end, total / n) for total, n, low, high in pools for end in dict.fromkeys((low, high))]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration curve; without trees, every score is the curve's only value."""

    lexicon: dict[str, float]
    trees: BoostedTrees | None
    curve: tuple[np.ndarray, np.ndarray]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chances, 0 to 1, that the texts are toxic."""
        if self.trees is None or not texts:
            return np.full(len(texts), self.curve[1][0])
        z = self.trees.predict(np.array([text_features(t, self.lexicon) for t in texts]))
        return np.interp(z, *self.curve)


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_WORDS) -> dict[str, float]:
    """Words that mark toxic texts in ``labelled`` (text, toxic), with their log odds; by distinct words of each text."""
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = words.where("word != ''").groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    top = (counts.where(F.col("t") >= max(3, toxic // 200)).withColumn("odds", odds).where("odds > 1.5")
           .orderBy(F.desc(F.col("odds") * F.sqrt("t")), "word").limit(size))
    return {r["word"]: r["odds"] for r in top.collect()}


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic) of ids outside the held-out fold (crc32 of the id, modulo 5, is 0).

    Ids with a null label, or with both labels, are left out. At most ``rows`` labelled rows are used; a
    repeated document counts each time.
    """
    known = (documents_of(labels, "doc_id", "toxic").where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
             .where("toxic = most").select("doc_id", "toxic", (crc32_of_id("doc_id") % FOLDS).alias("fold"))
             .where("fold != 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    labelled = documents_of(docs, "doc_id", "text").join(F.broadcast(known), "doc_id")
    lexicon = learn_lexicon(labelled.where("fold != 1"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [text_features(t, lexicon) for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "toxic": batch.column(2), "fold": batch.column(3),
                                   "x": pa.array(x, pa.list_(pa.float64()))})

    found = map_arrow(labelled.select("doc_id", "text", F.col("toxic").cast("int"), F.col("fold").cast("int")), measure,
                      "doc_id long, toxic int, fold int, x array<double>")
    found = found.orderBy(F.xxhash64("doc_id"), "doc_id", "x").limit(rows).toPandas()  # ids may repeat
    found = found.sort_values("doc_id", kind="stable")
    y, last = found["toxic"].to_numpy(float), (found["fold"] == 1).to_numpy()
    if len(set(y[~last])) < 2 or not last.any():
        return ToxicityModel(lexicon, None, (np.array([0.0]), np.array([y.mean() if len(y) else 0.0])))
    x = np.array(found["x"].to_list())
    trees = BoostedTrees().fit(x[~last], y[~last])
    return ToxicityModel(lexicon, trees, isotonic(trees.predict(x[last]), y[last]))


def scored(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text in a new ``column``; a null text scores as an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text").to_pylist())
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, column])
    return map_arrow(docs, score, docs.withColumn(column, F.lit(0.0)).schema)


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``limit``, unchanged."""
    name = free_name(docs, "toxicity")
    kept = scored(docs, train_toxicity(docs, labels), name).where(F.col(name) < limit)
    return kept.select(*(kept[f"`{c}`"] for c in docs.columns))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance of being toxic."""
    docs = documents_of(read_table(spark, folder, "documents"), "doc_id", "text")
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    return scored(docs, model).select("doc_id", (crc32_of_id("doc_id") % FOLDS == 0).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
