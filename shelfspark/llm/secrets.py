"""Finds secrets: three kinds by pattern, and others by a character network.

Patterns find assigned passwords and tokens, access keys and long hex strings.
Other long strings that mix letters and digits are candidates; a small
convolutional network reads each with the characters around it. Its training
examples are labelled by the patterns: what they find is secret, other long
strings are not. Generated examples of both join them, so that small tables and tables
with few findings have a network too. Half of the secret examples get the surroundings of a harmless one,
so that the network learns the look of the secret itself. Scores are calibrated
on held-out examples; the threshold is one half, or lower where the required share of secrets needs it.
"""

from __future__ import annotations

import heapq
import random
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfspark.llm.common import documents_of, map_arrow, read_table

KINDS = ("assign", "access", "hex", "learned")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LONG_WORD = re.compile(r"\S{12,}")
#: Training takes so many windows of each label, and so many plain long words of one document.
EXAMPLES, WORDS_EACH = 3000, 3
#: So many generated windows of each label are added.
GENERATED = 1000
PLAIN_WORDS = """about account after archive article before button chapter color company content country daily default
document example family figure final free general guide header history house image index item language large letter
library light list market message model month music name network number open order page part people picture place point
press product profile public question release report result school section service short simple site small start state
story street summer system table test time title travel update user version video water week window work world year
""".split()
CONTEXT, WINDOW = 24, 96
SPANS_SCHEMA = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of what the patterns find, in that order."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def reach(known: list[tuple[int, int, int]]) -> Callable[[int], int]:
    """Tells how far those spans of ``known``, sorted by start, extend that start before a given place."""
    starts, ends = [a for a, _, _ in known], [0, *accumulate((b for _, _, b in known), max)]
    return lambda place: ends[bisect_left(starts, place)]


def candidate_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long strings of letters and digits that no pattern has found, or only a part of them."""
    found, known_end = [], reach(known)
    for m in CANDIDATE.finditer(text):
        s = m[0]
        if not s.isalpha() and any(c.isdigit() for c in s) and any(c.isalpha() for c in s) \
                and known_end(m.start() + 1) < m.end():
            found.append(m.span())
    return found


def windows(text: str, start: int, end: int) -> list[str]:
    """The span with its surroundings, as windows of equal length that cover all of it."""
    step = WINDOW - 2 * CONTEXT
    padded = " " * CONTEXT + text[max(0, start - CONTEXT):start].rjust(CONTEXT)[-CONTEXT:]
    whole = padded[CONTEXT:] + text[start:end + CONTEXT]
    return [whole[at:at + WINDOW].ljust(WINDOW) for at in range(0, end - start, step)]


def _codes(texts: list[str]) -> np.ndarray:
    raw = np.frombuffer("".join(texts).encode("ascii", "replace"), np.uint8).reshape(len(texts), -1)
    return np.clip(raw.astype(np.int64) - 31, 0, 95)


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, maximum over positions, logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5
    width: int = 5

    @classmethod
    def new(cls, size: int = 8, filters: int = 24, width: int = 5) -> CharacterNetwork:
        rng = np.random.default_rng(3)
        return cls(rng.normal(0, 0.3, (96, size)), rng.normal(0, (width * size) ** -0.5, (width * size, filters)),
                   np.zeros(filters), np.append(rng.normal(0, 0.2, filters), 0.0), width=width)

    def _forward(self, codes: np.ndarray):
        e = self.embedding[codes]
        places = codes.shape[1] - self.width + 1
        patches = np.concatenate([e[:, k:k + places] for k in range(self.width)], axis=2)
        hidden = patches @ self.filters + self.bias
        best = hidden.argmax(axis=1)
        top = np.maximum(np.take_along_axis(hidden, best[:, None], 1)[:, 0], 0)
        return patches, best, top, top @ self.output[:-1] + self.output[-1]

    def logits(self, texts: list[str]) -> np.ndarray:
        parts = [self._forward(_codes(texts[at:at + 256]))[3] for at in range(0, len(texts), 256)]
        return np.concatenate(parts) if parts else np.array([])

    def scores(self, texts: list[str]) -> np.ndarray:
        """Calibrated chances that the windows hold a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.logits(texts) + self.scale[1], -30, 30)))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 8, rate: float = 0.01) -> None:
        """Adam on the logistic loss, in a fixed order."""
        codes, rng = _codes(texts), np.random.default_rng(4)
        names, t = ("embedding", "filters", "bias", "output"), 0
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), 64):
                x, y = codes[order[at:at + 64]], labels[order[at:at + 64]]
                patches, best, top, z = self._forward(x)
                dz = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
                dtop = dz[:, None] * self.output[:-1] * (top > 0)
                chosen = np.take_along_axis(patches, best[:, :, None], 1)
                dpatch = dtop[:, :, None] * self.filters.T
                grads = {"output": np.append(dz @ top, dz.sum()), "bias": dtop.sum(axis=0),
                         "filters": np.einsum("nfi,nf->if", chosen, dtop), "embedding": np.zeros_like(self.embedding)}
                size = self.embedding.shape[1]
                for k in range(self.width):
                    np.add.at(grads["embedding"], np.take_along_axis(x, best + k, 1),
                              dpatch[:, :, k * size:(k + 1) * size])
                t += 1
                for n in names:
                    first[n] += 0.1 * (grads[n] - first[n])
                    second[n] += 0.001 * (grads[n] ** 2 - second[n])
                    step = rate * (first[n] / (1 - 0.9 ** t)) / (np.sqrt(second[n] / (1 - 0.999 ** t)) + 1e-8)
                    getattr(self, n).__isub__(step)

    def calibrate(self, texts: list[str], labels: np.ndarray, recall: float) -> None:
        """Fits a logistic scale on held-out windows and lowers the threshold as far as ``recall`` needs."""
        z, a, b = self.logits(texts), 1.0, 0.0
        soft = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
        for _ in range(500):
            p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
            a, b = a - 0.05 * np.mean((p - soft) * z), b - 0.05 * np.mean(p - soft)
        self.scale = (float(a), float(b))
        secret = self.scores([t for t, y in zip(texts, labels) if y])
        self.threshold = min(0.5, float(np.quantile(secret, 1 - recall, method="lower")))


def _examples(limit: int):
    """Per task, the ``limit`` labelled windows of each label that come first by hash."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, dict[int, str]] = {0: {}, 1: {}}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if not text:
                    continue
                known = pattern_spans(text)
                known_end = reach(known)
                spans = [(1, ASSIGN.match(text, a).start(2) if k == 0 else a, b) for a, k, b in known]
                spans += [(0, a, b) for a, b in candidate_spans(text, known) if known_end(b) <= a]
                if not known:
                    spans += [(0, *m.span()) for m in islice(LONG_WORD.finditer(text), WORDS_EACH)]
                for label, a, b in spans:
                    for w in windows(text, a, b)[:1]:
                        kept[label][xxhash.xxh64_intdigest(w) >> 1] = w
            for label, rows in kept.items():
                if len(rows) > 4 * limit:
                    kept[label] = {h: rows[h] for h in heapq.nsmallest(limit, rows)}
        rows = [(label, h, found[h]) for label, found in kept.items() for h in heapq.nsmallest(limit, found)]
        label, h, w = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"label": pa.array(label, pa.int32()), "h": pa.array(h, pa.int64()),
                               "text": pa.array(w, pa.string())})
    return choose


def generated_windows(n: int = GENERATED) -> tuple[list[str], list[str]]:
    """``n`` harmless and ``n`` secret windows, always the same: names made of words and numbers, and random keys."""
    rng = random.Random(7)
    words = lambda k, by=" ": by.join(rng.choices(PLAIN_WORDS, k=k))
    alphabets = (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits,
                 string.ascii_uppercase + string.digits, "0123456789abcdef", string.ascii_letters + string.digits + "+/_-")

    def name() -> str:
        by = rng.choice("-_/")
        number = rng.choice((str(rng.randrange(100)), str(rng.randrange(1990, 2040)), f"{rng.randrange(10_000):04}",
                             by.join(("2024", f"{rng.randrange(1, 13):02}", f"{rng.randrange(1, 29):02}"))))
        parts = [*rng.choices(PLAIN_WORDS, k=rng.randrange(2, 7)), number]
        rng.shuffle(parts)
        return by.join(p.title() if by == "_" else p for p in parts)

    def key() -> str:
        return "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(16, 65)))

    def window(span: str) -> str:
        before = words(5) + rng.choice((" ", ": ", ' "', "="))
        return windows(f"{before}{span} {words(5)}", len(before), len(before) + len(span))[0]

    return [window(name()) for _ in range(n)], [window(key()) for _ in range(n)]


def trained(harmless: list[str], secret: list[str], recall: float) -> CharacterNetwork:
    """A network fitted on three quarters of the windows and calibrated on the others."""
    moved = [harmless[i % len(harmless)][:CONTEXT] + w[CONTEXT:] for i, w in enumerate(secret)]
    texts = harmless + [moved[i] if i % 2 else w for i, w in enumerate(secret)]
    labels = np.array([0.0] * len(harmless) + [1.0] * len(secret))
    held = np.arange(len(texts)) % 4 < 1
    network = CharacterNetwork.new()
    network.fit([t for t, h in zip(texts, held) if not h], labels[~held])
    network.calibrate([t for t, h in zip(texts, held) if h], labels[held], recall)
    return network


def train_network(docs: DataFrame, examples: int = EXAMPLES, recall: float = 0.95) -> CharacterNetwork:
    """The network, from generated windows and at most ``examples`` windows of each label from ``docs``.

    Strings that no pattern finds may be secrets all the same: those that look like one to a
    network of generated windows alone are no harmless examples.
    """
    found = map_arrow(documents_of(docs, "text"), _examples(examples), "label int, h long, text string").distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy("h"))
    rows = found.withColumn("place", place).where(F.col("place") <= examples).orderBy("label", "h").collect()
    harmless, secret = ([r["text"] for r in rows if r["label"] == label] for label in (0, 1))
    plain, keys = generated_windows()
    first = trained(plain, keys, recall)
    harmless = [w for w, p in zip(harmless, first.scores(harmless)) if p < first.threshold]
    return trained(harmless + plain, secret + keys, recall)


def find_secrets(texts: list[str | None], network: CharacterNetwork | None) -> list[list[tuple[int, int, int]]]:
    """(start, kind's place in KINDS, end) of all secrets of each text, in order; none for a null text."""
    found, asked, where = [], [], []
    for i, text in enumerate(texts):
        known = pattern_spans(text or "")
        found.append(known)
        if network is not None and text:
            for a, b in candidate_spans(text, known):
                for w in windows(text, a, b):
                    asked.append(w), where.append((i, a, b))
    if asked:
        for i, a, b in sorted({w for w, p in zip(where, network.scores(asked)) if p >= network.threshold}):
            found[i].append((a, 3, b))
    return [sorted(spans) for spans in found]


def secret_spans(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """doc_id and spans (kind, start, end; in code points, end exclusive) of every row of ``docs``, by start."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found]
                     for found in find_secrets(batch.column(1).to_pylist(), network)]
            yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(spans, pa.list_(kind))})
    return map_arrow(documents_of(docs, "doc_id", "text"), scan, SPANS_SCHEMA)


def without_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret in its text; rows and other columns stay."""
    network = train_network(docs)
    schema = to_arrow_schema(docs.schema)

    def hide(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        if not spans:
            return text
        parts, upto = [], 0
        for a, _, b in spans:
            if a >= upto:
                parts += [text[upto:a], mask]
            upto = max(upto, b)
        return "".join([*parts, text[upto:]])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = schema.get_field_index("text")
        for batch in batches:
            texts = batch.column(at).to_pylist()
            texts = [hide(t, s) for t, s in zip(texts, find_secrets(texts, network))]
            columns = [pa.array(texts, schema.field(at).type) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns, names=schema.names)
    return map_arrow(docs, clean, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets found in it, counted by pattern and listed."""
    docs = read_table(spark, folder, "documents")
    found = secret_spans(docs, train_network(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"), count(KINDS[3]))
