"""Resampling, source divergence and the shingle join against brute force, on small rows made up here."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from shelfspark.llm import source_divergence, target_sampling

SCHEMA = "doc_id long, text string, lang string, source string, n long, score string"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def prose(seed: int, n: int, vocabulary: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(['Wé', 'ka', 'LO', 'x'])}{chr(97 + rng.randrange(vocabulary) % 26)}" for _ in range(n))


def odd_rows() -> list[tuple]:
    texts = [None, "", " \n", "one", "One", "ÉÉ é 7a-b", "a" * 3000]
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "s1", 1, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, prose(5, 30), "en", "s1", 1, None), (None, prose(5, 30), "en", "s1", 1, None)]


def brute_scores(rows: list[tuple], target: list[str | None], buckets: int, runs: int, seed: str) -> dict:
    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        grams = [" ".join(w[i:i + k]) for k in range(1, runs + 1) for i in range(len(w) - k + 1)]
        return len(w), [zlib.crc32(g.encode()) % buckets for g in grams]

    s = Counter(b for r in rows for b in features(r[1])[1])
    t = Counter(b for text in target for b in features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)}
    out = []
    for r in rows:
        words, found = features(r[1])
        h = int(sha256(f"{seed}:{'null' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append((r[0], words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    return out


@pytest.mark.parametrize("runs", [1, 3])
def test_resampling_draws_the_highest_scores(spark, monkeypatch, runs):
    monkeypatch.setattr(target_sampling, "PIVOTS", 3)
    rows = odd_rows() + [(100 + i, prose(i, 5 + i % 40), "en", "s", 0, "") for i in range(150)]
    rows += [rows[-1]] * 12  # equal rows at the edge of the draw
    target = [prose(900 + i, 50, 9) for i in range(5)] + [None, ""]
    docs, wanted = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string")
    got = target_sampling.resample(docs, wanted, percent=30, run_words=runs, buckets=500, seed="7").collect()
    brute = brute_scores(rows, target, 500, runs, "7")
    order = sorted((-s, d is None, d or 0, n, w) for d, words, n, w, s in brute if words >= 20)
    drawn = order[:len(order) * 30 // 100]
    assert sorted((r.rank, -r.score, r.doc_id or 0) for r in got if r.rank) == [
        (i, s, d) for i, (s, _, d, *_) in enumerate(drawn, 1)]
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(
        (d, n, w, s) for d, _, n, w, s in brute)


def test_resampling_reads_long_texts_in_pieces(monkeypatch):
    monkeypatch.setattr(target_sampling, "PIECE_BYTES", 50)
    text = prose(1, 400).encode()
    pieces = [b for _, found in target_sampling.feature_buckets(text, 3, 1000) for b in found]
    monkeypatch.setattr(target_sampling, "PIECE_BYTES", 1 << 20)
    whole = [b for _, found in target_sampling.feature_buckets(text, 3, 1000) for b in found]
    assert sorted(pieces) == sorted(whole) and len(whole) == 400 + 399 + 398


def test_source_divergence_equals_its_sql(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 40)  # several blocks for each language
    monkeypatch.setattr(source_divergence, "PAIR_LEAVES", 64)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 100)
    rows = odd_rows() + [(100 + i, prose(i, i % 50, 20 + i % 7), ("en", "fr", None)[i % 3], f"s{i % 5}" if i % 11 else None, 0, "")
                         for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, source_divergence.divergence(docs).select(
        "lang", "source", "part", "item", "value", "rank").collect()))
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert got == sorted(con.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    assert {r[2] for r in got} == {"pair", "term"}


def brute_groups(rows: list[tuple], words: int, threshold: int) -> list[tuple]:
    def grams(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        n = min(words, len(w))
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()

    sets = [grams(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= threshold * len(a | b) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    least = {}
    for r, at, s in zip(rows, root, sets):
        if r[0] is not None:
            least[at] = min(least.get(at, r[0]), r[0])
    return sorted((str(r[0]), len(s), str(least.get(at) if s else r[0])) for r, at, s in zip(rows, root, sets))
