"""The whole corpus pipeline on documents made up here."""

from __future__ import annotations

import random

from hashlib import sha256

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "vu") for b in ("n", "rt", "sk", "lma", "des")]
SCHEMA = "doc_id long, text string, lang string, source string, size int"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def test_pipeline_drops_masks_mixes_and_encodes(spark, tmp_path):
    rng = random.Random(21)
    clean = [_prose(rng, 60) for _ in range(400)]
    # Insults and passwords are made up for the test.
    toxic = [f"you {rng.choice(('blorgface', 'snidwit'))} {_prose(rng, 20)} you are a {rng.choice(('blorgface', 'snidwit'))}!" for _ in range(120)]
    secret = [f"{_prose(rng, 40)} password={n}abcdefgh {_prose(rng, 20)}" for n in range(10)]
    copies = [clean[0], clean[0].replace(" ", "  "), clean[1] + " more"]
    texts = [*clean, *toxic, *secret, *copies, None, ""]
    rows = [(i, t, "en", "all", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(t in set(toxic))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    got = {r.decoded_sha256 for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    digest = lambda t: sha256(t.encode()).hexdigest()
    masked = [t.replace(f"password={n}abcdefgh", "<secret>") for n, t in enumerate(secret)]
    assert {digest(t) for t in clean + masked} <= got
    assert got <= {digest(t) for t in [*clean, *masked, ""]}
