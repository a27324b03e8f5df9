"""Very long words and texts with very many findings: the results of plain rules, in time that grows with the text."""

from __future__ import annotations

import random
import re
import time

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from shelfspark.llm import byte_pairs, secrets, toxicity
from shelfspark.llm.common import tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def coder():
    with open(tokenizer_file(RANKS), encoding="ascii") as f:
        return byte_pairs.BytePairs(f.read())


@pytest.fixture
def few_seconds():
    start = time.process_time()
    yield
    assert time.process_time() - start < 30


def test_long_words_are_merged_as_the_tiktoken_library_merges_them(coder, few_seconds):
    ranks = load_tiktoken_bpe(tokenizer_file(RANKS))
    library = tiktoken.Encoding("ranks", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(11)
    texts = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "etaoinshr", "éüñабв漢字😀", "=-", "0123456789")
             for n in (255, 257, 258, 5000)]
    texts += ["a" * 4097, "the" * 3000, "".join(rng.choices("etaoinshrdlu", k=1_000_000))]
    for text in texts:
        assert list(memoryview(coder.encode(text)).cast("i")) == library.encode_ordinary(text)


def test_disguised_words_are_found_in_very_long_words(few_seconds):
    plain = re.compile(r"[^\W\d_]+[0-9@$!*.|]+(?:[^\W\d_]+[0-9@$!*.|]*)+")
    rng = random.Random(12)
    for _ in range(3000):
        text = "".join(rng.choices("ab1@. é_", k=rng.randrange(30)))
        assert toxicity.DISGUISED.findall(text) == plain.findall(text)
    assert toxicity.text_features("a" * 1_000_000 + ".", {"idiot": 2.0})[5] == 0
    assert toxicity.text_features("a" * 1_000_000 + ". 1d1ot id1ot", {"idiot": 2.0})[5] == 1


def test_texts_with_very_many_secrets(few_seconds):
    # The passwords and keys are made up for the test.
    text = " ".join(f"password=abc{i:06} key{i:06}xyzwvutsrqponm" for i in range(100_000))
    known = secrets.pattern_spans(text)
    found = secrets.candidate_spans(text, known)
    assert len(known) == len(found) == 100_000
    assert text[slice(*found[-1])] == "key099999xyzwvutsrqponm"


def test_candidates_within_a_known_span_are_left_out():
    rng = random.Random(13)
    for _ in range(300):
        text = " ".join("".join(rng.choices("ab12", k=rng.randrange(10, 40))) for _ in range(6))
        known = sorted((a, 0, a + rng.randrange(60)) for a in rng.sample(range(len(text)), 4))
        every = secrets.candidate_spans(text, [])
        assert secrets.candidate_spans(text, known) == [
            (s, e) for s, e in every if not any(a <= s and e <= b for a, _, b in known)]
        reach = secrets.reach(known)
        assert all((reach(e) > s) == any(a < e and s < b for a, _, b in known) for s, e in every)
