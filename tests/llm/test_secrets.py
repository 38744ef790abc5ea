"""Pattern spans against the full patterns, Viterbi against all sequences, and learned spans.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np

from claimflow.llm.storage import in_sample
from claimflow.llm.secrets import (ASSIGNMENT, Tagger, pattern_spans, redact_secrets, secret_spans,
                                   spans_text, train_tagger)

HEX = "0123456789abcdef" * 2
TEXTS = [None, "", "plain words only.", f"password={HEX}", f'é Token = "{HEX}" and AKIAABCDEFGHIJKL12',
         "token=token=short", "secret: abc", "API_KEY='abcdefgh' apikey=12345678", f"x{HEX}y AKIAabc", "paſsword=abcdefgh"]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGNMENT, text, re.I | re.A) if len(m.group(2)) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 32]
    return sorted(found)


def test_pattern_spans():
    for text in filter(None, TEXTS):
        assert pattern_spans(text) == plain_spans(text)


def _random_tagger(rng):
    return Tagger(np.zeros((3, 2000, 3)), np.zeros((16, 3)), rng.normal(size=(3, 3)))


def test_decoding_equals_trying_all_sequences():
    rng = np.random.default_rng(1)
    for _ in range(60):
        tagger = _random_tagger(rng)
        scores = rng.normal(size=(6, 3)) * 2 + [rng.choice([0, 6]), 0, 0]
        offsets = np.array([0, 2, 2, 6])
        got = tagger.tag(scores, offsets)
        for low, high in ((0, 2), (2, 6)):
            value = lambda y: sum(scores[low + k][a] for k, a in enumerate(y)) + sum(
                tagger.steps[a, b] for a, b in zip(y, y[1:]))
            assert tuple(got[low:high]) == max(product(range(3), repeat=high - low), key=value)


def _corpus(count: int, seed: int):
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "klmn" for b in "aeiou" for c in "rst"]
    rows = []
    for k in range(count):
        text = rng.choices(words, k=30)
        value = "".join(rng.choices("0123456789abcdef", k=18))
        text.insert(9, [f"password={value}", f"password = {value}", "mail7@example.org", "10.1.20.3"][k % 4])
        rows.append((k, " ".join(text)))
    return rows


def test_learned_spans_and_redaction(spark):
    schema = "doc_id long, text string"
    tagger = train_tagger(spark.createDataFrame(_corpus(400, 1), schema))
    unknown = "kar les passphrase=1f0e9d8c7b6a554433 mit nor ser"  # a key name that no pattern lists
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*TEXTS, unknown, "kar mail9@example.org les"])],
                                 schema + ", spans string")
    rows = {r["doc_id"]: r["joined"] for r in
            secret_spans(docs, tagger).select("doc_id", spans_text("spans").alias("joined")).collect()}
    kinds = ("assign", "access", "hex")
    for k, text in enumerate(TEXTS):
        base = [f"{kinds[kind]}:{s}:{e}" for s, kind, e in plain_spans(text or "")]
        assert [s for s in rows[k].split(",") if s and not s.startswith("tagged")] == base
    assert rows[len(TEXTS)] == "tagged:8:37" and rows[len(TEXTS) + 1] == ""
    cleaned = {r["doc_id"]: r["text"] for r in redact_secrets(docs, tagger).collect()}
    assert cleaned[0] is None and cleaned[2] == TEXTS[2] and cleaned[3] == "[SECRET]"
    assert cleaned[len(TEXTS)] == "kar les [SECRET] mit nor ser"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert train_tagger(docs) is None
    assert secret_spans(docs, None).collect() == []


def test_samples_of_any_share(spark):
    rows = spark.range(200_000)
    assert rows.where(in_sample("id", 1.0)).count() == 200_000
    assert 30 < rows.where(in_sample("id", 5e-4)).count() < 200
    assert rows.where(in_sample("id", 1e-12)).count() == 0
