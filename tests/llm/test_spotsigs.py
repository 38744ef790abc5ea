"""Fingerprints equal plain sets of anchors and chains; neighbours and edits are found at every run size."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from claimflow.llm import spotsigs
from claimflow.llm.spotsigs import PUNCTUATION, common_words, compare_with_edits, likeness, signature_sets

ANCHORS = ["the", "of"]


def _plain(text: str | None) -> set[tuple]:
    words = [w.strip(PUNCTUATION) for w in (text or "").lower().split()]
    found = {("word", word) for word in words[:spotsigs.OPENING]}
    for k, word in enumerate(words):
        if word in ANCHORS:
            found.add(("chain", word, *[w for w in words[k + 1:] if w not in ANCHORS][:2]))
    return found


def _jaccard(a: set, b: set) -> float:
    value = len(a & b) / len(a | b) if a | b else 1.0
    return value if value >= spotsigs.LEAST else 0.0


def _texts(rng: random.Random, count: int) -> list[str | None]:
    words = ["the", "The", "of", "of,"] + [f"{a}{b}" for a in "bdfg" for b in ("an", "el", "iß", "o!")]
    return [None, "", " ", "the", "alone", "no anchor here", "THE end", "of of the"] + [
        " ".join(rng.choices(words, k=rng.choice([3, 12, 60]))) for _ in range(count)]


def test_sets_and_likeness():
    texts = _texts(random.Random(2), 200)
    others = texts[1:] + texts[:1]
    sets = [signature_sets(pa.array(t, pa.string()), pa.array(ANCHORS)) for t in (texts, others)]
    got = likeness(*sets, len(texts)).tolist()
    assert got == pytest.approx([_jaccard(_plain(a), _plain(b)) for a, b in zip(texts, others)])


@pytest.mark.parametrize("run", [spotsigs.RUN_DOCUMENTS, 7])
def test_edits_and_next_documents(spark, monkeypatch, run):
    monkeypatch.setattr(spotsigs, "RUN_DOCUMENTS", run)
    texts = _texts(random.Random(4), 90)
    docs = [(k * k - 50, text) for k, text in enumerate(texts)] + [(None, "the null id"), (-50, "the second of one id")]
    docs += [(8050, "the same row twice")] * 2
    ordered = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, (d[1] or "").encode()))
    expected = []
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                         round(_jaccard(_plain(text), _plain(edited)), 9), round(_jaccard(_plain(text), _plain(after)), 9)))
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, run string").repartition(4)
    got = compare_with_edits(rows, ANCHORS).collect()
    assert sorted([(r["doc_id"], r["n_chars"], r["edited_sha256"], round(r["near_edited"], 9), round(r["near_next"], 9))
                   for r in got], key=repr) == sorted(expected, key=repr)
    by_text = {}
    for r in got:
        by_text.setdefault(r["fingerprint"], set()).add(r["n_chars"])
    assert by_text[""] == {0, 1}


def test_common_words(spark):
    docs = spark.createDataFrame([("The, cat of",), ("the of dog",), (None,), ("",), ("rare words in one text",)] * 3, "text string")
    assert common_words(docs.repartition(5), 6) == ["of", "the"]


def test_empty_table(spark):
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []
