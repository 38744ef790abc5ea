"""The classifier separates held-out texts and scores odd ones."""

from __future__ import annotations

import random

from claimflow.llm.toxicity import score_toxicity, train_toxicity

NASTY = ["zorp", "grubble"]  # stand-ins for abusive words, made up for the test


def _corpus(seed: int, count: int):
    rng = random.Random(seed)
    plain = [f"word{k}" for k in range(300)]
    rows = []
    for k in range(count):
        toxic = int(rng.random() < 0.3)
        words = rng.choices(plain, k=rng.randrange(5, 80))
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(NASTY) + rng.choice(["", ".", ","]))
        rows.append((seed * 10_000 + k, " ".join(words), toxic))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, toxic int"
    labelled = spark.createDataFrame(_corpus(1, 1500) + [(1, None, 1), (2, "zorp", None)], schema)
    model = train_toxicity(labelled, training_documents=1200)
    assert 0 < len(model.weights) < 5000
    rows = score_toxicity(spark.createDataFrame(_corpus(2, 400), schema), model).collect()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows)
    assert sum(r["predicted"] == r["toxic"] for r in rows) >= 0.97 * len(rows)


def test_odd_texts_and_no_labels(spark):
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "zorp " * 40_000, "x")], schema)
    none = docs.limit(0).selectExpr("doc_id", "text", "1 AS toxic")
    rows = score_toxicity(docs, train_toxicity(none)).collect()
    assert [r["score"] for r in rows] == [0.5] * 4
    assert score_toxicity(docs.limit(0), train_toxicity(none)).collect() == []
