"""Each pipeline stage acts on its input; the whole runs over small tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented documents: plain ones, copies, abusive ones, one benchmark passage, one made-up password."""
    rng = random.Random(11)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in "lnrst"]
    text = lambda k: " ".join(rng.choices(words, k=k))
    item, copied = text(40), text(120)
    texts = [text(rng.randrange(20, 200)) for _ in range(300)]
    texts[1] = texts[2] = copied
    texts[3] = text(30) + " " + item + " " + text(20)
    texts[4] = text(20) + " password=0123456789abcdef01 " + text(20)
    toxic = [k for k in range(300) if k % 5 == 0]
    for k in toxic:
        texts[k] = f"{texts[k]} zorp grubble {text(3)}"
    texts += [None, ""]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en", None, len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in range(300)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder, set(toxic)


def test_stages(spark, corpus):
    folder, toxic = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    everything = ids(docs)
    clean = stages["toxicity"](spark, docs.selectExpr("*", "doc_id AS Score", "'x' AS predicted"), folder)
    assert clean.where("Score <> doc_id OR predicted <> 'x'").isEmpty()
    assert clean.columns == [*docs.columns, "Score", "predicted"]
    gone = everything - ids(clean)
    assert gone <= toxic and len(gone) >= 0.9 * len(toxic)
    assert everything - ids(stages["near_duplicates"](spark, docs, folder)) == {2, 301}
    assert everything - ids(stages["benchmark_decontamination"](spark, docs, folder)) == {3}
    cleaned = {r["doc_id"]: r for r in stages["secrets"](spark, docs, folder).collect()}
    assert set(cleaned) == everything and "[SECRET]" in cleaned[4]["text"]
    assert cleaned[4]["n_chars"] == len(cleaned[4]["text"]) and cleaned[300]["text"] is None


def test_run(spark, corpus):
    folder, toxic = corpus
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert not packed & {2, 3, 301} and {1, 4, 300} <= packed
