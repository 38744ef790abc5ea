"""Turn raw documents into packed training sequences.

Stages run in order, each on what the one before kept: toxic documents go,
one document of each near-duplicate group stays, documents that repeat
benchmark passages go, secrets are blacked out, and the rest is packed.
Every stage's result is written as Parquet and read back, so a failure
costs one stage at most.

Null and empty texts pass every stage, as near duplicates of each other; texts
may have any length.  Documents without an id stay unless one with an id is
near, different texts that share an id both do, and repeated rows count as
near duplicates.  An empty table gives an empty result.  Further columns are
kept up to packing, whatever their names.

    corpus_pipeline.run(spark, "s3://bucket/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import benchmark_matches
from claimflow.llm.packing import pack_documents
from claimflow.llm.secrets import redact_secrets, train_tagger
from claimflow.llm.simhash import one_of_each_group
from claimflow.llm.storage import read_corpus, saved
from claimflow.llm.tokens import default_tokenizer, tokenizer_bytes
from claimflow.llm.toxicity import score_toxicity, toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; columns called like its results keep their values."""
    model = toxicity_model(docs, read_corpus(spark, sf_dir, "labels", "doc_id", "toxic"))
    set_aside = {name: f"_own_{name}" for name in docs.columns if name.lower() in ("score", "predicted")}
    clean = score_toxicity(docs.withColumnsRenamed(set_aside), model).where("predicted = 0").drop("score", "predicted")
    return clean.withColumnsRenamed({own: name for name, own in set_aside.items()}).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = saved(benchmark_matches(docs, read_corpus(spark, sf_dir, "benchmark", "item_id", "text")), "matches")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a marker."""
    cleaned = redact_secrets(docs, train_tagger(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed sequences, one row per piece of a document."""
    return pack_documents(docs, tokenizer_bytes(default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
