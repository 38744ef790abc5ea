"""Entry points over a folder of corpus tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.alignment import aligned_tokens
from claimflow.llm.decontamination import benchmark_matches
from claimflow.llm.licences import licence_matches
from claimflow.llm.matrices import write_token_matrices
from claimflow.llm.merkle import LEAF_COLUMNS, merkle_manifest
from claimflow.llm.neighbours import nearest_neighbours
from claimflow.llm.packing import pack_documents
from claimflow.llm.secrets import secret_spans, spans_text, train_tagger
from claimflow.llm.sharding import interleaved_shards
from claimflow.llm.simhash import near_duplicate_groups
from claimflow.llm.spotsigs import compare_with_edits
from claimflow.llm.storage import read_corpus
from claimflow.llm.tokens import default_tokenizer, tokenizer_bytes, tokenizer_file
from claimflow.llm.toxicity import held_out, score_toxicity, toxicity_model
from claimflow.llm.warc import archive_pages, archived_records


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document packed into sequences of 2,048 token ids, one row per piece."""
    docs = read_corpus(spark, location, "documents", "doc_id", "text")
    return pack_documents(docs, tokenizer_bytes(default_tokenizer()))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus(spark, location, "documents", "doc_id", "text"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter."""
    docs = read_corpus(spark, location, "documents", "doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, read_corpus(spark, location, "labels", "doc_id", "toxic")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the best matching window."""
    return benchmark_matches(read_corpus(spark, location, "documents", "doc_id", "text"),
                             read_corpus(spark, location, "benchmark", "item_id", "text"))


def secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern spans, and all spans."""
    docs = read_corpus(spark, location, "documents", "doc_id", "text")
    found = secret_spans(docs, train_tagger(docs))
    by_pattern = F.filter("spans", lambda s: s["kind"] != "tagged")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(spans_text(by_pattern), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    found = nearest_neighbours(read_corpus(spark, location, "embeddings", "vec_id", "embedding"), "vec_id % 20 = 0")
    return found.select("query_id", "rank", "vec_id", "score")


def token_matrices(spark: SparkSession, location: str) -> DataFrame:
    """Token ids of every document written as packed matrices; one row per segment."""
    return write_token_matrices(read_corpus(spark, location, "documents", "doc_id", "text"),
                                tokenizer_bytes(default_tokenizer()))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page written to WARC archives, as read back from them."""
    return archived_records(archive_pages(read_corpus(spark, location, "pages", "page_id", "url", "html")))


def mixture_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts that have the corpus mixture of sources."""
    docs = read_corpus(spark, location, "documents", "doc_id", "source", "text").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return interleaved_shards(docs, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                               "slot", F.lit(None).cast("int").alias("grown_shard"))


def declared_licences(spark: SparkSession, location: str) -> DataFrame:
    """Licences that documents declare, with the share of the notice's words that aligned."""
    return licence_matches(read_corpus(spark, location, "documents", "doc_id", "text"))


def token_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer align in every document."""
    return aligned_tokens(read_corpus(spark, location, "documents", "doc_id", "text"),
                          tokenizer_bytes(tokenizer_file("byte_bpe_50k.json")),
                          tokenizer_bytes(tokenizer_file("piece_bpe_32k.model")))


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tamper_check(spark: SparkSession, location: str) -> DataFrame:
    """Merkle leaf and proof of every document; a fifth of them, put into lower case, must fail the check."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return merkle_manifest(read_corpus(spark, location, "documents", *LEAF_COLUMNS),
                           F.translate("text", _UPPER, _UPPER.lower()), tampered).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Spot-signature fingerprint of every document, and how near it stays to an edited text and to the next document."""
    return compare_with_edits(read_corpus(spark, location, "documents", "doc_id", "text"))
