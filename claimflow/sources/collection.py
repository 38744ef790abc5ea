"""A document collection stored in key order, so that a page reads only the files that hold it.

Below a store's folder, ``documents`` holds the latest version of every
document in files that cover separate ranges of keys, and ``files`` names each
file with its first and last key and its number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.schemas import BENEFICIARY_DOCS
from claimflow.sinks.tables import replace_table
from claimflow.sources.documents import latest_versions

# Documents in one file at most: what a small page reads.
FILE_DOCUMENTS = 100_000


def store_sorted(docs: DataFrame, store: str, file_documents: int = FILE_DOCUMENTS) -> DataFrame:
    """Replace the collection at ``store`` with the latest documents of ``docs``; returns them as stored.

    Documents without a key are left out: no page could reach them.
    """
    latest = latest_versions(docs.where("doc_id IS NOT NULL")).select(BENEFICIARY_DOCS.names)
    replace_table(latest.repartitionByRange("doc_id").sortWithinPartitions("doc_id"), f"{store}/documents",
                  options={"maxRecordsPerFile": str(file_documents)})
    stored = docs.sparkSession.read.schema(BENEFICIARY_DOCS).parquet(f"{store}/documents")
    replace_table(stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("documents")),
        f"{store}/files")
    return stored


def page_files(spark: SparkSession, store: str, cursor: str | None, page_size: int) -> list[str]:
    """The files that hold the ``page_size`` documents after ``cursor``, in key order."""
    files = spark.read.parquet(f"{store}/files")
    later = files if cursor is None else files.where(F.col("last") > F.lit(cursor))
    chosen, found = [], 0
    # Every one of these files holds a later document, so a page never needs more files than documents.
    for row in later.withColumn("whole", F.lit(True) if cursor is None else F.col("first") > F.lit(cursor)).orderBy(
            "first").limit(page_size).collect():
        chosen.append(f"{store}/documents/{row['file']}")
        found += row["documents"] if row["whole"] else 1
        if found >= page_size:
            break
    return chosen


def stored_page(spark: SparkSession, store: str, cursor: str | None, page_size: int) -> DataFrame:
    """The ``page_size`` documents with the smallest keys after ``cursor``."""
    chosen = page_files(spark, store, cursor, page_size)
    if not chosen:
        return spark.createDataFrame([], BENEFICIARY_DOCS)
    docs = spark.read.schema(BENEFICIARY_DOCS).parquet(*chosen)
    later = docs if cursor is None else docs.where(F.col("doc_id") > F.lit(cursor))
    return later.orderBy("doc_id").limit(page_size)
