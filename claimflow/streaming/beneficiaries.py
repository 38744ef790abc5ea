"""Keep the beneficiary export current as document versions land.

The latest version of each document is kept in a bucketed table; a batch
rewrites only the buckets of the documents it touches (an older version
arriving late loses to the stored one).  After each batch the export file
is rewritten from the current versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimflow import schemas
from claimflow.jobs.beneficiaries import export_beneficiaries
from claimflow.operators.buckets import (BUCKET, buckets_for, read_bucket_count, read_bucketed, rewrite_buckets,
                                         write_bucketed)
from claimflow.plans import beneficiaries as plan
from claimflow.session import path_exists, work_path
from claimflow.sinks.csv_export import replace_file
from claimflow.sources.documents import latest_versions
from claimflow.sources.tables import read_table
from claimflow.streaming.sources import read_stream, run_available

STATE_SCHEMA = T.StructType(schemas.BENEFICIARY_DOCS.fields + [T.StructField(BUCKET, T.IntegerType())])


def stream_export_beneficiaries(spark: SparkSession, location: str, root: str | None = None,
                                buckets: int | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Export name, gender, payer_code and id of the current documents.

    Returns the rows of the export file as of the last batch.
    """
    root = root or work_path(spark, "stream_export")
    state_path, target = f"{root}/latest_docs", f"{root}/beneficiaries.csv"
    if path_exists(spark, f"{state_path}_buckets/_SUCCESS"):
        buckets = read_bucket_count(spark, state_path)
    else:
        buckets = buckets or buckets_for(read_table(spark, location, "beneficiary_docs"))
        write_bucketed(spark.createDataFrame([], schemas.BENEFICIARY_DOCS), state_path, "doc_id", buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rewrite_buckets(spark, state_path, "doc_id", buckets, batch.select("doc_id"),
                            lambda old, touched: latest_versions(old.unionByName(batch)),
                            STATE_SCHEMA)
            docs = read_bucketed(spark, state_path, STATE_SCHEMA).drop(BUCKET)
            staged = f"{root}/exports/batch-{batch_id}.csv"
            # A replayed batch may find its export already written.
            if not path_exists(spark, staged):
                export_beneficiaries(docs, staged)
            replace_file(spark, staged, target)
        finally:
            batch.unpersist()

    feed = read_stream(spark, location, "beneficiary_docs", max_files_per_trigger)
    run_available(feed.writeStream.foreachBatch(merge), f"{root}/_checkpoint")
    docs = read_bucketed(spark, state_path, STATE_SCHEMA).drop(BUCKET)
    return plan.export_rows(docs).select(*plan.EXPORT_FIELDS)
