"""Publish DataFrames as tables.

A published table is replaced as a whole on each run, schema included, so a
rerun on unchanged sources gives the same table.  Writes are parallel: each
task writes its own part files.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimflow.session import brief_shuffles

log = logging.getLogger(__name__)

# Claims rows repeat their invoice and card; zstd stores that in much less room than the default codec.
PARQUET = {"compression": "zstd"}


def replace_table(df: DataFrame, target: str, fmt: str = "parquet",
                  partition_by: Sequence[str] = (), options: dict[str, str] | None = None) -> None:
    """Replace the table at ``target`` with ``df`` (schema included).

    With ``partition_by`` every partition is rewritten, including ones whose
    rows are gone, so the table holds exactly ``df``.  Parquet files are
    compressed with zstd unless ``options`` name another codec.  What the
    write shuffled is removed when it ends.
    """
    if fmt == "parquet":
        options = {**PARQUET, **(options or {})}
    if partition_by:
        # Few files per partition: rows meet in tasks by partition, large ones in several.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with brief_shuffles(df.sparkSession):
        writer.save(target)


def counted_write(df: DataFrame, target: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                  options: dict[str, str] | None = None) -> int:
    """Replace the table at ``target`` with ``df``; returns its rows, counted while they are written."""
    seen = Observation()
    replace_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), target, fmt, partition_by, options)
    return seen.get["rows"]


def replace_catalog_table(df: DataFrame, name: str, location: str | None = None,
                          fmt: str = "parquet", bucket_by: str | None = None,
                          buckets: int | None = None) -> None:
    """Drop-and-recreate a catalog table from ``df`` (not atomic).

    With ``location`` the table's files live there (an external table);
    otherwise in the warehouse.  With ``bucket_by`` and ``buckets`` the
    table is hash-bucketed and sorted on that column, so later joins and
    aggregates on it read the data already partitioned.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.format(fmt).mode("overwrite")
    if bucket_by is not None and buckets:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def replace_wide_table(df: DataFrame, target: str) -> None:
    """Replace a Parquet table whose column names may differ only in case."""
    conf = df.sparkSession.conf
    earlier = conf.get("spark.sql.caseSensitive")
    conf.set("spark.sql.caseSensitive", "true")
    try:
        replace_table(df, target)
    finally:
        conf.set("spark.sql.caseSensitive", earlier)


def read_wide_table(spark: SparkSession, target: str) -> DataFrame:
    """Read what :func:`replace_wide_table` wrote.

    Where names differ only in case, the result belongs to a session of its
    own that tells them apart; otherwise to ``spark``.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    exact.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    table = exact.read.parquet(target)
    if len({name.lower() for name in table.columns}) < len(table.columns):
        return table
    return spark.read.parquet(target)


def count_rows(spark: SparkSession, target: str, fmt: str = "parquet") -> int:
    """Rows in a published table, read back from storage."""
    return spark.read.format(fmt).load(target).count()


def timed_replace(df: DataFrame, target: str, fmt: str = "parquet") -> tuple[int, float]:
    """Replace ``target`` with ``df``; return (rows loaded, seconds taken)."""
    started = time.perf_counter()
    rows = counted_write(df, target, fmt)
    seconds = time.perf_counter() - started
    log.info("loaded %d rows into %s in %.2f s", rows, target, seconds)
    return rows, seconds
