"""Intermediate tables in the shared working folder of the session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The copy cuts the lineage: a lost executor costs a re-read of Parquet
    files, not the work that made them, and several readers see the same rows.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark, location: str, name: str, *columns: str) -> DataFrame:
    """Chosen columns of the Parquet table ``name`` below ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet").select(*columns)


def in_sample(key: str, share: float) -> Column:
    """Whether a row belongs to a sample of about ``share`` of all keys, however small the share."""
    return F.shiftrightunsigned(F.xxhash64(key), 1) <= F.lit(int(share * (2 ** 63 - 1024)))
