"""Read the extracts with their declared schemas, wherever each of them lies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas


@dataclass(frozen=True)
class Source:
    """The place of one source's files and their format, with its reader options."""

    path: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


# A folder of ``<table>.parquet`` extracts, or a place per table: a Source, or a
# DataFrame for what no file holds (a database table, the responses of an API).
Location = str | Mapping[str, Source | DataFrame]


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` extracts."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read one extract with its declared schema (column-pruned where the format allows)."""
    schema = schemas.SOURCES[name]
    source = Source(table_path(location, name)) if isinstance(location, str) else location[name]
    if isinstance(source, DataFrame):
        return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    return spark.read.schema(schema).format(source.fmt).options(**source.options).load(source.path)
