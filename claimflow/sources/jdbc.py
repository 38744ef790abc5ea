"""Relational tables over JDBC: parallel reads and whole-table replacement.

A partitioned read splits ``[lower, upper]`` of a numeric column into
``num_partitions`` ranges, one query per task; bounds not given are taken
from one ``MIN``/``MAX`` query run by the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, lower: int | None = None, upper: int | None = None,
              fetch_size: int = 10_000, properties: dict[str, str] | None = None,
              quote: str = '"') -> DataFrame:
    """Read a table (or a parenthesised query with an alias) in parallel.

    ``quote`` quotes the partition column in the bounds query (ANSI double
    quotes by default).
    """
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        if lower is None or upper is None:
            column = quote + partition_column + quote
            bounds = (spark.read.format("jdbc")
                      .options(**{**options, "dbtable":
                                  f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi "
                                  f"FROM {table}) bounds"})
                      .load().first())
            lower = bounds[0] if lower is None else lower
            upper = bounds[1] if upper is None else upper
        if lower is not None and upper is not None:
            options.update({"partitionColumn": partition_column, "lowerBound": str(lower),
                            "upperBound": str(upper), "numPartitions": str(num_partitions)})
    return spark.read.format("jdbc").options(**options).load()


def replace_jdbc_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                       properties: dict[str, str] | None = None) -> None:
    """Replace a database table, schema included, with ``df``.

    Each task inserts its rows in batches of ``batch_size``.
    """
    (df.write.format("jdbc").mode("overwrite")
     .options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {}))
     .save())
