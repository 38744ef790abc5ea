"""Deal documents into shards that all have the mixture of the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.ranking import global_rank, seeded_hash


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps) to ``docs`` (doc_id, source, ...).

    Documents are shuffled by a seeded hash within their source and ranked;
    sorting all of them by fractional rank spreads every source evenly, and
    equal cuts of that order give shards whose row counts differ by one at
    most and whose sources are in proportion.  Both orders are range-sorted,
    so a source holding most of the rows is spread over all tasks.

    Documents without a source are a source of their own.  Copies of a row
    are interchangeable.  Columns called ``shard`` or ``slot`` are replaced.
    """
    rows = docs.drop("shard", "slot").withColumn("_place", seeded_hash(seed, ["doc_id"]))
    ranked = global_rank(rows, ["source", "_place", "doc_id"], "_rank")
    sources = ranked.groupBy(F.col("source").alias("_source")).agg(
        F.min("_rank").alias("_start"), F.count(F.lit(1)).alias("_size"))
    total = ranked.count()
    spread = (ranked.join(sources, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_fraction", (F.col("_rank") - F.col("_start") + 0.5) / F.col("_size")))
    placed = global_rank(spread, ["_fraction", "source", "_place", "doc_id"], "_position")
    shard = F.expr(f"_position * {shards} DIV {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) DIV {shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_position") - first)
            .select(*rows.drop("_place").columns, "shard", "slot"))
