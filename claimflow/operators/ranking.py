"""Exact global ranks and exact-size splits without a single-partition window.

``global_rank`` numbers rows 0..n-1 in a total order: the rows are
range-partitioned and sorted once, checkpointed so the partitioning is
fixed, and each row's rank is its partition's offset (a running count over
one row per partition) plus its position inside the partition.

``exact_split`` marks exactly ``ceil(fraction * n)`` rows, chosen by a
seeded hash of key columns, so the choice does not depend on partitioning,
file order or reruns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import checkpointed

def global_rank(df: DataFrame, order: str | Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Add a 0-based ``rank_col`` in ``order`` (ascending; keys must be unique).

    Range partitioning sorts the rows across tasks; the sorted copy is
    materialised and numbered with per-partition offsets.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    return global_positions(df.orderBy(*order_cols), rank_col)


def seeded_hash(seed: int, keys: Sequence[str | Column]) -> Column:
    """A 64-bit hash of the key columns that depends on ``seed``."""
    return F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])


def _edge(stats: DataFrame, level: str, wanted: int) -> tuple[int, int]:
    """The value of ``level`` where the running count first reaches ``wanted``.

    ``stats`` holds at most 65,536 rows (one per 16-bit prefix), so the
    running sum is a bounded single-partition window.  Returns the edge value
    and the number of rows before it.
    """
    running = stats.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy(level)
                                               .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    edge = (running.where((F.col("_before") < wanted) & (F.col("_before") + F.col("_n") >= wanted))
            .select(level, "_before").first())
    return int(edge[0]), int(edge[1])


def exact_split(df: DataFrame, keys: Sequence[str], seed: int, fraction: float,
                flag: str = "is_test") -> DataFrame:
    """Mark exactly ``ceil(fraction * n)`` rows with ``flag`` = true.

    Rows with the smallest seeded hash of ``keys`` are marked.  The cut is
    found in three bounded steps: the top 16 bits of the hash, the next 16
    bits inside the edge prefix, then exact hash values inside that
    (expected to hold a handful of rows).  Rows sharing the edge hash value
    (copies of one key) are interchangeable; just enough of them are marked
    by their position in a materialised copy, numbered with per-partition
    offsets, so even a key holding a large share of all rows is never
    gathered into one task.
    """
    hashed = (df.withColumn("_h", seeded_hash(seed, keys))
              .withColumn("_p1", F.shiftright("_h", 48))
              .withColumn("_p2", F.shiftright("_h", 32).bitwiseAND(F.lit(0xFFFF))))
    total = hashed.count()
    wanted = math.ceil(fraction * total)
    helpers = ["_h", "_p1", "_p2"]
    if wanted == 0:
        return hashed.withColumn(flag, F.lit(False)).drop(*helpers)
    if wanted == total:
        return hashed.withColumn(flag, F.lit(True)).drop(*helpers)
    p1, before = _edge(hashed.groupBy("_p1").agg(F.count(F.lit(1)).alias("_n")), "_p1", wanted)
    inside1 = hashed.where(F.col("_p1") == p1)
    p2, before2 = _edge(inside1.groupBy("_p2").agg(F.count(F.lit(1)).alias("_n")), "_p2",
                        wanted - before)
    before += before2
    inside2 = inside1.where(F.col("_p2") == p2)
    h, before3 = _edge(inside2.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")), "_h",
                       wanted - before)
    need = wanted - before - before3
    # Rows below the edge hash are marked; rows at it, only the first ``need``.
    first_rows = (global_positions(hashed.where(F.col("_h") == h).drop(*helpers))
                  .withColumn(flag, F.col("_position") < need).drop("_position"))
    below = ((F.col("_p1") < p1)
             | ((F.col("_p1") == p1) & ((F.col("_p2") < p2)
                                        | ((F.col("_p2") == p2) & (F.col("_h") < h)))))
    rest = hashed.where(F.col("_h") != h).withColumn(flag, below).drop(*helpers)
    return rest.unionByName(first_rows)


def global_positions(df: DataFrame, position: str = "_position") -> DataFrame:
    """Number rows 0..n-1 in storage order of a materialised copy.

    No ordering key is needed (rows are interchangeable); the copy makes the
    numbering stable between the counting pass and the numbering pass.
    """
    fixed = checkpointed(df)
    positioned = (fixed.withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()))
    per_part = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_pos").alias("_first"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition of the materialised copy: bounded by its
    # partition count, whatever the data volume.
    return (positioned.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
            .withColumn(position, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long"))
            .drop("_part", "_pos", "_offset", "_first"))
