"""Keep the providers table current as provider-board fetches land.

Each batch sets aside unusable fetches, picks the latest usable fetch of
the main board among the batch and the fetch the table was built from, and
rebuilds the providers table only when the batch holds a newer one.  An
older fetch arriving late therefore never replaces the providers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.schemas import PROVIDERS
from claimflow.plans.providers import load_providers, quarantined_provider_items
from claimflow.session import path_exists, work_path
from claimflow.sinks.tables import replace_table
from claimflow.sources.boards import MAIN_BOARD, classify_fetches, has_boards
from claimflow.streaming.sources import read_stream, run_available


def stream_provider_board(spark: SparkSession, location: str, root: str | None = None,
                          board_id: int = MAIN_BOARD,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the providers table current as board fetches land; returns the table."""
    root = root or work_path(spark, "stream_providers")
    providers_path, source_path = f"{root}/providers", f"{root}/source_fetch"
    rejected_path, quarantine_path = f"{root}/rejected_fetches", f"{root}/quarantined_items"

    def merge(batch: DataFrame, batch_id: int) -> None:
        classified = classify_fetches(batch)
        (classified.where(F.col("reason").isNotNull())
         .select("fetch_id", "board_id", "fetched_at", "reason")
         .write.mode("overwrite").parquet(f"{rejected_path}/batch={batch_id}"))
        candidates = (classified.where(has_boards(classified) & (F.col("board_id") == board_id))
                      .select("fetch_id", "fetched_at"))
        best = candidates.orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc()).first()
        if best is None:
            return
        if path_exists(spark, source_path):
            current = spark.read.parquet(source_path).first()
            if (current.fetched_at, current.fetch_id) >= (best.fetched_at, best.fetch_id):
                return
        chosen = batch.where(F.col("fetch_id") == best.fetch_id)
        replace_table(load_providers(chosen, board_id), providers_path)
        replace_table(quarantined_provider_items(chosen, board_id), quarantine_path)
        replace_table(spark.createDataFrame([(best.fetch_id, best.fetched_at)],
                                            "fetch_id long, fetched_at timestamp"), source_path)

    feed = read_stream(spark, location, "board_responses", max_files_per_trigger)
    run_available(feed.writeStream.foreachBatch(merge), f"{root}/_checkpoint")
    if not path_exists(spark, providers_path):
        return spark.createDataFrame([], PROVIDERS)
    return spark.read.parquet(providers_path)
