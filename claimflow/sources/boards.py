"""Landed responses of the provider-board API.

Each response body is parsed with a declared schema (never inferred).  A
fetch is *usable* when its body is a JSON object whose ``data`` object holds
a non-empty ``boards`` list; only the first board of a response is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.columns import integer_code, is_bad_integer_code

# The part of a response body the jobs read.
BOARD_BODY_SCHEMA = (
    "data STRUCT<boards: ARRAY<STRUCT<items: ARRAY<STRUCT<"
    "id: STRING, name: STRING, "
    "column_values: ARRAY<STRUCT<id: STRING, text: STRING, title: STRING, type: STRING>>>>>>>"
)

# Board ids of the provider network boards.
MAIN_BOARD = 8800310001
SECOND_BOARD = 8800310002


def _first_board_items(parsed: Column) -> Column:
    return F.get(parsed["data"]["boards"], 0)["items"]


def classify_fetches(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (declared-schema parse) and ``reason`` (null if usable).

    Reasons, first that applies: ``not_json`` (not a JSON object),
    ``no_data`` (no ``data`` or null), ``no_boards`` (no or empty boards
    list), ``no_column_value`` (an item of the first board lacks column
    values).
    """
    keys = F.json_object_keys("body")
    parsed = F.from_json("body", BOARD_BODY_SCHEMA)
    items = _first_board_items(F.col("parsed"))
    item_without_value = F.exists(
        items, lambda item: F.coalesce(F.size(item["column_values"]) <= 0, F.lit(True)))
    reason = (
        F.when(F.col("_keys").isNull(), F.lit("not_json"))
        # Read apart from the schema, in which a value of another type is null too.
        .when(F.from_json("body", "map<string,string>")["data"].isNull(), F.lit("no_data"))
        .when(F.coalesce(F.size("parsed.data.boards") <= 0, F.lit(True)), F.lit("no_boards"))
        .when(F.coalesce(item_without_value, F.lit(False)), F.lit("no_column_value"))
    )
    return (responses
            .withColumn("_keys", keys)
            .withColumn("parsed", parsed)
            .withColumn("reason", reason)
            .drop("_keys"))


def has_boards(classified: DataFrame) -> Column:
    """Fetches with a data object and a non-empty boards list."""
    return F.coalesce(F.size(classified["parsed"]["data"]["boards"]) > 0, F.lit(False))


def board_items(classified: DataFrame) -> DataFrame:
    """One row per item of the first board of each fetch that has boards.

    Fails the job if an item has no column values, since its provider name
    is unknown.  Keeps ``fetch_id``, ``board_id`` and ``fetched_at``.
    """
    items = (classified.where(has_boards(classified))
             .select("fetch_id", "board_id", "fetched_at",
                     F.explode(_first_board_items(F.col("parsed"))).alias("item")))
    first_value = F.get(F.col("item.column_values"), 0)
    name = F.when(first_value.isNull(),
                  F.raise_error(F.concat(F.lit("provider item without column values in fetch "),
                                         F.col("fetch_id").cast("string"))).cast("string")
                  ).otherwise(first_value["text"])
    return items.select(
        "fetch_id", "board_id", "fetched_at",
        F.col("item.id").cast("bigint").alias("mondayapi_id"),
        F.col("item.name").alias("code_text"),
        integer_code(F.col("item.name")).alias("mondayapi_code"),
        is_bad_integer_code(F.coalesce(F.col("item.name"), F.lit(""))).alias("bad_code"),
        name.alias("mondayapi_name"),
    )


def latest_fetch_ids(classified: DataFrame) -> DataFrame:
    """Per board, the usable fetch with the latest ``fetched_at``.

    Ties go to the greater ``fetch_id``.  An aggregate (not a window), so the
    fetch history of a board is never gathered in one task.
    """
    return (classified.where(has_boards(classified))
            .groupBy("board_id")
            .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")))
