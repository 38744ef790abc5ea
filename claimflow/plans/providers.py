"""Provider dimension from the landed provider-board responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.joins import broadcast_if_small
from claimflow.sources.boards import (MAIN_BOARD, SECOND_BOARD, board_items, classify_fetches,
                                      has_boards, latest_fetch_ids)

PROVIDER_COLUMNS = ["mondayapi_id", "mondayapi_code", "mondayapi_name"]


def latest_board_items(responses: DataFrame, board_id: int | None = MAIN_BOARD) -> DataFrame:
    """Items of the latest usable fetch of each board (or of one board)."""
    classified = classify_fetches(responses)
    if board_id is not None:
        classified = classified.where(F.col("board_id") == F.lit(board_id))
    latest = latest_fetch_ids(classified).select("fetch_id")
    # One row per board: broadcast once its size is confirmed.
    chosen = classified.join(broadcast_if_small(latest), "fetch_id", "left_semi")
    return board_items(chosen)


def load_providers(responses: DataFrame, board_id: int = MAIN_BOARD) -> DataFrame:
    """The providers table: items of the board's latest usable fetch.

    Items whose code is not an integer are left out (see
    :func:`quarantined_provider_items`); an empty code gives a null code.
    Repeated items stay repeated.
    """
    items = latest_board_items(responses, board_id)
    return items.where(~F.col("bad_code")).select(*PROVIDER_COLUMNS)


def quarantined_provider_items(responses: DataFrame, board_id: int = MAIN_BOARD) -> DataFrame:
    """Items of the latest usable fetch whose code is not an integer."""
    items = latest_board_items(responses, board_id)
    return items.where(F.col("bad_code")).select("fetch_id", "board_id", "mondayapi_id", "code_text",
                                                 "mondayapi_name")


def rejected_board_responses(responses: DataFrame) -> DataFrame:
    """Fetches that cannot be used, with the first reason that applies."""
    return (classify_fetches(responses).where(F.col("reason").isNotNull())
            .select("fetch_id", "board_id", "fetched_at", "reason"))


def provider_board_history(responses: DataFrame) -> DataFrame:
    """Every item of the first board of every usable fetch, both boards."""
    return board_items(classify_fetches(responses)).select(
        "fetch_id", "board_id", "fetched_at", "mondayapi_id", "code_text", "mondayapi_code",
        "mondayapi_name")


def provider_dimension_history(responses: DataFrame) -> DataFrame:
    """Validity periods of each provider code's name per board.

    Consecutive usable fetches of a board that list a code under the same
    name form one period; it ends at the first later fetch of that board in
    which the name differs or the code is missing.  Windows are partitioned
    by (board, code), so no task ever holds more than one code's history.
    """
    classified = classify_fetches(responses)
    fetches = classified.where(has_boards(classified)).select("board_id", "fetch_id", "fetched_at")
    # Position of each usable fetch in its board's sequence.  The ranking is
    # over fetch metadata only (a few columns per fetch).
    seq = fetches.withColumn(
        "fetch_seq",
        F.row_number().over(Window.partitionBy("board_id").orderBy("fetched_at", "fetch_id")))
    named = (board_items(classified).where(F.col("mondayapi_code").isNotNull())
             .groupBy("board_id", "fetch_id", "mondayapi_code")
             .agg(F.min("mondayapi_name").alias("mondayapi_name"))
             .join(seq, ["board_id", "fetch_id"]))
    by_code = Window.partitionBy("board_id", "mondayapi_code").orderBy("fetch_seq")
    marked = (named
              .withColumn("prev_seq", F.lag("fetch_seq").over(by_code))
              .withColumn("prev_name", F.lag("mondayapi_name").over(by_code))
              .withColumn("next_seq", F.lead("fetch_seq").over(by_code))
              .withColumn("starts", F.col("prev_seq").isNull()
                          | (F.col("prev_seq") != F.col("fetch_seq") - 1)
                          | ~F.col("prev_name").eqNullSafe(F.col("mondayapi_name"))))
    periods = (marked
               .withColumn("period", F.sum(F.col("starts").cast("int")).over(
                   by_code.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .groupBy("board_id", "mondayapi_code", "period")
               .agg(F.min_by("fetched_at", "fetch_seq").alias("valid_from"),
                    F.min_by("mondayapi_name", "fetch_seq").alias("mondayapi_name"),
                    F.max("fetch_seq").alias("last_seq")))
    ends = seq.select("board_id", F.col("fetch_seq").alias("end_seq"),
                      F.col("fetched_at").alias("valid_to"))
    return (periods
            .join(ends, (periods["board_id"] == ends["board_id"])
                  & (ends["end_seq"] == periods["last_seq"] + 1), "left")
            .select(periods["board_id"], "mondayapi_code", "valid_from", "mondayapi_name",
                    "valid_to"))


def provider_board_conflicts(responses: DataFrame) -> DataFrame:
    """Codes both boards' latest usable fetches list under different names."""
    items = latest_board_items(responses, board_id=None).where(F.col("mondayapi_code").isNotNull())
    names = (items.groupBy("board_id", "mondayapi_code")
             .agg(F.array_sort(F.collect_set("mondayapi_name")).alias("names"),
                  F.min("mondayapi_name").alias("first_name")))
    main = names.where(F.col("board_id") == MAIN_BOARD).alias("m")
    second = names.where(F.col("board_id") == SECOND_BOARD).alias("s")
    return (main.join(second, "mondayapi_code")
            .where(F.col("m.names") != F.col("s.names"))
            .select("mondayapi_code", F.col("m.first_name").alias("main_name"),
                    F.col("s.first_name").alias("second_name")))


# Reference SQL (DuckDB) for the providers table over ``board_responses``.
LATEST_PROVIDERS_SQL = r"""
WITH usable AS (
  SELECT fetch_id, board_id, fetched_at, body
  FROM board_responses
  WHERE json_valid(body)
    AND try(json_type(body)) = 'OBJECT'
    AND try(json_type(body, '$.data')) = 'OBJECT'
    AND try(json_type(body, '$.data.boards')) = 'ARRAY'
    AND json_array_length(body, '$.data.boards') > 0
), latest AS (
  SELECT * FROM usable WHERE board_id = 8800310001
  QUALIFY row_number() OVER (ORDER BY fetched_at DESC, fetch_id DESC) = 1
), items AS (
  SELECT unnest(json_extract(body, '$.data.boards[0].items[*]')) AS item FROM latest
), parsed AS (
  SELECT CAST(json_extract_string(item, '$.id') AS BIGINT) AS mondayapi_id,
         regexp_replace(coalesce(json_extract_string(item, '$.name'), ''), '^\s+|\s+$', '', 'g') AS code_text,
         json_extract_string(item, '$.column_values[0].text') AS mondayapi_name
  FROM items
)
SELECT mondayapi_id,
       CASE WHEN code_text = '' THEN NULL ELSE TRY_CAST(code_text AS BIGINT) END AS mondayapi_code,
       mondayapi_name
FROM parsed
WHERE code_text = '' OR (regexp_full_match(code_text, '[+-]?[0-9]+') AND TRY_CAST(code_text AS BIGINT) IS NOT NULL)
"""

# Reference SQL (DuckDB): every item of the first board of every usable fetch.
BOARD_HISTORY_SQL = r"""
WITH usable AS (
  SELECT fetch_id, board_id, fetched_at, body
  FROM board_responses
  WHERE json_valid(body)
    AND try(json_type(body)) = 'OBJECT'
    AND try(json_type(body, '$.data')) = 'OBJECT'
    AND try(json_type(body, '$.data.boards')) = 'ARRAY'
    AND json_array_length(body, '$.data.boards') > 0
), items AS (
  SELECT fetch_id, board_id, fetched_at,
         unnest(json_extract(body, '$.data.boards[0].items[*]')) AS item FROM usable
), parsed AS (
  SELECT fetch_id, board_id, fetched_at,
         CAST(json_extract_string(item, '$.id') AS BIGINT) AS mondayapi_id,
         json_extract_string(item, '$.name') AS code_text,
         regexp_replace(coalesce(json_extract_string(item, '$.name'), ''), '^\s+|\s+$', '', 'g') AS trimmed,
         json_extract_string(item, '$.column_values[0].text') AS mondayapi_name
  FROM items
)
SELECT fetch_id, board_id, fetched_at, mondayapi_id, code_text,
       CASE WHEN regexp_full_match(trimmed, '[+-]?[0-9]+') THEN TRY_CAST(trimmed AS BIGINT) END AS mondayapi_code,
       mondayapi_name
FROM parsed
"""

# Reference SQL (DuckDB): fetches that cannot be used, with the first reason.
REJECTED_RESPONSES_SQL = r"""
WITH r AS (
  SELECT fetch_id, board_id, fetched_at,
    CASE WHEN NOT json_valid(body) OR try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
         WHEN coalesce(try(json_type(body, '$.data')), 'NULL') = 'NULL' THEN 'no_data'
         WHEN try(json_type(body, '$.data.boards')) IS DISTINCT FROM 'ARRAY'
              OR json_array_length(body, '$.data.boards') = 0 THEN 'no_boards'
         WHEN len(list_filter(json_extract(body, '$.data.boards[0].items[*]'),
                              lambda x: coalesce(json_array_length(x, '$.column_values'), 0) = 0)) > 0
         THEN 'no_column_value'
    END AS reason
  FROM board_responses
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
