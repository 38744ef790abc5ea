"""Landed exports of a schemaless document collection.

A landed row is ``(doc_id, update_time, body)``; ``body`` is a JSON object
mapping each field name to one *typed value*: an object with a single key
naming the type (``stringValue``, ``integerValue``, ``booleanValue``,
``timestampValue``, ``nullValue``, ``mapValue`` or ``arrayValue``).

Bodies are read as ``MAP<STRING, STRING>`` so a field that is absent stays
distinguishable from one that holds ``nullValue``.  All decoding uses
built-in JSON expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_MAP = "map<string,string>"


def latest_versions(docs: DataFrame) -> DataFrame:
    """Each document once, in its latest version (greatest ``update_time``).

    Rows equal in (doc_id, update_time) are copies, so the pick is unique.
    One aggregate on doc_id: no window, no per-document sort.
    """
    return (docs.groupBy("doc_id")
            .agg(F.max("update_time").alias("update_time"),
                 F.max_by("body", "update_time").alias("body")))


def fields(body: Column | str = "body") -> Column:
    """Field name -> typed value JSON text."""
    return F.from_json(F.col(body) if isinstance(body, str) else body, STRING_MAP)


def typed(value_json: Column) -> Column:
    """Typed value JSON text -> single-entry map {type key: value text}."""
    return F.from_json(value_json, STRING_MAP)


def type_key(value_json: Column) -> Column:
    """The type key of a typed value (``stringValue``, ``nullValue``, ...)."""
    return F.get(F.map_keys(typed(value_json)), 0)


def value_text(value_json: Column) -> Column:
    """Text of a typed value: strings unchanged, integers as decimal text,
    booleans ``true``/``false``, timestamps as given, maps and arrays as
    compact JSON, ``nullValue`` as null."""
    return F.get(F.map_values(typed(value_json)), 0)


def has_field(fields_col: Column, name: str) -> Column:
    """Whether the document has field ``name`` (null or not)."""
    return F.map_contains_key(fields_col, F.lit(name))


def exploded_fields(docs: DataFrame) -> DataFrame:
    """One row per (document, top-level field): field, type key, value text."""
    return (docs.select("doc_id", F.explode(fields("body")).alias("field", "value_json"))
            .select("doc_id", "field", type_key(F.col("value_json")).alias("type"),
                    value_text(F.col("value_json")).alias("value")))


def format_in_zone(ts: Column, zone: str, separator: str = "T") -> Column:
    """Render an instant in ``zone`` as ``YYYY-MM-DD<sep>HH:MM:SS+HH:MM``.

    The wall clock is counted from the epoch in UTC, so the session's time
    zone and its daylight saving play no part.
    """
    wall_seconds = F.unix_seconds(F.from_utc_timestamp(ts, zone))
    local = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
             + F.make_dt_interval(secs=wall_seconds.cast("decimal(18,6)")))
    offset = wall_seconds - F.unix_seconds(ts)
    magnitude = F.abs(offset)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    hours = F.lpad(F.floor(magnitude / 3600).cast("string"), 2, "0")
    minutes = F.lpad(F.floor((magnitude % 3600) / 60).cast("string"), 2, "0")
    return F.concat(F.date_format(local, f"yyyy-MM-dd'{separator}'HH:mm:ss"),
                     sign, hours, F.lit(":"), minutes)
