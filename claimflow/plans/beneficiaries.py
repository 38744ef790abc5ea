"""The beneficiary collection: latest versions, wide table, profiling,
paging, date localisation and the CSV export rules.

Export rules, per kept document (latest version only):

* a document whose ``TO_SKIP`` holds ``nullValue`` or exactly the string
  ``VALUE_TO_SKIP`` is dropped; an absent marker or any other value keeps it;
* each exported field is written as text: an absent field as ``Null``, a
  null value as empty text, a string unchanged, an integer as decimal text,
  a boolean as ``true``/``false``, maps and arrays as compact JSON;
* the document key is attached as field ``FIRESTORE_ID``, replacing any
  stored value;
* top-level fields whose name contains upper-case ``DATE`` and that hold a
  timestamp are written in the export's zone as
  ``YYYY-MM-DD HH:MM:SS+HH:MM``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.columns import integer_code
from claimflow.operators.joins import broadcast_if_small
from claimflow.operators.ranking import global_rank
from claimflow.sources.documents import (exploded_fields, fields, format_in_zone, has_field,
                                         latest_versions, type_key, value_text)

DOC_ID_FIELD = "FIRESTORE_ID"
SKIP_FIELD = "TO_SKIP"
SKIP_VALUE = "VALUE_TO_SKIP"
ABSENT_TEXT = "Null"
EXPORT_FIELDS = ("name", "gender", "payer_code", "id")
# Fields of the collection known today, in the wide table's column order.
KNOWN_FIELDS = ("name", "gender", "payer_code", "id", "TO_SKIP", "DATE_OF_BIRTH",
                "ENROLMENT_DATE", "end_date", "address", "dependants", "FIRESTORE_ID",
                "notes", "active")
TYPE_KEYS = ("stringValue", "integerValue", "booleanValue", "timestampValue", "nullValue",
             "mapValue", "arrayValue")


def skip_reason(fields_col: Column) -> Column:
    """``null_marker``, ``skip_value`` or null (document kept)."""
    marker = fields_col.getItem(SKIP_FIELD)
    kind = type_key(marker)
    return (F.when(marker.isNull(), F.lit(None).cast("string"))
            .when(kind == "nullValue", F.lit("null_marker"))
            .when((kind == "stringValue") & (value_text(marker) == SKIP_VALUE), F.lit("skip_value")))


def export_value(fields_col: Column, name: str, zone: str | None = None) -> Column:
    """Text written for field ``name`` under the export rules."""
    value = fields_col.getItem(name)
    kind = type_key(value)
    text = F.coalesce(value_text(value), F.lit(""))
    if zone is not None and "DATE" in name:
        # A timestamp that cannot be read is written as it is; see unreadable_dates.
        local = F.coalesce(format_in_zone(value_text(value).try_cast("timestamp"), zone, separator=" "), text)
        text = F.when(kind == "timestampValue", local).otherwise(text)
    return F.when(~has_field(fields_col, name), F.lit(ABSENT_TEXT)).otherwise(text)


def export_rows(docs: DataFrame, export_fields: Sequence[str] = EXPORT_FIELDS,
                zone: str | None = None) -> DataFrame:
    """Kept documents (latest versions) as ``doc_id`` plus one text column per field."""
    if isinstance(export_fields, (set, frozenset)) or not export_fields:
        raise ValueError("export fields must be a non-empty sequence (order matters)")
    latest = latest_versions(docs).withColumn("_fields", fields("body"))
    keyed = latest.withColumn(
        "_fields", F.map_concat(F.map_filter("_fields", lambda k, v: k != DOC_ID_FIELD),
                                F.create_map(F.lit(DOC_ID_FIELD),
                                             F.to_json(F.struct(F.col("doc_id").alias("stringValue"))))))
    kept = keyed.where(skip_reason(F.col("_fields")).isNull())
    return kept.select("doc_id", *[export_value(F.col("_fields"), f, zone).alias(f)
                                   for f in export_fields])


def skipped_documents(docs: DataFrame) -> DataFrame:
    """Documents the skip marker leaves out of the export, with the reason."""
    latest = latest_versions(docs)
    return (latest.select("doc_id", skip_reason(fields("body")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def page_after(docs: DataFrame, cursor: str | None, page_size: int) -> DataFrame:
    """One page: the ``page_size`` smallest doc_ids greater than ``cursor``.

    The page is chosen by a distributed top-k over keys alone (each task
    keeps at most ``page_size``); only its own documents' bodies are shuffled.
    """
    later = docs if cursor is None else docs.where(F.col("doc_id") > F.lit(cursor))
    page = later.select("doc_id").distinct().orderBy("doc_id").limit(page_size)
    return latest_versions(later.join(page, "doc_id", "left_semi")).select("doc_id", "update_time", "body")


def field_inventory(docs: DataFrame) -> DataFrame:
    """Per top-level field: documents that have it, hold null, type keys seen."""
    exploded = exploded_fields(latest_versions(docs))
    return exploded.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("type") == "nullValue", 1)).alias("nulls"),
        F.array_sort(F.collect_set("type")).alias("types"))


def discover_fields(docs: DataFrame) -> list[str]:
    """The known field names, then any other top-level name found in a body.

    Only distinct names reach the driver (the width of the table).
    """
    names = {r[0] for r in docs.select(F.explode(F.map_keys(fields("body")))).distinct().collect()}
    return list(KNOWN_FIELDS) + sorted(names - set(KNOWN_FIELDS))


def wide_table(docs: DataFrame, field_names: Sequence[str] | None = None) -> DataFrame:
    """One row per document (latest version), one text column per field."""
    latest = latest_versions(docs)
    names = list(field_names) if field_names is not None else discover_fields(docs)
    body = fields("body")
    return latest.select("doc_id", *[value_text(body.getItem(n)).alias(n) for n in names])


def member_details(docs: DataFrame) -> DataFrame:
    """(beneficiary_member, beneficiary_name, gender, payer_code), one row per member id.

    A document's ``id`` names its member, whether stored as a number or as
    text.  Of several documents of a member the latest counts, then the
    one with the smallest key.
    """
    body = fields("body")
    details = latest_versions(docs).select(
        integer_code(value_text(body.getItem("id"))).alias("beneficiary_member"),
        F.struct((-F.unix_micros("update_time")).alias("age"), "doc_id").alias("order"),
        F.struct(value_text(body.getItem("name")).alias("beneficiary_name"),
                 *[value_text(body.getItem(n)).alias(n) for n in ("gender", "payer_code")]).alias("details"))
    return (details.where("beneficiary_member IS NOT NULL").groupBy("beneficiary_member")
            .agg(F.min_by("details", "order").alias("details")).select("beneficiary_member", "details.*"))


def _dated_fields(docs: DataFrame) -> DataFrame:
    """Top-level ``DATE`` fields holding timestamps, read where they can be."""
    exploded = exploded_fields(latest_versions(docs))
    dated = exploded.where(F.col("field").contains("DATE") & (F.col("type") == "timestampValue"))
    return dated.select("doc_id", "field", "value", F.col("value").try_cast("timestamp").alias("utc_value"))


def localized_dates(docs: DataFrame, zone: str) -> DataFrame:
    """Top-level ``DATE`` timestamps shown in ``zone``; those that cannot be read as they are, without an instant."""
    return _dated_fields(docs).select("doc_id", "field", "utc_value", F.coalesce(
        format_in_zone(F.col("utc_value"), zone), "value").alias("local_text"))


def unreadable_dates(docs: DataFrame) -> DataFrame:
    """Timestamps in ``DATE`` fields that no instant can be read from: doc_id, field and value."""
    return _dated_fields(docs).where("utc_value IS NULL").select("doc_id", "field", "value")


def capped_pages(docs: DataFrame, page_size: int, cap: int) -> DataFrame:
    """Keys of the documents on the pages an export with a document cap would write.

    Pages are cut by doc_id order before the skip filter.  Page 1 is always
    written; page k > 1 only while the documents kept on earlier pages
    number fewer than ``cap`` (a negative cap writes every page).  The
    global position comes from an exact distributed rank, so no task ever
    holds more than a range of documents.
    """
    latest = latest_versions(docs)
    ranked = global_rank(latest.select("doc_id", skip_reason(fields("body")).isNull().alias("_kept")),
                         "doc_id")
    paged = ranked.withColumn("page", F.floor(F.col("rank") / F.lit(page_size)).cast("long") + 1)
    if cap < 0:
        return paged.drop("rank")
    per_page = paged.groupBy("page").agg(F.count(F.when(F.col("_kept"), 1)).alias("kept"))
    # One row per page: the running count of kept documents before each page.
    before = per_page.withColumn(
        "kept_before",
        F.coalesce(F.sum("kept").over(Window.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    written = before.where((F.col("page") == 1) | (F.col("kept_before") < F.lit(cap))).select("page")
    return paged.join(broadcast_if_small(written), "page", "left_semi").drop("rank")


# Reference SQL (DuckDB) over ``beneficiary_docs``.
LATEST_DOCS_SQL = """
SELECT doc_id, update_time, body FROM beneficiary_docs
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY update_time DESC) = 1
"""


def _sql_value(field: str) -> str:
    v = f"json_extract(body, '$.\"{field}\"')"
    return f"json_extract_string({v}, '$.' || json_keys({v})[1])"


def _sql_export_text(field: str) -> str:
    v = f"json_extract(body, '$.\"{field}\"')"
    return f"CASE WHEN {v} IS NULL THEN 'Null' ELSE coalesce({_sql_value(field)}, '') END"


_SQL_KEPT = """(
  json_extract(body, '$.TO_SKIP') IS NULL
  OR (json_keys(json_extract(body, '$.TO_SKIP'))[1] <> 'nullValue'
      AND NOT (json_keys(json_extract(body, '$.TO_SKIP'))[1] = 'stringValue'
               AND json_extract_string(body, '$.TO_SKIP.stringValue') = 'VALUE_TO_SKIP')))
"""

EXPORT_ROWS_SQL = (
    "SELECT " + ", ".join(f"{_sql_export_text(f)} AS {f}" for f in EXPORT_FIELDS)
    + f"\nFROM latest WHERE {_SQL_KEPT}")

EXPORT_WITH_KEY_SQL = f"""
SELECT doc_id AS FIRESTORE_ID, {_sql_export_text('name')} AS name, {_sql_export_text('id')} AS id,
       CASE WHEN json_extract(body, '$.DATE_OF_BIRTH') IS NULL THEN 'Null'
            WHEN json_keys(json_extract(body, '$.DATE_OF_BIRTH'))[1] = 'timestampValue'
            THEN strftime(CAST(json_extract_string(body, '$.DATE_OF_BIRTH.timestampValue') AS TIMESTAMPTZ)
                          + INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S') || '+03:00'
            ELSE coalesce({_sql_value('DATE_OF_BIRTH')}, '') END AS DATE_OF_BIRTH
FROM latest WHERE {_SQL_KEPT}
"""

SKIPPED_SQL = """
SELECT doc_id,
       CASE WHEN json_keys(json_extract(body, '$.TO_SKIP'))[1] = 'nullValue' THEN 'null_marker'
            ELSE 'skip_value' END AS reason
FROM latest
WHERE json_keys(json_extract(body, '$.TO_SKIP'))[1] = 'nullValue'
   OR (json_keys(json_extract(body, '$.TO_SKIP'))[1] = 'stringValue'
       AND json_extract_string(body, '$.TO_SKIP.stringValue') = 'VALUE_TO_SKIP')
"""

FIELD_INVENTORY_SQL = """
WITH f AS (SELECT doc_id, unnest(json_keys(body)) AS field, body FROM latest),
t AS (SELECT doc_id, field, json_keys(json_extract(body, '$."' || field || '"'))[1] AS type FROM f)
SELECT field, count(*) AS present, count(*) FILTER (WHERE type = 'nullValue') AS nulls,
       list_sort(list_distinct(list(type))) AS types
FROM t GROUP BY field
"""

LOCALIZED_DATES_SQL = """
WITH f AS (SELECT doc_id, unnest(json_keys(body)) AS field, body FROM latest),
t AS (SELECT doc_id, field, json_extract(body, '$."' || field || '"') AS v FROM f)
SELECT doc_id, field, CAST(json_extract_string(v, '$.timestampValue') AS TIMESTAMPTZ) AS utc_value,
       strftime(CAST(json_extract_string(v, '$.timestampValue') AS TIMESTAMPTZ) + INTERVAL 3 HOUR,
                '%Y-%m-%dT%H:%M:%S') || '+03:00' AS local_text
FROM t WHERE contains(field, 'DATE') AND json_keys(v)[1] = 'timestampValue'
"""

PAGE_SQL = """
SELECT doc_id, update_time, body FROM latest WHERE doc_id > 'M' ORDER BY doc_id LIMIT 50000
"""

WIDE_TABLE_SQL = ("SELECT doc_id, " + ", ".join(f"{_sql_value(f)} AS \"{f}\"" for f in KNOWN_FIELDS)
                  + " FROM latest")

# Over ``latest`` and a ``claims`` relation.
CLAIMS_WITH_BENEFICIARIES_SQL = f"""
SELECT c.*, m.beneficiary_name, m.gender, m.payer_code
FROM claims c LEFT JOIN (
  SELECT TRY_CAST(trim({_sql_value('id')}, E' \\t\\r\\n') AS BIGINT) AS member,
         {_sql_value('name')} AS beneficiary_name, {_sql_value('gender')} AS gender,
         {_sql_value('payer_code')} AS payer_code
  FROM latest WHERE member IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY member ORDER BY update_time DESC, doc_id) = 1
) m ON c.member_id = m.member
"""

RESUMED_EXPORT_SQL = EXPORT_ROWS_SQL + " AND doc_id > 'V'"
