"""The member dimension: one clean row per member of the beneficiary collection.

A document's fields hold the same fact in several forms (``7`` or
``PAY-007``, ``f`` or ``Female``, a timestamp or ``DD/MM/YYYY``).  Here they
are read into one form each.  A value that cannot be read becomes null and is
kept aside with its document and field, so one bad value never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.columns import integer_code, strip_space
from claimflow.sources.documents import fields, format_in_zone, latest_versions, type_key, value_text

# The collection's name of each field that the dimension reads.
READ_FIELDS = {"member_id": "id", "name": "name", "gender": "gender", "payer_code": "payer_code",
               "birth_date": "DATE_OF_BIRTH"}
COLUMNS = ["member_id", "doc_id", "name", "gender", "payer_code", "birth_date"]


def _gender(text: Column) -> Column:
    return (F.when(F.lower(text).isin("f", "female"), "F").when(F.lower(text).isin("m", "male"), "M")
            .otherwise(text))


def _payer(text: Column) -> Column:
    """The number in texts like ``7`` or ``PAY-007``."""
    return F.regexp_extract(text, r"^(?:PAY-)?(\d+)$", 1).try_cast("bigint")


def _day_first_date(text: Column) -> Column:
    """``DD/MM/YYYY`` as a date; null for other texts and for days that no month has."""
    parts = r"^(\d{2})/(\d{2})/(\d{4})$"
    return F.when(text.rlike(parts), F.regexp_replace(text, parts, "$3-$2-$1")).try_cast("date")


def _local_date(text: Column, zone: str) -> Column:
    return F.substring(format_in_zone(text.try_cast("timestamp"), zone), 1, 10).try_cast("date")


def cleaned_documents(docs: DataFrame, zone: str) -> DataFrame:
    """The latest version of every document with the dimension's columns.

    ``unreadable`` lists the fields whose value has another form, with the
    value as text; a document without an integer id lists its ``id``.
    """
    raw = latest_versions(docs).withColumn("_fields", fields("body")).select(
        "doc_id", "update_time",
        *[type_key(F.col("_fields").getItem(source)).alias(f"_{name}_type") for name, source in READ_FIELDS.items()],
        *[value_text(F.col("_fields").getItem(source)).alias(f"_{name}") for name, source in READ_FIELDS.items()])

    def of_type(name: str, *types: str) -> Column:
        return F.when(F.col(f"_{name}_type").isin(*types), F.col(f"_{name}"))

    name, gender = (strip_space(of_type(column, "stringValue")) for column in ("name", "gender"))
    read = {
        "member_id": integer_code(of_type("member_id", "integerValue", "stringValue")),
        "name": name,
        "gender": _gender(gender),
        "payer_code": _payer(strip_space(of_type("payer_code", "integerValue", "stringValue"))),
        "birth_date": F.coalesce(_local_date(of_type("birth_date", "timestampValue"), zone),
                                 _day_first_date(strip_space(of_type("birth_date", "stringValue")))),
    }
    cleaned = raw.select("*", *[value.alias(column) for column, value in read.items()])
    # An id must be there; other fields may be absent or null.
    failed = [F.when(F.col(column).isNull() & (F.lit(column == "member_id") | F.col(f"_{column}").isNotNull()),
                     F.struct(F.lit(source).alias("field"), F.col(f"_{column}").alias("value")))
              for column, source in READ_FIELDS.items()]
    return cleaned.select("update_time", *COLUMNS, F.array_compact(F.array(*failed)).alias("unreadable"))


def member_dimension(cleaned: DataFrame) -> DataFrame:
    """One row per member: of several documents the latest counts, then the one with the smallest key."""
    order = F.struct(F.col("update_time").isNull(), -F.unix_micros("update_time"), "doc_id")
    return (cleaned.where("member_id IS NOT NULL").groupBy("member_id")
            .agg(F.min_by(F.struct(*COLUMNS[1:]), order).alias("chosen")).select("member_id", "chosen.*"))


def unreadable_values(cleaned: DataFrame) -> DataFrame:
    """Every value that could not be read: doc_id, field and the value as text."""
    return cleaned.select("doc_id", F.inline("unreadable"))


def _sql_text(field: str) -> str:
    value = f"json_extract(body, '$.{field}')"
    return f"trim(json_extract_string({value}, '$.' || json_keys({value})[1]), E' \\t\\r\\n')"


# Reference SQL (DuckDB) over ``latest``, for birth dates in zone +03:00.
MEMBER_DIMENSION_SQL = f"""
SELECT TRY_CAST({_sql_text('id')} AS BIGINT) AS member_id, doc_id, {_sql_text('name')} AS name,
       CASE WHEN lower({_sql_text('gender')}) IN ('f', 'female') THEN 'F'
            WHEN lower({_sql_text('gender')}) IN ('m', 'male') THEN 'M'
            ELSE {_sql_text('gender')} END AS gender,
       TRY_CAST(replace({_sql_text('payer_code')}, 'PAY-', '') AS BIGINT) AS payer_code,
       CASE WHEN json_keys(json_extract(body, '$.DATE_OF_BIRTH'))[1] = 'timestampValue'
            THEN CAST((TRY_CAST({_sql_text('DATE_OF_BIRTH')} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE)
            ELSE CAST(try_strptime({_sql_text('DATE_OF_BIRTH')}, '%d/%m/%Y') AS DATE) END AS birth_date
FROM latest WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY update_time DESC, doc_id) = 1
"""
