"""Declared schemas of the inputs and of the published claims table.

Sources are always read with these schemas, never inferred, so a changed
file fails loudly instead of silently changing a type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("provider", T.LongType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("diagnosed_date", T.DateType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("encounter_id", T.LongType()),
    T.StructField("invoiced_amount", T.DecimalType(12, 2)),
]

INVOICES = T.StructType(INVOICE_FIELDS)

INVOICE_LINES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("provider", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

ENCOUNTERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("provider", T.LongType()),
    T.StructField("encounter_code", T.StringType()),
    T.StructField("started_on", T.TimestampNTZType()),
    T.StructField("member_id", T.LongType()),
])

CARDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("beneficiary_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("card_type", T.StringType()),
])

INVOICE_UPDATES = T.StructType(INVOICE_FIELDS + [
    T.StructField("op", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

BOARD_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("board_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BENEFICIARY_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("update_time", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

INVOICE_PAYMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("paid_on", T.DateType()),
    T.StructField("amount", T.DecimalType(12, 2)),
])

SOURCES = {
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "encounters": ENCOUNTERS,
    "cards": CARDS,
    "invoice_updates": INVOICE_UPDATES,
    "invoice_payments": INVOICE_PAYMENTS,
    "board_responses": BOARD_RESPONSES,
    "beneficiary_docs": BENEFICIARY_DOCS,
}

# The published claims table: one row per invoice line x member card x
# matching provider, named as the dashboards and the price model expect.
CLAIMS_COLUMNS = [
    "invoiceid", "invoiceprovider", "service_type", "diagnosed_date",
    "invoice_date", "encounter_id", "invoiced_amount",
    "invoice_linesid", "invoice_linesprovider", "invoice_linesname",
    "quantity", "price",
    "encountersid", "encountersprovider", "encounter_code", "started_on",
    "member_id",
    "parquetsid", "status", "card_type",
    "mondayapi_id", "mondayapi_name",
]

# Columns of the four-table variant, which has no provider lookup.
CLAIMS_NO_PROVIDER_COLUMNS = CLAIMS_COLUMNS[:20]

PROVIDERS = T.StructType([
    T.StructField("mondayapi_id", T.LongType()),
    T.StructField("mondayapi_code", T.LongType()),
    T.StructField("mondayapi_name", T.StringType()),
])

_CLAIM_TYPES = {"service_type": T.StringType(), "diagnosed_date": T.DateType(), "invoice_date": T.DateType(),
                "invoiced_amount": T.DecimalType(12, 2), "invoice_linesname": T.StringType(), "price": T.DecimalType(12, 2),
                "encounter_code": T.StringType(), "started_on": T.TimestampNTZType(), "status": T.StringType(),
                "card_type": T.StringType(), "mondayapi_name": T.StringType()}
CLAIMS = T.StructType([T.StructField(c, _CLAIM_TYPES.get(c, T.LongType())) for c in CLAIMS_COLUMNS])
