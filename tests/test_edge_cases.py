"""Small made-up inputs with odd rows: nulls, repeats, duplicates and
boundary values, checked against hand-computed results."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from claimflow.plans import claims as claims_plan
from claimflow.plans.beneficiaries import export_rows, skipped_documents
from claimflow.functions.columns import integer_code

INVOICE = "id long, provider long, service_type string, diagnosed_date date, invoice_date date, encounter_id long, invoiced_amount decimal(12,2)"
LINE = "id long, invoice_id long, provider long, name string, quantity long, price decimal(12,2)"
ENCOUNTER = "id long, provider long, encounter_code string, started_on timestamp_ntz, member_id long"
CARD = "id long, beneficiary_id long, status string, card_type string"
PROVIDER = "mondayapi_id long, mondayapi_code long, mondayapi_name string"
D = dt.date(2024, 1, 1)
T = dt.datetime(2024, 1, 1, 9, 0)
M = decimal.Decimal("1.00")


def _claims(spark, providers):
    invoices = spark.createDataFrame([(1, 5, "Dental", D, D, 10, M), (2, 6, "Dental", D, D, 10, M)], INVOICE)
    lines = spark.createDataFrame([(100, 1, 6, "a", 1, M), (101, 1, 6, "b", 2, M),
                                   (102, 2, 5, "c", 1, M)], LINE)
    encounters = spark.createDataFrame([(10, 5, "E", T, 77), (11, 5, "E", T, None)], ENCOUNTER)
    cards = spark.createDataFrame([(900, 77, "ACTIVE", "SMART"), (901, 77, "INACTIVE", None),
                                   (902, None, "ACTIVE", "SMART")], CARD)
    prov = spark.createDataFrame(providers, PROVIDER) if providers is not None else None
    return claims_plan.enrich_claims(invoices, lines, encounters, cards, prov)


def test_fan_out_over_cards_and_providers(spark):
    # One invoice, 2 lines, a member with 2 cards (one inactive): 4 rows.
    assert _claims(spark, [(1, 5, "P")]).count() == 4
    # The same with the provider code listed twice: 8 rows.
    assert _claims(spark, [(1, 5, "P"), (2, 5, "P2")]).count() == 8
    # Invoice 2's provider (6) is unknown: dropped with providers, kept without.
    assert _claims(spark, [(1, 5, "P")]).where("invoiceid = 2").count() == 0
    assert _claims(spark, None).where("invoiceid = 2").count() == 2


def test_integer_codes(spark):
    df = spark.createDataFrame([("007",), ("",), (None,), (" 12 ",), ("1.5",)], "t string")
    got = [r[0] for r in df.select(integer_code(F.col("t"))).collect()]
    assert got == [7, None, None, 12, None]


def _doc(doc_id, body, ts=dt.datetime(2024, 1, 1)):
    return (doc_id, ts, body)


def test_skip_marker_and_absent_fields(spark):
    # Made-up documents: marker absent, null, VALUE_TO_SKIP and another value.
    docs = spark.createDataFrame([
        _doc("d1", '{"name": {"stringValue": "A"}}'),
        _doc("d2", '{"name": {"stringValue": "B"}, "TO_SKIP": {"nullValue": null}}'),
        _doc("d3", '{"name": {"stringValue": "C"}, "TO_SKIP": {"stringValue": "VALUE_TO_SKIP"}}'),
        _doc("d4", '{"name": {"stringValue": "D"}, "TO_SKIP": {"stringValue": "keep"}, '
                   '"gender": {"nullValue": null}, "id": {"integerValue": "42"}}'),
    ], "doc_id string, update_time timestamp, body string")
    rows = {r.doc_id: r for r in export_rows(docs).collect()}
    assert set(rows) == {"d1", "d4"}
    assert (rows["d1"].gender, rows["d4"].gender, rows["d4"].id) == ("Null", "", "42")
    reasons = {r.doc_id: r.reason for r in skipped_documents(docs).collect()}
    assert reasons == {"d2": "null_marker", "d3": "skip_value"}


def test_latest_version_wins_and_key_is_attached(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    docs = spark.createDataFrame([
        _doc("k1", '{"name": {"stringValue": "new"}, "FIRESTORE_ID": {"stringValue": "stale"}}', new),
        _doc("k1", '{"name": {"stringValue": "old"}}', old),
        _doc("k1", '{"name": {"stringValue": "new"}, "FIRESTORE_ID": {"stringValue": "stale"}}', new),
    ], "doc_id string, update_time timestamp, body string")
    rows = export_rows(docs, ("FIRESTORE_ID", "name")).collect()
    assert [(r.FIRESTORE_ID, r.name) for r in rows] == [("k1", "new")]


def test_zone_rendering(spark):
    docs = spark.createDataFrame([
        _doc("z1", '{"START_DATE": {"timestampValue": "2024-01-31T22:00:00Z"}, '
                   '"DUE_DATE": {"stringValue": "soon"}, "end_date": {"timestampValue": "2024-01-31T22:00:00Z"}}'),
    ], "doc_id string, update_time timestamp, body string")
    from claimflow.plans.beneficiaries import localized_dates
    rows = localized_dates(docs, "+03:00").collect()
    assert [(r.field, r.local_text) for r in rows] == [("START_DATE", "2024-02-01T01:00:00+03:00")]
    text = export_rows(docs, ("START_DATE", "DUE_DATE", "end_date"), zone="+03:00").first()
    assert text.START_DATE == "2024-02-01 01:00:00+03:00" and text.DUE_DATE == "soon"
    assert text.end_date == "2024-01-31T22:00:00Z"


def test_timestamp_coercion(spark):
    from claimflow.functions.columns import as_timestamp

    df = spark.createDataFrame([("2024-01-31 22:00:00", "31/01/2024")], "iso string, dmy string")
    row = df.select(as_timestamp("iso"), as_timestamp("dmy", "dd/MM/yyyy")).first()
    assert row[0] == dt.datetime(2024, 1, 31, 22, 0) and row[1] == dt.datetime(2024, 1, 31)
    bad = spark.createDataFrame([("not a date",)], "t string")
    import pytest
    with pytest.raises(Exception):
        bad.select(as_timestamp("t", "yyyy-MM-dd")).collect()


def test_zone_rendering_ignores_session_zone(spark):
    from claimflow.plans.beneficiaries import localized_dates

    docs = spark.createDataFrame([
        _doc("z1", '{"START_DATE": {"timestampValue": "2024-01-31T22:00:00Z"}}'),
    ], "doc_id string, update_time timestamp, body string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("America/Los_Angeles", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            for zone, text in (("+03:00", "2024-02-01T01:00:00+03:00"),
                               ("-05:30", "2024-01-31T16:30:00-05:30"),
                               ("Europe/Berlin", "2024-01-31T23:00:00+01:00")):
                row = localized_dates(docs, zone).first()
                assert row.local_text == text, (session_zone, zone, row.local_text)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_shuffle_partitions_sizing():
    from claimflow.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 819_200
