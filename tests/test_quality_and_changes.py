"""Deduplication, line quarantine, members without cards, the invoice
change merge, provider-board history and the approximate figures."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

from claimflow.jobs import changes, quality
from claimflow.operators.changes import apply_changes
from claimflow.plans import changes as changes_plan
from claimflow.plans import providers as providers_plan
from claimflow.plans import quality as quality_plan
from claimflow.sources.tables import read_table
from tests.oracle import assert_same_bag, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


@pytest.mark.parametrize("name,sql", [
    ("dedupe_invoice_lines", quality_plan.DEDUPE_INVOICE_LINES_SQL),
    ("dedupe_encounters", quality_plan.DEDUPE_ENCOUNTERS_SQL),
    ("invalid_invoice_lines", quality_plan.INVALID_INVOICE_LINES_SQL),
    ("members_without_cards", quality_plan.MEMBERS_WITHOUT_CARDS_SQL),
    ("line_provider_mismatch", quality_plan.LINE_PROVIDER_MISMATCH_SQL),
])
def test_quality(spark, location, name, sql):
    assert_same_bag(getattr(quality, name)(spark, location), duck(location), sql)


def test_upsert(spark, location):
    df = changes.upsert_invoices(spark, location)
    assert_same_bag(df, duck(location), changes_plan.UPSERT_INVOICES_SQL)
    assert df.count() == df.select("id").distinct().count()


def test_change_feed_summary(spark, location):
    df = changes.change_feed_summary(spark, location)
    assert_same_bag(df, duck(location), changes_plan.CHANGE_FEED_SUMMARY_SQL,
                    ["op", "deliveries", "changes", "redelivered", "ids", "late_changes"])
    rows = df.collect()
    assert all(r.changes <= r.deliveries and r.late_changes <= r.changes for r in rows)


def test_upsert_is_idempotent_and_order_free(spark, sf0001):
    invoices = read_table(spark, sf0001, "invoices")
    feed = read_table(spark, sf0001, "invoice_updates")
    once = apply_changes(invoices, feed)
    twice = apply_changes(once, feed)
    shuffled = apply_changes(invoices, feed.union(feed).repartition(7))
    rows = sorted(map(tuple, once.collect()), key=repr)
    assert rows == sorted(map(tuple, twice.collect()), key=repr)
    assert rows == sorted(map(tuple, shuffled.collect()), key=repr)


def test_rejected_reasons_on_made_up_bodies(spark):
    # Response bodies below are made up for the test.
    bodies = [
        (1, "not json"), (2, "[1, 2]"), (3, '{"errors": []}'), (4, '{"data": null}'),
        (5, '{"data": {"boards": []}}'), (6, '{"data": {}}'),
        (7, '{"data": {"boards": [{"items": [{"id": "1", "name": "2", "column_values": []}]}]}}'),
        (8, '{"data": {"boards": [{"items": [{"id": "1", "name": "2", "column_values": [{"text": "A"}]}]}]}}'),
        (9, '{"data": {"boards": [{"items": []}]}}'),
    ]
    df = spark.createDataFrame([(i, 1, None, b) for i, b in bodies],
                               "fetch_id long, board_id long, fetched_at timestamp, body string")
    got = {r.fetch_id: r.reason for r in providers_plan.rejected_board_responses(df).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "no_data", 4: "no_data", 5: "no_boards",
                   6: "no_boards", 7: "no_column_value"}


def test_item_without_column_values_fails_the_load(spark):
    # A made-up response whose only item lacks column values.
    body = '{"data": {"boards": [{"items": [{"id": "1", "name": "7", "column_values": []}]}]}}'
    df = spark.createDataFrame([(1, 8800310001, None, body)],
                               "fetch_id long, board_id long, fetched_at timestamp, body string")
    with pytest.raises(Exception):
        providers_plan.load_providers(df).collect()


def test_codes_and_names(spark):
    # Made-up items: padded and zero-led codes, an empty code, a text code.
    items = [{"id": "11", "name": " 0117 ", "column_values": [{"text": "A"}, {"text": "x"}]},
             {"id": "12", "name": "", "column_values": [{"text": ""}]},
             {"id": "13", "name": "TBC-1", "column_values": [{"text": "C"}]}]
    second = {"items": [{"id": "99", "name": "5", "column_values": [{"text": "Z"}]}]}
    body = json.dumps({"data": {"boards": [{"items": items}, second]}})
    df = spark.createDataFrame([(1, 8800310001, None, body)],
                               "fetch_id long, board_id long, fetched_at timestamp, body string")
    got = sorted(map(tuple, providers_plan.load_providers(df).collect()), key=repr)
    assert got == sorted([(11, 117, "A"), (12, None, "")], key=repr)
    bad = providers_plan.quarantined_provider_items(df).collect()
    assert [r.mondayapi_id for r in bad] == [13]


def _brute_force_periods(history_rows, fetch_rows):
    fetches = defaultdict(list)
    for f in fetch_rows:
        fetches[f.board_id].append((f.fetched_at, f.fetch_id))
    names = defaultdict(dict)
    for h in history_rows:
        if h.mondayapi_code is None:
            continue
        key = (h.board_id, h.fetch_id)
        prev = names[key].get(h.mondayapi_code)
        names[key][h.mondayapi_code] = h.mondayapi_name if prev is None else min(prev, h.mondayapi_name)
    out = []
    for board, seq in fetches.items():
        seq.sort()
        open_periods = {}
        for ts, fid in seq:
            listed = names[(board, fid)]
            for code in list(open_periods):
                start, name = open_periods[code]
                if listed.get(code) != name:
                    out.append((board, code, start, name, ts))
                    del open_periods[code]
            for code, name in listed.items():
                if code not in open_periods:
                    open_periods[code] = (ts, name)
        for code, (start, name) in open_periods.items():
            out.append((board, code, start, name, None))
    return Counter(out)
