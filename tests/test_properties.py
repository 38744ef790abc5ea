"""Property tests with generated inputs: exact splits, key-set pages and
label codes hold for any data, duplicates included."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.operators.ranking import exact_split, global_rank
from claimflow.plans.beneficiaries import page_after

SETTINGS = settings(max_examples=12, deadline=None)


@SETTINGS
@given(keys=st.lists(st.integers(min_value=0, max_value=30), min_size=0, max_size=60),
       fraction=st.sampled_from([0.0, 0.1, 0.2, 0.5, 0.8, 1.0]),
       parts=st.integers(min_value=1, max_value=5))
def test_exact_split_size_and_stability(spark, keys, fraction, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    first = exact_split(df, ["k"], 42, fraction)
    again = exact_split(df.repartition(parts), ["k"], 42, fraction)
    rows = first.collect()
    assert len(rows) == len(keys)
    assert sum(r.is_test for r in rows) == math.ceil(fraction * len(keys))
    # Copies of a key are interchangeable, so compare per-key test counts.
    def per_key(rs):
        out = {}
        for r in rs:
            out[r.k] = out.get(r.k, 0) + int(r.is_test)
        return out
    assert per_key(rows) == per_key(again.collect())


@SETTINGS
@given(ids=st.sets(st.text(alphabet="0aAzZ9b", min_size=1, max_size=4), max_size=40),
       page_size=st.integers(min_value=1, max_value=9))
def test_pages_cover_each_document_once(spark, ids, page_size):
    stamp = dt.datetime(2024, 1, 1)
    docs = spark.createDataFrame([(i, stamp, "{}") for i in ids],
                                 "doc_id string, update_time timestamp, body string")
    seen, cursor = [], None
    while True:
        page = [r.doc_id for r in page_after(docs, cursor, page_size).collect()]
        assert page == sorted(page, key=lambda s: s.encode())
        seen.extend(page)
        if len(page) < page_size:
            break
        cursor = page[-1]
    assert sorted(seen) == sorted(ids) and len(seen) == len(set(seen))


@SETTINGS
@given(keys=st.sets(st.integers(min_value=-1000, max_value=1000), max_size=50))
def test_global_rank_is_sorted_position(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    ranked = {r.k: r.rank for r in global_rank(df, "k").collect()}
    assert ranked == {k: i for i, k in enumerate(sorted(keys))}


def test_global_rank_across_many_partitions(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5003 AS k")
        ranked = global_rank(df, "k")
        assert ranked.rdd.getNumPartitions() > 1
        rows = ranked.collect()
        assert sorted(r.rank for r in rows) == list(range(5000))
        assert all(a.k < b.k for a, b in zip(sorted(rows, key=lambda r: r.rank),
                                             sorted(rows, key=lambda r: r.rank)[1:]))
        marked = exact_split(spark.range(0, 3000, 1, 5).selectExpr("id % 40 AS k"), ["k"], 42, 0.3)
        assert sum(r.is_test for r in marked.collect()) == 900
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
