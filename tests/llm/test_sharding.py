"""Shards are equal in size, gapless and in proportion."""

from __future__ import annotations

from collections import Counter

from claimflow.llm.sharding import interleaved_shards


def test_every_shard_has_the_mixture(spark):
    rows = [(k, "hot" if k % 3 == 0 else None if k % 100 == 1 else f"s{k % 5}", "x") for k in range(3001)]
    docs = spark.createDataFrame(rows + rows[:7], "doc_id long, source string, slot string")
    got = interleaved_shards(docs, 12).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows + rows[:7])
    by_shard = {}
    for r in got:
        by_shard.setdefault(r["shard"], []).append(r)
    assert sorted(by_shard) == list(range(12))
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    whole = Counter(r["source"] for r in got)
    for part in by_shard.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
        mixture = Counter(r["source"] for r in part)
        assert all(abs(mixture[s] - whole[s] / 12) <= 2 for s in whole)
    again = {(r["doc_id"], r["shard"], r["slot"]) for r in interleaved_shards(docs.repartition(3), 12).collect()}
    assert again == {(r["doc_id"], r["shard"], r["slot"]) for r in got}


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, source string")
    assert sorted(r["slot"] for r in interleaved_shards(docs, 40).collect()) == [0, 0]
    assert interleaved_shards(docs.limit(0), 40).collect() == []
