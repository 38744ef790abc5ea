"""Fingerprints and near-duplicate groups against plain computations over all pairs."""

from __future__ import annotations

import random

import xxhash

from claimflow.llm.components import connected_components
from claimflow.llm.simhash import connecting_links, fingerprint, fingerprint_links, near_duplicate_groups, one_of_each_group


def plain_fingerprint(text, n=3):
    words = [w for w in (text or "").encode().lower().replace(b"\n", b" ").split(b" ") if w]
    shingles = [b" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def plain_groups(values: list[int], radius: int) -> list[int]:
    """For each value, the smallest position reachable over links."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if group[j] < group[i] and (a ^ b).bit_count() <= radius:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_counts_every_shingle():
    for text in [None, "", "  \n", "One", "ONE two", "a b c", "É B c d", "x y z " * 700]:
        assert fingerprint(text) == plain_fingerprint(text)


def _signed(v: int) -> int:
    return v - 2 ** 64 if v >= 2 ** 63 else v


def _clustered(rng, count):
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, 2 ** 64 - 1]
    values = set()
    while len(values) < count:
        v = rng.choice(centres)
        for _ in range(rng.randrange(5)):
            v ^= 1 << rng.randrange(64)
        values.add(v)
    return sorted(values)


def test_tree_finds_all_groups():
    values = _clustered(random.Random(3), 150)
    want = plain_groups(values, 2)
    links = connecting_links(values, 2)
    assert len(links) == len(values) - len(set(want))
    assert all((a ^ b).bit_count() <= 2 for a, b in links)


def test_shards_lose_no_link(spark):
    values = _clustered(random.Random(5), 200)
    frame = spark.createDataFrame([(_signed(v),) for v in values], "bits long")
    rows = connected_components(fingerprint_links(frame)).collect()
    root = {r["node"]: r["root"] for r in rows}
    want = plain_groups(values, 2)
    got = [root.get(_signed(v), _signed(v)) for v in values]
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5), (250, 7), (1, 300)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, 7: 7, **{k: 7 for k in range(200, 260)}, 1: 1, 300: 1}


def test_groups_of_odd_documents(spark):
    rng = random.Random(2)
    body = [rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(400)]
    near = body[:200] + ["changed"] + body[201:]
    texts = [None, "", " \n", "one", " ".join(body), " ".join(near), " ".join(body), "ONE", "other words here now"]
    rows = [(k + 10, t, "clash") for k, t in enumerate(texts)] + [(10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = sorted(tuple(r) for r in near_duplicate_groups(docs).collect())
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    ids = [r[0] for r in rows]
    want = sorted((ids[k], f"{prints[k]:016x}", ids[g]) for k, g in enumerate(plain_groups(prints, 2)))
    assert got == want
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_one_row_of_each_group(spark):
    long = "one two three four five six seven eight nine ten"
    rows = [(5, long), (3, long), (3, long), (3, "another text under the same id as before"), (None, long),
            (None, "a text that has no id at all"), (None, "a text that has no id at all"), (9, None), (8, ""), (7, "alone here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = sorted(map(tuple, one_of_each_group(docs).collect()), key=repr)
    assert got == sorted([(3, long, "x"), (3, rows[3][1], "x"), (None, rows[5][1], "x"), (8, "", "x"), (7, "alone here", "x")], key=repr)
    clear = docs.where("doc_id > 4")
    assert {r["doc_id"] for r in one_of_each_group(clear).collect()} == {5, 8, 7}
    assert one_of_each_group(docs.limit(0)).collect() == []
