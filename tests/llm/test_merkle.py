"""The distributed manifest equals a plain recomputation of the whole tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from claimflow.llm.merkle import grow, merkle_manifest, neighbours, replaced

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _fold(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_h(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0]


def _siblings(nodes: list[str], at: int) -> list[str]:
    found = []
    while len(nodes) > 1:
        run = at // 16 * 16
        found += [n for k, n in enumerate(nodes[run:run + 16], run) if k != at]
        nodes, at = [_h(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)], at // 16
    return found


def _expected(rows, changed):
    """doc_id -> (leaf, subroot, root, proof, root with that document's text in lower case)."""
    by_source: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], _leaf(r))):
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [_leaf(r) for r in by_source[s]] for s in order}
    tops = [_fold(leaves[s]) for s in order]
    out = []
    for n, source in enumerate(order):
        for at, row in enumerate(by_source[source]):
            proof = _siblings(leaves[source], at) + _siblings(tops, n)
            folded = _fold(tops)
            if changed(row):
                other = list(leaves[source])
                other[at] = _leaf((*row[:4], row[4] and row[4].lower()))
                folded = _fold(tops[:n] + [_fold(other)] + tops[n + 1:])
            out.append((row[0], leaves[source][at], tops[n], _fold(tops), _h(*proof), folded, folded == _fold(tops)))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17, "é": 1}, {"a": 700, "b": 256, "c": 257, None: 1, "": 2}])
def test_manifest_equals_plain_recomputation(spark, sizes):
    rng, rows = random.Random(3), []
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice(["Plain Text", "lower", "É", "", None, "x" * 5000])
            rows.append((len(rows) * 7 % 5000, source, rng.choice(["en", None]), len(text or ""), text, "other"))
    if len(rows) > 100:  # repeated rows, a null id, and different texts under one id
        rows += [rows[3], rows[3], (None, "b", None, None, "Text", None), (rows[5][0], "a", None, 1, "Z", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = merkle_manifest(docs, F.lower("text"), F.col("doc_id") % 3 == 0).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    expected = _expected(rows, lambda row: row[0] is not None and row[0] % 3 == 0)
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_many_sources(spark):
    rows = [(k, f"s{k:04}", None, None, "Text", None) for k in range(300)]
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA), F.lower("text"), F.lit(False)).collect()
    assert {r["root"] for r in got} == {_fold([_leaf(r) for r in rows])} and all(r["verified"] for r in got)


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), F.col("text"), F.lit(True)).collect() == []


def test_versions_share_untouched_nodes():
    leaves = [f"{k:064}".encode() for k in range(200)]
    tree = grow(leaves, 2)
    version = replaced(tree, 37, 2, b"f" * 64)
    assert [a is b for a, b in zip(tree.children, version.children)] == [k != 2 for k in range(13)]
    assert [a is b for a, b in zip(tree.children[2].children, version.children[2].children)] == [k != 5 for k in range(16)]
    assert version.digest == grow(leaves[:37] + [b"f" * 64] + leaves[38:], 2).digest
    assert neighbours(tree, 37, 2)[0] == (b"".join(leaves[32:37]), b"".join(leaves[38:48]))
