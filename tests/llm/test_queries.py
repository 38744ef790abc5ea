"""Every production entry point gives what a plain computation over a small corpus gives."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from claimflow.llm import queries
from claimflow.llm.tokens import default_tokenizer

WORDS = "river stone market window garden letter number summer winter paper".split()


@pytest.fixture(scope="module")
def texts():
    # Made-up texts and credentials: ordinary ones, copies, near copies, and odd ones.
    rng = np.random.default_rng(5)
    made = [" ".join(rng.choice(WORDS, rng.integers(3, 60))) for _ in range(120)]
    made += [made[3], made[3], made[4] + " paper", "Stone RIVER", "", None, "ä € 😀 ö", " \t\n",
             'Password = "abcdEFGH12" and token:short', "key AKIA" + "QZ7" * 5 + " and " + "0af3" * 9,
             "api_key='x.y=z-1234' secret : " + "f" * 40, "long " * 9000]
    return {7 * k + 3: text for k, text in enumerate(made)}


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(key, None if key % 11 == 0 else f"s{key % 3}", "en", None if text is None else len(text), text)
            for key, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(key, int(key % 5 == 0)) for key in texts], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    pages = [(key, f"http://example.org/{key}", text) for key, text in texts.items()]
    pages += [(key + 1000, url, text) for key, url, text in pages if text and len(text) > 300]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_shards(spark, corpus, texts):
    rows = queries.mixture_shards(spark, corpus).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        key: (len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for key, text in texts.items()}
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("rows", None)}
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == set(range(40)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, n) for s, count in counts.items() for n in range(count)}


def _base_spans(text):
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, group, least, flags in (("assign", assign, 2, 8, re.I | re.A), ("access", "AKIA[A-Z0-9]+", 0, 16, 0),
                                               ("hex", "[0-9a-f]+", 0, 32, 0)):
        found += [(m.start(), len(found), kind, m.end()) for m in re.finditer(pattern, text, flags)
                  if len(m.group(group)) >= least]
    order = ("assign", "access", "hex")
    return sorted(((kind, start, end) for start, _, kind, end in found), key=lambda s: (s[1], order.index(s[0])))


def test_secrets(spark, corpus, texts):
    got = {r["doc_id"]: r for r in queries.secrets(spark, corpus).collect()}
    assert set(got) == set(texts)
    total = 0
    for key, text in texts.items():
        spans, row = _base_spans(text or ""), got[key]
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [
            sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert set(listed) <= set(row["spans"].split(",")) or not listed
        total += len(spans)
    assert total == 6


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, corpus, texts):
    prints = {key: _fingerprint(text) for key, text in texts.items()}
    group = {key: key for key in texts}
    for _ in texts:
        closer = {a: min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2) for a in texts}
        if closer == group:
            break
        group = closer
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicates(spark, corpus).collect()}
    assert got == {key: (f"{prints[key]:016x}", group[key]) for key in texts}


def test_packed_sequences(spark, corpus, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, places = {}, {}
    for r in queries.packed_sequences(spark, corpus).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for key, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 1], "<u4")
        end = 0
        for r in sorted(own, key=lambda r: r["start"]):
            assert r["start"] == end and r["doc_tokens"] == len(ids)
            end += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:end].tobytes())
        assert end == len(ids)
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048


def test_toxicity_columns(spark, corpus, texts):
    rows = queries.toxicity_scores(spark, corpus).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {key: zlib.crc32(str(key).encode()) % 4 == 2 for key in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows)


def test_archived_pages(spark, corpus):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{corpus}/pages.parquet").collect()}
    last = {}
    for key in sorted(pages):
        last[pages[key]] = key
    want = {key: (len(body), hashlib.sha1(body).hexdigest(),
                  *(("revisit", last[body]) if len(body) >= 1000 and last[body] != key else ("response", None)))
            for key, body in pages.items()}
    assert {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, corpus).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()} == want


def test_tamper_check(spark, corpus, texts):
    rows = queries.tamper_check(spark, corpus).collect()
    assert len({r["root"] for r in rows}) == 1
    assert {r["doc_id"]: r["verified"] for r in rows} == {
        key: not (zlib.crc32(str(key).encode()) % 5 == 0 and re.search("[A-Z]", text or "")) for key, text in texts.items()}


def test_edited_texts(spark, corpus, texts):
    keys = sorted(texts)
    want = {}
    for key, following in zip(keys, keys[1:] + keys[:1]):
        text, other = texts[key] or "", texts[following] or ""
        half = len(text) // 2
        want[key] = len(text), hashlib.sha256((text[:len(text) - half] + other[:half]).encode()).hexdigest()
    got = queries.document_fingerprints(spark, corpus).collect()
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in got} == want
    assert all(0 <= r[column] <= 1 for r in got for column in ("near_edited", "near_next"))


def test_nearest_embeddings(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(90, 8))
    vectors[7] = 0
    spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    want = {}
    for query in range(0, 90, 20):
        scores = vectors @ vectors[query]
        best = sorted((k for k in range(90) if k not in (query, 7)), key=lambda k: (-scores[k], k))[:20]
        want |= {(query, n + 1): k for n, k in enumerate(best)}
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in queries.nearest_embeddings(spark, str(tmp_path)).collect()} == want
