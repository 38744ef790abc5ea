"""Benchmark passages are found exactly where a scan of all windows finds them."""

from __future__ import annotations

import random
from collections import Counter

from claimflow.llm.decontamination import benchmark_matches


def plain_matches(docs, items, n=5, least=0.8):
    """Starts of the best item-sized windows, and their similarity, per document and item.

    A document with fewer words than the item is one window.
    """
    found = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        for item_id, item in items:
            target = (item or "").lower().split()
            size, k = len(target), min(n, len(target))
            if not size:
                continue
            want = Counter(tuple(target[i:i + k]) for i in range(size - k + 1))
            scores, width = {}, min(size, len(words))
            for start in range(len(words) - width + 1):
                have = Counter(tuple(words[start + i:start + i + k]) for i in range(width - k + 1))
                shared = (have & want).total()
                scores[start] = round(shared / (have.total() + want.total() - shared), 9)
            best = max(scores.values(), default=0)
            if best >= least:
                found[doc_id, item_id] = best, {start for start, score in scores.items() if score == best}
    return found


def test_equals_scan_of_all_windows(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(60)]
    text = lambda k: " ".join(rng.choices(vocabulary, k=k))
    items = [(k, text(rng.randrange(12, 60))) for k in range(30)]
    items += [(100, "Tiny item"), (101, "a b a b a b a b a b a b"), (102, None), (103, ""), (104, items[0][1])]
    docs = [(0, None), (1, ""), (2, text(300)), (3, "tiny"), (4, "TINY  item\n"), (5, "x " + "a b " * 9)]
    for k in range(60):
        item = rng.choice(items[:30])[1].split()
        if k % 3 == 1:
            item[-1] = "changed"
        elif k % 3 == 2:
            item.insert(1, "added")
        docs.append((10 + k, " ".join(filter(None, [text(rng.randrange(40)), " ".join(item).title(), text(5 * (k % 2))]))))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    rows = benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r["doc_id"], r["item_id"]): (round(r["similarity"], 9), r["start_word"]) for r in rows}
    want = plain_matches(docs, items)
    assert len(rows) == len(got) and len(want) > 60
    assert set(got) == set(want)
    assert all(score == want[key][0] and start in want[key][1] for key, (score, start) in got.items())


def test_documents_shorter_than_the_item(spark):
    words = [f"w{k}" for k in range(59)]
    items = [(1, " ".join(words)), (2, " ".join(words[:9])), (3, "w0 w1")]
    docs = [(1, " ".join(words[:-1])), (2, " ".join(words[6:])), (3, " ".join(words[20:])), (4, " ".join(words[1:9])),
            (5, "w0"), (6, "w0 w1 w2 w3")]
    rows = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r["doc_id"], r["item_id"]): (round(r["similarity"], 9), {r["start_word"]}) for r in rows}
    assert got == plain_matches(docs, items)
    assert {(1, 1), (2, 1), (4, 2)} <= set(got) and (3, 1) not in got
    assert {r["words"] for r in rows if (r["doc_id"], r["item_id"]) == (1, 1)} == {58}


def test_best_window_between_aligned_starts(spark):
    """Both ends of the passage changed and words inserted in its middle."""
    rng = random.Random(5)
    items, docs = [], [(0, "a b c " * 40)]
    for k, (size, changed, inserted) in enumerate([(59, 1, 2), (300, 12, 24), (300, 5, 30), (40, 0, 3), (59, 2, 1)]):
        words = [f"v{k}x{n}" for n in range(size)]
        items.append((k, " ".join(words)))
        for ends in (0, 1, 20):
            other = lambda n: [f"o{rng.randrange(10 ** 6)}" for _ in range(n)]
            middle = words[changed:size // 2] + other(inserted) + words[size // 2:size - changed]
            docs.append((len(docs), " ".join(other(changed + ends) + middle + other(changed + ends))))
    items += [(10, "a b c " * 9), (11, "a b c d " + "a b c " * 9)]
    rows = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r["doc_id"], r["item_id"]): (round(r["similarity"], 9), r["start_word"]) for r in rows}
    want = plain_matches(docs, items)
    assert set(got) == set(want) and {(k, 0) for k in (1, 2, 3)} | {(k, 1) for k in (4, 5, 6)} <= set(got)
    assert all(score == want[key][0] and start in want[key][1] for key, (score, start) in got.items())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_matches(docs, items.limit(0)).collect() == []
    assert benchmark_matches(docs.limit(0), items).collect() == []
