"""Alignment against a longest common subsequence, and notices found in texts."""

from __future__ import annotations

import random
from itertools import combinations

from claimflow.llm.licences import NOTICES, Notice, _longest_rising, align, licence_matches


def test_longest_rising_run():
    rng = random.Random(1)
    for _ in range(50):
        pairs = list(enumerate(rng.sample(range(20), 8)))
        got = _longest_rising(pairs)
        rising = lambda run: all(x[1] < y[1] for x, y in zip(run, run[1:]))
        assert rising(got) and all(p in pairs for p in got)
        assert len(got) == max(n for n in range(1, 9) if any(map(rising, combinations(pairs, n))))


def test_alignment_is_a_common_subsequence():
    rng = random.Random(2)
    for _ in range(100):
        a = [rng.choice("abcdefghijkl") for _ in range(15)]
        b = [w for w in a if rng.random() < 0.8] + ["z"]
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert align(list("xxabcyy"), list("abc")) == [(2, 0), (3, 1), (4, 2)]


def test_notices_are_found(spark):
    rng = random.Random(3)
    filler = lambda k: " ".join(rng.choices(["the", "of", "this", "is", "version", "lorem", "under"], k=k))
    texts, wanted = [None, "", filler(3000), "the license of a public work", "... -- !"], set()
    for k, (name, _, notice) in enumerate(NOTICES):
        texts.append(f"{filler(50 * k)}\n{notice.upper()}\n{filler(40)}")
        wanted.add((len(texts) - 1, name))
    examples = {
        "Plain prose. Released under the MIT License. Released under the MIT License. Plain prose": ["MIT"],
        "Released under the BSD License.": ["BSD"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This software is now licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Released under the MIT License. " + filler(5000) + " Licensed under CC BY-NC 4.0.": ["MIT", "CC-BY-NC-4.0"],
        "Released under the House License. This work is licensed under the GNU General Public License, version 4.": [],
    }
    for text, names in examples.items():
        texts.append(text)
        wanted |= {(len(texts) - 1, name) for name in names}
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, licence string")
    rows = licence_matches(docs).collect()
    assert {(r["doc_id"], r["licence"]) for r in rows} == wanted and len(rows) == len(wanted)
    assert licence_matches(docs.limit(0)).collect() == []
    assert len(licence_matches(docs.union(docs)).collect()) == 2 * len(rows)


def test_windows_lose_no_match():
    """Against an alignment at every word of the text."""
    rng = random.Random(6)
    notices = [Notice(*n) for n in NOTICES]
    for _ in range(150):
        words = []
        for notice in rng.choices(notices, k=3):
            words += rng.choices(["the", "license", "public", "x", "y"], k=rng.randrange(6))
            words += [w for w in notice.words if rng.random() < 0.93]
        for notice in notices:
            at = [k for k, w in enumerate(words) if w in notice.telling]
            tried = [m for s in notice.windows(at) if (m := notice.match(words, s))]
            everywhere = [m for s in range(len(words)) if (m := notice.match(words, s))]
            # Anchors depend a little on where a window starts, so counts may differ by a word or two.
            assert bool(tried) == bool(everywhere)
            assert max(everywhere, default=(0,))[0] - max(tried, default=(0,))[0] <= 2
