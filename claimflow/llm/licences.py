"""Find licence texts in documents by patience alignment.

A licence's words are aligned with a stretch of text: words that occur once
in both are anchors, the longest run of anchors in the same order is kept,
and the gaps between them are aligned the same way.  The share of the
licence's words that find a partner is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimflow.llm.toxicity import PUNCTUATION
from claimflow.llm.words import slices, split_words

# Notices by which texts declare a licence: its SPDX identifier, the words that tell it from others, and the notice.
NOTICES = [
    ("AGPL-3.0", "affero 3", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "affero 3", "This program is free software: you can redistribute it and/or modify it under the terms of "
                             "the GNU Affero General Public License as published by the Free Software Foundation, either "
                             "version 3 of the License"),
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                                 "file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "bsd", "Released under the BSD License."),
    ("BSD-3-Clause", "redistribution binary", "Redistribution and use in source and binary forms, with or without "
                                              "modification, are permitted provided that the following conditions are met:"),
    ("BSL-1.0", "boost 1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "attribution 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "sharealike 4.0", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 "
                                       "International License."),
    ("CC-BY-NC-4.0", "by-nc 4.0", "Licensed under CC BY-NC 4.0."),
    ("EPL-2.0", "eclipse 2.0", "This program and the accompanying materials are made available under the terms of the "
                               "Eclipse Public License 2.0"),
    ("GPL-2.0", "general 2", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "general 2", "This program is free software; you can redistribute it and/or modify it under the terms of "
                             "the GNU General Public License as published by the Free Software Foundation; either version "
                             "2 of the License"),
    ("GPL-3.0", "general 3", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "general 3", "This program is free software: you can redistribute it and/or modify it under the terms of "
                             "the GNU General Public License as published by the Free Software Foundation, either version "
                             "3 of the License"),
    ("ISC", "copy distribute fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                                   "without fee is hereby granted"),
    ("LGPL-2.1", "lesser 2.1", "This library is free software; you can redistribute it and/or modify it under the terms of "
                               "the GNU Lesser General Public License as published by the Free Software Foundation; either "
                               "version 2.1 of the License"),
    ("LGPL-3.0", "lesser 3", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "permission restriction", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                                     "software and associated documentation files (the \"Software\"), to deal in the Software "
                                     "without restriction, including without limitation the rights to use, copy, modify, "
                                     "merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("MPL-2.0", "mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "unencumbered domain", "This is free and unencumbered software released into the public domain."),
]
# Words too common to place a notice by.
COMMON = {"a", "and", "at", "by", "in", "is", "it", "not", "of", "or", "that", "the", "this", "to", "under", "with", "you"}
COVERAGE = 0.8
MATCHES = "doc_id long, licence string, coverage double, start_word long, words long"


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, ordered by their first value, whose second value rises."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        if pile == len(tops):
            tops.append(value)
            ends.append(k)
        else:
            tops[pile], ends[pile] = value, k
        before[k] = ends[pile - 1] if pile else -1
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Positions of words of ``a`` and ``b`` that correspond, in rising order."""
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {word: k for k, word in enumerate(b[b0:b1], b0) if in_b[word] == 1}
        anchors = _longest_rising([(k, where[w]) for k, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in where])
        found += anchors
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r > p + 1 and s > q + 1]
    return sorted(found)


def _normal(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(words, PUNCTUATION)


def _normal_words(text: str) -> list[str]:
    return [word for word in (part.strip(PUNCTUATION) for part in text.lower().split()) if word]


class Notice:
    """A licence's notice and the windows of a text that can hold it."""

    def __init__(self, licence: str, telling: str, text: str, coverage: float = COVERAGE):
        self.licence, self.words, self.required = licence, _normal_words(text), set(telling.split())
        # Windows are a little longer than the notice, so words may be put in and neighbours may touch it.
        self.slack = max(2, len(self.words) // 4)
        self.least = int(np.ceil(coverage * len(self.words)))
        self.telling = set(self.words) - COMMON
        # Of the words that must align, all but the common ones can place a window.
        self.common = sum(word in COMMON for word in self.words)
        self.votes = max(1, self.least - self.common)

    def windows(self, at: list[int]) -> list[int]:
        """Where windows start that hold enough telling words; ``at`` are the places of such words in a text."""
        size, found, high = len(self.words) + 2 * self.slack, set(), 0
        for low, place in enumerate(at):
            while high < len(at) and at[high] < place + size:
                high += 1
            if high - low >= self.votes:
                # Common words may come before the first telling one.
                found.update(range(max(0, place - self.slack - self.common), place + 1))
        return sorted(found)

    def match(self, words: list[str], start: int) -> tuple[int, int, int] | None:
        """Aligned words, first word and length of the notice in the window at ``start``, if enough of it is there."""
        window = words[start:start + len(self.words) + 2 * self.slack]
        pairs = align(window, self.words) if self.required <= set(window) else []
        if len(pairs) < max(self.least, 1) or not self.required <= {self.words[k] for _, k in pairs}:
            return None
        return len(pairs), start + pairs[0][0], pairs[-1][0] - pairs[0][0] + 1


def _found(words: list[str], places: list[tuple[Notice, list[int]]]) -> list[tuple]:
    """The best match of each licence in a text; of overlapping ones, that with most aligned words."""
    matches = []
    for notice, at in places:
        for start in notice.windows(at):
            if match := notice.match(words, start):
                aligned, first, length = match
                matches.append((-aligned, first, length, notice.licence, aligned / len(notice.words)))
    kept: list[tuple] = []
    for match in sorted(set(matches)):
        if all(match[1] >= other[1] + other[2] or other[1] >= match[1] + match[2] for other in kept):
            kept.append(match)
    best: dict[str, tuple] = {}
    for _, first, length, licence, share in kept:
        best[licence] = min(best.get(licence, (0.0, 0, 0)), (-share, first, length))
    return [(licence, -minus, first, length) for licence, (minus, first, length) in best.items()]


def licence_matches(docs: DataFrame, notices: list[tuple[str, str, str]] | None = None,
                    coverage: float = COVERAGE) -> DataFrame:
    """Licences that the texts of ``docs`` (doc_id, text) declare, with the best covered notice of each.

    Words are compared in lower case without punctuation.  A notice counts if
    at least ``coverage`` of its words align with a window of the text about as
    long as the notice, and the words that name the licence and its version
    are among them; ``start_word`` and ``words`` tell where.  Of matches that
    overlap, the one with more aligned words counts; ties go to the earlier one.
    Null, empty and other texts without a notice give no row, repeated rows
    repeated ones, an empty table none; texts may have any length; further
    columns are ignored.
    """
    known = [Notice(*notice, coverage) for notice in (NOTICES if notices is None else notices)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"))
            vocabulary = _normal(words.vocabulary)
            # Parts of punctuation alone are no words.
            spoken = np.asarray(pc.binary_length(vocabulary)) > 0 if len(vocabulary) else np.zeros(0, bool)
            kept = spoken[words.codes]
            codes, offsets = words.codes[kept], np.concatenate([[0], np.cumsum(kept)])[words.offsets]
            by_text: dict[int, list] = {}
            for notice in known:
                telling = np.asarray(pc.is_in(vocabulary, pa.array(sorted(notice.telling), pa.string())))
                at = np.flatnonzero(telling[codes]) if telling.any() else np.zeros(0, np.int64)
                if len(at) < notice.votes:
                    continue
                # Texts in which enough telling words lie close together.
                last = at[notice.votes - 1:]
                first = at[:len(last)]
                owner = np.searchsorted(offsets, first, "right") - 1
                close = (last - first < len(notice.words) + 2 * notice.slack) & (last < offsets[owner + 1])
                for text in np.unique(owner[close]).tolist():
                    own = at[np.searchsorted(at, offsets[text]):np.searchsorted(at, offsets[text + 1])] - offsets[text]
                    by_text.setdefault(text, []).append((notice, own.tolist()))
            ids = part.column("doc_id").to_pylist()
            rows = [(ids[text], *match) for text, places in by_text.items() for match in
                    _found(vocabulary.take(pa.array(codes[offsets[text]:offsets[text + 1]])).to_pylist(), places)]
            columns = list(zip(*rows)) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)],
                                  names=["doc_id", "licence", "coverage", "start_word", "words"])

    return docs.select("doc_id", "text").mapInArrow(find, MATCHES)
