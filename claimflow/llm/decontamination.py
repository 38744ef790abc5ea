"""Find passages of benchmark items in documents.

Each item is compared with windows of its own number of words; a shorter
document is one window as a whole.  A window's SimHash is looked up in a multi-index over the items' fingerprints: within
the radius, some byte of the two differs in at most ``radius // 8`` bits, so
probing each byte's neighbourhood finds every such item.  The exact weighted
similarity of the word shingles then decides.

Only windows that hold enough shingles of an item to reach the similarity are
fingerprinted.  Each shared shingle, laid on its place in the item, gives a
start; before the lowest and after the highest of these starts no window is
better than the one there, and all starts between them are tried.  That leaves
out no match and keeps the work per word of a corpus to one table look-up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.words import run_hashes, slices, split_words

# Items matched in one pass over the documents: bounds what every task receives.
ITEMS_PER_PASS = 50_000
RADIUS = 23
_TABLE_BITS = 24
# Shingles fingerprinted at once: bounds memory where many windows overlap.
_SHINGLES = 1 << 18
MATCHES = ("doc_id long, item_id long, start_word long, words long, distance int, similarity double")


def simhashes(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit SimHash per row of shingle hashes; repeated shingles weigh as often as they occur."""
    rows, count = shingles.shape
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(rows, count, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1) > count, axis=1).view(np.uint64).ravel()


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared over total weight of two shingle multisets."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


@dataclass
class ItemIndex:
    """Items with shingles of one length, findable by shingle and by fingerprint."""

    shingle_words: int
    ids: list[int]
    lengths: np.ndarray
    weights: list[Counter]
    prints: np.ndarray
    shingles: np.ndarray
    shingle_item: np.ndarray
    lowest_offset: np.ndarray
    highest_offset: np.ndarray
    present: np.ndarray
    near: list[list[np.ndarray]]

    @classmethod
    def build(cls, shingle_words: int, items: list[tuple[int, np.ndarray]], radius: int) -> "ItemIndex":
        """Index ``items``, pairs of an id and the item's word hashes."""
        runs = [run_hashes(words, shingle_words) for _, words in items]
        prints = np.concatenate([simhashes(r[None, :]) for r in runs])
        shingles = np.concatenate(runs)
        item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        offset = np.concatenate([np.arange(len(r)) for r in runs])
        # One entry per item and shingle, with the first and last place of the shingle in the item.
        order = np.lexsort((offset, item, shingles))
        changes = (np.diff(shingles[order]) != 0) | (np.diff(item[order]) != 0)
        lowest, highest = order[np.append(True, changes)], order[np.append(changes, True)]
        present = np.zeros(1 << _TABLE_BITS, bool)
        present[shingles >> np.uint64(64 - _TABLE_BITS)] = True
        differing = np.array([v.bit_count() for v in range(256)])
        parts = prints.view(np.uint8).reshape(-1, 8)
        near = [[np.flatnonzero(differing[parts[:, k] ^ value] <= radius // 8) for value in range(256)]
                for k in range(8)]
        return cls(shingle_words, [i for i, _ in items], np.array([len(w) for _, w in items]),
                   [Counter(r.tolist()) for r in runs], prints, shingles[lowest], item[lowest],
                   offset[lowest], offset[highest], present, near)

    def within(self, value: np.uint64, length: int, radius: int) -> Iterator[tuple[int, int]]:
        """Items of ``length`` words whose fingerprint is within ``radius`` bits, and the distance."""
        parts = np.array([value]).view(np.uint8)
        found = np.unique(np.concatenate([self.near[k][parts[k]] for k in range(8)]))
        found = found[self.lengths[found] == length]
        distances = np.bitwise_count(self.prints[found] ^ value)
        return ((int(i), int(d)) for i, d in zip(found, distances) if d <= radius)

    def windows(self, shingles: np.ndarray, first: np.ndarray, last: np.ndarray, similarity: float) -> np.ndarray:
        """Distinct (start, words, item's words) of the windows that can reach ``similarity`` to an item.

        ``first`` and ``last`` bound the words of the document around each position.
        """
        at = np.flatnonzero(self.present[shingles >> np.uint64(64 - _TABLE_BITS)])
        at = at[at + self.shingle_words <= last[at]]
        low = np.searchsorted(self.shingles, shingles[at])
        many = np.searchsorted(self.shingles, shingles[at], "right") - low
        at, entry = np.repeat(at, many), np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        order = np.lexsort((at, self.shingle_item[entry]))
        at, entry = at[order], entry[order]
        item, begin, length = self.shingle_item[entry], first[at], self.lengths[self.shingle_item[entry]]
        words = np.minimum(length, last[at] - begin)
        latest = last[at] - words
        width = words - self.shingle_words + 1
        # Shared shingles that the similarity takes, and where the last of so many lies, counted from each.
        need = np.ceil(similarity * (width + length - self.shingle_words + 1) / (1 + similarity) - 1e-9)
        end = np.arange(len(at)) + np.maximum(need.astype(np.int64), 1) - 1
        inside = np.flatnonzero(end < len(at))
        to = end[inside]
        run = inside[(item[to] == item[inside]) & (begin[to] == begin[inside]) & (at[to] - at[inside] < width[inside])]
        if not len(run):
            return np.zeros((0, 3), np.int64)
        # Neighbouring runs of one item and document share windows, and so the range of aligned starts.
        opens = np.append(True, (np.diff(run) > 1) | (np.diff(item[run]) != 0) | (np.diff(begin[run]) != 0))
        heads, tails = run[opens], end[run[np.append(opens[1:], True)]] + 1
        group = np.cumsum(opens) - 1
        edges = np.stack([heads, tails], axis=1).ravel()
        lowest = np.minimum.reduceat(np.append(at - self.highest_offset[entry], 0), edges)[::2][group]
        highest = np.maximum.reduceat(np.append(at - self.lowest_offset[entry], 0), edges)[::2][group]
        # Each window counts with the first shared shingle inside it.
        before = np.where((run > 0) & (item[run - 1] == item[run]), at[run - 1], -1)
        start = np.maximum.reduce([at[end[run]] - width[run] + 1, before + 1, begin[run],
                                   np.minimum(lowest, latest[run])])
        stop = np.minimum.reduce([at[run], latest[run], np.maximum(highest, begin[run])]) + 1
        count = np.maximum(stop - start, 0)
        starts = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.unique(np.stack([starts, np.repeat(words[run], count), np.repeat(length[run], count)], axis=1), axis=0)


def _matches(index: ItemIndex, hashes: np.ndarray, offsets: np.ndarray, similarity: float,
             radius: int) -> Iterator[tuple]:
    """(text, item, start, words, distance, similarity) of every matching window of a batch."""
    shingles = run_hashes(hashes, index.shingle_words)
    if not len(shingles):
        return
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(shingles)]
    windows = index.windows(shingles, offsets[text], offsets[text + 1], similarity)
    with np.errstate(over="ignore"):
        totals = np.concatenate([[np.uint64(0)], np.cumsum(shingles, dtype=np.uint64)])
    for size, length in np.unique(windows[:, 1:], axis=0).tolist():
        starts = windows[(windows[:, 1] == size) & (windows[:, 2] == length), 0]
        width = size - index.shingle_words + 1
        # Equal passages are common in a corpus: each distinct window is looked up once.
        with np.errstate(over="ignore"):
            content = totals[starts + width] - totals[starts]
        _, example, copies = np.unique(content, return_index=True, return_inverse=True)
        found, step = [], max(1, _SHINGLES // width)
        for block in range(0, len(example), step):
            rows = shingles[starts[example[block:block + step]][:, None] + np.arange(width)]
            for row, value in zip(rows, simhashes(rows)):
                near = list(index.within(value, length, radius))
                weights = Counter(row.tolist()) if near else None
                scored = [(i, d, weighted_similarity(weights, index.weights[i])) for i, d in near]
                found.append([match for match in scored if match[2] >= similarity])
        for start, which in zip(starts.tolist(), copies.tolist()):
            for item, distance, score in found[which]:
                yield int(text[start]), index.ids[item], start - int(offsets[text[start]]), size, distance, score


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                      similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """The best window of each document for each benchmark item that it repeats.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Words are
    lower-cased and end at white space; an item with fewer than
    ``shingle_words`` words is one shingle.  A document with fewer words than an
    item is compared as a whole.  A match has a weighted shingle
    similarity of at least ``similarity``; of equally similar windows one
    counts.  Null, empty or blank texts on either side match nothing;
    repeated rows give repeated matches; further columns are ignored.

    The documents are read once per ``ITEMS_PER_PASS`` items.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        matches = _one_pass(docs, [(r[0], r[1]) for r in part], shingle_words, similarity, radius)
        found = matches if found is None else found.unionByName(matches)
    return found


def _one_pass(docs: DataFrame, items: list[tuple[int, str]], shingle_words: int, similarity: float,
              radius: int) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = split_words(pa.array([text for _, text in items], pa.string()))
        hashes = words.hashes()
        by_size: dict[int, list] = {}
        for (item_id, _), start, end in zip(items, words.offsets, words.offsets[1:]):
            if end > start:
                by_size.setdefault(int(min(shingle_words, end - start)), []).append((item_id, hashes[start:end]))
        indexes = [ItemIndex.build(size, group, radius) for size, group in by_size.items()]
        for part in slices(batches, "text"):
            words = split_words(part.column("text"))
            hashes = words.hashes()
            best: dict[tuple[int, int], tuple] = {}
            for index in indexes:
                for text, item, start, length, distance, score in _matches(index, hashes, words.offsets,
                                                                           similarity, radius):
                    rank = (-score, start, length, distance)
                    if rank < best.get((text, item), (1,)):
                        best[text, item] = rank
            ids = part.column("doc_id").to_pylist()
            rows = [(ids[text], item, start, length, distance, -minus)
                    for (text, item), (minus, start, length, distance) in best.items()]
            columns = list(zip(*rows)) if rows else [[]] * 6
            types = [pa.int64()] * 4 + [pa.int32(), pa.float64()]
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)],
                                  names=["doc_id", "item_id", "start_word", "words", "distance", "similarity"])

    return docs.select("doc_id", "text").mapInArrow(match, MATCHES)
