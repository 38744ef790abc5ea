"""Align the tokens that two tokenizers give the same text.

Both tokenizers' tokens have byte offsets at which they end.  Offsets where
both end one, found by intersecting the two sets of ends, cut the text into
groups of tokens that cover the same bytes.  Within a group every pair of
overlapping tokens is linked, and links are counted over the whole corpus.

Both tokenizers start a new token at a space behind a letter, digit or sign,
so texts are cut there and each distinct part is encoded and aligned once per
block of text.  A block's documents and its counts meet again when the
corpus-wide counts are known; neither texts nor links are shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import saved
from claimflow.llm.words import SLICE_BYTES, slices

# Bytes of text whose distinct parts a task remembers at once.
BLOCK_BYTES = 8 * 1024 * 1024
# Characters of a very long text that are cut into parts at once.
STRETCH = 1 << 20
# Where no token of either tokenizer goes on: a space that white space does not precede.
_CUT = re.compile(r" (?<=\S )")

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")
_DOC = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, parts binary"
_BLOCK = "part_pairs binary, part_ends binary, a array<int>, b array<int>, links array<long>"
_FIELDS = [("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
           ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("parts", pa.binary()),
           ("part_pairs", pa.binary()), ("part_ends", pa.binary()), ("a", pa.list_(pa.int32())),
           ("b", pa.list_(pa.int32())), ("links", pa.list_(pa.int64()))]


def shared_ends(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int]]:
    """Where the groups end: numbers of A and of B tokens up to each offset at which both end one."""
    a_at, b_at = {end: k for k, end in enumerate(a_ends, 1)}, {end: k for k, end in enumerate(b_ends, 1)}
    common = sorted(a_at.keys() & b_at.keys())
    return list(map(a_at.__getitem__, common)), list(map(b_at.__getitem__, common))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens whose bytes overlap, each from one group, in the order of A's tokens."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), "right")
    count = np.searchsorted(b_ends, a_ends, "left") - first + 1
    a = np.repeat(np.arange(len(a_ends)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + first[a]


def _byte_level_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenPair:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = _byte_level_letters()
        self.a_bytes = {k: bytes(map(letters.__getitem__, token)) if all(c in letters for c in token) else token.encode()
                        for token, k in self.a.get_vocab().items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.space = self.b.piece_to_id("▁")

    def encode(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """A and B ids of each part with a space before it."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + part for part in parts], add_special_tokens=False)]
        # The piece tokenizer sets the space itself, but not before an empty text.
        return a, [ids or [self.space] for ids in self.b.encode(parts, num_threads=1)]


class Block:
    """The distinct parts of a block of texts, aligned once each, and how often they occur."""

    def __init__(self, tokenizers: TokenPair, stretch: int = STRETCH):
        self.tokenizers, self.stretch = tokenizers, stretch
        self.codes: dict[str, int] = {}
        self.groups: list[str | None] = []
        # Per part: tokens of A and B, groups, links.
        self.sizes = array("i")
        self.pairs: dict[int, int] = {}
        self.part_pairs, self.part_ends = array("i"), array("i")
        self.used: list[np.ndarray] = []

    def _learn(self, parts: list[str]) -> None:
        own = self.tokenizers
        a_ids, b_ids = own.encode(parts)
        data = [b" " + part.encode() for part in parts]
        both = ((own.a_bytes, a_ids), (own.b_bytes, b_ids))
        if all(b"".join(map(tokens.__getitem__, chain.from_iterable(ids))) == b"".join(data) for tokens, ids in both):
            given_back = [True] * len(parts)
        else:
            given_back = [all(b"".join(map(tokens.__getitem__, ids[k])) == text for tokens, ids in both)
                          for k, text in enumerate(data)]
        # Parts lie end to end here, so all of them are aligned at once.
        kept = [k for k, right in enumerate(given_back) if right]
        a, b = ([*chain.from_iterable(ids[k] for k in kept)] for ids in (a_ids, b_ids))
        a_ends = list(accumulate(map(len, map(own.a_bytes.__getitem__, a))))
        b_ends = list(accumulate(map(len, map(own.b_bytes.__getitem__, b))))
        a_cuts, b_cuts = shared_ends(a_ends, b_ends)
        a_text, b_text = list(map(str, a)), list(map(str, b))
        groups = [f"{a_text[i]}|{b_text[j]}" if k - i == m - j == 1 else f"{','.join(a_text[i:k])}|{','.join(b_text[j:m])}"
                  for i, k, j, m in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)]
        linked_a, linked_b = overlaps(np.array(a_ends, np.int64), np.array(b_ends, np.int64))
        distinct, pair = np.unique(np.array(a, np.int64)[linked_a] << 32 | np.array(b, np.int64)[linked_b],
                                   return_inverse=True)
        known = [self.pairs.setdefault(key, len(self.pairs)) for key in distinct.tolist()]
        # What each part has: tokens of A and B, then groups and links up to its last tokens.
        n_a, n_b = (np.array([len(ids[k]) for k in kept], np.int64) for ids in (a_ids, b_ids))
        last = np.cumsum(n_a)
        n_groups = np.diff(np.searchsorted(a_cuts, last, "right"), prepend=0)
        n_links = np.diff(np.searchsorted(linked_a, last, "left"), prepend=0)
        sizes = np.zeros((len(parts), 4), np.int32)
        sizes[kept] = np.stack([n_a, n_b, n_groups, n_links], axis=1)
        self.codes.update(zip(parts, range(len(self.codes), len(self.codes) + len(parts))))
        following = iter(groups)
        self.groups += [";".join(islice(following, size)) if right else None
                        for size, right in zip(sizes[:, 2].tolist(), given_back)]
        self.sizes.frombytes(sizes.tobytes())
        self.part_ends.frombytes((len(self.part_pairs) + np.cumsum(sizes[:, 3], dtype=np.int32)).astype(np.int32).tobytes())
        self.part_pairs.frombytes(np.array(known, np.int32)[pair].tobytes())

    def _stretches(self, text: str) -> Iterator[list[str]]:
        """The parts of a text, of a very long one a stretch at a time."""
        start = 0
        while len(text) - start > self.stretch and (cut := _CUT.search(text, start + self.stretch)):
            yield _CUT.split(text[start:cut.start()])
            start = cut.end()
        yield _CUT.split(text[start:] if start else text)

    def align(self, texts: list[str | None]) -> list[tuple]:
        """Sizes, digest of the groups and codes of the parts of each text."""
        digests: list = [sha256() if text else None for text in texts]
        codes: list[list[np.ndarray]] = [[] for _ in texts]
        waiting, size = [], 0

        def finish() -> None:
            new = [part for part in dict.fromkeys(chain.from_iterable(parts for _, parts in waiting))
                   if part not in self.codes]
            for start in range(0, len(new), 20_000):
                self._learn(new[start:start + 20_000])
            for n, parts in waiting:
                found = list(map(self.codes.__getitem__, parts))
                groups = list(map(self.groups.__getitem__, found))
                if None in groups:
                    digests[n] = None
                if digests[n]:
                    digests[n].update((";" * bool(codes[n]) + ";".join(groups)).encode())
                    codes[n].append(np.array(found, np.int32))
            waiting.clear()

        for n, text in enumerate(texts):
            for parts in self._stretches(text) if text else ():
                waiting.append((n, parts))
                size += len(parts)
                if size > self.stretch:
                    finish()
                    size = 0
        finish()
        return [self._described(digest, own) for digest, own in zip(digests, codes)]

    def _described(self, digest, codes: list[np.ndarray]) -> tuple:
        if digest is None:
            return 0, 0, 0, 0, "", b""
        parts = np.concatenate(codes)
        self.used.append(parts)
        sizes = np.frombuffer(self.sizes, np.int32).reshape(-1, 4)[parts].sum(axis=0, dtype=np.int64)
        return *sizes.tolist(), digest.hexdigest(), parts.tobytes()

    def table(self) -> tuple:
        """The pairs of every part, and every pair with its number of links in the block."""
        times = np.bincount(np.concatenate([*self.used, np.zeros(0, np.int32)]), minlength=len(self.codes))
        ends = np.frombuffer(self.part_ends, np.int32)
        pairs = np.frombuffer(self.part_pairs, np.int32)
        links = np.bincount(pairs, np.repeat(times, np.diff(ends, prepend=0)), len(self.pairs)).astype(np.int64)
        both = np.array(list(self.pairs), np.int64)
        return pairs.tobytes(), ends.tobytes(), both >> 32, both & (1 << 32) - 1, links


def _aligned_blocks(docs: DataFrame, byte_level: bytes, pieces: bytes, block_bytes: int) -> DataFrame:
    """A row per document and, with null as ``parts``, one per block."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenPair(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        block, size = Block(tokenizers), 0

        def rows(columns: dict) -> pa.RecordBatch:
            count = len(next(iter(columns.values())))
            return pa.record_batch([pa.array(columns[name], kind) if name in columns else pa.nulls(count, kind)
                                    for name, kind in _FIELDS],
                                   names=[name for name, _ in _FIELDS])

        def finished() -> pa.RecordBatch:
            table = block.table()
            return rows({"block": [number]} | {name: [value] for (name, _), value in zip(_FIELDS[8:], table)})

        for part in slices(batches, "text", min(SLICE_BYTES, block_bytes) // 4):
            found = block.align(part.column("text").to_pylist())
            yield rows({"block": [number] * len(found), "doc_id": part.column("doc_id").to_pylist()}
                       | {name: list(values) for (name, _), values in zip(_FIELDS[2:8], zip(*found))})
            size += part.column("text").nbytes
            if size >= block_bytes:
                yield finished()
                block, size, number = Block(tokenizers), 0, number + 1
        if size:
            yield finished()

    return docs.select("doc_id", "text").mapInArrow(align, f"block long, {_DOC}, {_BLOCK}")


def aligned_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of both tokenizers align in every text of ``docs`` (doc_id, text).

    ``byte_level`` defines tokenizer A (byte-level BPE, given a space and the
    text), ``pieces`` tokenizer B (sentence pieces, which sets that space
    itself).  Per document: tokens of each (``n_a``, ``n_b``), groups and
    links; ``count_sum`` adds up, over the links, how many links of the corpus
    connect the same two ids, and ``n_best`` counts links that no A id links
    more often with their B id.  ``groups_sha256`` is the digest of all
    groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that either tokenizer does not give back
    byte by byte, have zeros and an empty digest.  Repeated rows count as often
    as they occur; an empty table gives no rows; further columns are ignored.
    """
    aligned = saved(_aligned_blocks(docs, byte_level, pieces, block_bytes), "aligned-blocks")
    blocks = aligned.where("parts IS NULL")
    linked = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "links")).alias("number", "pair")).select(
        "block", "number", "pair.*")
    counts = saved(linked.groupBy("a", "b").agg(F.sum("links").alias("total")), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("total").alias("highest"))
    known = counts.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    # Back to one row per block, its pairs in their own order.
    scored = (linked.join(known, ["a", "b"]).groupBy("block")
              .agg(F.array_sort(F.collect_list(F.struct("number", "total", "best"))).alias("pairs"))
              .select("block", F.col("pairs.total").alias("totals"), F.col("pairs.best").alias("bests")))
    tables = (blocks.select("block", "part_pairs", "part_ends").join(scored, "block", "left")
              .withColumnRenamed("block", "own_block"))

    def score(rows: pa.Table, table: pa.Table) -> pa.Table:
        ends = np.frombuffer(table["part_ends"][0].as_py(), np.int32)
        pairs = np.frombuffer(table["part_pairs"][0].as_py(), np.int32)
        sums = []
        for name in ("bests", "totals"):
            values = np.asarray(table[name].combine_chunks().flatten()).astype(np.int64)
            running = np.concatenate([[0], np.cumsum(values[pairs])])
            per_part = np.diff(running[ends], prepend=0)
            sums.append([int(per_part[np.frombuffer(parts.as_py(), np.int32)].sum()) for parts in rows["parts"]])
        return pa.table([rows["doc_id"], rows["n_a"], rows["n_b"], rows["n_groups"], rows["n_links"],
                         pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()), rows["groups_sha256"]],
                        names=[field.split()[0] for field in ALIGNED.split(", ")])

    kept = aligned.where("parts IS NOT NULL").select("block", *[f.split()[0] for f in _DOC.split(", ")])
    return kept.groupBy("block").cogroup(tables.groupBy("own_block")).applyInArrow(score, ALIGNED)
