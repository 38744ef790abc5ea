"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints within the radius agree on enough whole bytes to share a
shard: with 64 bits in eight bytes and at most two differing bits, six bytes
are equal.  Fingerprints are dealt to one shard for each choice of those
bytes, so no link is lost, and the free bytes bound a shard to 65,536
distinct fingerprints however many documents there are.  Each shard is
indexed by a BK-tree.  Copies of a fingerprint are one node throughout, and
a shard reports only the links that connect its fingerprints, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.llm.storage import saved
from claimflow.llm.words import slices

SHINGLE_SEED = 42
_BLOCKS = 8
# Shingles hashed at once: bounds memory for a very long text.
_SHINGLES = 255 * 2048


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; one without words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _SHINGLES):
        bits = np.unpackbits(hashes[start:start + _SHINGLES].view(np.uint8)).reshape(-1, 64)
        even = len(bits) // 255 * 255
        # Sums of up to 255 bits fit a byte, which numpy adds fastest.
        ones += bits[:even].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[even:].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its SimHash as a signed long ``bits``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values = [fingerprint(t.as_py(), shingle_words) for t in part.column("text")]
            yield pa.record_batch([part.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))],
                                  names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, bits long")


class BKTree:
    """Fingerprints indexed by Hamming distance: a child's key is its distance to its parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def search_and_add(self, value: int, radius: int) -> list[int]:
        """Values within ``radius`` of ``value``, found by following only edges that can lead to one; then add it."""
        found, stack = [], [self.root]
        while stack:
            node, children = stack.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            stack += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        node, children = self.root
        while (distance := (node ^ value).bit_count()) in children:
            node, children = children[distance]
        children[distance] = (value, {})
        return found


def connecting_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect what all such links connect, at most one fewer than ``values``."""
    group = {v: v for v in values}

    def top(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    links = []
    tree = BKTree(values[0])
    for value in values[1:]:
        for near in tree.search_and_add(value, radius):
            a, b = top(value), top(near)
            if a != b:
                group[a] = b
                links.append((value, near))
    return links


def _shards(bits: Column, radius: int) -> Column:
    """One key per choice of the bytes that two linked fingerprints have in common."""
    keys = []
    for number, free in enumerate(combinations(range(_BLOCKS), radius)):
        mask = sum(0xFF << (8 * k) for k in range(_BLOCKS) if k not in free)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("choice"), bits.bitwiseAND(F.lit(mask)).alias("common")))
    return F.explode(F.array(*keys))


def fingerprint_links(distinct_bits: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``radius`` bits (at most 2)."""
    if not 0 <= radius <= 2:
        raise ValueError("a radius over 2 would leave shards without a useful bound")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [pair for values in batch.column("members").to_pylist()
                     for pair in connecting_links(sorted(v & (2 ** 64 - 1) for v in values), radius)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (distinct_bits.select("bits", _shards(F.col("bits"), radius).alias("shard"))
            .groupBy("shard").agg(F.collect_list("bits").alias("members"))
            .where(F.size("members") > 1).select("members")
            .mapInArrow(link, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The near-duplicate group of every document of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id reachable over links, the
    document's own if it has none.  ``fingerprint`` is written as 16 hex
    digits.  Null, empty and blank texts share fingerprint zero; repeated rows
    are kept; an empty table gives no rows; further columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    members = connected_components(fingerprint_links(nodes.select("bits"), radius)).withColumnRenamed("node", "bits")
    grouped = nodes.join(members, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    by_bits = grouped.join(first, "root").select("bits", "component_id")
    return prints.join(by_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of the smallest id.

    Texts are matched with the chosen ids alone, and never sorted or compared
    again.  Only rows whose id is null or repeated need more.  Where several
    rows have a group's smallest id, each of their fingerprints stays once, so
    different texts under one id all do.  The same holds for rows without an
    id, which go if a document with an id is near.
    """
    groups = saved(near_duplicate_groups(docs, shingle_words, radius), "near-duplicate-groups")
    unclear = saved(groups.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"), "unclear-ids")
    first = groups.where("doc_id = component_id").select("doc_id")
    if unclear.isEmpty():
        return docs.join(first, "doc_id", "left_semi")
    clear = docs.join(first.join(unclear, "doc_id", "left_anti"), "doc_id", "left_semi")
    written = F.udf(lambda text: f"{fingerprint(text, shingle_words):016x}", "string")
    own = docs.join(unclear.withColumnRenamed("doc_id", "_unclear"), F.col("doc_id").eqNullSafe(F.col("_unclear")), "left_semi")
    group = groups.select(F.col("fingerprint").alias("_print"), F.col("component_id").alias("_group")).distinct()
    rest = (own.withColumn("_own_print", written("text")).join(group, F.col("_own_print") == F.col("_print"))
            .where(F.col("doc_id").eqNullSafe(F.col("_group"))).dropDuplicates(["doc_id", "_print"]))
    return clear.unionByName(rest.select(*docs.columns))
