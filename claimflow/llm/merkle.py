"""A Merkle manifest of a corpus, with a version of it for every changed document.

Documents are leaves of one tree per source, in the order of their ids, and
the sources' tops are leaves of the corpus's tree.  A node is the SHA-256 of
up to ``FAN_OUT`` consecutive nodes below it, written one after another.

Trees are cut into aligned blocks that fit a task.  A block's tree is
persistent: changing a leaf copies only the nodes above it and shares all
others, so a version for every changed document costs a few nodes each.  The
blocks' tops are the leaves of the next, much smaller level of blocks, and so
on up to the root; a version goes on through them by the neighbours that its
ancestors have there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import saved
from claimflow.operators.ranking import global_rank

_DIGIT = 4
FAN_OUT = 1 << _DIGIT
# Levels within one block: up to 256 leaves.
BLOCK_LEVELS = 2
_BLOCK_BITS = _DIGIT * BLOCK_LEVELS
_HEX = 64

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_WAY = "tree long, position long, way binary, top string"


def leaf_digest(text: Column | None = None) -> Column:
    """SHA-256 of a document's fields: each ``-`` if null, else its length in bytes, ``:`` and its value."""
    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    values = [F.col(c).cast("string") for c in LEAF_COLUMNS[:-1]] + [F.col("text") if text is None else text]
    return F.sha2(F.concat(*map(field, values)), 256)


@dataclass(frozen=True, slots=True)
class Node:
    """A node of a persistent tree: its digest, and those below it with their digests joined."""

    digest: bytes
    joined: bytes = b""
    children: tuple["Node", ...] = ()


def _parent(children: tuple[Node, ...], joined: bytes) -> Node:
    return Node(sha256(joined).hexdigest().encode(), joined, children)


def grow(leaves: list[bytes], levels: int) -> Node:
    """The tree over ``leaves``, which must have exactly ``levels`` levels above them."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(levels):
        runs = [tuple(nodes[k:k + FAN_OUT]) for k in range(0, len(nodes), FAN_OUT)]
        nodes = [_parent(run, b"".join(node.digest for node in run)) for run in runs]
    if len(nodes) != 1:
        raise ValueError("the leaves do not fit the levels")
    return nodes[0]


def replaced(tree: Node, at: int, levels: int, leaf: bytes) -> Node:
    """A version of ``tree`` with another leaf; all nodes that are not above it are shared."""
    if not levels:
        return Node(leaf)
    own = at >> _DIGIT * (levels - 1) & FAN_OUT - 1
    child = replaced(tree.children[own], at, levels - 1, leaf)
    joined = tree.joined[:own * _HEX] + child.digest + tree.joined[(own + 1) * _HEX:]
    return _parent(tree.children[:own] + (child,) + tree.children[own + 1:], joined)


def neighbours(tree: Node, at: int, levels: int) -> list[tuple[bytes, bytes]]:
    """Digests left and right of a leaf and of each node above it, from the leaf up."""
    found = []
    for level in range(levels - 1, -1, -1):
        own = at >> _DIGIT * level & FAN_OUT - 1
        found.append((tree.joined[:own * _HEX], tree.joined[(own + 1) * _HEX:]))
        tree = tree.children[own]
    return found[::-1]


def _packed(way: list[tuple[bytes, bytes]]) -> bytes:
    return b"".join(left + b"<" + right + b">" for left, right in way)


def _unpacked(way: bytes) -> list[tuple[bytes, bytes]]:
    return [tuple(step.split(b"<")) for step in way.split(b">")[:-1]]


def climb(digest: bytes, way: list[tuple[bytes, bytes]]) -> bytes:
    """The top that a node leads to with these neighbours on its way."""
    for left, right in way:
        digest = sha256(left + digest + right).hexdigest().encode()
    return digest


def _levels(size: int) -> int:
    """Levels of a block's tree, which belongs to a tree of ``size`` leaves."""
    return min(BLOCK_LEVELS, -(-(size - 1).bit_length() // _DIGIT))


def _block(rows: pa.Table) -> tuple[pa.Table, Node, int]:
    rows = rows.sort_by("position")
    levels = _levels(rows["size"][0].as_py())
    return rows, grow([d.encode() for d in rows["digest"].to_pylist()], levels), levels


def _in_blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.shiftright("position", _BLOCK_BITS)).groupBy("tree", "block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of every block, as the leaves of the next trees (tree, position, digest, size)."""
    def top(rows: pa.Table) -> pa.Table:
        rows, tree, _ = _block(rows)
        return pa.table({"tree": rows["tree"][:1],
                         "position": pa.array([rows["position"][0].as_py() >> _BLOCK_BITS]),
                         "digest": pa.array([tree.digest.decode()]),
                         "size": pa.array([-(-rows["size"][0].as_py() >> _BLOCK_BITS) or 1], pa.int64())})

    return _in_blocks(nodes.select("tree", "position", "digest", "size")).applyInArrow(
        top, "tree long, position long, digest string, size long")


def _along(nodes: DataFrame, above: DataFrame, schema: str,
           each: Callable[[pa.Table, Node, int, list, str], pa.Table]) -> DataFrame:
    """Apply ``each`` to every block of ``nodes`` with the way from its top to the tree's."""
    def visit(rows: pa.Table, ways: pa.Table) -> pa.Table:
        rows, tree, levels = _block(rows)
        return each(rows, tree, levels, _unpacked(ways["way"][0].as_py()), ways["top"][0].as_py())

    upper = above.withColumnRenamed("position", "block").groupBy("tree", "block")
    return _in_blocks(nodes).cogroup(upper).applyInArrow(visit, schema)


def _ways_up(nodes: DataFrame) -> DataFrame:
    """For every node (tree, position, digest, size) the neighbours on its way to the tree's top, and the top."""
    nodes = saved(nodes, "merkle-nodes")
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "position", F.lit(b"").alias("way"), F.col("digest").alias("top"))

    def each(rows: pa.Table, tree: Node, levels: int, above: list, top: str) -> pa.Table:
        rest = _packed(above)
        places = [p & (1 << _BLOCK_BITS) - 1 for p in rows["position"].to_pylist()]
        return pa.table({"tree": rows["tree"], "position": rows["position"],
                         "way": pa.array([_packed(neighbours(tree, at, levels)) + rest for at in places], pa.binary()),
                         "top": pa.array([top] * len(places))})

    return _along(nodes, _ways_up(_tops(nodes)), _WAY, each)


def _leaves(docs: DataFrame, changed_text: Column, is_changed: Column) -> DataFrame:
    """Digests of all documents, numbered within their source; sources are numbered in order, null first."""
    digests = docs.select("doc_id", "source", leaf_digest().alias("digest"),
                          F.when(is_changed, leaf_digest(changed_text)).alias("changed"))
    ranked = global_rank(digests, ["source", "doc_id", "digest"], "_rank")
    sources = ranked.groupBy("source").agg(F.min("_rank").alias("_start"), F.count(F.lit(1)).alias("size"))
    numbered = global_rank(sources, "source", "tree").withColumnRenamed("source", "_source")
    return (ranked.join(numbered, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "tree", (F.col("_rank") - F.col("_start")).alias("position"), "size", "digest", "changed"))


PROOFS = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, changed_leaf string, "
          "folded_root string, verified boolean")


def merkle_manifest(docs: DataFrame, changed_text: Column, is_changed: Column) -> DataFrame:
    """Leaf, proof and version of every document of ``docs`` (doc_id, source, lang, n_chars, text).

    ``subroot`` is the top of the source's tree and ``root`` that of the
    corpus; ``proof_sha256`` is the digest of all neighbours on the way from
    the leaf to the root.  Where ``is_changed`` holds, a version of the tree is
    made in which the document has ``changed_text``; ``folded_root`` is the
    version's root, for other documents the root that their own leaf leads
    to.  ``verified`` tells whether it is still the corpus's.

    Nulls have a digest of their own, also as ids or sources.  Repeated rows
    are neighbouring leaves; documents that share an id are ordered by
    digest.  Texts may have any length: only digests are shuffled.  An empty
    table gives no rows; further columns are ignored.
    """
    leaves = saved(_leaves(docs, changed_text, is_changed), "merkle-leaves")
    in_source = saved(_ways_up(_tops(leaves)), "merkle-ways")
    subroots = in_source.where("position = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                                                      F.col("top").alias("digest"))
    count = subroots.count()
    in_corpus = _ways_up(subroots.withColumn("size", F.lit(count).cast("long"))).select(
        F.col("position").alias("tree"), F.col("way").alias("_rest"), F.col("top").alias("root"))
    above = in_source.join(in_corpus, "tree").select(
        "tree", "position", F.concat("way", "_rest").alias("way"),
        F.concat("top", F.lit(" "), "root").alias("top"))

    def each(rows: pa.Table, tree: Node, levels: int, way: list, tops: str) -> pa.Table:
        subroot, root = tops.split(" ")
        rest = b"".join(left + right for left, right in way)
        proofs, folded = [], []
        own = rows["digest"].to_pylist()
        for at, leaf, changed in zip(rows["position"].to_pylist(), own, rows["changed"].to_pylist()):
            at &= (1 << _BLOCK_BITS) - 1
            proofs.append(sha256(b"".join(left + right for left, right in neighbours(tree, at, levels)) + rest).hexdigest())
            version = replaced(tree, at, levels, (changed or leaf).encode())
            folded.append(climb(version.digest, way).decode())
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": pa.array([subroot] * len(own)),
                         "root": pa.array([root] * len(own)), "proof_sha256": pa.array(proofs),
                         "changed_leaf": rows["changed"], "folded_root": pa.array(folded),
                         "verified": pa.array(np.array(folded) == root)})

    return _along(leaves, above, PROOFS, each)
