"""Document fingerprints made of spot signatures.

A spot signature is a common word, the anchor, with the content words that
follow it.  Anchors are spread over running text but rare in menus, tables
and other boilerplate, so the set of a text's signatures tells what it says.
Common words are learned from the corpus: those that make up at least one in
``ANCHOR_SHARE`` of all its words, so there can be no more than that many.

Sets are compared by Jaccard similarity.  The shorter set's share of the
longer one bounds it, so sets are partitioned by length and only those that
can reach the wanted similarity meet.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.words import mixed, slices, split_words
from claimflow.operators.ranking import global_rank

PUNCTUATION = string.punctuation
ANCHOR_SHARE = 500
CHAIN = 2
OPENING = 8
# Similarities below this count as none.
LEAST = 0.05
# Documents that follow one another in a task, and the most runs of them whose first ids every task gets.
RUN_DOCUMENTS = 2_000
MOST_RUNS = 1_000_000

COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _spoken(texts: pa.Array):
    """Words of the texts, and their vocabulary without punctuation around it."""
    words = split_words(texts)
    return words, pc.utf8_trim(words.vocabulary, PUNCTUATION)


def common_words(docs: DataFrame, share: int = ANCHOR_SHARE) -> list[str]:
    """Words that make up at least one in ``share`` of all words of ``docs`` (text).

    A word that reaches the share in the corpus reaches it in some slice of
    text, so a first pass finds candidates and a second one counts them alone.
    """
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, vocabulary = _spoken(part.column("text"))
            counts = pa.table({"word": vocabulary, "n": np.bincount(words.codes, minlength=len(vocabulary))}) \
                .group_by("word").aggregate([("n", "sum")])
            kept = counts.filter(pc.greater_equal(pc.multiply(counts["n_sum"], share), max(len(words.codes), 1)))
            yield from kept.select(["word"]).to_batches()

    candidates = [r["word"] for r in docs.select("text").mapInArrow(frequent, "word string").distinct().collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = pa.array(candidates, pa.string()), np.zeros(len(candidates) + 1, np.int64)
        for part in slices(batches, "text"):
            words, vocabulary = _spoken(part.column("text"))
            place = np.asarray(pc.fill_null(pc.index_in(vocabulary, wanted), len(candidates)))
            total += np.bincount(place[words.codes], minlength=len(total))
        yield pa.record_batch([pa.array([*candidates, None], pa.string()), pa.array(total)], names=["word", "n"])

    counts = {r["word"]: r["n"] for r in docs.select("text").mapInArrow(count, "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    everything = sum(counts.values())
    return sorted(word for word, n in counts.items() if word and n * share >= everything)


def signature_sets(texts: pa.Array, anchors: pa.Array, chain: int = CHAIN) -> np.ndarray:
    """Spot signatures of all texts, sorted: each text's number in the upper 32 bits, the signature below.

    A chain may end with its text.  The first ``OPENING`` words of a text are signatures by themselves, so that
    short texts have some too.
    """
    words, vocabulary = _spoken(texts)
    if not len(words.codes):
        return np.zeros(0, np.uint64)
    codes, owner = words.codes, words.owners()
    hashes = words.hashes(strip=PUNCTUATION)
    anchor = np.asarray(pc.is_in(vocabulary, anchors))[codes]
    content, at = np.flatnonzero(~anchor), np.flatnonzero(anchor)
    opening = np.arange(len(codes)) - words.offsets[owner] < OPENING
    following = np.searchsorted(content, at, "right")
    value = hashes[at]
    # Positions behind the last content word belong to no text.
    content_hash = np.append(hashes[content], np.zeros(chain, np.uint64))
    content_owner = np.append(owner[content], np.full(chain, -1))
    for k in range(chain):
        same = content_owner[following + k] == owner[at]
        value = mixed(value + np.where(same, content_hash[following + k], np.uint64(0)))
    owner, value = np.append(owner[at], owner[opening]), np.append(value, mixed(hashes[opening]))
    return np.unique(owner.astype(np.uint64) << np.uint64(32) | value >> np.uint64(32))


def likeness(a: np.ndarray, b: np.ndarray, count: int, least: float = LEAST) -> np.ndarray:
    """Jaccard similarity of the sets numbered alike in ``a`` and ``b``; below ``least`` it is 0.

    Pairs whose lengths already rule ``least`` out are not compared.  Two empty sets are equal.
    """
    owner = (a >> np.uint64(32)).astype(np.int64)
    in_a = np.bincount(owner, minlength=count)
    in_b = np.bincount((b >> np.uint64(32)).astype(np.int64), minlength=count)
    possible = np.minimum(in_a, in_b) >= least * np.maximum(in_a, in_b)
    asked = possible[owner]
    a, owner = a[asked], owner[asked]
    place = np.searchsorted(b, a)
    both = np.bincount(owner[np.append(b, np.uint64(0))[place] == a] if len(b) else owner[:0], minlength=count)
    found = np.where(in_a + in_b, both / np.maximum(in_a + in_b - both, 1), 1.0)
    return np.where(found >= least, found, 0.0)


def _written(sets: np.ndarray, count: int) -> list[str]:
    """Each text's signatures as hexadecimal digits, eight for each."""
    edges = np.searchsorted(sets, np.arange(count + 1, dtype=np.uint64) << np.uint64(32)).tolist()
    digits = (sets & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
    return [digits[8 * start:8 * end] for start, end in zip(edges, edges[1:])]


def _followed(docs: DataFrame) -> DataFrame:
    """Documents in runs ordered by id; each run ends with a copy (``ahead``) of the document after it.

    Only ids are ranked; each text is shuffled once, the runs' first ones twice.
    """
    first = F.coalesce("doc_id", F.lit(-2 ** 63)).alias("id")
    ranked = global_rank(docs.select(first), "id", "_rank")
    size = max(RUN_DOCUMENTS, -(-ranked.count() // MOST_RUNS))
    starts = np.array(sorted({r["id"] for r in ranked.where(F.col("_rank") % size == 0).select("id").collect()}), np.int64)

    @F.pandas_udf("run long, opens boolean")
    def run_of(ids: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, ids.to_numpy(), "right") - 1
        return pd.DataFrame({"run": run, "opens": starts[run] == ids.to_numpy()})

    own = F.struct(F.col("place.run").alias("run"), F.lit(False).alias("ahead"))
    before = F.struct(F.pmod(F.col("place.run") - 1, F.lit(max(len(starts), 1))).alias("run"), F.lit(True).alias("ahead"))
    return (docs.select("doc_id", "text", run_of(first).alias("place"))
            .select("doc_id", "text", F.inline(F.when(F.col("place.opens"), F.array(own, before)).otherwise(F.array(own))))
            .repartition("run").sortWithinPartitions("run", "ahead", "doc_id", "text"))


def compare_with_edits(docs: DataFrame, anchors: list[str] | None = None) -> DataFrame:
    """Fingerprint of every text of ``docs`` (doc_id, text) and of an edited copy, and how alike they are.

    The edited text ends with the start of the next document (by ``doc_id``;
    after the last comes the first) in place of its own last half.
    ``near_edited`` and ``near_next`` are the similarities to the edited text
    and to the next document.  ``anchors`` are the common words, by default
    those of ``docs``.

    Null texts count as empty and have an empty fingerprint, which equals
    only another empty one.  Null ids come first; documents that share an id
    follow one another by text.  An empty table gives no rows; further
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = pa.array(common_words(docs) if anchors is None else anchors, pa.string())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for part in slices(batches, "text"):
            rows = pa.Table.from_batches([*last, part]).combine_chunks().to_batches()[0]
            last, count = [rows.slice(rows.num_rows - 1)], rows.num_rows - 1
            if not count:
                continue
            texts = pc.fill_null(rows.column("text"), "")
            plain = texts.to_pylist()
            edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for text, after in zip(plain, plain[1:])]
            own, changed = signature_sets(texts, known), signature_sets(pa.array(edited, pa.string()), known)
            cut = np.searchsorted(own, [np.uint64(1) << np.uint64(32), np.uint64(count) << np.uint64(32)])
            following = own[cut[0]:] - (np.uint64(1) << np.uint64(32))
            own = own[:cut[1]]
            done = pa.record_batch({
                "doc_id": rows.column("doc_id")[:count], "n_chars": pa.array([len(t) for t in plain[:count]], pa.int64()),
                "edited_sha256": pa.array([sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
                "fingerprint": pa.array(_written(own, count)), "edited_fingerprint": pa.array(_written(changed, count)),
                "near_edited": pa.array(likeness(own, changed, count)),
                "near_next": pa.array(likeness(own, following, count))})
            yield done.filter(pc.invert(rows.column("ahead")[:count]))

    return _followed(docs).mapInArrow(compare, COMPARED)
