"""Write token ids as packed matrices in binary files, by best-fit-decreasing packing.

Documents are taken in blocks of bounded size.  A block's pieces are placed
from the longest to the shortest, each into the row with the smallest
sufficient room; a segment tree over the possible capacities finds it.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimflow.llm.files import new_file, open_file
from claimflow.llm.storage import saved
from claimflow.llm.tokens import worker_tokenizer
from claimflow.llm.words import slices
from claimflow.session import work_path

# Ids packed together and written to one file: bounds the memory of a task.
BLOCK_IDS = 4_000_000
_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "row", "offset"]
SEGMENTS = ", ".join(f"{name} long" for name in _COLUMNS) + ", location string"


class CapacityTree:
    """How many rows have each free capacity, with the smallest sufficient one found in O(log n)."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.count = [0] * (2 * self.leaves)

    def change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1

    def smallest_from(self, need: int) -> int | None:
        """The smallest capacity of at least ``need`` that some row has."""
        node, count = self.leaves + need, self.count
        while not count[node]:
            # Climb to the first ancestor with a right neighbour, and go on there.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not count[node]:
                node += 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The row of ``size`` places and the offset in it for every piece; no piece is longer than ``size``."""
    rows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, having = CapacityTree(size), [[] for _ in range(size + 1)]
    opened = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        capacity = tree.smallest_from(length)
        if capacity is None:
            row, capacity = opened, size
            opened += 1
        else:
            row = having[capacity].pop()
            tree.change(capacity, -1)
        rows[piece], offsets[piece] = row, size - capacity
        if capacity > length:
            having[capacity - length].append(row)
            tree.change(capacity - length, 1)
    return rows, offsets


def matrices(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, offsets: np.ndarray,
             size: int, padding_id: int) -> dict[str, np.ndarray]:
    """The arrays of a file.

    ``ids`` has a row per sequence; ``segment_ends`` the cumulative lengths of
    each row's segments, row after row, and ``row_segments`` where each row's
    begin in it; ``resets`` marks, a bit per place, where positions start
    again from 0: at every segment and at the padding.
    """
    count = int(rows.max()) + 1
    kind = np.uint16 if max(int(ids.max()), padding_id) < 1 << 16 else np.uint32
    packed = np.full(count * size, padding_id, kind)
    place = np.repeat(rows * size + offsets - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    source = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    packed[place] = ids[source]
    order = np.lexsort((offsets, rows))
    ends = (offsets + lengths)[order]
    resets = np.zeros(count * size + 1, bool)
    resets[rows * size + offsets] = True
    filled = np.zeros(count, np.int64)
    np.maximum.at(filled, rows, offsets + lengths)
    resets[(np.arange(count) * size + filled)[filled < size]] = True
    return {"ids": packed.reshape(count, size), "segment_ends": ends.astype(np.int32),
            "row_segments": np.searchsorted(rows[order], np.arange(count + 1)),
            "resets": np.packbits(resets[:-1].reshape(count, size), axis=1)}


def read_matrices(location: str) -> dict[str, np.ndarray]:
    """The arrays of one file."""
    with open_file(location) as stream, np.load(io.BytesIO(stream.read())) as arrays:
        return dict(arrays)


def write_token_matrices(docs: DataFrame, tokenizer: bytes, folder: str | None = None, sequence_length: int = 2048,
                         end_id: int = 1, padding_id: int = 0, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) as ``.npz`` files of packed matrices; returns their segments.

    A document's ids, ended by ``end_id``, are cut into segments of at most
    ``sequence_length``; together these hold every id once.  One row per
    segment tells its document, the ids before it, its length and checksum,
    and its file, row and offset.  A null or empty text has the end id alone;
    repeated rows are written as often as they occur; an empty table writes
    nothing; further columns are ignored.
    """
    folder = folder or work_path(docs.sparkSession, "matrices")

    def write_block(doc_ids: list[int], parts: list[np.ndarray], sizes: np.ndarray) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        pieces = -(-sizes // sequence_length)
        document = np.repeat(np.arange(len(sizes)), pieces)
        within = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence_length
        lengths = np.minimum(sizes[document] - within, sequence_length)
        starts = (np.cumsum(sizes) - sizes)[document] + within
        rows, offsets = best_fit_decreasing(lengths, sequence_length)
        with new_file(folder, ".npz") as (location, stream):
            np.savez(stream, **matrices(ids, starts, lengths, rows, offsets, sequence_length, padding_id))
        sums = [zlib.crc32(ids[s:s + n]) for s, n in zip(starts.tolist(), lengths.tolist())]
        columns = [np.array(doc_ids, np.int64)[document], within, lengths, np.array(sums, np.int64), sizes[document],
                   rows, offsets]
        return pa.record_batch([*map(pa.array, columns), pa.array([location] * len(rows))],
                               names=[*_COLUMNS, "location"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        doc_ids, parts, sizes, held = [], [], [], 0
        for part in slices(batches, "text"):
            ids, offsets = encoder.encode(part.column("text"), end_id)
            doc_ids += part.column("doc_id").to_pylist()
            parts.append(ids)
            sizes.append(np.diff(offsets))
            held += len(ids)
            if held >= block_ids:
                yield write_block(doc_ids, parts, np.concatenate(sizes))
                doc_ids, parts, sizes, held = [], [], [], 0
        if held:
            yield write_block(doc_ids, parts, np.concatenate(sizes))

    return saved(docs.select("doc_id", "text").mapInArrow(write, SEGMENTS), "segments")
