"""Pack the token ids of documents into fixed-length training sequences.

Each task keeps a fixed number of open windows.  What is left of a document
after its whole sequences goes to the window that it fills best.  When none
has room, the fullest window is filled up with the head of the document and
emitted.  Windows still open when a task ends hold at most
``open_windows * sequence_length`` ids; these leftovers are packed together
in a second, much smaller step.

Memory per task is one slice of text and the open windows, whatever the
number or length of documents.  The text is read and tokenised once; only
the leftovers' ids are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import saved
from claimflow.llm.tokens import worker_tokenizer
from claimflow.llm.words import slices

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_ARROW = pa.schema([(name, pa.int64()) for name in
                    ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
                   + [("ids", pa.binary())])

# A gap below this many ids is padded rather than filled with a scrap of a document.
SMALLEST_CUT = 8
# Leftover ids that one task of the second step packs.
LEFTOVER_IDS_PER_TASK = 8_000_000


class WindowPacker:
    """Bounded-space best-fit packing of id arrays into sequences of ``size`` ids.

    A piece is ``(doc_id, start, doc_tokens, ids)``; ``rows`` collects one
    tuple per placed piece in the order of ``PIECES``, with its ids at the end
    where they may still be packed again.
    """

    def __init__(self, size: int, open_windows: int, first_sequence: int):
        self.size, self.open_windows, self.next_sequence = size, open_windows, first_sequence
        self.free: list[int] = []
        self.windows: list[list[tuple]] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        """Place a document's ids; whole sequences are emitted at once."""
        whole = len(ids) // self.size * self.size
        for at in range(0, whole, self.size):
            self._emit([(doc_id, start + at, doc_tokens, ids[at:at + self.size])])
        if whole < len(ids):
            self._place(doc_id, start + whole, doc_tokens, ids[whole:])

    def _place(self, doc_id: int, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        need, free = len(ids), self.free
        fitting = [(room, k) for k, room in enumerate(free) if room >= need]
        if fitting:
            k = min(fitting)[1]
        elif len(free) < self.open_windows:
            k = len(free)
            free.append(self.size)
            self.windows.append([])
        else:
            k = min(range(len(free)), key=free.__getitem__)
            gap = free[k]
            if gap >= SMALLEST_CUT:
                self.windows[k].append((doc_id, start, doc_tokens, ids[:gap]))
                start, ids = start + gap, ids[gap:]
            self._emit(self.windows[k])
            free[k], self.windows[k] = self.size, []
        # A copy, so that a window does not hold the whole slice it came from.
        self.windows[k].append((doc_id, start, doc_tokens, ids.copy()))
        free[k] -= len(ids)
        if free[k] == 0:
            self._emit(self.windows.pop(k))
            free.pop(k)

    def _emit(self, pieces: list[tuple], keep_ids: bool = False) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            data = ids.tobytes()
            self.rows.append((doc_id, start, len(ids), zlib.crc32(data), doc_tokens, self.next_sequence,
                              offset, data if keep_ids else None))
            offset += len(ids)
        self.next_sequence += 1

    def hand_over(self) -> None:
        """Emit the open windows with their ids, to be packed with those of other tasks."""
        for window in self.windows:
            self._emit(window, keep_ids=True)
        self.free, self.windows = [], []

    def finish(self) -> None:
        """Lay the open windows end to end; cut the last sequence at powers of two, which need no padding."""
        rest = [piece for _, _, window in
                sorted(zip(self.free, range(len(self.free)), self.windows), key=lambda w: w[:2])
                for piece in window]
        self.free, self.windows = [], []
        left = sum(len(piece[3]) for piece in rest)
        rest.reverse()
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                doc_id, start, doc_tokens, ids = rest.pop()
                if len(ids) > room:
                    rest.append((doc_id, start + room, doc_tokens, ids[room:]))
                    ids = ids[:room]
                sequence.append((doc_id, start, doc_tokens, ids))
                room -= len(ids)
            self._emit(sequence)

    def take_rows(self) -> pa.RecordBatch:
        """The rows collected since the last call."""
        columns = zip(*self.rows) if self.rows else [[]] * len(_ARROW)
        batch = pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)
        self.rows = []
        return batch


def _first_sequence(step: int) -> int:
    """Sequence numbers start apart in every task of both steps."""
    return (2 * TaskContext.get().partitionId() + step) << 32


def pack_documents(docs: DataFrame, tokenizer: bytes, sequence_length: int = 2048,
                   open_windows: int = 64, end_id: int = 1) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences; one row per piece of a document.

    Every document's ids, ended by ``end_id``, lie in its pieces exactly once.
    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's, ``ids_crc32`` is the checksum of the piece's little-endian
    32-bit ids, and ``doc_tokens`` the document's number of ids.  A null or
    empty text has the end id alone; repeated rows are packed as often as they
    occur; an empty table gives no rows; further columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        packer = WindowPacker(sequence_length, open_windows, _first_sequence(0))
        for part in slices(batches, "text"):
            ids, offsets = encoder.encode(part.column("text"), end_id)
            edges = offsets.tolist()
            for doc_id, start, end in zip(part.column("doc_id").to_pylist(), edges, edges[1:]):
                packer.add(doc_id, 0, end - start, ids[start:end])
            yield packer.take_rows()
        packer.hand_over()
        yield packer.take_rows()

    def pack_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(sequence_length, open_windows, _first_sequence(1))
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["doc_id"], row["start"], row["doc_tokens"],
                           np.frombuffer(row["ids"], np.uint32))
            yield packer.take_rows()
        packer.finish()
        yield packer.take_rows()

    placed = saved(docs.select("doc_id", "text").mapInArrow(pack, PIECES + ", ids binary"), "packed")
    leftovers = placed.where("ids IS NOT NULL")
    left = leftovers.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    merged = (leftovers.select("doc_id", "start", "doc_tokens", "ids")
              .repartition(-(-left // LEFTOVER_IDS_PER_TASK) or 1, "doc_id", "start")
              .sortWithinPartitions("doc_id", "start")
              .mapInArrow(pack_leftovers, PIECES + ", ids binary"))
    return placed.where("ids IS NULL").drop("ids").unionByName(merged.drop("ids"))
