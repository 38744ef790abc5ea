"""Split Arrow batches of text into words without a Python loop over the words.

Tasks that look at every word of a corpus (classifiers, passage matching,
secret tagging, licence alignment) share this step: Arrow splits a whole
batch and numbers its distinct words, so per-word Python work is done once
per distinct word and carried to every occurrence with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at once: bounds the memory of a task whatever the documents' length.
SLICE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Words:
    """Words of a batch: ``vocabulary[codes[offsets[i]:offsets[i + 1]]]`` are those of text ``i``."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def hashes(self, seed: int = 0, strip: str = "") -> np.ndarray:
        """A 64-bit hash per word of the batch, without the characters of ``strip`` at its ends."""
        words = pc.utf8_trim(self.vocabulary, strip) if strip else self.vocabulary
        own = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist(), repeat(seed)),
                          np.uint64, len(self.vocabulary))
        return own[self.codes]

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words between ASCII white space; a null text has none."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.utf8_lower(texts)
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = np.asarray(parts.offsets).astype(np.int64)
    offsets -= offsets[0]
    encoded = words.dictionary_encode()
    codes = np.asarray(encoded.indices).astype(np.int64)
    # White space at an end of a text, and an empty text, leave an empty part.
    kept = np.asarray(pc.binary_length(words)) > 0 if len(words) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(kept)])
    return Words(codes[kept], encoded.dictionary, before[offsets])


def slices(batches: Iterator[pa.RecordBatch], text_col: str,
           slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``slice_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text_col)), 0)).astype(np.int64)
        group = np.cumsum(sizes) // slice_bytes
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so sums and products of hashes can be cut to fewer bits."""
    with np.errstate(over="ignore"):
        value = hashes * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words (none if there are fewer)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(length):
            total = total * np.uint64(0x100000001B3) + hashes[k:k + count]
    return mixed(total)
