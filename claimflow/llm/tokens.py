"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words whose ids a worker remembers between batches; when there are more, those of the latest batch stay.
REMEMBERED_WORDS = 600_000
# Word pieces remembered for new words; when there are more, all are forgotten.
REMEMBERED_PIECES = 300_000
# Pieces that the tokenizer cuts lower-case text into, and words of letters and signs that surely have only these.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w]|_)+")
# "<" is left out since the tokenizer's special tokens start with it.
_ORDINARY = re.compile(r"[!-;=-~À-ÖØ-öø-ɏ]+")
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    """The tokenizer that packed sequences are made with."""
    return tokenizer_file(TOKENIZER_FILE)


def tokenizer_bytes(path: str) -> bytes:
    """The tokenizer's definition (a few MB), shipped to the tasks so that they need no local file."""
    with open(path, "rb") as handle:
        return handle.read()


class WordTokenizer:
    """Encode texts with a tokenizer whose tokens never span white space.

    Such a tokenizer gives a text the ids of its words, one after another,
    so each distinct word is encoded once and its ids are copied to every
    place where it occurs.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        # The same without its own lower-casing and cutting, for pieces that are lower-case and cut already.
        self.bare = Tokenizer.from_buffer(definition)
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces: dict[str, bytes] = {}
        # Ids of remembered words lie one after another in ``ids``; word n starts at ``starts[n]``.
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _forget_all_but(self, words: list[str]) -> None:
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        length = self.starts[numbers + 1] - self.starts[numbers]
        starts = np.concatenate([[0], np.cumsum(length)])
        self.ids = self.ids[np.arange(starts[-1]) + np.repeat(self.starts[numbers] - starts[:-1], length)]
        self.known, self.starts = dict(zip(words, range(len(words)))), starts

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """32-bit ids of each word; ordinary words from those of their pieces, which many new words share."""
        def encoded(tokenizer, texts: list[str]) -> Iterator[bytes]:
            for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                yield array("I", found.ids).tobytes()

        cut = [_PIECES.findall(word.lower()) if _ORDINARY.fullmatch(word) else None for word in words]
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        new = [p for p in dict.fromkeys(chain.from_iterable(filter(None, cut))) if p not in self.pieces]
        self.pieces.update(zip(new, encoded(self.bare, new)))
        others = encoded(self.tokenizer, [word for word, pieces in zip(words, cut) if pieces is None])
        for pieces in cut:
            yield next(others) if pieces is None else b"".join(map(self.pieces.__getitem__, pieces))

    def _learn(self, words: list[str]) -> None:
        ids, lengths = [self.ids], []
        for start in range(0, len(words), 20_000):
            part = list(self._word_ids(words[start:start + 20_000]))
            lengths += map(len, part)
            ids.append(np.frombuffer(b"".join(part), np.uint32))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths, dtype=np.int64) // 4])

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The remembered number of each distinct word."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget_all_but([w for w in words if w in self.known])
        if new:
            self._learn(new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text ended by ``end_id``, and the offsets of the texts.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts, "")
        # Spaces and line feeds alone separate words here: every tokenizer takes them for white space.
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        offsets = np.asarray(parts.offsets).astype(np.int64)
        encoded = parts.flatten().dictionary_encode()
        number = self._numbers(encoded.dictionary.to_pylist())[np.asarray(encoded.indices)]
        length = self.starts[number + 1] - self.starts[number]
        # Where each word's ids go: behind all ids before it and one end id per finished text.
        words_each = np.diff(offsets)
        text = np.repeat(np.arange(len(words_each)), words_each)
        ends = np.concatenate([[0], np.cumsum(length)])
        text_ends = ends[offsets[1:] - offsets[0]] + np.arange(1, len(words_each) + 1)
        out = np.full(int(text_ends[-1]) if len(text_ends) else 0, end_id, np.uint32)
        place = np.repeat(ends[:-1] + text, length)
        source = np.repeat(self.starts[number], length)
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], length)
        out[place + within] = self.ids[source + within]
        return out, np.concatenate([[0], text_ends])


_LOADED: dict[int, WordTokenizer] = {}


def worker_tokenizer(definition: bytes) -> WordTokenizer:
    """One tokenizer per Python worker, kept with its remembered words between tasks."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordTokenizer(definition)
    return _LOADED[key]
