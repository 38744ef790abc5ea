"""Find secrets in texts by fixed patterns and a linear-chain conditional random field.

The patterns catch assignments, access key ids and long hexadecimal strings.
The random field is trained on what they catch in a bounded sample of the
corpus.  It tags every word as the beginning, inside or outside of a secret
from the word's shape, its neighbours and features of the whole file, and so
finds values that look and stand like secrets without matching a pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import in_sample
from claimflow.llm.words import Words, slices, split_words

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "tagged")
TRAINING_DOCUMENTS = 8_000
# Training windows taken from one document, so that a long one does not outweigh the others.
WINDOWS_PER_DOCUMENT = 40

_ASSIGN = re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PUNCTUATION = "\"'`.,;:!?()[]{}<>"

# Words that name a credential, in a word itself or beside it.
KEYWORDS = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "key", "auth", "bearer",
            "authorization", "credential", "credentials", "login", "private", "access", "client_secret"]
_SHAPES, _SIZES = 1024, 16
_FEATURES = _SHAPES + 2 * _SIZES + len(KEYWORDS) + 1
_FILE_FEATURES = 16
_REACH = 6
OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match, in code points, ordered by start and kind."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    spans += [(m.start(), kind, m.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX))
              for m in pattern.finditer(text)]
    return sorted(spans)


def _may_match(texts: pa.Array) -> np.ndarray:
    """Texts in which a pattern occurs: a quick test of a whole batch."""
    tests = [(ASSIGNMENT, True), ("AKIA[A-Z0-9]{12}", False), ("[0-9a-f]{32}", False)]
    return np.logical_or.reduce([np.asarray(pc.match_substring_regex(texts, pattern, ignore_case=fold))
                                 for pattern, fold in tests])


def word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four feature numbers per distinct word, and whether it holds more than letters and punctuation.

    They are its shape (runs of digits, capitals and small letters, mixed runs
    as one), its length, its number of runs, and the credential word it starts with.
    """
    odd = np.asarray(pc.match_substring_regex(vocabulary, r"[^\p{L}\p{M}.,;:!?'\"()-]"))
    inner = pc.utf8_trim(vocabulary, _PUNCTUATION)
    shape, runs = np.zeros(len(vocabulary), np.int64), np.zeros(len(vocabulary), np.int64)
    if odd.any():
        shapes = inner.filter(pa.array(odd))
        for pattern, sign in (("[0-9]+", "9"), (r"\p{Lu}+", "A"), (r"\p{Ll}+", "a")):
            shapes = pc.replace_substring_regex(shapes, pattern, sign)
        runs[odd] = np.minimum(np.asarray(pc.utf8_length(shapes)), _SIZES - 1)
        encoded = pc.replace_substring_regex(shapes, "[Aa9]{4,}", "X").dictionary_encode()
        numbers = [1 + xxhash.xxh64_intdigest(s) % (_SHAPES - 1) for s in encoded.dictionary.to_pylist()]
        shape[odd] = np.array(numbers, np.int64)[np.asarray(encoded.indices)]
    length = np.minimum(np.asarray(pc.utf8_length(inner)) // 4, _SIZES - 1)
    name = pc.ascii_lower(pc.replace_substring_regex(inner, "^([A-Za-z_]*).*$", r"\1"))
    keyword = np.asarray(pc.fill_null(pc.index_in(name, pa.array(KEYWORDS)), -1)) + 1
    return np.stack([shape, _SHAPES + length, _SHAPES + _SIZES + runs, _SHAPES + 2 * _SIZES + keyword], axis=1), odd


def _file_features(words: Words, odd: np.ndarray) -> np.ndarray:
    """Two feature numbers per text: its length, and the share of its words that are odd."""
    count = np.diff(words.offsets)
    seen = np.concatenate([[0], np.cumsum(odd[words.codes])])
    share = (seen[words.offsets[1:]] - seen[words.offsets[:-1]]) / np.maximum(count, 1)
    return np.stack([np.minimum(np.log2(count + 1).astype(np.int64) // 2, 7),
                     8 + np.minimum((share * 50).astype(np.int64), 7)], axis=1)


@dataclass(frozen=True)
class Tagger:
    """Weights of the random field; labels are the last axis throughout.

    ``words`` has a table each for a word's own features, those of the word
    before it and those of the word after it.
    """

    words: np.ndarray
    file: np.ndarray
    steps: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """The score of each label for each word of a batch, without transitions."""
        features, odd = word_features(words.vocabulary)
        own, left, right = (table[features].sum(axis=1) for table in self.words)
        total = own[words.codes]
        starts, ends = np.zeros(len(total) + 1, bool), np.zeros(len(total) + 1, bool)
        starts[words.offsets[:-1]] = True
        ends[words.offsets[1:]] = True
        total[1:] += np.where(starts[1:-1, None], 0, left[words.codes[:-1]])
        total[:-1] += np.where(ends[1:-1, None], 0, right[words.codes[1:]])
        file = self.file[_file_features(words, odd)].sum(axis=1)
        return total + np.repeat(file, np.diff(words.offsets), axis=0)

    def best_labels(self, scores: np.ndarray) -> np.ndarray:
        """The most likely label sequence of one text (Viterbi)."""
        back = np.zeros(scores.shape, np.int8)
        best = scores[0]
        for k in range(1, len(scores)):
            reached = best[:, None] + self.steps
            back[k] = reached.argmax(axis=0)
            best = reached.max(axis=0) + scores[k]
        labels = np.zeros(len(scores), np.int8)
        labels[-1] = best.argmax()
        for k in range(len(scores) - 1, 0, -1):
            labels[k - 1] = back[k, labels[k]]
        return labels

    def surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Words that no transition could make part of a secret.

        There the best sequence is known to be outside, so it falls into
        independent stretches between such words.
        """
        before = (self.steps - self.steps[:, :1]).max(axis=0)
        after = (self.steps - self.steps[:1]).max(axis=1)
        gain = np.maximum(before, 0) + np.maximum(after, 0)
        return scores[:, OUTSIDE] > (scores + gain)[:, 1:].max(axis=1)

    def tag(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Labels of every word of a batch."""
        labels = np.zeros(len(scores), np.int8)
        open_words = np.flatnonzero(~self.surely_outside(scores))
        if not len(open_words):
            return labels
        text = np.searchsorted(offsets, open_words, "right")
        cuts = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(text) > 0)) + 1
        for stretch in np.split(open_words, cuts):
            first, last = stretch[0], stretch[-1] + 1
            document = np.searchsorted(offsets, first, "right")
            low, high = max(first - 1, offsets[document - 1]), min(last + 1, offsets[document])
            held = scores[low:high].copy()
            if low < first:
                held[0, 1:] = -np.inf
            if high > last:
                held[-1, 1:] = -np.inf
            labels[first:last] = self.best_labels(held)[first - low:last - low]
        return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _gradient(word: np.ndarray, file: np.ndarray, steps: np.ndarray, windows: np.ndarray, labels: np.ndarray,
              files: np.ndarray) -> np.ndarray:
    """Gradient of the mean log-likelihood of labelled windows, by the forward-backward recursions."""
    count, length = labels.shape
    roles = np.stack([windows[:, 1:-1], windows[:, :-2], windows[:, 2:]], axis=2)
    roles = np.where(roles < 0, _FEATURES, roles) + np.arange(3)[None, None, :, None] * (_FEATURES + 1)
    roles = roles.reshape(count, length, -1)
    real = labels >= 0
    gold = np.eye(3)[np.maximum(labels, 0)] * real[..., None]
    both = real[:, 1:] & real[:, :-1]
    scores = (word[roles].sum(axis=2) + file[files].sum(axis=1)[:, None]) * real[..., None]
    moves = np.where(both[..., None, None], steps, 0.0)
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for k in range(1, length):
        forward[:, k] = _log_sum(forward[:, k - 1, :, None] + moves[:, k - 1], 1) + scores[:, k]
    for k in range(length - 1, 0, -1):
        backward[:, k - 1] = _log_sum(moves[:, k - 1] + (scores[:, k] + backward[:, k])[:, None], 2)
    total = _log_sum(forward[:, -1], 1)
    error = gold - np.exp(forward + backward - total[:, None, None]) * real[..., None]
    pairs = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None]
                   - total[:, None, None, None]) * both[..., None, None]
    per_feature = np.repeat(error.reshape(-1, 3), roles.shape[2], axis=0)
    per_file = np.repeat(error.sum(axis=1), files.shape[1], axis=0)
    return np.concatenate([
        np.stack([np.bincount(roles.ravel(), per_feature[:, y], len(word)) for y in range(3)], axis=1).ravel(),
        np.stack([np.bincount(files.ravel(), per_file[:, y], len(file)) for y in range(3)], axis=1).ravel(),
        (np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:]) - pairs.sum(axis=(0, 1))).ravel()]) / count


def fit_tagger(windows: np.ndarray, labels: np.ndarray, files: np.ndarray, rounds: int = 150,
               windows_per_round: int = 2048, rate: float = 0.5, decay: float = 1e-6) -> Tagger:
    """Maximise the likelihood of labelled word windows by gradient steps with per-weight rates.

    Each round takes a seeded random choice of windows.

    ``windows`` holds the features of each window's words and one neighbour
    on either side (-1 beyond the text); ``labels`` -1 marks places beyond it.
    """
    sizes = np.cumsum([3 * (_FEATURES + 1) * 3, _FILE_FEATURES * 3, 9])
    weights, squares = np.zeros(sizes[-1]), np.full(sizes[-1], 1e-8)
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        chosen = rng.permutation(len(labels))[:windows_per_round]
        word, file, steps = np.split(weights, sizes[:-1])
        gradient = _gradient(word.reshape(-1, 3), file.reshape(-1, 3), steps.reshape(3, 3),
                             windows[chosen], labels[chosen], files[chosen]) - decay * weights
        squares += gradient ** 2
        weights += rate * gradient / np.sqrt(squares)
    word, file, steps = np.split(weights, sizes[:-1])
    return Tagger(word.reshape(3, _FEATURES + 1, 3), file.reshape(-1, 3), steps.reshape(3, 3))


def _training_windows(part: pa.RecordBatch) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Windows around the odd words and pattern matches of a batch, labelled by the patterns."""
    texts = pc.fill_null(part.column("text"), "")
    words = split_words(texts, lower=False)
    features, odd = word_features(words.vocabulary)
    files, may_match = _file_features(words, odd), _may_match(texts)
    for k, text in enumerate(texts):
        codes = words.codes[words.offsets[k]:words.offsets[k + 1]]
        labels = np.zeros(len(codes), np.int64)
        if may_match[k]:
            places = np.array([m.span() for m in _WORD.finditer(text.as_py())]).reshape(-1, 2)
            for start, _, end in pattern_spans(text.as_py()):
                inside = np.flatnonzero((places[:, 1] > start) & (places[:, 0] < end))
                labels[inside] = np.where(labels[inside] > 0, labels[inside], INSIDE)
                labels[inside[0]] = BEGIN if labels[inside[0] - 1] == 0 or not inside[0] else labels[inside[0]]
        centres = np.flatnonzero(odd[codes] | (labels > 0))
        if len(centres) > WINDOWS_PER_DOCUMENT:
            centres = centres[:: -(-len(centres) // WINDOWS_PER_DOCUMENT)]
        padded = np.pad(features[codes], ((_REACH + 1, _REACH + 1), (0, 0)), constant_values=-1)
        marked = np.pad(labels, _REACH, constant_values=-1)
        for c in centres:
            yield (padded[c:c + 2 * _REACH + 3].astype(np.int16).tobytes(),
                   marked[c:c + 2 * _REACH + 1].astype(np.int8).tobytes(), files[k].astype(np.int8).tobytes())


def train_tagger(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Tagger | None:
    """Fit the random field on about ``training_documents`` documents, chosen by a hash of their id.

    Only fixed-size windows of feature numbers reach the driver, at most
    ``WINDOWS_PER_DOCUMENT`` per document.  None if the sample has no odd word.
    """
    share = min(1.0, training_documents / max(1, docs.count()))
    sample = docs.where(in_sample("doc_id", share)).select("text")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = list(zip(*_training_windows(part))) or [()] * 3
            yield pa.record_batch([pa.array(list(c), pa.binary()) for c in rows], names=["words", "labels", "file"])

    rows = sample.mapInArrow(windows, "words binary, labels binary, file binary").toArrow()
    if not rows.num_rows:
        return None
    rows = rows.sort_by([("words", "ascending"), ("labels", "ascending"), ("file", "ascending")])
    joined = {name: b"".join(rows[name].to_pylist()) for name in rows.column_names}
    return fit_tagger(np.frombuffer(joined["words"], np.int16).reshape(-1, 2 * _REACH + 3, 4).astype(np.int64),
                      np.frombuffer(joined["labels"], np.int8).reshape(-1, 2 * _REACH + 1).astype(np.int64),
                      np.frombuffer(joined["file"], np.int8).reshape(-1, 2).astype(np.int64))


def _tagged_spans(text: str, labels: np.ndarray, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Character spans of tagged words, without surrounding punctuation and what a pattern has found."""
    places = [m.span() for m in _WORD.finditer(text)]
    runs: list[list[int]] = []
    for k in np.flatnonzero(labels):
        if labels[k] == INSIDE and runs and runs[-1][1] == k - 1:
            runs[-1][1] = int(k)
        else:
            runs.append([int(k), int(k)])
    found = []
    for first, last in runs:
        start, end = places[first][0], places[last][1]
        piece = text[start:end]
        start += len(piece) - len(piece.lstrip(_PUNCTUATION))
        end = start + len(piece.strip(_PUNCTUATION))
        if start < end and all(end <= s or e <= start for s, _, e in taken):
            found.append((start, 3, end))
    return found


def _batch_spans(texts: pa.Array, tagger: Tagger | None) -> list[list[tuple[int, int, int]]]:
    """All spans of each text of a batch, ordered by start and kind."""
    texts = pc.fill_null(texts, "")
    spans = [[] for _ in texts]
    for k in np.flatnonzero(_may_match(texts)):
        spans[k] = pattern_spans(texts[int(k)].as_py())
    if tagger is None:
        return spans
    words = split_words(texts, lower=False)
    labels = tagger.tag(tagger.scores(words), words.offsets) if len(words.codes) else np.zeros(0, np.int8)
    for k in np.unique(np.searchsorted(words.offsets, np.flatnonzero(labels), "right") - 1):
        own = labels[words.offsets[k]:words.offsets[k + 1]]
        spans[k] = sorted(spans[k] + _tagged_spans(texts[int(k)].as_py(), own, spans[k]))
    return spans


def secret_spans(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end) of the secrets in each text.

    Positions count code points, ``end`` is exclusive.  Matches of the
    patterns are always kept; the tagger adds spans that overlap none of them.
    A null or empty text has no spans; repeated rows are kept; further columns
    are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = [[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in own]
                    for own in _batch_spans(part.column("text"), tagger)]
            yield pa.record_batch([part.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, spans array<struct<start: long, kind: string, end: long>>")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, tagger: Tagger | None, marker: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``marker``; overlapping secrets become one marker."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            column = part.schema.get_field_index("text")
            texts = part.column(column).to_pylist()
            for k, spans in enumerate(_batch_spans(part.column(column), tagger)):
                pieces, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        pieces += [texts[k][at:start], marker]
                    at = max(at, end)
                if spans:
                    texts[k] = "".join(pieces) + texts[k][at:]
            columns = list(part.columns)
            columns[column] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names=part.schema.names)

    return docs.mapInArrow(redact, docs.schema)
