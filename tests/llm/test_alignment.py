"""Alignments equal those of whole texts encoded at once and compared token by token."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimflow.llm.alignment import BLOCK_BYTES, Block, TokenPair, _byte_level_letters, aligned_tokens
from claimflow.llm.tokens import tokenizer_bytes

ODD_TEXTS = [None, "", " ", "   ", "a", "a ", " a", "a  b", "a \n b", "x\n  y", "x \x1c! z", "tab\tand\r\nline  \n",
             "it's 12ab½ﬁ é漢字🙂 end", "own▁mark", "<|endoftext|> and <s> as text", "a  b 　c", "no!! ##  ??",
             "antidisestablishmentarianism unbelievably", "z" * 3000, "the same words and the same words "]


@pytest.fixture(scope="module")
def definitions():
    folder = os.environ["TOKENIZER_DIR"]
    return [tokenizer_bytes(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(docs: list[tuple], definitions) -> list[tuple]:
    a, b = Tokenizer.from_buffer(definitions[0]), SentencePieceProcessor(model_proto=definitions[1])
    a.encode_special_tokens = True
    found, links, groups = {}, defaultdict(list), {}
    for n, (_, text) in enumerate(docs):
        found[n] = ([], [])
        if not text:
            continue
        whole = (" " + text).encode()
        mine = a.encode(" " + text, add_special_tokens=False)
        # A's bytes follow from its offsets only for whole characters, so each id is decoded on its own.
        letters = _byte_level_letters()
        a_bytes = [bytes(letters[c] for c in token) for token in mine.tokens]
        ids = b.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode()
                   for k, p in zip(ids, map(b.id_to_piece, ids))]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            continue
        found[n] = (mine.ids, ids)
        spans = []
        for tokens in (a_bytes, b_bytes):
            at, own = 0, []
            for token in tokens:
                own.append((at, at + len(token)))
                at += len(token)
            spans.append(own)
        links[n] = [(mine.ids[i], ids[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1])
                    if s < f and t < e]
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        start, text_groups = 0, []
        for end in ends:
            text_groups.append("|".join(",".join(str(k) for k, (s, e) in zip(own_ids, own) if start <= s and e <= end)
                                        for own_ids, own in zip(found[n], spans)))
            start = end
        groups[n] = text_groups
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best: dict[int, int] = {}
    for (_, other), count in counts.items():
        best[other] = max(best.get(other, 0), count)
    return [(doc_id, len(found[n][0]), len(found[n][1]), len(groups.get(n, [])), len(links[n]),
             sum(counts[p] == best[p[1]] for p in links[n]), sum(counts[p] for p in links[n]),
             hashlib.sha256(";".join(groups[n]).encode()).hexdigest() if n in groups else "")
            for n, (doc_id, _) in enumerate(docs)]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 500])
def test_equals_whole_texts(spark, definitions, block_bytes):
    rng = random.Random(5)
    pieces = ["the", "tion", "er", " ", "\n", "  ", "É", "12", "!", "'s", "antid", "qu"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(80))) for _ in range(150)] + ["repeated row"] * 2
    docs = [(k, text) for k, text in enumerate(texts)] + [(None, "a null id"), (3, "a second text of one id")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, parts string").repartition(3)
    got = aligned_tokens(rows, *definitions, block_bytes).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_plain(docs, definitions), key=repr)


def test_empty_table(spark, definitions):
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *definitions).collect() == []


def test_long_texts_are_cut_without_effect(definitions):
    tokenizers = TokenPair(*definitions)
    text = "the same words,  and\n more of them \n  again " * 30
    assert Block(tokenizers, stretch=25).align([text, None, text]) == Block(tokenizers).align([text, None, text])
