"""Packed matrices hold every id once; the packing equals a plain best-fit search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from claimflow.llm.matrices import best_fit_decreasing, read_matrices, write_token_matrices
from claimflow.llm.tokens import WordTokenizer, default_tokenizer, tokenizer_bytes


def test_best_fit_decreasing():
    rng = random.Random(9)
    for size in (1, 7, 64, 100):
        lengths = np.array([rng.randint(1, size) for _ in range(400)])
        rows, offsets = best_fit_decreasing(lengths, size)
        free: list[int] = []
        for length in sorted(lengths.tolist(), reverse=True):
            fitting = [f for f in free if f >= length]
            if fitting:
                free.remove(min(fitting))
                free.append(min(fitting) - length)
            else:
                free.append(size - length)
        assert rows.max() + 1 == len(free)
        taken = {(r, o + k) for r, o, n in zip(rows.tolist(), offsets.tolist(), lengths.tolist()) for k in range(n)}
        assert len(taken) == lengths.sum() and max(place for _, place in taken) < size


def test_files_give_back_every_document(spark):
    definition = tokenizer_bytes(default_tokenizer())
    rng = random.Random(3)
    texts = [None, "", "one", "long " * 900] + [" ".join(rng.choices(["red", "blue"], k=rng.randrange(90))) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, row int")
    segments = write_token_matrices(docs.repartition(3), definition, sequence_length=128, block_ids=2000).collect()
    files = {r["location"]: read_matrices(r["location"]) for r in segments}
    assert len(files) == 3
    ids, offsets = WordTokenizer(definition).encode(pa.array(texts), 1)
    rebuilt = {k: {} for k in range(len(texts))}
    ends = {location: set() for location in files}
    for r in segments:
        arrays = files[r["location"]]
        rebuilt[r["doc_id"]][r["start"]] = arrays["ids"][r["row"], r["offset"]:r["offset"] + r["length"]]
        ends[r["location"]].add((r["row"], r["offset"] + r["length"]))
        assert np.unpackbits(arrays["resets"][r["row"]])[r["offset"]:r["offset"] + r["length"]].tolist() == [1] + [0] * (r["length"] - 1)
    for k in range(len(texts)):
        whole = np.concatenate([rebuilt[k][s] for s in sorted(rebuilt[k])])
        assert whole.tolist() == ids[offsets[k]:offsets[k + 1]].tolist()
    for location, arrays in files.items():
        splits = arrays["row_segments"]
        assert {(row, int(e)) for row in range(len(splits) - 1)
                for e in arrays["segment_ends"][splits[row]:splits[row + 1]]} == ends[location]
    assert write_token_matrices(docs.limit(0), definition).collect() == []
