"""Every text survives, draws repeat, and segmentations come out as often as their weights say."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import numpy as np
import pyarrow as pa

from tideload.llm.sentencepiece_sampling import MODEL, Trie, decode, document_pieces, encode, sample_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_given_documents_survive(spark, data_dir):
    assert document_pieces(spark, data_dir).where("not lossless").isEmpty()


def test_odd_texts_survive_and_draws_repeat(spark):
    texts = ["", None, " ", "  a\n\n b", "▁x ▁", "\x00\t<s>", "日本語 " * 9, "a" * 1000, "é" * 99, "same text", "same text"]
    docs = spark.createDataFrame([(i % 10, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    rows = decode(encode(docs, PATH), PATH).collect()
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert [r["pieces"] for r in encode(docs.repartition(3), PATH).sort("doc_id").collect()] == [r["pieces"] for r in encode(docs, PATH).sort("doc_id").collect()]
    assert encode(docs.limit(0), PATH).count() == 0


def test_frequencies_follow_the_lattice():
    pieces, weights = [b"a", b"b", b"ab", b"ba", b"aba"], np.array([0.3, 0.2, 0.2, 0.1, 0.05])
    part = pa.RecordBatch.from_pydict({"text": ["abab"] * 20000, "_key": list(range(20000))})
    ids, before = sample_pieces(part, Trie(pieces, weights), 1)
    seen = Counter(tuple(ids[i:j]) for i, j in zip(before, before[1:]))
    paths = {p: np.prod(weights[list(p)]) for n in range(1, 5) for p in itertools.product(range(5), repeat=n) if b"".join(pieces[i] for i in p) == b"abab"}
    assert set(seen) == set(paths)
    for path, weight in paths.items():
        assert abs(seen[path] / 20000 - weight / sum(paths.values())) < 0.02


def test_long_units_and_runs_of_spaces_use_all_pieces():
    pieces = [bytes([b]) for b in range(256)] + ["語".encode(), b"  ", b"aa"]
    trie = Trie(pieces, np.array([1e-7] * 256 + [0.1] * 3))
    part = pa.RecordBatch.from_pydict({"text": ["語" * 500, "x    y", "a" * 3001], "_key": [1, 2, 3]})
    ids, before = sample_pieces(part, trie, 1)
    chinese, spaces, letters = (ids[i:j].tolist() for i, j in zip(before, before[1:]))
    assert chinese == [256] * 500 and spaces == [ord("x"), 257, 257, ord("y")]
    assert letters.count(258) == 1500 and letters.count(ord("a")) == 1
