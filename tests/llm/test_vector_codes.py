"""Vector codes against a plain computation of the same steps in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tideload.llm.vector_codes import codebooks_text, compressed_embeddings, decode, encode, fit_codebooks, nearest, transform


def by_hand(rows, parts, entries, rounds):
    """{id: (code, error)} and the codebooks, one distance at a time."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p])) for p, part in enumerate(v)] for i, v in cut.items()}

    for _ in range(rounds):
        chosen = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                members = [cut[i][p] for i in cut if chosen[i][p][1] == k]
                if members:
                    books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (bytes(k for _, k in found), sum(d for d, _ in found)) for i, found in assign().items()}, books


def test_transform_keeps_distances_and_nearest_takes_the_first_of_equals():
    chance = np.random.default_rng(1)
    for width in (1, 3, 4, 6):
        a, b = chance.integers(-40, 40, (50, width)), chance.integers(-40, 40, (9, width))
        b[5] = b[2]
        padded = 1 << (width - 1).bit_length()
        distance = ((a[:, None] - b[None]) ** 2).sum(2)
        assert (((transform(a)[:, None] - transform(b)[None]) ** 2).sum(2) == padded * distance).all()
        entry, error = nearest(a, b)
        assert (entry == distance.argmin(1)).all() and (error == distance.min(1)).all()


@pytest.mark.parametrize("width", [8, 12])
def test_codes_match_a_plain_computation(spark, width):
    chance = random.Random(width)
    rows = [(i, [chance.choice([-0.5, 0.1, 0.25]) + chance.gauss(0, 0.1) for _ in range(width)]) for i in range(120)]
    rows += [(200, None), (201, [None] * width), (202, [float("nan")] * width), (203, [float("inf")] * width), (204, rows[3][1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, v array<double>, code string").repartition(5)
    books = fit_codebooks(table, "vec_id", "v", parts=4, entries=10)
    want, want_books = by_hand(rows, 4, 10, 2)
    assert books.tolist() == want_books
    found = encode(table, "v", books)
    assert {r["row"]["vec_id"]: (bytes(r["code"]), r["error"]) for r in found.collect()} == want
    assert found.first()["row"]["code"] == "x"  # a caller's column of that name stays
    for r in decode(found.select("row.vec_id", "code", "error"), "code", books).collect():
        whole = np.floor(256 * np.array(dict(rows)[r["row"]["vec_id"]]))
        assert ((whole - 256 * np.array(r["vector"])) ** 2).sum() == r["row"]["error"]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(2, [1.0, 2.0]), (1, [0.0, 0.5])], "vec_id long, v array<float>")
    books = fit_codebooks(few, "vec_id", "v", parts=2)
    assert {r["row"]["vec_id"]: (bytes(r["code"]), r["error"]) for r in encode(few, "v", books).collect()} == {1: (b"\0\0", 0), 2: (b"\1\1", 0)}
    none = few.where("vec_id > 5")
    assert encode(none, "v", fit_codebooks(none, "vec_id", "v")).count() == 0
    with pytest.raises(ValueError, match="multiple of 2"):
        fit_codebooks(spark.createDataFrame([(1, [1.0])], "vec_id long, v array<float>"), "vec_id", "v", parts=2)


def test_given_embeddings(spark, small_dir):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    want, books = by_hand([r[:2] for r in rows], 16, 64, 2)
    digest = hashlib.sha256(codebooks_text(np.array(books)).encode()).hexdigest()
    by_label = {}
    for i, _, label in rows:
        by_label[label] = by_label.get(label, 0) + (want[i][1] if i in want else 0)
    label_of = {i: label for i, _, label in rows}
    found = compressed_embeddings(spark, small_dir).collect()
    assert {tuple(r) for r in found} == {(i, code.hex(), error, by_label[label_of[i]], digest) for i, (code, error) in want.items()}
    assert len(found) == len(want)
