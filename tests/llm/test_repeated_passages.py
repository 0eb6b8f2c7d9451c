"""What is removed equals a brute-force search for windows that an earlier document has."""

from __future__ import annotations

import re

from tideload.llm.repeated_passages import remove_repeats
from tideload.tables import read_table


def brute_force(rows):
    split = {(doc, text): [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w] for doc, text in rows}
    first = {}
    for (doc, _), w in split.items():
        for i in range(len(w) - 12):
            key = tuple(w[i : i + 13])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for (doc, text), w in split.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < doc for j in range(i, i + 13)}
        out[doc, text] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def check(docs):
    got = {(r["doc"]["doc_id"], r["kept"]): (r["n_words"], r["n_removed"]) for r in remove_repeats(docs).collect()}
    expected = brute_force([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    assert got == {(doc, x[2]): x[:2] for (doc, _), x in expected.items()}


def test_given_documents(spark, data_dir):
    check(read_table(spark, data_dir, "documents"))


def test_odd_rows(spark):
    w = [f"w{i}" for i in range(40)]  # made-up words
    rows = [(3, " ".join(w[:20])), (1, "\n\t".join(w[5:25])), (2, "x " + " ".join(w[5:18])), (2, "y " + " ".join(w[5:17])), (9, " ".join(["a"] * 50)),
            (8, "a " * 14), (5, None), (6, ""), (7, " "), (4, " ".join(w[:20])), (4, " ".join(w[:20])), (10, "é " * 13), (11, "ü" + " é" * 13)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, start int, _key int")
    check(docs.drop("start", "_key"))
    assert remove_repeats(docs.drop("_key")).count() == len(rows)
    assert remove_repeats(docs.limit(0)).count() == 0
    nothing = spark.createDataFrame([(None, rows[0][1]), (3, rows[0][1])], "doc_id long, text string")
    assert {r["doc"]["doc_id"]: r["n_removed"] for r in remove_repeats(nothing).collect()} == {None: 20, 3: 0}


def test_different_ends_of_a_shared_passage_stay(spark):
    # Made-up texts: the hashes of their last windows have the lower 32 bits in common.
    shared = "all of this text may be shared freely by anyone who likes it document"
    check(spark.createDataFrame([(i, f"{shared} {i}") for i in (48152, 51851, 3570, 100959, 230957, 250382)], "doc_id long, text string"))
