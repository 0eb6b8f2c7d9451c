"""Components equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tideload.llm import components
from tideload.llm.jaccard_join import _least_difference, _pairs_apart, _parities, document_components, keep_one_of_each
from tideload.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if x]
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    by_shingle = {}
    for doc, s in sets.items():
        for shingle in s:
            by_shingle.setdefault(shingle, []).append(doc)
    for a, b in {(a, b) for docs in by_shingle.values() for a in docs for b in docs if a < b}:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {doc: (len(s), find(doc)) for doc, s in sets.items()}


def test_given_documents(spark, data_dir):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in document_components(spark, data_dir).collect()}
    assert got == brute_force([(r["doc_id"], r["text"]) for r in read_table(spark, data_dir, "documents").select("doc_id", "text").collect()])


def test_a_family_that_drifts_apart_stays_linked(spark, tmp_path):
    chance = random.Random(7)
    text, rows = [f"w{i}" for i in range(60)], []  # made-up words
    for doc in range(60):
        rows.append((doc, " ".join(text)))
        text[chance.randrange(60)] = f"x{doc}"
    rows += [(100, None), (101, ""), (102, " \n"), (103, "One two"), (104, "one\ttwo"), (105, "one two three"), (106, rows[3][1].upper())]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in document_components(spark, str(tmp_path)).collect()}
    assert got == brute_force(rows)


def test_two_of_a_group_are_linked_when_its_first_is_like_neither(spark, tmp_path):
    rows = []  # made-up words
    for k in range(0, 900, 3):
        w = [f"w{k}-{i}" for i in range(10)]
        rows += [(k, " ".join([*w[:9], "y", "z"])), (k + 1, " ".join([*w, "u"])), (k + 2, " ".join([*w, "v"]))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in document_components(spark, str(tmp_path)).collect()}
    assert got == brute_force(rows)


def test_one_row_of_each_component_stays(spark):
    same = "a b c d e f g"
    rows = [(2, same, 1), (1, same, 1), (1, same, 1), (None, same, 1), (5, None, 1), (6, None, 1), (7, "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [1, 5, 6, 7]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_texts_that_quote_one_passage_are_no_candidates(spark):
    # Of 44 shingles each, the last 36 are the passage's: too few for 75 %.  With 41 they are enough.
    quotes = spark.range(50).selectExpr("1L token", "id set_id", "44L n", "8 position", "true early", "id root")
    assert _pairs_apart(quotes).count() == 0
    assert _pairs_apart(quotes.withColumn("position", F.lit(3))).count() == 50 * 49 // 2


def test_components_are_the_same_when_many_tasks_join_the_links(spark, tmp_path, monkeypatch):
    chance = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(chance.randrange(1000, 1400), chance.randrange(1000, 1400)) for _ in range(150)]
    spark.createDataFrame(links, "a long, b long").repartition(8).write.parquet(str(tmp_path / "links"))
    table = spark.read.parquet(str(tmp_path / "links"))
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert dict(map(tuple, components.components(table).collect())) == root
    monkeypatch.setattr(components, "TASK_LINKS", 30)
    assert dict(map(tuple, components.components(table).collect())) == root


def test_bitmaps_never_tell_more_difference_than_there_is(spark):
    chance = np.random.default_rng(1)
    pool, sizes = chance.integers(0, 2**63, 3000, dtype=np.uint64), [0, 1, 31, 33, 60, 64, 65, 120, 900, 1100, 2100]
    sets = [chance.permutation(pool[: n + n // 9])[:n] for n in sizes]
    before = np.concatenate(([0], np.cumsum(sizes)))
    bits = _parities(np.concatenate(sets), before).to_pylist()
    pairs = [(bits[i], bits[j], len(set(sets[i]) ^ set(sets[j]))) for i in range(len(sets)) for j in range(len(sets)) if 4 * sizes[i] >= 3 * sizes[j] and 4 * sizes[j] >= 3 * sizes[i]]
    rows = spark.createDataFrame(pairs, "a array<long>, b array<long>, differ long").withColumn("least", _least_difference("a", "b")).collect()
    assert all(r["least"] is not None and r["least"] <= r["differ"] for r in rows) and any(r["least"] > 100 for r in rows)
