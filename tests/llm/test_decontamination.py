"""Contamination equals a brute-force search of every window in every document."""

from __future__ import annotations

import random
import re
import time

from tideload.llm.decontamination import contamination, find_matches, build_index, item_terms, remove_contaminated
from tideload.llm.storage import with_key
from tideload.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def brute_force(docs, items):
    wanted = {}
    for item, text in items:
        w = split(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            wanted.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for size in {len(k) for k in wanted}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found |= wanted[tuple(w[i : i + size])]
        out[doc] = (len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


def check(spark, docs, items):
    frame = with_key(docs)
    found = frame.select("doc_id", "_key").join(contamination(frame, items), "_key").collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found}
    assert got == brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    return got


def test_given_tables(spark, data_dir):
    got = check(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    assert any(x[3] for x in got.values())


def test_odd_rows(spark):
    run = " ".join(f"w{i}" for i in range(30))  # made-up words
    docs = spark.createDataFrame([(1, run, "a"), (2, None, "a"), (3, "", "a"), (4, "the THE the, the the", "a"), (None, "x " + run[:60], "a"),
                                  (5, "é1é; w3 w4 " * 9, "a"), (6, "w3 w4", "a"), (6, "w3 w4", "a")], "doc_id long, text string, _key string")
    items = spark.createDataFrame([(1, run), (2, "the the"), (3, None), (4, "!"), (5, "W3-w4"), (5, "the the the")], "item_id long, text string")
    check(spark, docs, items)
    left = remove_contaminated(docs, items)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {2, 3}
    assert remove_contaminated(docs, items.limit(0)).count() == docs.count()
    assert remove_contaminated(docs.limit(0), items).count() == 0


def test_proximity_finds_the_same_words_in_another_order(spark):
    words = [f"w{i}" for i in range(13)]
    docs = with_key(spark.createDataFrame([(1, " ".join(reversed(words)))], "doc_id long, text string"))
    items = item_terms(spark.createDataFrame([(9, " ".join(words))], "item_id long, text string"))
    match = find_matches(build_index(docs, items), items).first()
    assert (match["item_id"], match["kind"], match["start"], match["end"]) == ("9", "proximity", 0, 13)


def test_very_long_text_of_benchmark_words(spark):
    """Time grows with the length of a text, not with its square, where every word is one of the benchmark's."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(2000)]  # made-up words
    items = [(i, " ".join(draw.choices(vocabulary, k=60))) for i in range(100)]
    words = draw.choices(vocabulary, k=200_000)
    words[150_000:150_060] = items[7][1].split()
    words[170_000:170_013] = items[8][1].split()[20:33]
    docs = with_key(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"))
    start = time.time()
    found = contamination(docs, spark.createDataFrame(items, "item_id long, text string")).first()
    assert time.time() - start < 60
    assert (found["n_words"], found["n_hit"], found["items"], found["contaminated"]) == (200_000, 73, ["7", "8"], False)


def test_a_task_runs_one_python_step_at_a_time(spark):
    docs = with_key(spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(30)))], "doc_id long, text string"))  # made-up words
    items = item_terms(docs.select(docs.doc_id.alias("item_id"), "text"))
    plan = find_matches(build_index(docs, items), items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
