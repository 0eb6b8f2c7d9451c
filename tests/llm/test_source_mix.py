"""Source mixes: targets against a plain version of the sharing rule, and what the mix takes against the targets."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tideload.llm.source_mix import balanced_rates, document_mix, mix_copies, mixed, source_targets


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share by weight; whoever is above the limit stops there and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        above = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        for s in above:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in above)
        open_ -= set(above)
    return target


def test_targets(spark):
    for seed in range(6):
        chance = random.Random(seed)
        sizes = {s: int(chance.lognormvariate(6, 2)) for s in ["b", "a", None, "é", "z9", "z10", ""][: seed + 2]}
        table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size long")
        found = {r.source: r.target for r in source_targets(table).collect()}
        want = shared_out(sizes)
        assert found.keys() == want.keys() and all(math.isclose(found[s], want[s], rel_tol=1e-9) for s in want)


def test_rates_meet_targets_and_have_the_form_of_least_entropy(spark):
    chance = random.Random(3)
    sizes = Counter((s, int(chance.lognormvariate(5, 1.5)) + 1) for s in "abc" for _ in range(400))
    lengths = spark.createDataFrame([(s, size, n) for (s, size), n in sizes.items()], "source string, size long, n long")
    total = defaultdict(int)
    for (s, size), n in sizes.items():
        total[s] += size * n
    wanted = {"a": 0.3, "b": 1.7, "c": 2.0}
    targets = spark.createDataFrame([(s, total[s], wanted[s] * total[s]) for s in total], "source string, source_size long, target double")
    rates = balanced_rates(lengths, targets).collect()
    for s in total:
        own = [r for r in rates if r.source == s]
        assert math.isclose(sum(r.n * r.size * r.rate for r in own), wanted[s] * total[s], rel_tol=1e-8)
        mean = total[s] / sum(r.n for r in own)
        multipliers = [math.log(r.rate) / (2 * r.size / (r.size + mean)) for r in own if r.rate < 2]
        assert not multipliers or max(multipliers) - min(multipliers) < 1e-9 * max(map(abs, multipliers)) + 1e-9


def check_mix(rows):
    taken, wanted, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and (not r.size or r.taken % r.size == 0)
        taken[r.source] += r.taken
        wanted[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    return taken, wanted, largest


def test_copies_come_near_the_targets(spark):
    chance = random.Random(4)
    # A source with most rows, one size that fills half of it, a null source, documents without words, and repeated rows.
    rows = [(i, "hot" if i % 3 else chance.choice(["a", None, "b"]), chance.choice([40, int(chance.lognormvariate(4, 1)), 0])) for i in range(3000)]
    rows += [(None, "a", 7), (None, None, None), (5, "hot", 40), (5, "hot", 40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").fillna({"size": 0}).repartition(6)
    result = mix_copies(docs).select("doc.*", "source_size", "target", (F.col("copies") * F.col("doc.size")).alias("taken"))
    found = result.collect()
    taken, wanted, _ = check_mix(found)
    sizes = defaultdict(int)
    for _, s, n in rows:
        sizes[s] += n or 0
    want = shared_out(sizes)
    assert len(found) == len(rows)
    assert all(math.isclose(wanted[s], want[s], rel_tol=1e-9) and abs(taken[s] - want[s]) <= 20 for s in want)
    key = lambda r: (str(r.doc_id), r.size, r.taken)
    again = mix_copies(docs.repartition(3)).select("doc.*", "source_size", "target", (F.col("copies") * F.col("doc.size")).alias("taken"))
    assert sorted(map(key, again.collect())) == sorted(map(key, found))


def test_repeated_rows_of_the_mix_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "s", "a b c" if i % 2 else None, i) for i in range(20)], "doc_id long, source string, text string, size long")
    got = mixed(docs)
    assert got.columns == docs.columns
    words = sum(3 for r in got.collect() if r.text)
    assert words == 45
    assert mixed(docs.where("size < 0")).count() == 0
    assert {r.doc_id for r in mixed(docs.where("text is null")).collect()} == set(range(0, 20, 2))


def test_given_documents(spark, data_dir):
    rows = document_mix(spark, data_dir).join(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source"), "doc_id").collect()
    taken, wanted, _ = check_mix(rows)
    assert all(abs(taken[s] - wanted[s]) <= 0.01 * wanted[s] for s in wanted)
