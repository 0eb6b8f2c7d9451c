"""Held-out accuracy, misspellings and odd texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tideload.llm.language_id import held_out
from tideload.llm.toxicity import fit, predict
from tideload.tables import read_table


def test_held_out_documents_and_odd_texts(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out()))
    found = predict(docs.where(held_out()).select("doc_id", "text"), model).join(labels, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    print(counts)
    assert counts[1, 1] > 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]
    # Made-up texts; the second is misspelt.
    rows = [(1, "the of and you are a worthless idiot in the"), (2, "and you worthles idiott the"), (3, None), (4, ""), (5, "the of and in"), (5, "the of and in")]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    assert sorted((r["doc_id"], r["predicted"]) for r in predict(odd, model).collect()) == [(1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (5, 0)]
    assert predict(odd, fit(docs.limit(0), labels)).where("predicted = 1").isEmpty()


def test_toxic_texts_are_found_in_every_language(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held = docs.where(held_out())
    found = predict(held.select("doc_id", "text"), fit(docs, labels.where(~held_out()))).join(labels.where("toxic = 1"), "doc_id").join(held.select("doc_id", "lang"), "doc_id")
    recall = {r["lang"]: r["recall"] for r in found.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert len(recall) == 4 and min(recall.values()) > 0.75
