"""Held-out accuracy, and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tideload.llm.language_id import _characters, _grams, document_languages, fit, predict
from tideload.tables import read_table


def test_held_out_documents_are_recognised(spark, data_dir):
    found = document_languages(spark, data_dir).join(read_table(spark, data_dir, "documents").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] <= right[2] <= 1


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog " * 3, "en"), (2, "der Hund und die Katze " * 3, "de"), (3, None, "en"), (4, "12 !?", "de"), (5, "", None), (5, "und der", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = predict(docs, fit(docs)).collect()
    assert sorted((r["doc_id"], r["lang_pred"] == "und") for r in got) == [(1, False), (2, False), (3, True), (4, True), (5, False), (5, True)]
    assert {r["lang_pred"] for r in predict(docs, fit(docs.limit(0))).collect()} == {"und"}


def test_letters_and_grams_are_characters(spark):
    docs = spark.createDataFrame([("the cat and the dog " * 3, "en"), ("кот и собака " * 3, "ru")], "text string, lang string")
    odd = spark.createDataFrame([("12–15 €",), ("😀 …",), ("Собака",)], "text string")
    assert [r["lang_pred"] for r in predict(odd.coalesce(1).select("text", F.lit(1).alias("x")), fit(docs)).collect()] == ["und", "und", "ru"]
    batch = pa.RecordBatch.from_pydict({"text": ["猫和狗", "é😀", None, "Ж"]})
    assert _characters(batch.column("text"))[0].tolist() == [ord(c) for c in "猫和狗é😀Ж"]
    assert np.bincount(_grams(batch)[1], minlength=4).tolist() == [3, 1, 0, 0]
