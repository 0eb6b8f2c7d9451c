"""Language identification from character n-grams.

Sparse multinomial logistic regression on TF-IDF weights of character 2- and
3-grams.  It is trained with follow-the-regularised-leader (FTRL-proximal) and
elastic-net penalties, then calibrated by one temperature.  Document
frequencies come from all training documents; the fit itself takes a bounded
sample of them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .logistic import softmax, train
from .textarrays import chunks, flat, mix

#: Hashed n-grams.
FEATURES = 1 << 15
#: Documents per language that the fit takes, about; more are left out by hash of the text.
SAMPLE = 1500
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """For each code point whether it is a letter, and a random value: that of its lower case, or of a space if it is in no word."""
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    lower = np.where((kinds == "L") | (kinds == "M"), np.arange(0x110000), 32)  # marks are vowels in many scripts
    for c in np.flatnonzero(kinds == "L"):
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    return kinds == "L", mix(lower.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts and the bounds between them."""
    data, bounds = flat(texts)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    codes = data[starts].astype(np.int32)
    padded = np.append(data, np.zeros(3, np.uint8))
    for least, most, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
        at = np.flatnonzero((data[starts] >= least) & (data[starts] < most))
        code = codes[at] - least
        for k in range(1, size):
            code = code << 6 | padded[starts[at] + k] & 0x3F
        codes[at] = np.minimum(code, 0x10FFFF)
    return codes, np.searchsorted(starts, bounds)


def _grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of letters (others count as one space) and the text of each."""
    data, bounds = _characters(batch.column("text"))
    values = _alphabet()[1][data]
    text = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(bounds))
    out, owners = [], []
    for n in (2, 3):
        value = np.zeros(max(0, len(data) - n + 1), np.uint64)
        for k in range(n):
            value = value * np.uint64(0x9E3779B97F4A7C15) + values[k : k + len(value)]
        inside = text[: len(value)] == text[n - 1 :][: len(value)]
        out.append((value[inside] >> np.uint64(49)).view(np.int64))
        owners.append(text[: len(value)][inside])
    return np.concatenate(out), np.concatenate(owners)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs, and the number of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                gram, text = _grams(part)
                seen = np.zeros((part.num_rows, FEATURES), bool) if part.num_rows <= 512 else None
                if seen is None:
                    keys = np.unique(text.astype(np.int64) * FEATURES + gram)
                    counts += np.bincount(keys % FEATURES, minlength=FEATURES)
                else:
                    seen[text, gram] = True
                    counts += seen.sum(0)
                n += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.concatenate(([n], counts)))], ["feature", "n"])

    sums = docs.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()  # FEATURES + 1 rows
    counts = sums.set_index("feature")["n"].reindex(range(-1, FEATURES), fill_value=0).to_numpy()
    return counts[1:], int(counts[0])


def _sample(docs: DataFrame, target: str) -> DataFrame:
    """Sparse counts of about SAMPLE documents per value of ``target``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                gram, text = _grams(part)
                keys, n = np.unique(text.astype(np.int64) * FEATURES + gram, return_counts=True)
                before = np.searchsorted(keys, np.arange(part.num_rows + 1) * FEATURES)
                lists = [pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(x.astype(np.int32))) for x in (keys % FEATURES, n)]
                yield pa.RecordBatch.from_arrays([part.column("target"), *lists], ["target", "feature", "n"])

    sizes = docs.groupBy(F.col(target).alias("target")).agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = docs.select(F.col(target).alias("target"), "text").join(F.broadcast(sizes), "target").where(place * F.col("size") < SAMPLE)
    return chosen.select("target", "text").mapInArrow(run, "target string, feature array<int>, n array<int>")


def fit(docs: DataFrame, target: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Classes, weights (feature x class, with IDF and temperature in them) and biases."""
    known = docs.where(F.col(target).isNotNull() & F.col("text").isNotNull())
    frequency, total = document_frequencies(known)
    idf = np.log((1 + total) / (1 + frequency)) + 0.05
    rows = _sample(known, target).toPandas()  # bounded by SAMPLE
    rows = rows[rows["feature"].map(len) > 0]
    classes = sorted(rows["target"].unique())
    if not classes:
        return [UNKNOWN], np.zeros((FEATURES, 1), np.float32), np.zeros(1, np.float32)
    y = np.searchsorted(classes, rows["target"])
    counts = [(np.array(f), np.array(n)) for f, n in zip(rows["feature"], rows["n"])]  # lists or arrays, by the session's settings
    x = [(f, n / n.sum() * idf[f] * 10) for f, n in counts]
    w, bias = train(x, y, len(classes), FEATURES)
    return classes, (w * idf[:, None] * 10).astype(np.float32), bias.astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """The other columns of ``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A null text, or one without letters, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, w, bias = shared.value
        names = np.array(classes, object)
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                gram, text = _grams(part)
                data, bounds = _characters(part.column("text"))
                letters = np.concatenate(([0], np.cumsum(_alphabet()[0][data])))[bounds]
                n = np.maximum(1, np.bincount(text, minlength=part.num_rows))
                scores = np.stack([np.bincount(text, w[gram, k], part.num_rows) / n for k in range(len(classes))], 1) + bias
                chance = softmax(scores)
                best = chance.argmax(1)
                some = np.diff(letters) > 0
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(np.where(some, names[best], UNKNOWN), pa.string()),
                                                  pa.array(np.where(some, chance.max(1), 0.0))], ["doc", "lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    wide = docs.select(F.struct(*others).alias("doc"), "text")
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in wide.schema["doc"].dataType)
    return wide.mapInArrow(run, f"doc struct<{fields}>, lang_pred string, score double").select("doc.*", "lang_pred", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()).select("text", "lang"))
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
