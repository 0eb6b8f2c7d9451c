"""Toxicity from bags of subwords.

A word is the mean of vectors for its character n-grams and for itself, a
stretch of text the mean of its words, and a linear softmax over that mean tells
toxic stretches from others.  Vectors and softmax are trained together, so a
misspelt insult that never occurred is still close to the insult it resembles.

Labels mark whole texts, though a few words among thousands make one toxic.  So
a text is taken to be free of toxicity if all its stretches are, and training
maximises the likelihood of the labels under that rule: it finds the stretches
by itself, in every language that the labels cover.  Only n-grams that set toxic
texts apart have vectors; all others stand for nothing in either direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .language_id import held_out
from .textarrays import ALPHANUMERIC, BYTE_VALUES, chunks, flat, owner, positions, running_hash, span_hash, words

#: Slots for the scores of hashed subwords.
SLOTS = 1 << 22
SIZES = (3, 4, 5, 6, 7)
DIMENSIONS = 4
#: Words of a stretch.
STRETCH = 8
#: Labelled texts per class that training takes, about.
SAMPLE = 2000
#: Texts whose subwords are counted at a time.
BLOCK = 256
#: A missed toxic text counts as much as this many false alarms.
MISS = 5
#: An n-gram is telling if its log odds of toxicity exceed 0 by this many standard errors.
CERTAIN = 2.8
#: Chance that a text is labelled toxic for something that its wording doesn't show.
UNSEEN = 0.1
STEPS, RATE, SHRINK = 100, 0.1, 1e-5

#: Log odds of toxicity of a stretch without telling words.
IDLE = -5.0


def _spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text with a space for every character that is in no word and around every text; starts and ends of words, and words before each text."""
    data, bounds = flat(texts)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.full(len(data) + len(bounds) + max(SIZES), 32, np.uint8)
    out[np.arange(len(data)) + text + 1] = np.where(ALPHANUMERIC[data], data, 32)
    bounds = bounds + np.arange(len(bounds))
    return out, *words(out[: bounds[-1] + 1], bounds, np.arange(256) != 32)


def _subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The slot of the n-gram that starts at each byte."""
    values, value = BYTE_VALUES[data], np.full(len(data) - size + 1, size, np.uint64)
    for k in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + values[k : k + len(value)]
    return (value >> np.uint64(42)).view(np.int64)


def _whole(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (span_hash(running_hash(BYTE_VALUES[data]), starts, ends) >> np.uint64(42)).view(np.int64)


def _counts(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Subwords of each word: its n-grams, with the spaces around it, and itself."""
    return 1 + sum(np.maximum(0, ends - starts + 3 - size) for size in SIZES)


def _word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray) -> np.ndarray:
    total = scores[_whole(data, starts, ends)].astype(np.float64)
    for size in SIZES:
        running = np.concatenate(([0], np.cumsum(scores[_subwords(data, size)], dtype=np.float64)))
        total += running[np.maximum(starts - 1, ends + 2 - size)] - running[starts - 1]
    return total / _counts(starts, ends)


def _stretches(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every stretch and the text it belongs to; a text's last stretch may be shorter."""
    text = owner(before)
    first = np.flatnonzero((np.arange(len(text)) - before[text]) % STRETCH == 0)
    return first, text[first]


def _sums(group: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each group."""
    return np.stack([np.bincount(group, column, size) for column in rows.T], 1)


def _labelled(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """About SAMPLE texts of each class, with the number of labelled texts that each stands for."""
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sizes = known.groupBy("toxic").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.join(F.broadcast(sizes), "toxic").where(place * F.col("size") < SAMPLE)
    weight = F.greatest(F.lit(1.0), F.col("size") / SAMPLE)
    return docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(chosen.select("doc_id", "toxic", weight.alias("weight"))), "doc_id").drop("doc_id").toPandas()


def _vocabulary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All different words, one after another with spaces around them; their starts and ends; the number of each text's words in turn; and words before each text."""
    spelled, before, known, sizes, spaced = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
    for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 20):
        data, starts, ends, own = _spaced(part.column("text"))
        spelled.append(span_hash(running_hash(BYTE_VALUES[data]), starts, ends))
        before.append(before[-1][-1] + own[1:])
        found, one = np.unique(spelled[-1], return_index=True)
        known.append(found)
        sizes.append(ends[one] - starts[one])
        spaced.append(data[positions(starts[one] - 1, sizes[-1] + 2)])
    size = np.concatenate(sizes)
    starts = np.cumsum(size + 2) - size - 1
    known, one = np.unique(np.concatenate(known), return_index=True)
    data = np.concatenate([*spaced, np.full(max(SIZES), 32, np.uint8)])
    return data, starts[one], starts[one] + size[one], np.searchsorted(known, np.concatenate(spelled)), np.concatenate(before)


def _telling(slots: np.ndarray, count: np.ndarray, spelled: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slots of subwords whose texts are toxic more often than others, beyond chance.

    ``slots`` lists the subwords of every word, ``count`` of them each.
    """
    begin, in_all, in_toxic = np.cumsum(count) - count, *np.zeros((2, SLOTS), np.int32)
    pairs = np.unique(text * len(count) + spelled)
    doc, word = pairs // len(count), pairs % len(count)
    for start in range(0, len(toxic), BLOCK):
        part = slice(*np.searchsorted(doc, (start, start + BLOCK)))
        seen = np.unique(slots[positions(begin[word[part]], count[word[part]])] * np.int64(BLOCK) + np.repeat(doc[part] - start, count[word[part]]))
        for counts, chosen in ((in_all, seen), (in_toxic, seen[toxic[start + seen % BLOCK]])):
            slot, n = np.unique(chosen // BLOCK, return_counts=True)
            counts[slot] += n.astype(np.int32)
    found = np.flatnonzero(in_toxic)
    a, b = in_toxic[found] + 0.5, in_all[found] - in_toxic[found] + 0.5
    return found[np.log(a / b * (~toxic).sum() / toxic.sum()) > CERTAIN * np.sqrt(1 / a + 1 / b)]


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks: a score per slot.

    Without texts of both classes no text will be found toxic.
    """
    rows = _labelled(docs, labels)
    toxic, weight = rows["toxic"].to_numpy() == 1, rows["weight"].to_numpy(np.float64)
    nothing = np.zeros(SLOTS, np.float32)
    data, starts, ends, spelled, before = _vocabulary(pa.array(rows["text"], pa.string()))
    if not len(starts) or toxic.all() or not toxic.any():
        return nothing
    count = _counts(starts, ends)
    filled = np.cumsum(count) - count
    grams = np.empty(count.sum(), np.int32)
    grams[filled] = _whole(data, starts, ends)
    filled += 1
    for size in SIZES:
        n = np.maximum(0, ends - starts + 3 - size)
        grams[positions(filled, n)] = _subwords(data, size)[positions(starts - 1, n)]
        filled += n
    slots = _telling(grams, count, spelled, owner(before), toxic)
    if not len(slots):
        return nothing
    numbers = np.full(SLOTS, -1, np.int32)
    numbers[slots] = np.arange(len(slots))
    grams = numbers[grams]
    owners, grams = np.repeat(np.arange(len(starts), dtype=np.int32), count)[grams >= 0], grams[grams >= 0]
    # Words and stretches without telling subwords say nothing and needn't be computed.
    spoken, owners = np.unique(owners, return_inverse=True)
    count, number = count[spoken], np.full(len(starts), -1)
    number[spoken] = np.arange(len(spoken))
    first, of_text = _stretches(before)
    said = np.flatnonzero(number[spelled] >= 0)
    used, stretch = np.unique(np.searchsorted(first, said, "right") - 1, return_inverse=True)
    word, of_text = number[spelled[said]], of_text[used]

    chance = np.random.default_rng(0)
    vectors, output, bias = chance.normal(0, 0.1, (len(slots), DIMENSIONS)), chance.normal(0, 0.7, (DIMENSIONS, 2)), np.array([0.0, IDLE])
    importance = np.where(toxic, MISS * weight, weight)
    importance /= importance.sum()
    squares = [np.full_like(x, 1e-8) for x in (vectors, output)]
    for _ in range(STEPS):
        means = _sums(owners, vectors[grams], len(spoken)) / count[:, None]
        hidden = _sums(stretch, means[word], len(used))
        scores = np.einsum("sd,dk->sk", hidden, output) + bias
        toxicity = scores[:, 1] - scores[:, 0]
        share = 1 / (1 + np.exp(-np.clip(toxicity, -30, 30)))  # the softmax for toxic
        doubt = UNSEEN + np.maximum(0, np.bincount(of_text, np.logaddexp(0, toxicity) - np.logaddexp(0, IDLE), len(rows)))  # minus the log chance of no toxic stretch
        slope = (importance * np.where(toxic, -1 / np.expm1(np.minimum(doubt, 30)), 1.0))[of_text]
        error = np.stack((-slope * share, slope * share), 1)
        back = _sums(word, np.einsum("sk,dk->sd", error, output)[stretch], len(spoken)) / count[:, None]
        gradients = _sums(grams, back[owners], len(slots)) + SHRINK * vectors, np.einsum("sd,sk->dk", hidden, error) + SHRINK * output
        for x, square, gradient in zip((vectors, output), squares, gradients):
            square += gradient**2
            x -= RATE * gradient / np.sqrt(square)
    table = np.zeros(SLOTS, np.float32)
    table[slots] = vectors @ (output[:, 1] - output[:, 0])
    return table


def predict(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """The other columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); a null or empty text scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 16 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                data, starts, ends, before = _spaced(part.column("text"))
                first, of_text = _stretches(before)
                found = np.add.reduceat(_word_scores(data, starts, ends, scores), first) if len(first) else np.zeros(0)
                doubt = np.bincount(of_text, np.logaddexp(0, found + IDLE) - np.logaddexp(0, IDLE), part.num_rows)
                score = -np.expm1(-np.maximum(0, doubt))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc", "score", "predicted"])

    others = [c for c in docs.columns if c not in ("text", "score", "predicted")]
    wide = docs.select(F.struct(*others).alias("doc"), F.lower("text").alias("text"))
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in wide.schema["doc"].dataType)
    return wide.mapInArrow(run, f"doc struct<{fields}>, score double, predicted int").select("doc.*", "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    return predict(docs.withColumn("held_out", held_out()), fit(docs, labels.where(~held_out())))
