"""Remove passages of words that an earlier document already has.

Every document is winnowed: of each window of thirteen words the smallest
five-word hash is the anchor.  Windows are dealt into buckets by their anchors,
so that equal ones meet, and are compared by their 64-bit hashes.  Equal windows
that overlap make up the maximal repeats, and those words are removed from every
document but the first that has them.

Repeats within a task are settled before the shuffle, so a passage that a third
of all documents share is sent once per task and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .storage import save, with_key
from .textarrays import (WHITE_SPACE, anchors, chunks, flat, lists, owner, packed, positions, runs, smallest_owner, span_hash,
                         running_hash, unpacked, window_hashes, word_hashes, words)

WINDOW = 13
SEED = 5
#: Sorts after every id.
NO_ID = np.iinfo(np.int64).max

#: Bytes of text whose windows are compared at once.
BUCKET_BYTES = 16 << 20

SENT = "bucket int, packed binary"
SPANS = "_key long, start array<int>, end array<int>"
#: Packed for a bucket: documents' keys, ids and numbers of stretches; the stretches' starts and lengths.
STRETCHES = (np.int64, np.int64, np.int32, np.int32, np.int32)


def ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)


def bucket_count(docs: DataFrame) -> int:
    """Buckets that keep all cores busy and grow in number, not in size, with the texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def block(bucket: int, keys: np.ndarray, ids: np.ndarray, text: np.ndarray, start: np.ndarray, length: np.ndarray, *more: np.ndarray) -> tuple[int, bytes]:
    """One row sent to a bucket: stretches in text order, under the documents they belong to."""
    first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1]))) if len(text) else np.zeros(0, np.int64)
    count = np.diff(np.concatenate((first, [len(text)])))
    columns = (keys[text[first]], ids[text[first]], count, start, length)
    return bucket, packed(*(c.astype(t) for c, t in zip(columns, STRETCHES)), *more)


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The rows sent to each bucket of a partition, without its number; one bucket at a time."""
    sent: dict[int, list[list]] = {}
    for batch in batches:
        for bucket, *values in zip(*(c.to_pylist() for c in batch.columns)):
            sent.setdefault(bucket, []).append(values)
    while sent:
        yield sent.popitem()[1]


def _seeds(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, bounds = flat(part.column("text"))
                starts, ends, before = words(data, bounds, ~WHITE_SPACE)
                hashes = word_hashes(data, starts, ends)
                place, window = window_hashes(hashes, before, WINDOW)
                if not len(place):
                    continue
                keys, own = part.column("_key").to_numpy(), ids(part)
                text = owner(before)[place]
                mine = own[text]
                repeated = smallest_owner(window, mine) < mine
                rows = []
                begin, end = stretches(repeated, place, text)
                if len(begin):
                    rows.append(block(int(keys[0] % buckets), keys, own, text[begin], place[begin] - before[text[begin]], end - begin, np.zeros(0, np.uint64)))
                running = running_hash(hashes)
                seed = np.arange(len(hashes) - SEED + 1)
                seed_hash = span_hash(running, seed, seed + SEED)
                anchor = anchors(seed_hash, WINDOW - SEED + 1)[place]
                begin, end = stretches(~repeated, place, text, anchor)
                bucket = (seed_hash[anchor[begin]] % np.uint64(buckets)).view(np.int64)
                order = np.argsort(bucket, kind="stable")
                for chosen in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    if len(chosen):
                        b, n = begin[chosen], end[chosen] - begin[chosen]
                        rows.append(block(int(bucket[chosen[0]]), keys, own, text[b], place[b] - before[text[b]], n, window[positions(b, n)]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary()))], ["bucket", "packed"])
    return run


def stretches(flags: np.ndarray, place: np.ndarray, text: np.ndarray, anchor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Runs of flagged windows that follow each other in one text and, if given, share an anchor."""
    begin, end = runs(flags)
    cut = (text[1:] != text[:-1]) if anchor is None else (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
    inside = np.flatnonzero(cut & flags[1:] & flags[:-1]) + 1
    return np.sort(np.concatenate((begin, inside))), np.sort(np.concatenate((end, inside)))


def _compare(slots: int):
    """Compare the windows of each bucket; yield the repeated words, dealt by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for sent in by_bucket(batches):
            rows = [unpacked(value, *STRETCHES, np.uint64) for value, in sent]
            for doc, _, n, start, length, window in rows:
                if not len(window):  # settled before the shuffle
                    found.append((np.repeat(doc, n), start, start + length + WINDOW - 1))
            rows = [r for r in rows if len(r[-1])]
            if rows:
                doc, own, n, start, length, window = (np.concatenate(c) for c in zip(*rows))
                own = np.repeat(np.repeat(own, n), length)
                repeated = smallest_owner(window, own) < own
                place, stretch = positions(start.astype(np.int64), length), np.repeat(np.arange(len(length)), length)
                begin, end = stretches(repeated, place, stretch)
                found.append((np.repeat(doc, n)[stretch[begin]], place[begin], place[begin] + end - begin + WINDOW - 1))
        yield dealt(found, slots)
    return run


def dealt(spans: list[tuple[np.ndarray, np.ndarray, np.ndarray]], slots: int) -> pa.RecordBatch:
    """Documents' spans (key, start, end) as one packed row for each of ``slots`` shares of the documents."""
    doc, start, end = (np.concatenate([np.zeros(0, t), *c]).astype(t) for c, t in zip(zip(*spans) if spans else ((), (), ()), (np.int64, np.int32, np.int32)))
    order = np.argsort(doc, kind="stable")
    slot = (doc.view(np.uint64) % np.uint64(slots)).astype(np.int32)
    order = order[np.argsort(slot[order], kind="stable")]
    shares = np.split(order, np.flatnonzero(np.diff(slot[order])) + 1) if len(order) else []
    return pa.RecordBatch.from_arrays([pa.array([slot[s[0]] for s in shares], pa.int32()), pa.array([packed(doc[s], start[s], end[s]) for s in shares], pa.binary())],
                                      ["bucket", "packed"])


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the spans of each document that overlap or touch."""
    for sent in by_bucket(batches):
        doc, start, end = (np.concatenate(c) for c in zip(*(unpacked(value, np.int64, np.int32, np.int32) for value, in sent)))
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order], end[order]
        before = np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1]))) << 32  # puts the documents' positions one after another
        reach = np.maximum.accumulate(before + end)
        first = np.flatnonzero(np.concatenate(([True], (before + start)[1:] > reach[:-1])))
        last = np.concatenate((first[1:], [len(doc)])) - 1
        yield by_document(doc[first], start[first], (reach - before)[last])


def by_document(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """One row of SPANS for each document."""
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1]))) if len(doc) else np.zeros(0, np.int64)
    before = np.concatenate((first, [len(doc)]))
    return pa.RecordBatch.from_arrays([pa.array(doc[first]), lists(start[order].astype(np.int32), before), lists(end[order].astype(np.int32), before)], ["_key", "start", "end"])


def slot_count(buckets: int) -> int:
    """Shares of the documents for which spans are collected: spans take less room than the windows they come from."""
    return max(16, buckets // 8)


def joined_spans(found: DataFrame, slots: int) -> DataFrame:
    """SPANS with one row for each document, from rows of :func:`dealt`."""
    return found.repartition(slots, "bucket").mapInArrow(_united, SPANS)


def repeated_words(docs: DataFrame) -> DataFrame:
    """(_key, start, end) per document with repeats: lists of word positions, end exclusive, that are apart."""
    buckets = bucket_count(docs)
    slots = slot_count(buckets)
    seeds = docs.select("_key", "doc_id", "text").mapInArrow(_seeds(buckets), SENT)
    return joined_spans(seeds.repartition(buckets, "bucket").mapInArrow(_compare(slots), SENT), slots)


def covered(part: pa.RecordBatch, before: np.ndarray) -> np.ndarray:
    """Which items of the texts lie in the spans of the columns ``start`` and ``end``."""
    change = np.zeros(before[-1] + 1, np.int64)
    n = part.column("start").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    at = np.repeat(before[:-1], n)
    np.add.at(change, at + part.column("start").flatten().to_numpy(), 1)
    np.add.at(change, at + part.column("end").flatten().to_numpy(), -1)
    return np.cumsum(change)[:-1] > 0


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            data, bounds = flat(part.column("text"))
            starts, ends, before = words(data, bounds, ~WHITE_SPACE)
            removed = covered(part, before)
            text = owner(before)
            keep = np.flatnonzero(~removed)
            last = np.concatenate((text[keep][1:] != text[keep][:-1], [True]))[: len(keep)]
            mask = np.zeros(len(data) + 1, np.int8)
            mask[starts[keep]] += 1
            mask[ends[keep]] -= 1
            mask = np.cumsum(mask, dtype=np.int8)[:-1] > 0
            between = ends[keep[~last]]
            out = data.copy()
            out[between], mask[between] = 0x20, True
            size = np.concatenate(([0], np.cumsum(mask)))[bounds]
            kept = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(out[mask])).cast(pa.string())
            gone = np.concatenate(([0], np.cumsum(removed)))[before]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(np.diff(before)), pa.array(np.diff(gone)), kept], ["doc", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc, n_words, n_removed, kept) for every row: ``doc`` holds the row's own columns but for the text.

    ``kept`` is the text that is left, its words joined by single spaces.  A
    null text has no words.  A null id counts as larger than all others, and
    rows with the same id do not take words from each other.
    """
    keyed = with_key(docs)
    others = [c for c in docs.columns if c != "text"]
    return apply_to_rows(keyed, others, repeated_words(keyed), _without, "n_words long, n_removed long, kept string")


def apply_to_rows(keyed: DataFrame, others: list[str], spans: DataFrame, step, columns: str) -> DataFrame:
    """Run ``step`` over (text, doc, start, end), where ``doc`` holds the columns ``others``."""
    wide = keyed.select("_key", "text", F.struct(*others).alias("doc")).join(spans, "_key", "left")
    kind = wide.schema["doc"].dataType
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in kind)
    return wide.select("doc", "text", "start", "end").mapInArrow(step, f"doc struct<{fields}>, {columns}")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
