"""Find benchmark texts in training documents with a positional inverted index.

The index stores, for every document, the positions of terms that benchmark
items use, and only where enough of them follow each other to hold a match.
Each window of an item is looked up by its rarest indexed term.  The positions
found, adjusted by the term's offset in the item, line the item up with the
document, and the two are compared word by word as far as a window reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .storage import maybe_member, member_table, save, with_key
from .textarrays import ALPHANUMERIC, LOWER, chunks, flat, lists, positions, runs, word_hashes, words

WINDOW = 13
REACH = WINDOW - 1  # a window that holds a term reaches no further to either side
OUTSIDE = 0  # stands where a text has no more words; a word's hash is 0 once in 2**64
POSTINGS = 2048  # compared at a time
INDEX = "_key long, n_words long, runs array<struct<start: long, terms: array<long>>>"


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flat(batch.column("text"))
    starts, ends, before = words(data, bounds, ALPHANUMERIC)
    return word_hashes(LOWER[data], starts, ends), before


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms) of every item that has words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, before = _terms(part)
                yield pa.RecordBatch.from_arrays([part.column("item_id"), lists(hashes.view(np.int64), before)], ["item_id", "terms"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(run, "item_id string, terms array<long>").where(F.size("terms") > 0)


def build_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its key, number of words, and runs of terms that items use.

    A run is at least as long as the shortest window, so no match is lost.
    """
    table = member_table(items.select(F.explode("terms")))
    least = min(WINDOW, items.agg(F.min(F.size("terms"))).first()[0] or WINDOW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, before = _terms(part)
                hit = np.zeros(len(hashes) + len(before), bool)  # one false value after each text parts its runs from the next
                place = np.arange(len(hashes)) + np.repeat(np.arange(len(before) - 1), np.diff(before))
                hit[place] = maybe_member(known, hashes)
                start, end = runs(hit)
                start, end = start[end - start >= least], end[end - start >= least]
                doc = np.searchsorted(before[1:] + np.arange(1, len(before)), start, "right")
                start, end = start - doc, end - doc
                length = end - start
                terms = lists(hashes[positions(start, length)].view(np.int64), np.concatenate(([0], np.cumsum(length))))
                found = pa.StructArray.from_arrays([pa.array(start - before[doc], pa.int64()), terms], ["start", "terms"])
                rows = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(before))), pa.int32()), found)
                yield pa.RecordBatch.from_arrays([part.column("_key"), pa.array(np.diff(before), pa.int64()), rows], ["_key", "n_words", "runs"])

    return save(docs.select("_key", "text").mapInArrow(run, INDEX), "term-index")


def _around(terms: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each place its term in the middle of REACH terms to either side; OUTSIDE stands beyond ``low .. high``."""
    at = places[:, None] + np.arange(-REACH, REACH + 1)
    return np.where((at >= low[:, None]) & (at < high[:, None]), terms[np.clip(at, 0, len(terms) - 1)], OUTSIDE)


def _postings(stretches: DataFrame, key: str, wanted: DataFrame | None = None) -> DataFrame:
    """(key, position, term, around) of the terms in stretches (key, start, terms), or of those in ``wanted`` alone.

    A posting brings only the terms near it, so a long text costs as much as many short ones.
    """
    table = None if wanted is None else member_table(wanted)
    kind = stretches.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("terms").value_lengths().to_numpy()
            before = np.concatenate(([0], np.cumsum(length)))
            terms, row = batch.column("terms").flatten().to_numpy(), np.repeat(np.arange(len(length)), length)
            places = np.arange(len(terms)) if table is None else np.flatnonzero(maybe_member(table.value, terms))
            for first in range(0, len(places), POSTINGS):
                part = places[first : first + POSTINGS]
                owner = row[part]
                around = _around(terms, part, before[owner], before[owner + 1])
                position = batch.column("start").to_numpy()[owner] + part - before[owner]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(owner)), pa.array(position), pa.array(terms[part]),
                     lists(around.ravel(), np.arange(len(part) + 1) * around.shape[1])], [key, "position", "term", "around"])

    return stretches.select(key, "start", "terms").mapInArrow(run, f"{key} {kind}, position long, term long, around array<long>")


def _rarest_terms(items: DataFrame, counts: DataFrame) -> DataFrame:
    """(item_id, offset, term, wanted, least): for each window of each item the term with the fewest postings."""
    items = items.select(F.struct("item_id", F.xxhash64("terms").alias("version"), F.size("terms").alias("size")).alias("item"), "terms")
    placed = save(_postings(items.dropDuplicates(["item"]).withColumn("start", F.lit(0).cast("long")), "item"), "item-terms")
    # A term without postings rules its windows out, so windows are rated over what the index has.
    size, offset = F.col("item.size"), F.col("position")
    first = F.greatest(F.lit(0), offset - (WINDOW - 1))
    last = F.greatest(F.lit(0), F.least(offset, size - WINDOW))
    windows = placed.join(counts, "term").select("item", "position", "n", "term", F.explode(F.sequence(first, last)).alias("window"))
    best = windows.groupBy("item", "window").agg(F.min(F.struct("n", "term", "position")).alias("best")).select("item", "best.position").distinct()
    return placed.join(best, ["item", "position"]).select(
        "item.item_id", offset.alias("offset"), "term", F.col("around").alias("wanted"), F.least(size, F.lit(WINDOW)).alias("least"))


def _extent(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many true values follow the middle one without a gap, to the left and to the right."""
    left, right = same[:, REACH - 1 :: -1], same[:, REACH + 1 :]
    return np.cumprod(left, axis=1, dtype=np.int8).sum(axis=1), np.cumprod(right, axis=1, dtype=np.int8).sum(axis=1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare document and item around the term at which they are lined up; yield the matching stretches."""
    for whole in batches:
        for first in range(0, whole.num_rows, POSTINGS):
            batch = whole.slice(first, POSTINGS)
            found, wanted = (batch.column(c).flatten().to_numpy().reshape(-1, 2 * REACH + 1) for c in ("around", "wanted"))
            position, least = batch.column("position").to_numpy(), batch.column("least").to_numpy()
            left, right = _extent((found == wanted) & (wanted != OUTSIDE))
            phrase = left + right + 1 >= least
            # The same words in another order: each is a word of the item near the term, and most of those occur.
            equal = (found[:, :, None] == wanted[:, None, :]) & (wanted != OUTSIDE)[:, None, :]
            any_left, any_right = _extent(equal.any(axis=2))
            at = np.arange(-REACH, REACH + 1)
            inside = (at >= -any_left[:, None]) & (at <= any_right[:, None])
            repeated = np.triu(np.ones((len(at), len(at)), bool), 1)
            new = (wanted != OUTSIDE) & ~((wanted[:, :, None] == wanted[:, None, :]) & repeated).any(axis=1)
            occurring = ((equal & inside[:, :, None]).any(axis=1) & new).sum(axis=1)
            near = ~phrase & (any_left + any_right + 1 >= least) & (occurring >= np.minimum(least, new.sum(axis=1)) * 3 // 4)
            left, right = np.where(phrase, left, any_left), np.where(phrase, right, any_right)
            rows = pa.RecordBatch.from_arrays(
                [batch.column("_key"), batch.column("item_id"), pa.array(np.where(phrase, "phrase", "proximity"), pa.string()),
                 pa.array(position - batch.column("offset").to_numpy()), pa.array(position - left), pa.array(position + right + 1)],
                ["_key", "item_id", "kind", "shift", "start", "end"])
            yield rows.filter(pa.array(phrase | near))


def find_matches(index: DataFrame, items: DataFrame, phrases_only: bool = False) -> DataFrame:
    """Matches (_key, item_id, kind, start, end) in word positions, end exclusive.

    ``phrase``: thirteen or more words follow each other as in the item (all
    words of a shorter item).  ``proximity``: as many words follow each other
    that are all words of one passage of the item, in another order.
    """
    stretches = index.select("_key", F.explode("runs").alias("run")).select("_key", "run.start", "run.terms")
    counts = stretches.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    rarest = save(_rarest_terms(items, counts), "rarest-terms")
    lined_up = _postings(stretches, "_key", rarest.select("term")).join(rarest, "term")
    if phrases_only:  # a phrase goes on to one side at least, unless the item is a single word
        beside = [F.get("around", F.lit(i)) == F.get("wanted", F.lit(i)) for i in (REACH - 1, REACH + 1)]
        lined_up = lined_up.where(beside[0] | beside[1] | (F.col("least") == 1))
    # Written first: a task that runs two Python steps at once takes the memory of two workers, which the executor then keeps.
    matches = save(lined_up.drop("term"), "lined-up").mapInArrow(_compare, "_key long, item_id string, kind string, shift long, start long, end long")
    if phrases_only:
        matches = matches.where("kind = 'phrase'")
    # Stretches that overlap along one line are parts of one match.
    line = Window.partitionBy("_key", "item_id", "kind", "shift").orderBy("start", "end")
    reached = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    parts = matches.withColumn("fresh", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int")).withColumn("part", F.sum("fresh").over(line))
    return parts.groupBy("_key", "item_id", "kind", "shift", "part").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("shift", "part")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document key: n_words, n_hit, n_items, items (sorted), contaminated.

    ``docs`` has ``_key`` and ``text``; a null text has no words.  A document
    is contaminated when phrases of items cover at least a twentieth of it.
    """
    terms = save(item_terms(items), "items")
    index = build_index(docs, terms).dropDuplicates(["_key"])
    phrases = save(find_matches(index, terms, phrases_only=True), "matches")
    before = F.max("end").over(Window.partitionBy("_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    hits = phrases.withColumn("fresh", fresh).groupBy("_key").agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return index.select("_key", "n_words").join(hits, "_key", "left").select(
        "_key", "n_words", n_hit.cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def _benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "benchmark").select("item_id", "text")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without those that are contaminated by items."""
    keyed = with_key(docs)
    found = save(contamination(keyed, items).where("contaminated").select("_key"), "contaminated")
    return keyed.join(found, "_key", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the table ``benchmark`` covers, and by which items."""
    docs = with_key(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = contamination(docs, _benchmark(spark, data_dir))
    digest: Column = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return docs.select("doc_id", "_key").join(found, "_key").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
