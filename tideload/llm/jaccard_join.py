"""Near-duplicate documents by a grouped prefix join on word n-grams.

A document is the set of its five-word shingles.  Two sets with a Jaccard
similarity of at least t share a shingle among the first ``n - ceil(t n) + 1``
of each, in any order that all sets follow; here frequent shingles come last.

Equal sets are collapsed before anything is joined, and sets with the same
prefix and size form one group that is looked up once.  Candidates are
collected in two passes.  The first compares each set with one other for each
band of min-hashes that they share, so that families of copies become one at
linear cost.  The second
compares all that still lie in different components, so no link is lost and a
family of thousands never yields all its pairs.  It takes only pairs with a
common shingle that stands early enough in both sets for the rest to make them
similar, which texts that merely quote the same long passage do not have.
Before texts are compared, bitmaps of their sets rule out most pairs that differ
in too many shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .components import components
from .storage import bit_table, maybe_member, member_table, save, with_key
from .textarrays import LOWER, WHITE_SPACE, chunks, flat, lists, mix, owner, positions, running_hash, span_hash, window_hashes, word_hashes, words

SHINGLE = 5
PERCENT = 75
#: Shingles are counted in a table of this many slots; a slot's level orders its shingles.
COUNT_SLOTS = 1 << 22
#: A slot is reported by a task that saw it this often and so many times more than its slots' mean, and has one level more for each factor of 16.
FREQUENT = 4
TOKEN_BITS = 46
#: Bytes of text whose shingles are in memory at once.
CHUNK_BYTES = 1 << 20
#: A set has BANDS keys of BAND_HASHES min-hashes each.
BANDS, BAND_HASHES = 8, 4
MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, (BANDS, BAND_HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and the text of each; a text of fewer than five words is one shingle."""
    data, bounds = flat(batch.column("text"))
    starts, ends, before = words(data, bounds, ~WHITE_SPACE)
    hashes = word_hashes(LOWER[data], starts, ends)
    first, found = window_hashes(hashes, before, SHINGLE)
    short = np.flatnonzero((np.diff(before) > 0) & (np.diff(before) < SHINGLE))
    whole = span_hash(running_hash(hashes), before[short], before[short + 1])
    return np.concatenate((found, whole)) >> np.uint64(64 - TOKEN_BITS), np.concatenate((owner(before)[first], short))


def _levels(docs: DataFrame) -> np.ndarray:
    """For each slot a level from 0 (rare) to 3, from counts over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                np.add.at(counts, (_shingles(part)[0] & np.uint64(COUNT_SLOTS - 1)).view(np.int64), 1)
        # The more text a task has, the more rare shingles meet in a slot by chance.
        slots = np.flatnonzero(counts >= FREQUENT + FREQUENT * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    sums = save(docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= 16 * FREQUENT), "frequent")
    return sum(np.unpackbits(bit_table(sums.where(F.col("n") >= 16 * FREQUENT * 16**k).select("slot"), COUNT_SLOTS), bitorder="little") for k in range(3))


def _sorted_sets(batch: pa.RecordBatch, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, rare ones first, and the number of shingles before each text."""
    tokens, text = _shingles(batch)
    rank = levels[(tokens & np.uint64(COUNT_SLOTS - 1)).view(np.int64)].astype(np.uint64)
    keys = np.sort(text.astype(np.uint64) << np.uint64(TOKEN_BITS + 2) | rank << np.uint64(TOKEN_BITS) | tokens)
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    before = np.searchsorted(keys, np.arange(batch.num_rows + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS + 2))
    return keys & np.uint64((1 << TOKEN_BITS + 2) - 1), before


def _bands(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The keys of each set of hashes, one set after another; an empty set has none."""
    first = before[:-1][np.diff(before) > 0]
    keys = np.zeros((len(first), BANDS), np.uint64)
    for band in range(BANDS if len(first) else 0):
        for multiplier in MULTIPLIERS[band]:
            keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(hashes * multiplier, first))
    return keys.ravel()


def _parities(hashes: np.ndarray, before: np.ndarray) -> pa.ListArray:
    """A bitmap for each set of hashes; a bit tells whether an odd number of them fall on it.

    Two sets differ in at least as many hashes as their bitmaps in bits.  A
    bitmap has two to four bits for each hash, and its words are a power of two.
    """
    n = np.diff(before)
    size = 1 << np.ceil(np.log2(np.maximum(n, 32) / 32)).astype(np.int64)
    start = np.concatenate(([0], np.cumsum(size)))
    words, text = np.zeros(start[-1], np.uint64), owner(before)
    bit = hashes >> np.uint64(32)
    np.bitwise_xor.at(words, start[text] + ((bit >> np.uint64(6)).view(np.int64) & (size[text] - 1)), np.uint64(1) << (bit & np.uint64(63)))
    return lists(words.view(np.int64), start)


def _least_difference(a: str, b: str) -> Column:
    """Shingles at least that only one of two sets has, from their bitmaps; null if one has more than twice the words of the other."""
    def halved(bits: str, other: str) -> Column:
        half = (F.size(bits) / 2).cast("int")
        return F.when(F.size(bits) > F.size(other), F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(bits))
    return F.aggregate(F.zip_with(halved(a, b), halved(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def shingle_sets(docs: DataFrame, levels) -> DataFrame:
    """(_key, n, set_id, prefix, bands, parity) per document; equal sets have equal ids, an empty set has id 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                tokens, before = _sorted_sets(part, levels.value)
                n = np.diff(before)
                hashes = mix(tokens)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)))
                ids = np.where(n > 0, mix(sums[before[1:]] - sums[before[:-1]] + n.astype(np.uint64)), np.uint64(0))
                size = np.where(n > 0, n - -(-n * PERCENT // 100) + 1, 0)
                prefix = lists(tokens[positions(before[:-1], size)].view(np.int64), np.concatenate(([0], np.cumsum(size))))
                bands = lists(_bands(hashes, before).view(np.int64), BANDS * np.concatenate(([0], np.cumsum(n > 0))))
                yield pa.RecordBatch.from_arrays([part.column("_key"), pa.array(n), pa.array(ids.view(np.int64)), prefix, bands, _parities(hashes, before)], ["_key", "n", "set_id", "prefix", "bands", "parity"])

    return docs.select("_key", "text").mapInArrow(run, "_key long, n long, set_id long, prefix array<long>, bands array<long>, parity array<long>")


def _labels(tokens: np.ndarray, buckets: int) -> np.ndarray:
    """A number per token whose remainder by ``buckets`` is its bucket and whose quotient fits 32 bits."""
    mixed = mix(tokens.view(np.uint64))
    return (mixed >> np.uint64(32)) * np.uint64(buckets) + mixed % np.uint64(buckets)


def _without_lone_tokens(groups: DataFrame) -> DataFrame:
    """(a, n, token, position) for ``groups`` (a, n, prefix), with lists of tokens and their places in the prefix.

    Most tokens that only one prefix has are left out.  Those can match nothing
    and are the bulk of all tokens, so they go before the join.  Each batch
    sends four bytes per token to find them, and a token at most twice.
    """
    buckets = 2 * int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.sort(_labels(batch.column("prefix").flatten().to_numpy(), buckets))
            labels = np.concatenate((labels[:2], labels[2:][labels[2:] != labels[:-2]]))
            bucket = (labels % np.uint64(buckets)).view(np.int64)
            count = np.bincount(bucket, minlength=buckets)
            used = np.flatnonzero(count)
            parts = (labels // np.uint64(buckets)).astype(np.uint32).view(np.int32)[np.argsort(bucket, kind="stable")]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), lists(parts, np.concatenate(([0], np.cumsum(count[used]))))], ["bucket", "parts"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [np.zeros(0, np.uint64)]
        for batch in batches:
            bucket = np.repeat(batch.column("bucket").to_numpy(), batch.column("parts").value_lengths().to_numpy())
            got.append(batch.column("parts").flatten().to_numpy().view(np.uint32).astype(np.uint64) * np.uint64(buckets) + bucket.astype(np.uint64))
        labels = np.sort(np.concatenate(got))
        yield pa.RecordBatch.from_arrays([pa.array(mix(np.unique(labels[1:][labels[1:] == labels[:-1]])).view(np.int64))], ["label"])

    dealt = groups.select("prefix").mapInArrow(deal, "bucket int, parts array<int>").repartition(buckets, "bucket")
    table = member_table(save(dealt.mapInArrow(repeated, "label long"), "shared-tokens"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("prefix").flatten().to_numpy()
            before = np.concatenate(([0], np.cumsum(batch.column("prefix").value_lengths().to_numpy(), dtype=np.int64)))
            kept = np.flatnonzero(maybe_member(table.value, mix(_labels(tokens, buckets))))
            left = np.searchsorted(kept, before)
            position = (kept - before[owner(left)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("n"), lists(tokens[kept], left), lists(position, left)], ["a", "n", "token", "position"])

    return groups.select("a", "n", "prefix").mapInArrow(keep, "a long, n long, token array<long>, position array<int>")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, levels) -> DataFrame:
    """The pairs (a, b) of set ids whose whole sets are similar enough.

    Texts travel to the pairs, as they take less room than their shingles.
    """
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("_key", "n", "parity"))), side)
    # Sets of very different size are not similar, and their difference is null.
    pairs = pairs.where(_least_difference("a_parity", "b_parity") <= F.col("a_n") + F.col("b_n") - 2 * _needed("a_n", "b_n"))
    sides = F.inline(F.array(*(F.struct(F.col(side).alias("set_id"), F.col(f"{side}__key").alias("_key")) for side in ("a", "b"))))
    wanted = save(pairs.select("a", "b", sides), "wanted")
    table = member_table(wanted.select("_key"))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe_member(table.value, batch.column("_key").to_numpy().view(np.uint64))))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "a_text", CHUNK_BYTES):
                found = []
                for side in ("a_text", "b_text"):
                    tokens, before = _sorted_sets(pa.RecordBatch.from_arrays([part.column(side)], ["text"]), levels.value)
                    found.append((owner(before).astype(np.uint64) << np.uint64(TOKEN_BITS + 2) | tokens, np.diff(before)))
                (left, n), (right, m) = found
                both = np.intersect1d(left, right, assume_unique=True) >> np.uint64(TOKEN_BITS + 2)
                shared = np.bincount(both.view(np.int64), minlength=part.num_rows)
                yield part.select(["a", "b"]).filter(pa.array(100 * shared >= PERCENT * (n + m - shared)))

    texts = docs.select("_key", "text").mapInArrow(needed, "_key long, text string").join(wanted, "_key")
    of = lambda side: F.first(F.when(F.col("set_id") == F.col(side), F.col("text")), ignorenulls=True).alias(f"{side}_text")
    return save(texts.groupBy("a", "b").agg(of("a"), of("b")).mapInArrow(similar, "a long, b long"), "links")


def _needed(n: str, other_n: str) -> Column:
    """Shingles that two sets of these sizes share at least if they are similar."""
    return F.ceil((F.col(n) + F.col(other_n)) * PERCENT / (100 + PERCENT))


def _may_be_similar(n: str, position: str, other_n: str, other_position: str) -> Column:
    """Whether two sets are similar if they share all that follows a common shingle, which stands at these places."""
    needed = _needed(n, other_n)
    return (F.col(position) + needed <= F.col(n)) & (F.col(other_position) + needed <= F.col(other_n))


def _pairs_apart(members: DataFrame) -> DataFrame:
    """Pairs (a, b) that may be similar, of sets in different components.

    ``members`` (token, set_id, n, position, early, root) has each shingle of
    the sets' prefixes; a pair comes once for each that it shares early enough.
    """
    other = members.where("early").select("token", *(F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "root", "position")))
    pairs = members.join(other, "token").where((F.col("root") != F.col("other_root")) & (F.struct("other_n", "other_set_id") < F.struct("n", "set_id"))
                                               & _may_be_similar("n", "position", "other_n", "other_position"))
    return pairs.select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b"))


def _joining(links: DataFrame, placed: DataFrame) -> DataFrame:
    """Links (a, b) between components instead of sets."""
    root = lambda side: placed.select(F.col("set_id").alias(side), F.col("root").alias(f"{side}_root"))
    return save(links.join(root("a"), "a").join(root("b"), "b").where("a_root != b_root").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "joining-links")


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` (set_id, group, root) with linked components made one."""
    roots = components(links).withColumnRenamed("root", "joined")
    return save(placed.join(roots, placed.root == roots.node, "left").select("set_id", "group", F.coalesce("joined", "root").alias("root")), "placed")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(_key, n_shingles, root) per document key of ``docs`` (_key, text).

    ``root`` names the component of documents linked by similarity.  Texts
    without words have no shingles, are linked with nothing and have a null root.
    """
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(_levels(docs))  # 4 MB
    documents = save(shingle_sets(docs, levels).withColumn("group", F.xxhash64("prefix", "n")), "shingle-sets")
    filled = documents.where("n > 0")
    sets = save(filled.groupBy("set_id").agg(F.min("_key").alias("_key"), F.any_value("n").alias("n"), F.any_value("group").alias("group"), F.any_value("parity").alias("parity")), "distinct-sets")

    alike = Window.partitionBy("band")
    banded = filled.select("set_id", F.explode("bands").alias("band")).withColumn("other", F.min_by("set_id", F.xxhash64("set_id", "band")).over(alike))
    first = save(banded.where("set_id != other").select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct(), "near-pairs")
    links = _verified(first, docs, sets, levels)

    roots = components(links)
    placed = save(sets.join(roots, sets.set_id == roots.node, "left").select("set_id", "group", F.coalesce("root", "set_id").alias("root")), "placed")
    groups = save(filled.groupBy("group").agg(F.min("set_id").alias("a"), F.any_value("n").alias("n"), F.any_value("prefix").alias("prefix")), "groups")
    # Among two sets, the one of fewer shingles has the first shared one in a shorter prefix.
    early = _may_be_similar("n", "position", "n", "position")
    postings = _without_lone_tokens(groups).select("a", "n", F.inline(F.arrays_zip("token", "position"))).withColumn("early", early)
    members = placed.join(groups.select("group", "a"), "group").select("a", "set_id", "root")
    roots_of = Window.partitionBy("token")
    apart = postings.join(members, "a").withColumn("low", F.min("root").over(roots_of)).withColumn("high", F.max("root").over(roots_of))
    apart = save(apart.where("low < high").drop("a", "low", "high"), "members-apart")
    # Sets of one group share the whole prefix, also the tokens that no other group has and that `postings` lacks.
    mixed = placed.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("group")
    inside = save(placed.join(mixed, "group"), "mixed-groups")
    twins = inside.join(inside.select("group", F.col("set_id").alias("other"), F.col("root").alias("other_root")), "group").where("root != other_root and set_id < other")
    pairs = _pairs_apart(apart).union(twins.select("set_id", "other"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _verified(pairs.join(first, ["a", "b"], "left_anti"), docs, sets, levels)
    placed = _merged(placed, _joining(more, placed))
    return documents.join(placed.select("set_id", "root"), "set_id", "left").select("_key", F.col("n").alias("n_shingles"), "root")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of others: of each component the row with the smallest id stays.

    Texts without words all stay.  A null id counts as larger than others.
    """
    keyed = save(with_key(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = similar_documents(keyed).dropDuplicates(["_key"])
    placed = keyed.select("_key", "_row", "doc_id").join(found, "_key").where("root is not null")
    best = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).getField("_row").alias("best"))
    copies = save(placed.join(best, "root").where("_row != best").select("_row"), "copies")
    return keyed.join(copies, "_row", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of shingles of every document and the smallest id it is linked with, directly or through others."""
    docs = with_key(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = docs.select("_key", "doc_id").join(similar_documents(docs).dropDuplicates(["_key"]), "_key")
    found = save(found.select("doc_id", "n_shingles", "root"), "similar")
    smallest = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
