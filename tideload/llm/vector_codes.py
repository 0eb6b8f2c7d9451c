"""Compress vectors to short codes: one byte per part, naming the nearest entry of that part's codebook.

Everything is counted in whole numbers, so a rerun, another number of tasks or
another machine gives the same codes.  Components become integers first.  A
part and the entries it is compared with are padded with zeros to a power of
two and put through the Walsh-Hadamard transform, which only adds and
subtracts and multiplies every squared distance by the same length.  Most of a
difference then lies in the first coefficients (those of few sign changes), so
the squares are summed in that order, and an entry is dropped as soon as its
sum exceeds the distance to an entry already measured.

Codebooks are fitted in rounds: every task sums the parts it assigns to each
entry, Spark adds the tasks' sums, and only those, one row per entry, come to
the driver.

Vectors that are null, or hold null or non-finite components, are left out.
All others must have one length, a multiple of the number of parts, and
components that fit the integers; otherwise the job fails and says so.  With
fewer vectors than entries a codebook has one entry per vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .storage import join_small, save

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps per unit of a component.
SCALE = 256
#: Larger integer components could overflow the sums of squares.
LARGEST = 1 << 20
#: Vectors compared at a time.
BLOCK = 2048


def sequency(size: int) -> np.ndarray:
    """For each place the Walsh-Hadamard row that has as many sign changes as places before it."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return np.argsort((rows[:, 1:] != rows[:, :-1]).sum(1))


def transform(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of the last axis, zero-padded to a power of two, few sign changes first."""
    width = 1 << max(0, x.shape[-1] - 1).bit_length()
    out = np.concatenate((x, np.zeros((*x.shape[:-1], width - x.shape[-1]), np.int64)), -1)
    step = 1
    while step < width:
        pairs = out.reshape(*x.shape[:-1], -1, 2, step)
        out = np.stack((pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]), -2).reshape(out.shape)
        step *= 2
    return out[..., sequency(width)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, the first of equals, and the squared distance to it."""
    a, b = transform(parts), transform(entries)
    width = a.shape[1]
    start = (a[:, :1] - b[None, :, 0]) ** 2
    likely = start.argmin(1)
    bound = ((a - b[likely]) ** 2).sum(1)  # no entry farther than this one can be the nearest
    row, entry = np.nonzero(start <= bound[:, None])
    total = start[row, entry]
    for k in range(1, width):
        total = total + (a[row, k] - b[entry, k]) ** 2
        left = total <= bound[row]
        row, entry, total = row[left], entry[left], total[left]
    least = np.minimum.reduceat(total, np.searchsorted(row, np.arange(len(a))))
    best = np.flatnonzero(total == least[row])
    best = best[np.searchsorted(row[best], np.arange(len(a)))]
    return entry[best], least // width


def whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as integers, cut into parts: an array of vector, part and position."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes.min() != sizes.max() or sizes[0] % parts):
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found lengths {sizes.min()} to {sizes.max()}")
    scaled = np.floor(SCALE * values)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return scaled.astype(np.int64).reshape(len(sizes), parts, sizes[0] // parts if len(sizes) else 0)


def usable(vector: Column | str) -> Column:
    """True for vectors that are there and hold finite numbers only."""
    column = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fit_codebooks(vectors: DataFrame, vec_id: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of part, entry and position.

    They start as the parts of the vectors with the smallest ids (null ids are
    the largest).  In each round every part of every vector goes to its nearest
    entry, and entries move to the mean of their parts, rounded down.
    """
    kept = vectors.where(usable(vector)).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = whole_parts(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    if not len(first):
        return books

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for block in _blocks(batch, parts, books):
                    for part in range(parts):
                        entry = nearest(block[:, part], books[part])[0]
                        count[part] += np.bincount(entry, minlength=len(books[part]))
                        np.add.at(total[part], entry, block[:, part])
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "total"])

        found = kept.select("vector").mapInArrow(sums, "part int, entry int, n long, total array<long>")
        totals = F.array(*(F.sum(F.col("total")[k]) for k in range(books.shape[2])))
        books = books.copy()
        for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), totals.alias("total")).collect():
            books[row["part"], row["entry"]] = np.array(row["total"], np.int64) // row["n"]
    return books


def _blocks(batch: pa.RecordBatch, parts: int, books: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, batch.num_rows, BLOCK):
        block = whole_parts(batch.column("vector").slice(start, BLOCK), parts)
        if block.shape[2] != books.shape[2]:
            raise ValueError(f"vectors must have one length; found {parts * block.shape[2]} beside {parts * books.shape[2]}")
        yield block


def encode(vectors: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """(row, code, error) for every usable vector: ``row`` holds the row's other columns.

    ``code`` has one byte per part; ``error`` is the squared distance, in
    squared steps, between the integers and what the code stands for.
    """
    others = [c for c in vectors.columns if c != vector]
    wide = vectors.where(usable(vector)).select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(vector).alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [np.zeros((0, len(books)), np.uint8)], [np.zeros(0, np.int64)]
            for block in _blocks(batch, len(books), books):
                found = [nearest(block[:, part], books[part]) for part in range(len(books))]
                codes.append(np.stack([entry for entry, _ in found], 1).astype(np.uint8))
                errors.append(sum(error for _, error in found))
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(books)), batch.num_rows, [None, pa.py_buffer(np.concatenate(codes).tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("row"), code.cast(pa.binary()), pa.array(np.concatenate(errors))], ["row", "code", "error"])

    fields = wide.select("row").schema.simpleString()[len("struct<row:") : -1]
    return wide.mapInArrow(run, f"row {fields}, code binary, error long")


def decode(codes: DataFrame, code: str, books: np.ndarray) -> DataFrame:
    """The rows with ``vector``, the vector that each code stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, len(books))
            vectors = books[np.arange(len(books)), entry].reshape(len(entry), -1) / SCALE
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(list(vectors), pa.list_(pa.float64()))], ["row", "vector"])

    wide = codes.select(F.struct(*(F.col(f"`{c}`") for c in codes.columns)).alias("row"), F.col(code).alias("code"))
    fields = wide.select("row").schema.simpleString()[len("struct<row:") : -1]
    return wide.mapInArrow(run, f"row {fields}, vector array<double>")


def codebooks_text(books: np.ndarray) -> str:
    """All components by part, entry and position, joined by commas."""
    return ",".join(map(str, books.ravel().tolist()))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, what the code loses, and what is lost over all embeddings of its label."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = fit_codebooks(table, "vec_id", "embedding")
    found = save(encode(table, "embedding", books).select("row.*", "code", "error"), "vector-codes")
    by_label = save(found.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(codebooks_text(books).encode()).hexdigest()
    return join_small(found, by_label, "label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
