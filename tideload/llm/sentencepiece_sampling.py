"""Sampled segmentations into the pieces of a SentencePiece vocabulary, and exact decoding.

A text is cut before every run of spaces and after every line feed, and long
units also wherever no piece can cross.  Within a unit, all ways to spell it with
pieces form a lattice.  Forward filtering sums the weights of all paths to each
position, as logarithms, so that units can have any length; backward sampling then draws a path from
the end, so that each segmentation comes out with its own probability.  The
random numbers depend on the row's key and the unit's position only: a rerun
draws the same pieces.

Pieces are taken as bytes, and any byte can stand for itself, so decoding is
joining bytes and every text survives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .storage import with_key
from .textarrays import BYTE_VALUES, chunks, flat, lists, mix, positions, running_hash, span_hash

MODEL = "piece_bpe_32k.model"
#: Longer units are searched for places that no piece crosses.
LONG_UNIT = 40
#: Exponent on piece probabilities: near 0 any path is as likely, large values give the best one.
SHARPNESS = 1.0
BYTE_WEIGHT = 1e-7
#: Bytes of text in one lattice; every byte takes about 200 more while it is sampled.
LATTICE_BYTES = 1 << 19


def load_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Each id's bytes (empty for control pieces) and weight.

    The vocabulary lists pieces from common to rare; by Zipf's law a piece
    weighs one over its place.  A byte piece is the last resort.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, weights = [], np.zeros(model.vocab_size())
    for i in range(model.vocab_size()):
        if model.is_byte(i):
            pieces.append(bytes([int(model.id_to_piece(i)[3:5], 16)]))
            weights[i] = BYTE_WEIGHT
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            pieces.append(model.id_to_piece(i).replace("▁", " ").encode())
            weights[i] = (1 / (i + 10)) ** SHARPNESS
    return pieces, weights


class Trie:
    """All prefixes of the pieces as states; ``step`` moves many states by a byte each."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        states, edges = {b"": 0}, []
        ids = [-1]
        for i, piece in enumerate(pieces):
            if not piece or b" " in piece.lstrip(b" "):
                continue
            for k in range(1, len(piece) + 1):
                if piece[:k] not in states:
                    states[piece[:k]] = len(states)
                    ids.append(-1)
                    edges.append((states[piece[: k - 1]] << 8 | piece[k - 1], states[piece[:k]]))
            at = states[piece]
            if ids[at] < 0 or weights[ids[at]] < weights[i]:
                ids[at] = i
        self.id = np.array(ids, np.int32)
        self.weight = np.log(np.where(self.id >= 0, weights[self.id], 1.0))
        self.longest = max(map(len, states))
        source, byte, to = (np.array(x, np.int64) for x in zip(*((k >> 8, k & 255, v) for k, v in edges)))
        inner = np.unique(source)
        self.row = np.zeros(len(states), np.int32)  # row 0 leads nowhere
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.next = np.zeros((len(inner) + 1, 256), np.int32)
        self.next[self.row[source], byte] = to

    def step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The next state, or 0 where no piece goes on like this."""
        return self.next[self.row[state], byte]


def _units(data: np.ndarray, bounds: np.ndarray, trie: Trie) -> np.ndarray:
    """Where units start, with the end of the text last."""
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    cut[:-1] |= (data == 32) & np.concatenate(([True], data[:-1] != 32))
    cut[1:] |= data == 10
    starts = np.flatnonzero(cut)
    length = np.diff(starts)
    long = np.flatnonzero(length > LONG_UNIT)
    inside = positions(starts[long], length[long])
    at, end = inside, np.repeat(starts[long + 1], length[long])
    state, crossed = np.zeros(len(at), np.int32), np.zeros(len(data) + 2, np.int64)
    for width in range(1, trie.longest + 1):
        on = np.flatnonzero(at + width <= end)
        at, end, state = at[on], end[on], trie.step(state[on], data[at[on] + width - 1])
        on = np.flatnonzero(state)
        at, end, state = at[on], end[on], state[on]
        whole = at[trie.id[state] >= 0]
        crossed[whole + 1] += 1
        crossed[whole + width] -= 1
    cut[inside] |= np.cumsum(crossed)[inside] == 0
    return np.flatnonzero(cut)


def sample_pieces(part: pa.RecordBatch, trie: Trie, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and the number of ids before each text."""
    data, bounds = flat(part.column("text"))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
    starts = _units(data, bounds, trie)
    length = np.diff(starts)
    starts = starts[:-1]
    # Equal units share one lattice.
    _, one, spelled = np.unique(span_hash(running_hash(BYTE_VALUES[data]), starts, starts + length), return_index=True, return_inverse=True)
    order = np.argsort(-length[one], kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    one, spelled = one[order], place[spelled]
    begin, size = starts[one], length[one]
    origin = np.cumsum(size + 1) - (size + 1)  # each unit has a node per position
    forward = np.full(origin[-1] + size[-1] + 1, -np.inf)
    forward[origin] = 0
    padded = np.append(data, np.zeros(trie.longest, np.uint8))
    arcs: list[tuple] = []
    for at in range(size[0]):
        live = np.arange(np.searchsorted(-size, -at, "left"))  # longer than ``at``
        state = np.zeros(len(live), np.int32)
        for width in range(1, min(trie.longest, size[0] - at) + 1):
            state = trie.step(state, padded[begin[live] + at + width - 1])
            on = (state > 0) & (size[live] >= at + width)
            live, state = live[on], state[on]
            if not len(live):
                break
            whole = trie.id[state] >= 0
            if whole.any():
                unit, piece = live[whole], state[whole]
                start = origin[unit] + at
                weight = forward[start] + trie.weight[piece]
                forward[start + width] = np.logaddexp(forward[start + width], weight)
                arcs.append((start + width, np.full(len(unit), width, np.int32), weight, trie.id[piece]))
    # Arcs sorted by unit and end, with running sums of weight: a draw is one binary search.
    node, width, weight, piece = (np.concatenate(x) for x in zip(*arcs))
    order = np.argsort(node, kind="stable")
    node, width, weight, piece = node[order], width[order], weight[order], piece[order]
    first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
    share = np.exp(weight - forward[node])
    share = np.cumsum(share) - np.repeat((np.cumsum(share) - share)[first], np.diff(np.append(first, len(node))))
    row = np.full(len(forward), -1)
    row[node[first]] = first
    last = np.full(len(forward), -1)
    last[node[first]] = np.append(first[1:], len(node)) - 1

    text = np.searchsorted(bounds, starts, "right") - 1
    keys = part.column("_key").to_numpy().view(np.uint64)
    random = mix(keys[text] ^ mix((starts - bounds[text]).astype(np.uint64) + np.uint64(seed)))
    unit, at = np.arange(len(starts)), length.copy()
    units, ends, chosen = [], [], []
    while len(unit):
        random = mix(random + np.uint64(0x9E3779B97F4A7C15))
        drawn = (random >> np.uint64(11)).astype(np.float64) / 2**53
        here = origin[spelled[unit]] + at
        arc, stop = row[here].copy(), last[here]
        while len(again := np.flatnonzero((share[arc] < drawn) & (arc < stop))):
            arc[again] += 1
        units.append(unit)
        ends.append(starts[unit] + at)
        chosen.append(piece[arc])
        at = at - width[arc]
        on = at > 0
        unit, at, random = unit[on], at[on], random[on]
    ends, chosen = np.concatenate(ends), np.concatenate(chosen)
    at_end = np.full(len(data) + 1, -1, np.int32)
    at_end[ends] = chosen
    before = np.concatenate(([0], np.cumsum(at_end[1:] >= 0)))[bounds]
    return at_end[at_end >= 0], before


def encode(docs: DataFrame, model_path: str, seed: int = 0) -> DataFrame:
    """Add ``pieces``, a sampled segmentation of ``text`` as ids of the vocabulary.

    A null or empty text has no pieces.  Equal rows get equal pieces.  Existing
    columns ``pieces`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))  # the vocabulary
    made: list[Trie] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not made:
            made.append(Trie(*shared.value))
        for batch in batches:
            for part in chunks(batch, "text", LATTICE_BYTES):
                ids, before = sample_pieces(part, made[0], seed)
                yield pa.RecordBatch.from_arrays([part.column("doc"), lists(ids, before)], ["doc", "pieces"])

    others = [c for c in docs.columns if c != "pieces"]
    wide = with_key(docs).select(F.struct(*others).alias("doc"), "_key", "text")
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in wide.schema["doc"].dataType)
    return wide.mapInArrow(run, f"doc struct<{fields}>, pieces array<int>").select("doc.*", "pieces")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` spell."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_path)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(p) for p in shared.value])
        joined, at = np.frombuffer(b"".join(shared.value), np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                ids = part.column("pieces").flatten().to_numpy()
                n = np.concatenate(([0], np.cumsum(part.column("pieces").value_lengths().fill_null(0).to_numpy())))
                bounds = np.concatenate(([0], np.cumsum(sizes[ids])))[n]
                data = joined[positions(at[ids], sizes[ids])]
                text = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the very same text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs, path), path)
    return both.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))
