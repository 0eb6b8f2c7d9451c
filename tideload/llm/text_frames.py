"""Long texts as independent compressed frames that can be entered anywhere.

A text is stored as zstandard frames of FRAME_BYTES each.  Every frame notes how
many bytes, characters and line ends come before it, so a line or byte is found
by reading one frame, and parts of a text are moved without unpacking them.
Frames that follow each other are themselves a valid zstandard file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textarrays import chunks, flat, positions

#: Bytes of text in a frame.
FRAME_BYTES = 1 << 16
FRAMES = "array<struct<byte: long, char: long, line: long, data: binary>>"
FRAME_TYPE = pa.list_(pa.struct([("byte", pa.int64()), ("char", pa.int64()), ("line", pa.int64()), ("data", pa.binary())]))


def characters(data: np.ndarray) -> np.ndarray:
    """True at the first byte of every character."""
    return (data & 0xC0) != 0x80


def pack(docs: DataFrame, text: Column, size: int = FRAME_BYTES) -> DataFrame:
    """(doc, n_bytes, n_chars, n_lines, frames) for every row, whose columns are in ``doc``.

    A line ends after a line feed or at the end of the text.  A null or empty
    text has no frames.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            for part in chunks(batch, "text"):
                data, bounds = flat(part.column("text"))
                length = np.diff(bounds)
                count = -(-length // size)
                doc = np.repeat(np.arange(len(count)), count)
                start = size * positions(np.zeros(len(count), np.int64), count) + bounds[doc]
                end = np.minimum(start + size, bounds[doc + 1])
                chars, lines = (np.add.reduceat(flags, start, dtype=np.int64) if len(start) else start for flags in (characters(data), data == 10))
                own = np.concatenate(([0], np.cumsum(count)))
                before = [np.concatenate(([0], np.cumsum(x))) for x in (chars, lines)]
                n_chars, n_lines = (x[own[1:]] - x[own[:-1]] for x in before)
                last = data[np.maximum(0, bounds[1:] - 1)] if len(data) else np.zeros(len(count), np.uint8)
                char, line = (x[:-1] - x[own[:-1]][doc] for x in before)
                frames = pa.StructArray.from_arrays(
                    [pa.array(start - bounds[doc]), pa.array(char), pa.array(line), pa.array([compress(data[s:e]) for s, e in zip(start, end)], pa.binary())],
                    fields=list(FRAME_TYPE.value_type))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(length), pa.array(n_chars), pa.array(n_lines + ((length > 0) & (last != 10))),
                     pa.ListArray.from_arrays(pa.array(own, pa.int32()), frames)],
                    ["doc", "n_bytes", "n_chars", "n_lines", "frames"])

    wide = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), text.alias("text"))
    fields = wide.select("doc").schema.simpleString()[len("struct<doc:") : -1]
    return wide.mapInArrow(run, f"doc {fields}, n_bytes long, n_chars long, n_lines long, frames {FRAMES}")


def unpack(frame: dict) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame["data"])


def packed(text: bytes) -> dict:
    """A frame of its own, whose place is not known yet."""
    lines, chars = text.count(b"\n"), int(characters(np.frombuffer(text, np.uint8)).sum())
    return {"n_bytes": len(text), "n_chars": chars, "n_lines": lines, "data": zstandard.ZstdCompressor().compress(text)}


def stream(frames: list[dict], start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """The bytes ``start .. end`` of a text, frame by frame; only the frames that hold them are unpacked."""
    for i, frame in enumerate(frames):
        following = frames[i + 1]["byte"] if i + 1 < len(frames) else None
        if (following is None or following > start) and (end is None or frame["byte"] < end):
            block = unpack(frame)
            yield block[max(0, start - frame["byte"]) : None if end is None else max(0, end - frame["byte"])]


def after_line(frames: list[dict], line: int) -> tuple[int, int]:
    """Byte and character where the text goes on after its first ``line`` lines, at most the end of the text."""
    if line == 0:
        return 0, 0
    low, high = 0, len(frames) - 1
    while low < high:  # the last frame with fewer line ends before it
        middle = (low + high + 1) // 2
        low, high = (middle, high) if frames[middle]["line"] < line else (low, middle - 1)
    data = np.frombuffer(unpack(frames[low]), np.uint8)
    ends = np.append(np.flatnonzero(data == 10) + 1, len(data))  # the last line may lack a line feed
    end = int(ends[line - frames[low]["line"] - 1])
    return frames[low]["byte"] + end, frames[low]["char"] + int(characters(data[:end]).sum())
