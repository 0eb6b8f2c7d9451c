"""Fill-in-the-middle training texts: cut a text twice and move its middle to the end.

A model trained on ``<P>`` prefix ``<S>`` suffix ``<M>`` middle learns to write what
is missing between two given parts.  Texts are cut between lines.  They are held
as compressed frames (see :mod:`.text_frames`): only the frames that hold a cut
are unpacked, all others move to their new place as they are.

Cuts and forms depend on a seed and the document's id alone.  A text stays
plain if it is empty or null, if it contains a marker itself, so that every
output can be turned back, or if the rate leaves it out.  A null id counts as
an empty one.  Repeated rows get the same output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..tables import read_table
from .storage import save
from .text_frames import FRAMES, FRAME_TYPE, after_line, pack, packed, stream, unpack

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 7
#: Per cent of texts that are cut, and of those the share whose suffix comes first.
RATE, SUFFIX_FIRST = 100, 50
#: Bytes of compressed frames in a batch of output.
BATCH_BYTES = 4 << 20


def _number(digest: Column, k: int) -> Column:
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def _rearranged(frames: list[dict], form: str, first: int, second: int) -> tuple[list[dict], int | None, int | None]:
    """The output's frames, and the characters of prefix and middle (None for a plain text)."""
    if form == "plain":
        return frames, None, None
    a, b = after_line(frames, first), after_line(frames, second)
    n_bytes = frames[-1]["byte"] + len(unpack(frames[-1]))
    parts = {PREFIX: (0, a[0]), MIDDLE: (a[0], b[0]), SUFFIX: (b[0], n_bytes)}
    out, at = [], {"byte": 0, "char": 0, "line": 0}

    def add(frame: dict) -> None:
        out.append({**at, "data": frame["data"]})
        for k in at:
            at[k] += frame[f"n_{k}s"]

    for mark in (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE):
        add(packed(mark))
        start, end = parts[mark]
        for i, frame in enumerate(frames):
            low = frame["byte"]
            high = frames[i + 1]["byte"] if i + 1 < len(frames) else n_bytes
            if low >= start and high <= end and i + 1 < len(frames):  # moves as it is
                add({"data": frame["data"], **{f"n_{k}s": frames[i + 1][k] - frame[k] for k in at}})
            elif high > start and low < end:
                add(packed(unpack(frame)[max(0, start - low) : end - low]))
    return out, a[1], b[1] - a[1]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(doc, n_lines, form, prefix_chars, middle_chars, output) for every row.

    ``doc`` has the row's other columns and ``output`` the new text as frames,
    for :func:`output_text` or any zstandard reader.  ``form`` is ``plain``, or
    ``psm`` or ``spm`` by the order of prefix, suffix and middle.
    """
    marked = F.coalesce(F.greatest(*(F.col(text).contains(m.decode()) for m in (PREFIX, SUFFIX, MIDDLE))), F.lit(False))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("own")
    stored = save(pack(docs.select(others, digest.alias("digest"), marked.alias("marked"), F.col(text).alias("text")).select("own", "digest", "marked", "text"), F.col("text"))
                  .select("doc.own", "doc.digest", "doc.marked", "n_lines", "frames"), "text-frames")
    cuts = [_number(F.col("digest"), k) % (F.col("n_lines") + 1) for k in (0, 1)]
    form = F.when((F.col("n_lines") == 0) | F.col("marked") | (_number(F.col("digest"), 2) % 100 >= rate), "plain").when(
        _number(F.col("digest"), 3) % 100 < suffix_first, "spm").otherwise("psm")
    planned = stored.select("own", "n_lines", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"), "frames")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, start, held = [], 0, 0
            for i, (form, first, second) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("form", "first", "second")))):
                rows.append(_rearranged(batch.column("frames")[i].as_py(), form, first, second))
                held += sum(len(f["data"]) for f in rows[-1][0])
                if held > BATCH_BYTES or i + 1 == batch.num_rows:
                    output, prefix, middle = zip(*rows)
                    part = batch.slice(start, len(rows))
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c) for c in ("own", "n_lines", "form")), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, FRAME_TYPE)],
                        ["doc", "n_lines", "form", "prefix_chars", "middle_chars", "output"])
                    rows, start, held = [], i + 1, 0

    fields = planned.select("own").schema.simpleString()[len("struct<own:") : -1]
    return planned.mapInArrow(run, f"doc {fields}, n_lines long, form string, prefix_chars long, middle_chars long, output {FRAMES}")


def marks(blocks: Iterator[bytes]) -> dict[bytes, int]:
    """The byte at which each marker first stands in a text that comes in blocks."""
    found, tail, read = {}, b"", 0
    for block in blocks:
        window = tail + block
        for mark in (PREFIX, SUFFIX, MIDDLE):
            if mark not in found and (at := window.find(mark)) >= 0:
                found[mark] = read - len(tail) + at
        read += len(block)
        tail = window[-2:]
    return found


def original(output: list[dict], form: str) -> Iterator[bytes]:
    """The text from which ``output`` was made, in blocks: nothing but the output's own text and form is needed."""
    if form == "plain":
        yield from stream(output)
        return
    at = marks(stream(output))
    ends = {PREFIX: at[SUFFIX if form == "psm" else MIDDLE], SUFFIX: at[MIDDLE if form == "psm" else PREFIX], MIDDLE: None}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from stream(output, at[mark] + len(mark), ends[mark])


def _sha256(blocks: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for block in blocks:
        digest.update(block)
    return digest.hexdigest()


@F.pandas_udf(StringType())
def output_text(output):
    """The new text as a string."""
    return output.map(lambda frames: b"".join(stream(list(frames))).decode())


def with_digests(outputs: DataFrame) -> DataFrame:
    """The rows with digests of the new text and of the text restored from it, instead of ``output``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new, old = [], []
            for i, form in enumerate(batch.column("form").to_pylist()):
                output = batch.column("output")[i].as_py()
                new.append(_sha256(stream(output)))
                old.append(_sha256(original(output, form)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(new, pa.string()), pa.array(old, pa.string())], [*kept, "output_sha256", "restored_sha256"])

    kept = [c for c in outputs.columns if c != "output"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in outputs.schema if f.name != "output")
    return outputs.mapInArrow(run, f"{fields}, output_sha256 string, restored_sha256 string")


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the new text and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_digests(fill_in_middle(docs)).select(
        "doc.doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
