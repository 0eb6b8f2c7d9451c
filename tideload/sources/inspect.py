"""Inspecting files before reading them: size, charset validity, line endings, header.

A small per-file helper run inside executor tasks: bytes are streamed through
an incremental strict decoder in chunks, so memory stays bounded whatever the
file size.  The same logic profiles file contents already held in a binary
column.
"""

from __future__ import annotations

import codecs
import csv
import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField,
                               StructType)

from ..functions.charsets import UnknownCharset, python_codec

CHUNK = 1 << 20

PROFILE = StructType([
    StructField("bytes", LongType()), StructField("decodes", BooleanType()),
    StructField("utf8_valid", BooleanType()), StructField("line_ending", StringType()),
    StructField("header", ArrayType(StringType())), StructField("first_char", StringType()),
    StructField("quoted_breaks", BooleanType()),
])


def normalize_delimiter(value) -> str:
    """Blank or NULL means comma; a tab character, 'tab' or 'TAB' mean tab."""
    if value is None or value == "\t":
        return "," if value is None else "\t"
    text = value.strip()
    if text == "":
        return ","
    if text.lower() == "tab":
        return "\t"
    return text


class _Profiler:
    def __init__(self, encoding, delimiter):
        try:
            self.codec = python_codec(encoding)
        except UnknownCharset:
            self.codec = None
        self.declared = codecs.getincrementaldecoder(self.codec)("strict") if self.codec else None
        self.utf8 = codecs.getincrementaldecoder("utf-8")("strict")
        self.delimiter = normalize_delimiter(delimiter)
        self.size = 0
        self.decodes = self.declared is not None
        self.utf8_ok = True
        self.lf = self.crlf = 0
        self.prev_cr = False
        self.quotes = 0
        self.quoted_breaks = False  # a line break after an odd number of quotes stands inside a value
        self.head = b""
        self.head_done = False
        self.first_char = None

    def feed(self, chunk: bytes, final: bool = False):
        self.size += len(chunk)
        for name in ("declared", "utf8"):
            dec = getattr(self, name)
            if dec is None:
                continue
            try:
                dec.decode(chunk, final)
            except UnicodeDecodeError:
                setattr(self, name, None)
                if name == "declared":
                    self.decodes = False
                else:
                    self.utf8_ok = False
        if chunk:
            lfs = chunk.count(b"\n")
            crlfs = chunk.count(b"\r\n") + (1 if self.prev_cr and chunk[:1] == b"\n" else 0)
            self.lf += lfs
            self.crlf += crlfs
            self.prev_cr = chunk[-1:] == b"\r"
            if self.quotes % 2 or b'"' in chunk:
                data = np.frombuffer(chunk, np.uint8)
                marks = np.flatnonzero(data == ord('"'))
                before = np.searchsorted(marks, np.flatnonzero(data == ord("\n")))
                self.quoted_breaks |= bool(((before + self.quotes) % 2).any())
                self.quotes += len(marks)
            if not self.head_done:
                self.head += chunk
                self.head_done = b"\n" in chunk

    def result(self):
        if self.lf == 0:
            ending = "none"
        elif self.crlf == self.lf:
            ending = "CRLF"
        elif self.crlf == 0:
            ending = "LF"
        else:
            ending = "mixed"
        header = None
        first_char = None
        if self.codec:
            text = self.head.decode(self.codec, errors="replace")
            stripped = text.lstrip()
            first_char = stripped[:1] if stripped else None
            line = text.split("\n", 1)[0].rstrip("\r")
            if line.strip():
                header = [h.strip() for h in next(csv.reader(io.StringIO(line), delimiter=self.delimiter[:1]))]
        return {"bytes": self.size, "decodes": self.decodes, "utf8_valid": self.utf8_ok,
                "line_ending": ending, "header": header, "first_char": first_char, "quoted_breaks": self.quoted_breaks}


def profile_bytes(content: bytes, encoding, delimiter=None) -> dict:
    p = _Profiler(encoding, delimiter)
    data = bytes(content or b"")
    for i in range(0, len(data), CHUNK):
        p.feed(data[i:i + CHUNK])
    p.feed(b"", final=True)
    return p.result()


@F.pandas_udf(PROFILE)
def profile_content(content: pd.Series, encoding: pd.Series, delimiter: pd.Series) -> pd.DataFrame:
    """Profile of file contents held in a binary column."""
    return pd.DataFrame([profile_bytes(c, e, d) for c, e, d in zip(content, encoding, delimiter)])


def _open(path: str):
    from pyarrow import fs
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem().open_input_stream(local)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


def _inspect_batches(batches):
    for pdf in batches:
        rows = []
        for path, enc, delim in zip(pdf["path"], pdf["file_encoding"], pdf["csv_delimiter"]):
            p = _Profiler(enc, delim)
            with _open(path) as stream:
                while True:
                    chunk = stream.read(CHUNK)
                    if not chunk:
                        break
                    p.feed(chunk)
            p.feed(b"", final=True)
            rows.append({"path": path, **p.result()})
        yield pd.DataFrame(rows, columns=["path"] + [f.name for f in PROFILE.fields])


def inspect_files(manifest: DataFrame) -> DataFrame:
    """Per file of ``manifest`` (path, file_encoding, csv_delimiter): its profile.

    Files are distributed over tasks; each task streams its files once.
    """
    files = manifest.select("path", "file_encoding", "csv_delimiter").dropDuplicates(["path"])
    schema = StructType([StructField("path", StringType())] + PROFILE.fields)
    return files.mapInPandas(_inspect_batches, schema)
