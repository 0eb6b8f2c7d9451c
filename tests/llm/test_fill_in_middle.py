"""Fill-in-the-middle texts against a plain string version, and the way back from the output."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tideload.llm.fill_in_middle import document_middles, fill_in_middle, marks, original, output_text, with_digests
from tideload.llm.text_frames import after_line, pack, stream


def by_hand(doc_id, text, rate=100):
    """(lines, form, prefix, middle, output) of one text."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts: several frames long, without line ends, with markers, with characters of one to four bytes.
LONG = "".join(f"line {i} ü 漢字 🙂 {'x' * (i % 90)}\n" for i in range(6000))
TEXTS = [(1, "one\ntwo\nthree"), (2, ""), (3, None), (4, "\n\n\n"), (5, "a <S> b\nc"), (6, LONG), (7, "y" * 300_000), (8, "no line end"), (9, LONG + "end"), (None, "a\nb\nc\n"),
         (10, "<\nP>\n<S\n>"), (10, "<\nP>\n<S\n>"), *((i, f"é{i}\n" * (i % 7) + "z") for i in range(20, 60))]


def test_matches_plain_strings_and_restores_every_text(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in TEXTS], "doc_id long, text string, output string").repartition(4)
    rows = fill_in_middle(docs).withColumn("new", output_text("output")).collect()
    assert sorted((str(r.doc.doc_id), r.n_lines, r.form, str(r.prefix_chars), str(r.middle_chars), r.new) for r in rows) == sorted(
        (str(i), n, form, str(p), str(m), out) for i, t in TEXTS for n, form, p, m, out in [by_hand(i, t)])
    texts = {(i, len(t or "")): t or "" for i, t in TEXTS}
    for r in rows:
        output = [f.asDict() for f in r.output]
        restored = b"".join(original(output, r.form)).decode()
        assert texts[r.doc.doc_id, len(restored)] == restored and r.doc.output == "kept"
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    some = fill_in_middle(docs, rate=40).groupBy("form").count().collect()
    assert {r["form"]: r["count"] for r in some}["plain"] == sum(by_hand(i, t, 40)[1] == "plain" for i, t in TEXTS)
    assert with_digests(fill_in_middle(docs.where("doc_id < 0"))).count() == 0


def test_frames_can_be_entered_anywhere(spark):
    docs = spark.createDataFrame([(LONG,)], "text string")
    row = pack(docs.select(F.lit(1).alias("k"), "text"), F.col("text"), size=1000).first()
    frames, data = [f.asDict() for f in row.frames], LONG.encode()
    assert (row.n_bytes, row.n_chars, row.n_lines) == (len(data), len(LONG), 6000)
    for start, end in ((0, None), (999, 1001), (1000, 2000), (123_456, 130_000), (len(data) - 1, None)):
        assert b"".join(stream(frames, start, end)) == data[start:end]
    for line in (0, 1, 17, 5999, 6000):
        before = "".join(LONG.splitlines(True)[:line])
        assert after_line(frames, line) == (len(before.encode()), len(before))


def test_markers_across_blocks():
    assert marks(iter([b"a<", b"P", b">b<S", b">", b"c<M>"])) == {b"<P>": 1, b"<S>": 5, b"<M>": 9}


def test_given_documents(spark, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {(r.doc_id, *found[:4], sha(found[4]), sha(r.text or "")) for r in given for found in [by_hand(r.doc_id, r.text)]}
    assert {tuple(r) for r in document_middles(spark, small_dir).collect()} == want
