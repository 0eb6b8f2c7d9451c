"""Each stage of the corpus pipeline on what the one before it kept, and the counts behind its first stage."""

from __future__ import annotations

import os
import re
from collections import Counter
from tideload.llm.quality_rules import document_quality
from tideload.llm.sentencepiece_sampling import decode
from tideload.tables import read_table


def counts(text):
    """(words, their characters, symbols, repeated lines, words in repeated windows, failed) by plain loops."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, seen, repeated = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_quality_counts(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    found = document_quality(spark, small_dir).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found}
    assert got == {i: counts(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in found)
