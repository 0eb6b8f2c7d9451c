"""Find paragraphs that state a licence, and the family it belongs to.

Sparse logistic regression on word 1- and 2-grams rates every paragraph.  It
learns licence families from passages of their usual wording and an ``unknown``
class from the corpus itself; one temperature calibrates both.  A prediction
counts as confirmed when most of the paragraph's word pairs occur in the
family's templates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .logistic import softmax, train
from .textarrays import ALPHANUMERIC, LOWER, chunks, flat, owner, window_hashes, word_hashes, words

#: Usual wording of each licence family: notices, and sentences of the licence.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT license", "This project is available under the terms of the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0",
        "you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
        "See the License for the specific language governing permissions and limitations under the License."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL version 2 or later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program."],
    "LGPL": [
        "Released under the GNU Lesser General Public License, version 2.1.", "Licensed under the GNU LGPL version 3 or later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library"],
    "AGPL": [
        "Released under the GNU Affero General Public License, version 3.", "Licensed under the GNU AGPL version 3 or later",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this program."],
    "BSD": [
        "Released under the BSD 3-Clause License.", "Licensed under the BSD license",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"],
    "ISC": [
        "Released under the ISC License.", "Licensed under the ISC license",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Creative Commons": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 3.0", "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC0": [
        "Released under CC0 1.0 Universal.", "Dedicated to the public domain under the CC0 1.0 Public Domain Dedication",
        "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"],
    "Unlicense": [
        "Released under the Unlicense.", "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary"],
    "Boost": [
        "Distributed under the Boost Software License, Version 1.0.", "Released under the Boost Software License",
        "See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt"],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Released under the Mozilla Public License 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}
UNKNOWN = "unknown"
FEATURES = 1 << 16
#: Paragraphs of the corpus that stand for the unknown class, about.
SAMPLE = 4000
#: Least probability of a family, and least share of word pairs found in a template.
LEAST_SCORE, LEAST_OVERLAP = 0.5, 0.6
#: Bytes of a line that was wrapped at the margin, so that its sentence may go on in the next.
WRAPPED = 40, 120
SENTENCE_END = np.isin(np.arange(256), list(b".:;!?"))


def _goes_on(data: np.ndarray, ends: np.ndarray, line: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """For each word but the last: whether the next one is on the next line only because the text was wrapped there."""
    breaks = np.flatnonzero(line[1:] == line[:-1] + 1)
    line_start = np.concatenate(([0], np.flatnonzero(data == 10) + 1))
    length = line_start[line[breaks] + 1] - 1 - np.maximum(line_start[line[breaks]], text_start[breaks])
    wrapped = (length >= WRAPPED[0]) & (length <= WRAPPED[1]) & ~SENTENCE_END[data[ends[breaks]]]
    out = np.zeros(max(0, len(line) - 1), bool)
    out[breaks[wrapped]] = True
    return out


def _features(texts: pa.Array, split: bool) -> tuple[np.ndarray, ...]:
    """Word 1-grams and 2-grams with their paragraphs, the text of each paragraph and its first line's number.

    A paragraph is a line, with the lines on which its sentence goes on; with
    ``split`` false, each text is one.
    """
    data, bounds = flat(texts)
    starts, ends, before = words(data, bounds, ALPHANUMERIC)
    hashes, text = word_hashes(LOWER[data], starts, ends), owner(before)
    if split:
        feeds = np.concatenate(([0], np.cumsum(data == 10)))
        line = feeds[starts]
        next_line = (line[1:] != line[:-1]) & ~_goes_on(data, ends, line, bounds[text])
        new = np.concatenate(([True], next_line | (text[1:] != text[:-1])))[: len(starts)]
        first = np.flatnonzero(new)
        before = np.append(first, len(starts))
        text, number = text[first], line[first] - feeds[bounds[text[first]]]
    else:
        text = number = np.arange(len(bounds) - 1)
    place, pairs = window_hashes(hashes, before, 2)
    own = owner(before)
    return hashes, own, pairs, own[place], text, number


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FEATURES - 1)).view(np.int64)


def _unknown(docs: DataFrame) -> list[str]:
    """About SAMPLE lines of the corpus, chosen by hash."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where(F.length(F.trim("line")) > 0)
    total = lines.count()
    place = F.pmod(F.xxhash64("line"), F.lit(1 << 30)) / (1 << 30)
    return [r["line"] for r in lines.where(place * total < SAMPLE).dropDuplicates(["line"]).collect()]


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, list[np.ndarray]]:
    """Families (unknown last), weights, biases, and each family's known word pairs."""
    families = [*TEMPLATES, UNKNOWN]
    known = []
    for family in TEMPLATES:
        _, _, pairs, *_ = _features(pa.array(TEMPLATES[family]), False)
        known.append(np.unique(pairs))
    every = np.unique(np.concatenate(known))
    texts, y = [], []
    for k, family in enumerate(TEMPLATES):
        for template in TEMPLATES[family]:
            w = template.split()
            # Cut and joined variants, as notices are rarely quoted whole.
            for i in range(0, max(1, len(w) - 4), 2):
                for j in range(min(len(w), i + 5), len(w) + 1, 3):
                    texts.append(" ".join(w[i:j]))
                    y.append(k)
            texts += [template] * 10
            y += [k] * 10
    others = _unknown(docs)
    texts += others
    y += [len(TEMPLATES)] * len(others)
    single, own, pairs, pair_own, *_ = _features(pa.array(texts), False)
    n = np.bincount(pair_own, minlength=len(texts))
    alike = np.bincount(pair_own, np.isin(pairs, every), len(texts)) / np.maximum(1, n)
    order, pair_order = np.searchsorted(own, np.arange(len(texts) + 1)), np.searchsorted(pair_own, np.arange(len(texts) + 1))
    x, target = [], []
    for i, label in enumerate(y):
        if label == len(TEMPLATES) and alike[i] >= LEAST_OVERLAP:
            continue  # most likely a licence notice of the corpus itself
        f, count = np.unique(np.concatenate((_bucket(single[order[i] : order[i + 1]]), _bucket(pairs[pair_order[i] : pair_order[i + 1]]))), return_counts=True)
        x.append((f, count / max(1, np.sqrt(count.sum()))))
        target.append(label)
    weights, bias = train(x, np.array(target), len(families), FEATURES)
    return families, weights.astype(np.float32), bias.astype(np.float32), known


def find_licenses(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray, list[np.ndarray]]) -> DataFrame:
    """One row per paragraph that states a licence.

    Has the other columns of ``docs`` in ``doc``, and its first ``line`` (from 0),
    ``family``, ``score``, ``overlap`` and ``confirmed``.  Texts that are null
    or hold no licence have no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families, weights, bias, known = shared.value
        useful = np.abs(weights).sum(1) > 0
        for batch in batches:
            for part in chunks(batch, "text"):
                single, own, pairs, pair_own, text, number = _features(part.column("text"), True)
                feature, paragraph = np.concatenate((_bucket(single), _bucket(pairs))), np.concatenate((own, pair_own))
                size = np.sqrt(np.maximum(1, np.bincount(paragraph, minlength=len(text))))
                kept = useful[feature]
                feature, paragraph = feature[kept], paragraph[kept]
                scores = np.stack([np.bincount(paragraph, weights[feature, k], len(text)) / size for k in range(len(families))], 1) + bias
                chance = softmax(scores)
                best = chance[:, :-1].argmax(1)
                score = chance[np.arange(len(text)), best]
                found = np.flatnonzero(score >= LEAST_SCORE)
                overlap = np.zeros(len(found))
                for i, p in enumerate(found):
                    mine = pairs[slice(*np.searchsorted(pair_own, [p, p + 1]))]
                    overlap[i] = np.isin(mine, known[best[p]]).mean() if len(mine) else 0
                yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(text[found])), pa.array(number[found]), pa.array([families[k] for k in best[found]], pa.string()),
                                                  pa.array(score[found].astype(float)), pa.array(overlap), pa.array(overlap >= LEAST_OVERLAP)],
                                                 ["doc", "line", "family", "score", "overlap", "confirmed"])

    wide = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in wide.schema["doc"].dataType)
    return wide.mapInArrow(run, f"doc struct<{fields}>, line long, family string, score double, overlap double, confirmed boolean")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in the table ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licenses(docs, fit(docs)).select("doc.doc_id", "line", "family", "score", "overlap", "confirmed")
