"""Quality rules whose thresholds follow each language and source.

A fixed cutoff suits one kind of text and empties another.  Here each document
is measured, mergeable quantile sketches (KLL) describe every measure per
language and source, and a document is rejected when it lies far outside its
own group's middle half.  Groups with few documents borrow the thresholds of
their language, or of all documents, by merging sketches.

Everything runs as DataFrame expressions; sketches are combined before the
shuffle, so a source holding most of the rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .storage import save

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A text has fewer words than 2 to this power, as a string holds at most 2 GB.
PLACE_BITS = 30

#: Measures judged against their group, with the least spread assumed between
#: the quartiles, so that a group of equal values does not reject a tiny change.
MEASURES = {"symbols_per_word": 0.1, "repeated_line_share": 0.1, "chars_per_word": 1.0}
#: A value is far outside beyond this many spreads from the nearer quartile.
FENCE = 3.0
#: Groups with fewer documents than this use the thresholds of a larger one.
MIN_GROUP = 200


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and use it several times."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column) -> Column:
    """A hash of every window of five words."""
    whole = lambda h: F.slice(F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW)))),
                              1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
    return _with(F.transform(words, lambda x: F.xxhash64(x)), whole)


def _covered(hashes: Column) -> Column:
    """Words inside those windows whose hash occurs at least twice."""
    # Plain numbers sort fastest: the upper part of the hash, then the place. The few windows that agree
    # in the upper part are compared by their whole hashes.
    packed = F.sort_array(F.transform(hashes, lambda x, i: F.shiftleft(F.shiftright(x, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long"))))
    upper = lambda x: F.shiftright(x, PLACE_BITS)
    alike = _with(packed, lambda s: F.filter(s, lambda x, j: F.coalesce(upper(x) == upper(F.get(s, j + 1)), F.lit(False))
                                             | F.coalesce(upper(x) == upper(F.get(s, j - 1)), F.lit(False))))
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    in_order = F.sort_array(F.transform(alike, lambda x: F.struct(F.get(hashes, place(x)).alias("h"), place(x).alias("i"))))
    twice = _with(in_order, lambda s: F.filter(s, lambda e, j: F.coalesce(e["h"] == F.get(s, j + 1)["h"], F.lit(False))
                                               | F.coalesce(e["h"] == F.get(s, j - 1)["h"], F.lit(False))))
    places = F.sort_array(F.transform(twice, lambda e: e["i"]))
    steps = _with(places, lambda p: F.transform(p, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - i, F.lit(WINDOW)))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _replaced(text: Column, characters: str, by: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (all long) and the ratios in ``MEASURES`` (null for a
    text without words).  A null text has no words.  Columns of these names in
    ``docs`` are replaced.
    """
    # Each step is a projection of its own, so that the next ones reuse its arrays.
    spaced = F.array_remove(F.split(_replaced(F.col("_text"), WHITE_SPACE[1:], " "), " "), "")
    split = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumns({
        "_found": _with(spaced, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _windows(w).alias("windows"))),
        "_lines": F.filter(F.split("_text", "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))})
    windows = F.col("_found.windows")
    counted = split.withColumns({
        "n_words": F.col("_found.n").cast("long"),
        "word_chars": F.col("_found.chars").cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_n_lines": F.size("_lines"),
        "n_repeat_words": F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_covered(windows)).cast("long")})
    # A few lines more, so that one repeated line in a short text is no large share.
    return counted.withColumns({
        "symbols_per_word": F.when(F.col("n_words") > 0, F.col("n_symbols") / F.col("n_words")),
        "repeated_line_share": F.when(F.col("n_words") > 0, F.col("n_dup_lines") / (F.col("_n_lines") + 4)),
        "chars_per_word": F.when(F.col("n_words") > 0, F.col("word_chars") / F.col("n_words"))}).drop("_text", "_found", "_lines", "_n_lines")


def thresholds(measured: DataFrame, fence: float = FENCE, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per (lang, source) with ``low_<measure>`` and ``high_<measure>``.

    Built from sketches over all documents that have words.
    """
    sketches = measured.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    merged = lambda *keys: sketches.groupBy(*keys).agg(
        F.sum("n").alias("wide_n"), *(F.kll_merge_agg_double(m).alias(f"wide_{m}") for m in MEASURES))
    by_lang = merged("lang").withColumnRenamed("lang", "_lang")
    overall = merged().select(*(F.col(f"wide_{m}").alias(f"all_{m}") for m in MEASURES))
    groups = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(overall))  # overall is one row
    fences = []
    for m, least in MEASURES.items():
        sketch = F.when(F.col("n") >= min_group, F.col(m)).when(F.col("wide_n") >= min_group, F.col(f"wide_{m}")).otherwise(F.col(f"all_{m}"))
        lower, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(upper - lower, F.lit(least))
        fences += [(lower - fence * spread).alias(f"low_{m}"), (upper + fence * spread).alias(f"high_{m}")]
    return groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *fences)


def judge(measured: DataFrame, fence: float = FENCE, min_group: int = MIN_GROUP) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document fails the base rules with fewer than ten words, or with more
    than a fifth of its words in repeated windows.  Others are kept if every
    measure lies within the fences of their language and source; null is a
    language or source of its own.  ``measured`` is read twice, so save it first.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")), F.lit(True))
    limits = thresholds(measured, fence, min_group)
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return judged.withColumns({"base_failed": base, "kept": ~base & within}).select(*measured.columns, "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    columns = docs.columns
    kept = judge(save(measure(docs.select(F.struct(*columns).alias("_doc"), "text", "lang", "source")), "measured")).where("kept")
    return kept.select("_doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    measured = save(measure(docs).drop("text", "n_chars"), "measured")
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
