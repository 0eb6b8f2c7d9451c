"""Mix sources to target shares by entropy balancing.

Every document gets a rate, the number of times the mix takes it.  Rates should
stay near one and still give each source its target of words.  Among all rates
that do, the ones of least relative entropy are exponentials: a document's rate
is ``exp(multiplier * tilt)``, with one multiplier per source and a tilt from 0
to 2 that grows with the document's size.  (Small documents hardly change the
number of words and stay near one; very long ones are not singled out.)  No
rate exceeds ``most``.

The multipliers solve a convex problem.  Each of Newton's steps is one
aggregation over all sizes in all sources; steps that leave the interval known
to hold the solution halve it instead.

Rates then become whole copies.  Within a source, sizes take turns from the
largest to the smallest, and each passes the words it is over or short on to
the next, so that a source ends about one small document off its target.
Which documents of one size get a copy more is drawn from a hash of their ids.

A document without words is taken once and adds nothing.  A null source is a
source of its own.  Without any words all targets are 0.  Repeated rows are
documents of their own.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .storage import join_small, save

WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix by words of all sources.
SHARE = 1.5
MOST = 2.0
#: A source is solved when it is this close to its target, as a share of it.
PRECISION = 1e-9
STEPS = 100
#: Documents of one size in one source are ranked in so many parts.
SLOTS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, null last, take the weights in turn.  A source
    gets ``weight * level``, but at most ``most`` times its own words, and the
    level is such that together they get ``share`` times all words.  Filling
    the sources that reach their limit first, the level only rises until it
    fits, so the right one is the highest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))).withColumn("limit", most * F.col("source_size"))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(Window.partitionBy()) - full) / open_weight
    levels = limited.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levels.select("source", "source_size", F.least(F.col("limit"), F.col("weight") * F.col("level")).alias("target"))


def _rate(multiplier: Column, most: float) -> Column:
    return F.least(F.lit(most), F.exp(multiplier * F.col("tilt")))


def balanced_rates(lengths: DataFrame, targets: DataFrame, most: float = MOST) -> DataFrame:
    """(source, size, n, rate) for ``lengths`` (source, size, n documents), so that sources meet their targets."""
    facts = lengths.where("size > 0").groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"), F.min("size").alias("least"))
    facts = save(join_small(facts, targets, "source"), "source-facts")
    tilt = lambda size: 2 * size / (size + F.col("mean"))
    tilted = save(join_small(lengths, facts.select("source", "mean"), "source").withColumn("tilt", tilt(F.col("size"))), "tilted-sizes")
    # Between these multipliers the words of a source pass its target, whatever its sizes are.
    ratio, steepest = F.log(F.col("target") / F.col("source_size")), tilt(F.col("least"))
    full = F.col("target") >= most * F.col("source_size") * (1 - PRECISION)
    high = F.lit(math.log(most)) / steepest
    state = save(facts.where("target > 0").select(
        "source", "target", F.least(F.lit(0.0), ratio / steepest).alias("low"), high.alias("high"), F.when(full, high).otherwise(F.least(ratio, high)).alias("multiplier"), full.alias("solved")), "multipliers")
    for _ in range(STEPS):
        if state.where("not solved").isEmpty():
            break
        rate, words = _rate(F.col("multiplier"), most), F.col("n") * F.col("size")
        sums = tilted.join(F.broadcast(state.where("not solved").select(F.col("source").alias("of"), "multiplier")), F.col("source").eqNullSafe(F.col("of")))
        sums = save(sums.groupBy("source").agg(F.sum(words * rate).alias("taken"), F.sum(F.when(rate < most, words * rate * F.col("tilt")).otherwise(0.0)).alias("slope")), "word-sums")
        found = join_small(state.where("not solved"), sums, "source")
        low = F.when(F.col("taken") < F.col("target"), F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("taken") > F.col("target"), F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - (F.col("taken") - F.col("target")) / F.nullif(F.col("slope"), F.lit(0.0))
        solved = F.abs(F.col("taken") - F.col("target")) <= PRECISION * F.col("target")
        inside = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        moved = found.select("source", "target", low.alias("low"), high.alias("high"), F.when(solved, F.col("multiplier")).otherwise(inside).alias("multiplier"), solved.alias("solved"))
        state = save(state.where("solved").unionByName(moved), "multipliers")
    solutions = save(targets.select("source").join(state.select(F.col("source").alias("of"), "multiplier"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "solutions")
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("multiplier").isNull(), 0.0).otherwise(_rate(F.col("multiplier"), most))
    every = lengths.where("size = 0").withColumns({"mean": F.lit(None).cast("double"), "tilt": F.lit(0.0)}).unionByName(tilted.where("size > 0"))
    return join_small(every, solutions, "source").select("source", "size", "n", rate.alias("rate"))


def _whole_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size get one copy more than the whole part of their rate.

    One source's different sizes: their number is at most the square root of twice its words.
    """
    sizes = sizes.sort_values("size", ascending=False)
    whole = sizes["rate"].map(math.floor)
    more, over = [], 0.0
    for size, n, part in zip(sizes["size"], sizes["n"], sizes["rate"] - whole):
        over += n * part * size
        more.append(min(n, max(0, round(over / size))) if part > 0 and size else 0)
        over -= more[-1] * size
    return pd.DataFrame({"source": sizes["source"], "size": sizes["size"], "whole": whole, "more": more})


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
               doc_id: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """(doc, source_size, target, copies) for every row, whose columns are in ``doc``; ``size`` is its number of words."""
    rows = save(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"),
                            F.xxhash64(F.col(doc_id)).alias("place")).withColumn("slot", F.pmod("place", F.lit(SLOTS)).cast("int")), "sized-documents")
    slots = save(rows.groupBy("source", "size", "slot").agg(F.count("*").alias("n")), "size-slots")
    lengths = save(slots.groupBy("source", "size").agg(F.sum("n").alias("n")), "sizes")
    targets = save(source_targets(lengths.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, share, most), "targets")
    copies = save(balanced_rates(lengths, targets, most).groupBy("source").applyInPandas(_whole_copies, f"source {_type(rows, 'source')}, size long, whole long, more long"), "copies")
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = save(join_small(slots.withColumn("earlier", earlier), copies, "source", "size").select("source", "size", "slot", "whole", (F.col("more") - F.col("earlier")).alias("more")), "slot-copies")
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("place"))
    found = join_small(rows, placed, "source", "size", "slot").withColumn("copies", F.col("whole") + (rank <= F.col("more")).cast("long"))
    return join_small(found, targets, "source").select("doc", "source_size", "target", "copies")


def _type(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def mixed(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of the mix: each document as often as the mix takes it."""
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"), F.col(options.get("doc_id", "doc_id")).alias("doc_id"),
                        F.col(options.get("source", "source")).alias("source"), word_count(F.col(text)).alias("size"))
    options = {k: v for k, v in options.items() if k not in ("doc_id", "source")}
    taken = mix_copies(sized, **options).where("copies > 0")
    return taken.select("doc.own", F.explode(F.sequence(F.lit(1), "copies"))).select("own.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_copies(docs).select("doc.doc_id", "doc.size", "source_size", "target", (F.col("copies") * F.col("doc.size")).alias("taken"))
