"""Graph jobs over table lineage edges (src, dst), run as iterative joins.

Both algorithms are frontier iterations: each round is one join of the
current frontier with the edge list, and the loop ends when a round adds
nothing.  Every round's result is checkpointed to the shared work folder so
lineage stays short however many rounds run.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def downstream_closure(edges: DataFrame, work: str) -> DataFrame:
    """(src, dst, hops): dst is reachable from src in ``hops`` edges, the fewest.

    Breadth-first from every table at once: round k extends the pairs found
    in round k-1 by one edge and keeps only pairs not seen before, so each
    pair is found first at its shortest distance.
    """
    e = edges.select("src", "dst").distinct()
    paths = _persist(e.withColumn("hops", F.lit(1)), f"{work}/paths-0")
    frontier = paths
    for k in count(1):
        step = (frontier.alias("f").join(e.alias("e"), F.col("f.dst") == F.col("e.src"))
                .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst")).distinct())
        fresh = step.join(paths.select("src", "dst"), ["src", "dst"], "left_anti") \
            .withColumn("hops", F.lit(k + 1))
        fresh = _persist(fresh, f"{work}/fresh-{k}")
        if fresh.isEmpty():
            break
        paths = _persist(paths.unionByName(fresh), f"{work}/paths-{k}")
        frontier = fresh
    return paths.withColumn("hops", F.col("hops").cast("int"))


def load_levels(edges: DataFrame, work: str) -> DataFrame:
    """(table_name, level): 0 without sources, else 1 + the highest source level.

    A table gets its level once all its sources have one, so tables on a cycle
    or downstream of one never get a level (NULL).
    """
    e = edges.select("src", "dst").distinct()
    nodes = e.select(F.col("src").alias("t")).union(e.select(F.col("dst").alias("t"))).distinct()
    indeg = e.groupBy(F.col("dst").alias("t")).agg(F.count(F.lit(1)).alias("n_in"))
    nodes = _persist(nodes.join(indeg, "t", "left").fillna(0, ["n_in"]), f"{work}/nodes")
    levels = _persist(nodes.where("n_in = 0").select("t", F.lit(0).alias("level")), f"{work}/levels-0")
    for k in count(1):
        ready = (e.join(levels.withColumnRenamed("t", "src"), "src")
                 .groupBy(F.col("dst").alias("t"))
                 .agg(F.count(F.lit(1)).alias("n_done"), F.max("level").alias("top")))
        fresh = (ready.join(nodes, "t").where(F.col("n_done") == F.col("n_in"))
                 .join(levels.select("t"), "t", "left_anti")
                 .select("t", (F.col("top") + 1).alias("level")))
        fresh = _persist(fresh, f"{work}/fresh-{k}")
        if fresh.isEmpty():
            break
        levels = _persist(levels.unionByName(fresh), f"{work}/levels-{k}")
    return (nodes.join(levels, "t", "left")
            .select(F.col("t").alias("table_name"), F.col("level").cast("int").alias("level")))
