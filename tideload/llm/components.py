"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import save

#: Links that one task joins by itself.
TASK_LINKS = 1 << 20


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a task's links with the smallest node that they connect it to."""
    links = [np.zeros((2, 0), np.int64), *(np.stack([c.to_numpy() for c in batch.columns]) for batch in batches)]
    nodes, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in the written table ``links`` (a, b); the root is the smallest node of its component.

    Tasks join their own links first, which is all there is to do if one task
    can hold them.  Each round then takes the smallest root among a node's
    neighbours and that root's own root, so the rounds grow with the logarithm
    of the longest path.
    """
    tasks = -(-links.count() // TASK_LINKS) or 1
    stars = save(links.select("a", "b").coalesce(tasks).mapInArrow(_joined, "node long, root long"), "stars")
    if tasks == 1:
        return stars
    links = stars.select(F.col("node").alias("a"), F.col("root").alias("b"))
    both = save(links.union(links.select("b", "a")).distinct(), "links")
    roots = save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("root")), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        closer = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        beyond = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        step = save(closer.join(beyond, "via").select("node", "old", F.least("via", "far").alias("root")), "roots")
        roots = step.select("node", "root")
        if step.where("root < old").isEmpty():
            return roots
