"""Union-find over links that are too many for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.texts import cut_lineage


def _join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one batch at a time: each node points to the smallest it reaches."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while (up := parent.setdefault(top, top)) != top:
                top = up
            while x != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
        links = [(x, root(x)) for x in parent if root(x) != x]
        nodes, roots = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["node", "to"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node``, ``component``, for all nodes of ``links`` (two id columns).

    Each batch of links is first joined on its own. Then all neighbours of a node are tied to the
    smallest of them, once for those above the node and once for those below it, until nothing changes.
    Every round is stored, and the smallest neighbours are found before links are dealt out, so a node
    with very many links is no single task's work.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.col(a).cast("long"), F.col(b).cast("long"))
    edges = cut_lineage(links.mapInArrow(_join_locally, "node long, to long").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        edges = cut_lineage(_tie(both, F.col("to") > F.col("node")))
        low = edges.select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
        edges = cut_lineage(_tie(low, F.lit(True)))
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % (1 << 40))).first())
        if now == state:
            break
        state = now
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots)


def _tie(links: DataFrame, which: Column) -> DataFrame:
    """Link the neighbours that ``which`` takes, and the node itself, to the smallest of node and neighbours."""
    least = cut_lineage(links.groupBy("node").agg(F.min("to").alias("least")))
    least = least.select("node", F.least("node", "least").alias("least"))
    neighbours = links.where(which).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    own = least.select("node", F.col("least").alias("to"))
    return neighbours.union(own).where(F.col("node") != F.col("to")).distinct()
