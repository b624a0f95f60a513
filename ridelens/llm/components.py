"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import checkpoint


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by (node, smallest node it reaches
    within the batch): as connected, and never more edges than nodes."""
    for batch in batches:
        a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
        nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        a, b = at[: len(a)], at[len(a) :]
        low = np.arange(len(nodes))
        while True:
            least = np.minimum(low[a], low[b])
            new = low.copy()
            for side in (a, b):
                np.minimum.at(new, low[side], least)
                np.minimum.at(new, side, least)
            new = new[new]
            if (new == low).all():
                break
            low = new
        linked = low != np.arange(len(nodes))
        yield pa.RecordBatch.from_pydict({"a": nodes[linked], "b": nodes[low[linked]]})


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b: long, not NULL), root being
    the smallest node reachable; edges from a node to itself are ignored.

    Alternates two steps until nothing changes: link each larger neighbour of a
    node to the smallest one, then do the same among the smaller neighbours.
    Each keeps the graph's components and pulls it towards stars. The number of
    edges never grows, a node with very many neighbours is met by aggregation
    and a join that Spark may split, and each round is written to the checkpoint
    folder.
    """

    def star(links: DataFrame, larger: bool) -> DataFrame:
        """`links` point from a larger node a to a smaller b."""
        around = links.union(links.select("b", "a")) if larger else links
        least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        near = around.join(least, "a")
        moved = near.where("b > a") if larger else near.where("b != m")
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            out = out.union(least.select("a", F.col("m").alias("b")))
        return out.where("a != b").distinct()

    links = edges.where("a != b").select("a", "b").mapInArrow(_forest, "a long, b long").distinct()
    links, before = checkpoint(links), None
    while True:
        links = checkpoint(star(star(links, larger=True), larger=False))
        # Stars only: no root is itself linked to another node.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
